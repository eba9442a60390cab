"""Generate landing data with a high rate of edge cases. All values, including corrupted ones, are synthetic."""

from __future__ import annotations

import datetime
import io
import random
import warnings
import zipfile
from collections.abc import Iterable

from lapledger.catalog import CATALOG, ROW_TABLES

JUNK_VALUES = [None, "\\N", "", " ", " \\N", "\\n", "NULL", "R", "x\\N"]
EDGE_CASE_CELLS = {
    "int": [
        "007",
        " 7 ",
        "+7",
        "7.",
        ".5",
        "-1.9",
        "0",
        "-2",
        "1e3",
        "1,234",
        "\uff17",
        "3000000000",
        "2147483647",
        "-2147483648",
    ],
    "bigint": ["007", " 7", "4.9", "9223372036854775807", "9223372036854775808"],
    "double": [
        "2.5E-1",
        " 7. ",
        ".5",
        "-0.0",
        "0",
        "16:44.718",
        "26,898",
        "NaN",
        "1e999",
        "1d",
    ],
    "date": [
        "2021",
        "2003-7",
        " 2004-2-29 ",
        "2021-02-30",
        "0000-01-01",
        "16/09/2012",
        "2004-05-06Tlate",
        "0001-01-01",
    ],
    "timestamp": [
        "1896-12-28",
        "1500-03-01 1:2",
        "2024-03-10 02:30:00",
        "1:38",
        "2:05:07.547",
        "25:61:00",
        "0:0:0.1234567",
    ],
    "string": [
        'Team "A", Ltd.',
        " padded ",
        "007",
        "\u00e9",
        "e\u0301",
        "\U0001f3c1",
        "\uffee",
        "a\\\\b",
    ],
}
MULTILINE_CELLS = [
    "two\nlines",
    "lone\rreturn",
    "both\r\nends",
    "\0a,\0b\0",
    "a\0",
    '"',
    "ends in \\",
]

# Use few distinct timestamps so that ties are common. They fall on batch boundaries, exactly a day and a week apart,
# and inside a daylight saving time gap.
TIMESTAMPS = [
    datetime.datetime.fromisoformat(text)
    for text in [
        "2024-02-14 23:59:59.999999",
        "2024-02-15 00:00:00",
        "2024-02-15 23:59:59.999999",
        "2024-02-22 00:00:00",
        "2024-03-03 02:30:00",
        "2024-03-10 02:30:00",
        "2024-03-21 00:00:00",
    ]
]


def make_zip_bytes(
    entries: Iterable[tuple[str, str]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from ``(path, text)`` entries. Duplicate paths are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for path, text in entries:
            archive.writestr(path, text)
    return buffer.getvalue()


def _make_valid_cell(rng: random.Random, name: str, dtype: str) -> str:
    if name == "year":
        return rng.choice(["2003", "2004", "2010"])
    if name.endswith("date") or name == "dob":
        return f"{1980 if name == 'dob' else 2004}-0{rng.randint(2, 3)}-2{rng.randint(7, 9)}"
    if name in ("q1", "q2", "q3"):
        return f"1:{rng.randint(20, 61)}.{rng.randint(0, 999)}"
    if name.endswith("time"):
        return f"{rng.choice([0, 11, 23])}:{rng.choice([29, 30])}:00"
    if name == "milliseconds":
        return str(rng.choice([90_000, 90_001, 91_000, rng.randint(80_000, 99_000)]))
    return {
        "double": str(rng.randint(0, 20) / 2),
        "string": rng.choice(["a", "A", "b c"]),
    }.get(dtype, str(rng.randint(1, 6)))


def _make_cell(
    rng: random.Random, name: str, dtype: str, noise_rate: float
) -> str | None:
    return (
        rng.choice(JUNK_VALUES + EDGE_CASE_CELLS[dtype])
        if rng.random() < noise_rate
        else _make_valid_cell(rng, name, dtype)
    )


def _make_row(
    rng: random.Random, table: str, noise_rate: float = 0.2, **overrides
) -> dict:
    row = {}
    for name, dtype in ROW_TABLES[table].items():
        if dtype == "bigint":
            row[name] = rng.choice([1, 1, 1, 2, 2, 3, 999, None])
        elif dtype == "string" and rng.random() < 0.05:
            row[name] = rng.choice(MULTILINE_CELLS)
        else:
            row[name] = _make_cell(rng, name, dtype, noise_rate)
    return row | overrides


def _make_drivers(rng: random.Random) -> list[dict]:
    base_drivers = [
        _make_row(rng, "drivers", 0.4, driver_id=driver_id)
        for driver_id in range(1, 25)
    ]
    # One driver with 20 IDs, linked transitively: each row shares only a URL with one neighbour
    # and only a name with the other.
    chained_duplicates = [
        _make_row(
            rng,
            "drivers",
            driver_id=driver_id,
            url=f" Url{i // 2}",
            forename="Ann",
            surname=f"s{(i + 1) // 2}",
            dob="1899",
        )
        for i, driver_id in enumerate(rng.sample(range(100, 200), 20))
    ]
    return base_drivers + chained_duplicates


def _make_events(
    rng: random.Random,
    table: str,
    id_col: str | None,
    sequence_col: str | None,
    sequence_length: int,
) -> list[dict]:
    rows = []
    entries = [(1, driver_id) for driver_id in range(1, 31)] + [
        (race_id, driver_id)
        for race_id in range(2, 24)
        for driver_id in (1, 2, 3, None)
    ]
    for race_id, driver_id in entries:
        is_hot_key = (race_id, driver_id) == (1, 1)
        for sequence_number in range(
            1,
            (sequence_length * 4 if is_hot_key and sequence_col else sequence_length)
            + 1,
        ):
            for _ in range(
                20
                if is_hot_key and sequence_number == 1
                else rng.choice([0, *[1] * 12, 2, 2, 3])
            ):
                overrides = {
                    "race_id": race_id,
                    "driver_id": driver_id,
                    "delivered_at": rng.choice(TIMESTAMPS),
                }
                if id_col:
                    overrides[id_col] = 2**32 + rng.randint(0, 1)
                if sequence_col and rng.random() < 0.95:
                    overrides[sequence_col] = rng.choice(
                        ["{}", "{}", "0{}", "{}.0"]
                    ).format(sequence_number)
                rows.append(_make_row(rng, table, 0.1, **overrides))
    redelivered_rows = [
        row | {"delivered_at": rng.choice(TIMESTAMPS)}
        for row in rng.sample(rows, len(rows) // 5)
    ]
    null_key_rows = [row | {"race_id": None} for row in rows[:3]] if id_col else []
    return rows + redelivered_rows + null_key_rows


def _make_csv_text(rng: random.Random, schema: dict[str, str]) -> str:
    columns = list(schema.items())
    if rng.random() < 0.2:
        rng.shuffle(columns)
    if rng.random() < 0.2:
        columns.pop()
    if rng.random() < 0.2:
        columns[0] = (columns[0][0].upper(), columns[0][1])
    if rng.random() < 0.3:
        extra_col = rng.choice(
            ["source.rev", "feed", "a `b`, 'c'", "${env:HOME}", "content"]
        )
        columns.insert(rng.randint(0, len(columns)), (extra_col, "int"))

    def format_field(cell: str | None) -> str:
        should_quote = cell is not None and (
            "," in cell or '"' in cell or rng.random() < 0.3
        )
        return '"' + cell.replace('"', '\\"') + '"' if should_quote else cell or ""

    noise_rate = rng.choice([0, 0.3])
    lines = [",".join(format_field(name) for name, _ in columns)]
    for _ in range(rng.choice([0, 3, 8])):
        fields = [
            format_field(_make_cell(rng, name, dtype, noise_rate))
            for name, dtype in columns
        ]
        lines.append(
            ",".join(
                rng.choice([fields] * 8 + [fields[:1], [*fields, '"spill, over"']])
            )
        )
        lines += rng.choice(
            [[]] * 9 + [[""], [" \t"], [lines[-1]], [lines[0]] if noise_rate else []]
        )
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    return (
        rng.choice(["", "", "\ufeff", " \n"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _make_export(rng: random.Random, previous_files: dict[str, str]) -> dict[str, str]:
    weather_schema = {
        "raceId": "bigint",
        "air.temp": "double",
        "race_date": "date",
        "time": "timestamp",
    }
    schemas = {
        **CATALOG,
        "weather": weather_schema,
        "100% pneus \u00e9t\u00e9: [a]*.csv": {"compound": "string", "sets": "int"},
    }
    files = {
        f"{table}.csv": _make_csv_text(rng, schema)
        for table, schema in schemas.items()
        if rng.random() < 0.85
    }
    files |= {
        path: text
        for path, text in previous_files.items()
        if path in files and rng.random() < 0.4
    }
    non_table_files = dict.fromkeys(
        [
            "DRIVERS.CSV",
            "races.csv.bak",
            "old/results.csv",
            "_index.csv",
            ".seasons.csv",
        ],
        "a,b\n1,2",
    )
    bulletins_csv = rng.choice(
        [
            'bulletinId,raceId,issued,body\r\n1,\\N,"","He said ""no"",\r\n\r\n  twice\\"\r\n \r\n2,3\r\n',
            '\ufeff\nbody,bulletinId,RaceId\n""""," 7",8,9\n"\n",,\n,,',
        ]
    )
    return (
        files
        | non_table_files
        | {"penalties.csv": "", "notes/bulletins.csv": bulletins_csv}
    )


def _make_file_tables(rng: random.Random) -> dict[str, list[dict]]:
    exports = {}
    for feed, n_exports in {"one": 1, "two": 2, "three/3": 3, "Two": 2}.items():
        files = {}
        for day in range(1, n_exports + 1):
            exports[feed, day] = files = _make_export(rng, files)
    exports["closed", 1] = {
        "retired.csv": "id\n1\n2",
        "seasons.csv": "year,url\n1950,a",
    }
    exports["closed", 2] = {"readme.txt": "nothing left"}

    csv_files = [
        {
            "feed": feed,
            "export_date": datetime.date(2024, 1, day),
            "path": path,
            "content": content,
        }
        for (feed, day), files in exports.items()
        for path, content in files.items()
    ]
    downloads = [
        (feed, day, make_zip_bytes([("notes/", ""), *files.items()]))
        for (feed, day), files in exports.items()
    ]
    uncompressed_zip = make_zip_bytes(
        [("seasons.csv", "year\n1111"), ("seasons.csv", "year\n2222")],
        zipfile.ZIP_STORED,
    )
    downloads += [
        ("one", 1, downloads[0][2]),
        ("one", 5, downloads[0][2][:200]),
        ("two", 5, uncompressed_zip.replace(b"1111", b"1112")),
        ("twins", 5, uncompressed_zip),
        ("twins", 4, uncompressed_zip),
        ("hollow", 1, uncompressed_zip),
        ("hollow", 2, make_zip_bytes([])),
        ("broken", 1, b"<html>503</html>"),
        ("broken", 1, b"<html>503</html>"),
        ("broken", 2, b""),
    ]
    return {
        "csv_files": [
            row | {"file_id": file_id} for file_id, row in enumerate(csv_files)
        ],
        "zip_archives": [
            {
                "archive_id": archive_id,
                "feed": feed,
                "fetched_at": TIMESTAMPS[day],
                "content": content,
            }
            for archive_id, (feed, day, content) in enumerate(downloads)
        ],
    }


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every landed table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "circuits": [_make_row(rng, "circuits", circuit_id=i) for i in range(1, 9)],
        "constructors": [
            _make_row(rng, "constructors", constructor_id=i) for i in range(1, 9)
        ],
        "finish_status": [
            _make_row(rng, "finish_status", status_id=i) for i in range(1, 9)
        ],
        "races": [_make_row(rng, "races", race_id=i) for i in range(1, 22)],
        "drivers": _make_drivers(rng),
        "lap_times": _make_events(rng, "lap_times", None, "lap", 7),
        "pit_stops": _make_events(rng, "pit_stops", None, "stop", 2),
        "qualifying": _make_events(rng, "qualifying", "qualify_id", None, 1),
        "results": _make_events(rng, "results", "result_id", None, 1),
        "sprint_results": _make_events(rng, "sprint_results", "result_id", None, 1),
        **_make_file_tables(rng),
    }
