"""Independent pure-Python reference for the cell, CSV and archive rules, parsing character by character."""

from __future__ import annotations

import datetime
import io
import math
import zipfile
import zlib
from dataclasses import dataclass

from lapledger.catalog import CATALOG

BLANKS = "".join(map(chr, range(0x21)))
NULL_MARKER = "\\N"
EPOCH = datetime.datetime(1970, 1, 1)


def _is_digits(text: str, min_length: int = 1, max_length: float = math.inf) -> bool:
    return min_length <= len(text) <= max_length and all(
        char in "0123456789" for char in text
    )


def _strip_sign(text: str) -> str:
    return text[1:] if text[:1] in ("+", "-") else text


def _is_decimal(text: str) -> bool:
    return _is_digits(_strip_sign(text).replace(".", "", 1))


def to_integer(text: str, bits: int) -> int | None:
    text = text.strip(BLANKS)
    if not _is_decimal(text):
        return None
    value = int(_strip_sign(text).partition(".")[0] or 0) * (
        -1 if text[0] == "-" else 1
    )
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def to_double(text: str) -> float | None:
    text = text.strip(BLANKS)
    mantissa, has_exponent, exponent = text.replace("E", "e").partition("e")
    if not _is_decimal(mantissa) or (
        has_exponent and not _is_digits(_strip_sign(exponent))
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def _parse_date(text: str, full: bool) -> datetime.date | None:
    year, *rest = text.split("-")
    if (
        not _is_digits(year, 4, 4)
        or len(rest) > 2
        or (full and len(rest) < 2)
        or not all(_is_digits(p, 1, 2) for p in rest)
    ):
        return None
    try:
        return datetime.date(int(year), *map(int, [*rest, "1", "1"][:2]))
    except ValueError:
        return None


def _parse_time(text: str) -> datetime.time | None:
    hms, has_fraction, fraction = text.partition(".")
    parts = hms.split(":")
    if len(parts) not in (2, 3) or not all(_is_digits(part, 1, 2) for part in parts):
        return None
    if has_fraction and (len(parts) < 3 or not _is_digits(fraction)):
        return None
    try:
        return datetime.time(
            *map(int, [*parts, "0"][:3]), int(fraction[:6].ljust(6, "0"))
        )
    except ValueError:
        return None


def to_date(text: str) -> datetime.date | None:
    date_part, has_suffix, _ = text.strip(BLANKS).replace("T", " ").partition(" ")
    return _parse_date(date_part, full=bool(has_suffix))


def to_timestamp(text: str) -> datetime.datetime | None:
    head, has_separator, tail = text.strip(BLANKS).replace("T", " ").partition(" ")
    if has_separator:
        date_part = _parse_date(head, full=True)
        time_part = _parse_time(tail)
    elif ":" in head:
        date_part = EPOCH.date()
        time_part = _parse_time(head)
    else:
        date_part = _parse_date(head, full=False)
        time_part = datetime.time()
    return (
        None
        if date_part is None or time_part is None
        else datetime.datetime.combine(date_part, time_part)
    )


def to_duration_ms(text: str) -> int | None:
    hms, has_fraction, fraction = text.strip(BLANKS).partition(".")
    first, *rest = hms.split(":")
    if (
        not _is_digits(first, 1, 6)
        or len(rest) > 2
        or not all(_is_digits(part, 2, 2) and int(part) < 60 for part in rest)
    ):
        return None
    if has_fraction and not _is_digits(fraction, 1, 3):
        return None
    seconds = sum(
        int(part) * 60**power for power, part in enumerate(reversed([first, *rest]))
    )
    return seconds * 1000 + int(fraction.ljust(3, "0"))


CONVERSIONS = {
    "int": lambda text: to_integer(text, 32),
    "bigint": lambda text: to_integer(text, 64),
    "double": to_double,
    "date": to_date,
    "timestamp": to_timestamp,
    "boolean": lambda text: {"true": True, "false": False}.get(
        text.strip(BLANKS).lower()
    ),
    "string": lambda text: text,
}


def convert(text: str | None, dtype: str):
    return None if text in (None, NULL_MARKER) else CONVERSIONS[dtype](text)


def infer_type(cells: list[str | None]) -> str:
    format_checks = {
        "int": lambda text: _is_digits(_strip_sign(text)),
        "bigint": lambda text: _is_digits(_strip_sign(text)),
        "date": lambda text: str(to_date(text)) == text,
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    non_null_cells = [text for text in cells if text is not None]
    for dtype in CONVERSIONS:
        if non_null_cells and all(
            convert(text, dtype) is not None and format_checks.get(dtype, bool)(text)
            for text in non_null_cells
        ):
            return dtype
    return "string"


def numbered_lines(text: str) -> list[tuple[int, str]]:
    lines = (
        text.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .split("\n")
    )
    return [
        (line_number, line)
        for line_number, line in enumerate(lines, start=1)
        if line.strip(BLANKS)
    ]


def split_line(line: str) -> list[str | None]:
    fields = [""]
    in_quotes = False
    at_field_start = True
    index = 0
    while index < len(line):
        char, is_delimiter = line[index], False
        if in_quotes and line[index : index + 2] == '\\"':
            fields[-1] += '"'
            index += 1
        elif char == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields.append("")
            is_delimiter = True
        else:
            fields[-1] += char
        at_field_start, index = is_delimiter, index + 1
    return [field or None for field in fields]


@dataclass
class TableFile:
    """A parsed table file from an archive."""

    feed: str
    archive_id: int
    table: str
    n_rows: int
    columns: dict[str, list[str | None]]

    def typed(self, name: str) -> list:
        """Return a column's values cast to its declared type, or all nulls if it is missing from the header."""
        return [
            convert(cell, CATALOG[self.table][name])
            for cell in self.columns.get(name, [None] * self.n_rows)
        ]

    def values(self, *dtypes: str) -> list:
        """Return all non-null values in the declared columns, optionally filtered by column type."""
        names = [
            name
            for name, dtype in CATALOG.get(self.table, {}).items()
            if not dtypes or dtype in dtypes
        ]
        return [
            value for name in names for value in self.typed(name) if value is not None
        ]


def members(content: bytes) -> dict[str, bytes] | None:
    """Return the archive's file contents keyed by path, or ``None`` if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = {entry.filename: archive.read(entry) for entry in archive.infolist()}
    except (zipfile.BadZipFile, zlib.error):
        return None
    return {path: data for path, data in entries.items() if not path.endswith("/")}


def get_table_members(content: bytes) -> dict[str, bytes]:
    return {
        path[:-4]: data
        for path, data in members(content).items()
        if data and path.endswith(".csv") and "/" not in path and path[0] not in "_."
    }


def get_latest_table_files(archives: list[dict]) -> list[TableFile]:
    sorted_archives = sorted(
        archives, key=lambda archive: (archive["fetched_at"], archive["archive_id"])
    )
    latest_by_feed = {
        archive["feed"]: archive
        for archive in sorted_archives
        if members(archive["content"]) is not None
    }
    files = []
    for feed, archive in latest_by_feed.items():
        for table, data in get_table_members(archive["content"]).items():
            header, *rows = (
                split_line(line) for _, line in numbered_lines(data.decode())
            )
            columns = {
                name: [row[i] if i < len(row) else None for row in rows]
                for i, name in enumerate(header)
            }
            files.append(
                TableFile(feed, archive["archive_id"], table, len(rows), columns)
            )
    return files
