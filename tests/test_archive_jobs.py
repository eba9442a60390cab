"""Tests for the ZIP archive jobs, checked against a pure-Python reference implementation."""

import datetime
from collections import defaultdict

import pytest

from lapledger.catalog import CATALOG
from tests.support import plain_rules
from tests.support.compare import assert_same_rows, tuples

ARCHIVE_JOBS = [
    "daily_full_refresh",
    "refresh_for_run_date",
    "extract_typed_snapshots",
    "refresh_retry_after_stop",
    "stream_ingest_archives",
    "explore_exports",
    "load_standings",
    "zip_expand",
    "archive_integrity_check",
]

CONTROL_TOTAL_FUNCTIONS = {
    "int": float,
    "double": float,
    "string": len,
    "date": lambda day: (day - datetime.date(1970, 1, 1)).days,
    "timestamp": lambda ts: (ts - plain_rules.EPOCH).total_seconds(),
}


@pytest.fixture(scope="module")
def results(dataset):
    return dataset.run_all(ARCHIVE_JOBS)


@pytest.fixture(scope="module")
def files(dataset):
    return plain_rules.get_latest_table_files(dataset.records("zip_archives"))


@pytest.fixture(scope="module")
def tables(files):
    files_by_table = defaultdict(list)
    for file in files:
        files_by_table[file.table].append(file)
    return files_by_table


def count_rows_and_values(files):
    return sum(file.n_rows for file in files), sum(len(file.values()) for file in files)


def test_daily_full_refresh(results, tables):
    expected = [
        (
            table,
            len(files),
            *count_rows_and_values(files),
            sum(sum(file.values("int")) for file in files),
        )
        for table, files in tables.items()
    ]
    assert_same_rows(results["daily_full_refresh"].result(), expected)


def test_refresh_for_run_date(results, tables):
    run_date, expected = datetime.date(2024, 6, 1), []
    for table, files in tables.items():
        for name in {name for file in files for name in file.columns}:
            cells = [cell for file in files for cell in file.columns.get(name, [])]
            if (
                CATALOG.get(table, {}).get(name) or plain_rules.infer_type(cells)
            ) == "timestamp":
                trimmed = (cell.strip(plain_rules.BLANKS) for cell in cells if cell)
                anchored = (
                    f"{run_date} {text}" if ":" in text and "-" not in text else text
                    for text in trimmed
                )
                timestamps = list(filter(None, map(plain_rules.to_timestamp, anchored)))
                counts = sum(ts.date() == run_date for ts in timestamps), sum(
                    ts.year < 1900 for ts in timestamps
                )
                bounds = min(timestamps, default=None), max(timestamps, default=None)
                expected.append((table, name, len(timestamps), *counts, *bounds))
    assert_same_rows(results["refresh_for_run_date"].result(), expected)


def test_extract_typed_snapshots(results, tables):
    expected = []
    for table, files in tables.items():
        for name, dtype in CATALOG.get(table, {}).items():
            if any(name in file.columns for file in files):
                cells = [cell for file in files for cell in file.typed(name)]
                values = [cell for cell in cells if cell is not None]
                total = (
                    float(sum(map(CONTROL_TOTAL_FUNCTIONS[dtype], values)))
                    if values and dtype != "bigint"
                    else None
                )
                expected.append(
                    (table, name, dtype, len(cells), len(cells) - len(values), total)
                )
    assert_same_rows(results["extract_typed_snapshots"].result(), expected)


def test_retry_after_stop_matches_uninterrupted_run_and_reprocesses_one_table(
    results, tables
):
    rows = tuples(results["refresh_retry_after_stop"].result())

    assert_same_rows(
        [row[:3] for row in rows],
        [(table, *count_rows_and_values(files)) for table, files in tables.items()],
    )
    assert sorted(row[3] for row in rows) == [1] * (len(tables) - 1) + [2]


def test_stream_ingest_archives(results, files):
    expected = [
        (file.feed, file.table, file.archive_id, *count_rows_and_values([file]))
        for file in files
    ]
    assert_same_rows(results["stream_ingest_archives"].result(), expected)


def test_explore_exports(results, files):
    expected = []
    for file in files:
        for ordinal, (name, cells) in enumerate(file.columns.items(), start=1):
            inferred_type = plain_rules.infer_type(cells)
            final_type = CATALOG.get(file.table, {}).get(name, inferred_type)
            nulls_after = sum(
                plain_rules.convert(cell, final_type) is None for cell in cells
            )
            expected.append(
                (
                    file.feed,
                    file.table,
                    ordinal,
                    name,
                    inferred_type,
                    cells.count(None),
                    final_type,
                    nulls_after,
                )
            )
    assert_same_rows(results["explore_exports"].result(), expected)


def test_load_standings(results, files):
    expected = [
        (file.table, file.feed, *row)
        for file in files
        if file.table.endswith("_standings")
        for row in zip(*map(file.typed, CATALOG[file.table]), strict=True)
    ]
    assert_same_rows(results["load_standings"].result(), expected)


def test_zip_expand(results, dataset):
    expected = [
        (archive["archive_id"], path, *line)
        for archive in dataset.records("zip_archives")
        for path, data in (plain_rules.members(archive["content"]) or {}).items()
        for line in plain_rules.numbered_lines(data.decode())
    ]
    assert_same_rows(results["zip_expand"].result(), expected)


def test_archive_integrity_check(results, dataset):
    first_seen_ids, expected = {}, []
    for archive in sorted(
        dataset.records("zip_archives"),
        key=lambda row: (row["fetched_at"], row["archive_id"]),
    ):
        archive_id = archive["archive_id"]
        content = archive["content"]
        first_id = first_seen_ids.setdefault((archive["feed"], content), archive_id)
        members = plain_rules.members(content)
        if members is None:
            stats = (False, None, None, None)
        else:
            missing_tables = sorted(
                set(CATALOG) - set(plain_rules.get_table_members(content))
            )
            stats = (
                True,
                len(members),
                sum(map(len, members.values())),
                ",".join(missing_tables),
            )
        expected.append(
            (archive_id, *stats, None if first_id == archive_id else first_id)
        )
    assert_same_rows(results["archive_integrity_check"].result(), expected)
