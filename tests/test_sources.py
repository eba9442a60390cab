"""Tests for reading archives, CSV text and CSV files on storage. All corrupt inputs are synthetic."""

import csv
import datetime as dt
import os
import random
import zipfile

import pytest

from lapledger.functions import delimited
from lapledger.runtime.session import create_literal_df
from lapledger.sources import archives, csv_folders, csv_text, exports
from tests.support import plain_rules
from tests.support.compare import assert_same_rows, tuples
from tests.support.datasets import fork_session, make_landed_df
from tests.support.messy_data import make_zip_bytes


def create_zip_archives_df(spark, *contents):
    records = [
        {"archive_id": archive_id, "content": content}
        for archive_id, content in enumerate(contents)
    ]
    return make_landed_df(spark, "zip_archives", records).select(
        "archive_id", "content"
    )


@pytest.fixture(scope="module")
def small_splits(awkward_spark):
    return fork_session(awkward_spark, {"spark.sql.files.maxPartitionBytes": "200"})


def test_line_fields_matches_reference_parser_on_random_lines(spark):
    rng = random.Random(2)
    lines = {
        "".join(rng.choices('"",,\\a $\x85', k=rng.randint(1, 12)))
        for _ in range(20_000)
    }
    df = create_literal_df(spark, zip(lines), "line string").repartition(2)
    for line, fields in tuples(df.selectExpr("line", delimited.line_fields("line"))):
        assert [field or None for field in fields] == plain_rules.split_line(
            line
        ), repr(line)


def test_very_long_fields_are_not_truncated(spark):
    text = 'a "b", ' * 50_000
    backslash_escaped, quote_escaped = (
        f'x,y\n"{text.replace(chr(34), escape)}",1' for escape in ('\\"', '""')
    )

    def create_files_df(content):
        return create_literal_df(spark, [(content,)], "content string").repartition(1)

    assert tuples(
        csv_text.typed_rows(
            create_files_df(backslash_escaped), {"y": "int", "x": "string"}, keep=[]
        )
    ) == [(1, text)]
    assert tuples(
        csv_text.multiline_rows(create_files_df(quote_escaped), ["y", "x"], keep=[])
    ) == [("1", text)]


@pytest.mark.parametrize("piece_characters", [1, 7, 1000])
def test_chunking_archive_members_preserves_lines_and_rows(spark, piece_characters):
    text = "\N{BYTE ORDER MARK}\r\n \na,b\r\n1,2\r\r\n\N{BYTE ORDER MARK}3,4\r5,6\n\na,b\n7"
    archive_df = create_zip_archives_df(spark, make_zip_bytes([("t.csv", text)]))

    lines_df = archives.explode_archive_lines(archive_df, piece_characters).select(
        "line_no", "line"
    )
    files_df = archives.unpack_table_files(
        archive_df, piece_characters=piece_characters
    )

    assert_same_rows(lines_df, plain_rules.numbered_lines(text))
    assert_same_rows(
        csv_text.typed_rows(files_df, {"b": "string"}, keep=[]),
        zip(["2", "4", "6", "b", None]),
    )


def test_corrupt_archives_neither_fail_job_nor_emit_corrupt_lines(spark):
    valid_zip = make_zip_bytes([("t.csv", "a,b\n" * 9)])
    bit_flipped = [
        valid_zip[:i] + bytes([valid_zip[i] ^ mask]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
        for mask in (1, 4, 6, 255)
    ]
    corrupt_df = create_zip_archives_df(
        spark, *bit_flipped, *(valid_zip[:length] for length in range(len(valid_zip)))
    )

    assert archives.describe_archives(corrupt_df).count() == corrupt_df.count()
    assert tuples(
        archives.explode_archive_lines(corrupt_df).select("line").distinct()
    ) == [("a,b",)]


def test_falls_back_to_latest_valid_archive_when_newer_ones_are_corrupt(spark):
    contents = [
        make_zip_bytes([("t.csv", "oldest")]),
        make_zip_bytes([("t.csv", "last sound")]),
        *[b"cut short"] * 5,
    ]
    records = [
        {
            "archive_id": archive_id,
            "feed": "f",
            "fetched_at": dt.datetime(2024, 1, 1 + archive_id),
            "content": content,
        }
        for archive_id, content in enumerate(contents)
    ]
    files_df = archives.get_latest_table_files(
        make_landed_df(spark, "zip_archives", records)
    )
    assert tuples(files_df.select("content")) == [("last sound",)]


def test_old_downloads_and_exports_are_never_opened(spark, tmp_path):
    # The first day's files exceed this session's binaryFile.maxLength, so reading one would fail.
    session = fork_session(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"})
    for day in (1, 2, 3):
        text = "x" * 2000 if day == 1 else str(day)
        folder = tmp_path / "feed" / f"2024-01-0{day}"
        folder.mkdir(parents=True)
        (folder / "t.csv").write_text(text)
        folder.with_suffix(".zip").write_bytes(
            make_zip_bytes([("t.csv", text)], zipfile.ZIP_STORED)
        )
        os.utime(folder.with_suffix(".zip"), (0, day * 86_400))

    for files_df in (
        archives.get_latest_table_files(archives.read_archives(session, str(tmp_path))),
        exports.newest_exports(exports.read_export_folders(session, str(tmp_path))),
    ):
        assert tuples(files_df.select("content")) == [("3",)]


def test_discover_tables_finds_only_visible_non_empty_lowercase_csv_entries(
    spark, tmp_path
):
    for name in [
        "races.csv",
        "tyres.csv.csv",
        "DRIVERS.CSV",
        "a.csv.bak",
        "_a.csv",
        ".a.csv",
        "old/a.csv",
        "laps.csv/0",
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("a\n")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "hollow.csv").mkdir()

    assert list(csv_folders.discover_tables(spark, str(tmp_path))) == [
        "laps",
        "races",
        "tyres.csv",
    ]


def test_part_files_with_different_headers_are_merged_by_exact_column_name(
    small_splits, tmp_path
):
    (tmp_path / "one + 100%.csv").write_text("a,b\n" + "1,2\n" * 200)
    (tmp_path / "two [b].csv").write_text('\nb,a,A\n"x\\"y",3,4\n5\n')

    df = csv_folders.csv_scan(small_splits, str(tmp_path))

    assert df.columns == ["a", "b", "A"]
    assert_same_rows(
        df, [("1", "2", None)] * 200 + [("3", 'x"y', "4"), (None, "5", None)]
    )


def test_schema_inference_keeps_columns_with_null_markers_as_strings(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id;marked;day\n007;\\N;2021-02-03\n8;1;\n")
    df = csv_folders.csv_infer_schema(spark, str(tmp_path / "t.csv"), sep=";")
    assert_same_rows(df, [(7, "\\N", dt.date(2021, 2, 3)), (8, "1", None)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize("rare", ["#", "\0"], ids=["hash", "nul"])
def test_quoted_line_breaks_round_trip(small_splits, tmp_path, line_end, rare):
    rng = random.Random(3)

    def generate_text():
        characters = ['"', ",", "\\", " ", "a", rare, "\n", "\r\n", "\r"]
        return "".join(rng.choices(characters, k=rng.choice([0, 1, 5, 150]))) or None

    rows = [(str(row_id), generate_text(), generate_text()) for row_id in range(40)]
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("id", "x", "y"), *rows])

    df = csv_folders.csv_scan(small_splits, str(tmp_path / "t.csv"), multiline=True)
    assert_same_rows(df, rows)


def test_quoted_bare_carriage_return_does_not_split_row(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b'id,x\n1,"a\rb"\n')
    assert tuples(
        csv_folders.csv_scan(spark, str(tmp_path / "t.csv"), multiline=True)
    ) == [("1", "a\rb")]


@pytest.mark.parametrize("split_bytes", [5, 1 << 20])
def test_multiline_parsing_is_independent_of_split_size(spark, tmp_path, split_bytes):
    expected_by_content = {
        'id,x\r\n1,"a\nb"\r\n2,c\n3,d\n4,e\n': ["a\nb", "c", "d", "e"],
        'id,x\n1,"a\nb"\n2,c\r\n3,d\r\n': ["a\nb", "c", "d"],
        'id,x\n1,"a\nb"\n   \n2,c\n': ["a\nb", "c"],
        'id,x\n1,13" rim\n2,18" rim\n3,x\n': ['13" rim', '18" rim', "x"],
        '﻿ \n\n"i\n\nd",x\r1,"\n\n\n\n\n\n""\n","\n"\r2,"open\nend': [
            '\n\n\n\n\n\n"\n',
            "open\nend",
        ],
    }
    for part, text in enumerate(expected_by_content):
        (tmp_path / f"part {part}%.csv").write_bytes(text.encode())
    session = fork_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )

    df = csv_folders.csv_scan(session, str(tmp_path), multiline=True)

    assert_same_rows(
        df.select("x"),
        [(value,) for values in expected_by_content.values() for value in values],
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_random_csv_parses_identically_from_storage_and_export(
    small_splits, tmp_path, multiline
):
    symbols = [
        '"',
        '"',
        ",",
        ",",
        "\\",
        "a",
        "é",
        " ",
        "\0",
        "#",
        "\n",
        "\n",
        "\r\n",
        "\r",
    ]
    text = '﻿\n a,b\n"a\\\\b",1\n' + "".join(random.Random(4).choices(symbols, k=3000))
    (tmp_path / "t.csv").write_bytes(text.encode())
    export_df = create_literal_df(small_splits, [(text,)], "content string")
    schema = {" a": "string", "b": "string"}

    df = csv_folders.csv_scan(small_splits, str(tmp_path / "t.csv"), multiline)

    assert df.columns == list(schema) and ("a\\\\b", "1") in tuples(df)
    assert_same_rows(
        df,
        (csv_text.multiline_rows if multiline else csv_text.typed_rows)(
            export_df, schema, keep=[]
        ),
    )
