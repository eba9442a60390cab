"""Tests for the catalog and for cleaning, conforming and profiling arbitrary tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql.types import IntegerType, StructType, TimestampType

from lapledger.catalog import CATALOG, parse_schema
from lapledger.operators import profile
from lapledger.operators.conform import (
    conform_catalog,
    conform_schema,
    replace_marker_with_null,
)
from lapledger.runtime.session import create_literal_df
from lapledger.sources.landed import landed_schema
from tests.support.compare import assert_same_rows, tuples
from tests.support.datasets import TABLES


def test_catalog_declares_14_tables_with_120_columns():
    dtype_counts = Counter(
        dtype for schema in CATALOG.values() for dtype in schema.values()
    )
    assert len(CATALOG) == 14
    assert dtype_counts == {
        "bigint": 33,
        "int": 31,
        "string": 44,
        "double": 8,
        "timestamp": 3,
        "date": 1,
    }


def test_landed_schemas_match_parquet_files(sample):
    for table in TABLES:
        assert sample.spark.read.parquet(
            f"{sample.folder}/{table}.parquet"
        ).schema == landed_schema(table)


def test_parse_schema_accepts_struct_type_string_and_dict():
    struct = StructType().add("at", TimestampType()).add("lap no", IntegerType())
    expected = {"at": "timestamp", "lap no": "int"}
    assert (
        parse_schema(struct)
        == parse_schema("at timestamp, lap no int")
        == parse_schema(expected)
        == expected
    )
    with pytest.raises(ValueError, match="float"):
        parse_schema("speed float")


def test_null_marker_replacement_requires_exact_match(spark):
    near_matches = ["x\\N", "\\n", "\\N ", "NULL", ""]
    df = create_literal_df(
        spark, enumerate(["\\N", *near_matches]), "id int, a.b string"
    )

    assert tuples(replace_marker_with_null(replace_marker_with_null(df))) == list(
        enumerate([None, *near_matches])
    )
    assert tuples(
        profile.null_rows(replace_marker_with_null(df, marker="NULL"), "a.b")
    ) == [(4, None)]


def test_conform_schema_is_case_sensitive_and_preserves_order_and_extra_columns(spark):
    df = create_literal_df(
        spark,
        [("\\N", "007", "007", "x")],
        "url string, Year string, year string, ${env:HOME} string",
    )
    schema = "year int, url string, absent date"
    typed_df = conform_schema(df, schema)

    assert typed_df.dtypes == [
        ("url", "string"),
        ("Year", "string"),
        ("year", "int"),
        ("${env:HOME}", "string"),
    ]
    assert (
        tuples(typed_df)
        == tuples(conform_schema(typed_df, schema))
        == [(None, "007", 7, "x")]
    )


def test_conform_schema_casts_typed_columns_without_overflow(spark):
    rows = [
        (3_000_000_000, float("nan"), dt.date(1896, 12, 28), 7),
        (5, -1.9, None, None),
    ]
    typed_df = conform_schema(
        create_literal_df(spark, rows, "a bigint, b double, c date, d int"),
        "a int, b int, c timestamp, d string",
    )
    assert tuples(typed_df) == [
        (None, None, dt.datetime(1896, 12, 28), "7"),
        (5, -1, None, None),
    ]


def test_conform_catalog_applies_per_table_schemas_and_leaves_undeclared_tables_uncast(
    spark,
):
    points_df = create_literal_df(spark, [("1.5",), ("\\N",)], "points string")
    typed_dfs = conform_catalog(
        dict.fromkeys(["results", "sprint_results", "other"], points_df), CATALOG
    )
    assert {table: tuples(df) for table, df in typed_dfs.items()} == {
        "results": [(1.5,), (None,)],
        "sprint_results": [(1,), (None,)],
        "other": [("1.5",), (None,)],
    }


def test_null_counts_include_markers_only_after_cleaning(spark):
    df = create_literal_df(spark, [(1, "\\N"), (2, None)], "id int, text string")
    assert_same_rows(profile.null_counts(df), [("text", 1)])
    assert_same_rows(profile.null_counts(replace_marker_with_null(df)), [("text", 2)])


def test_fingerprint_ignores_row_order_but_not_null_position_or_duplicates(spark):
    def fingerprint(*rows):
        return tuples(
            profile.fingerprint(create_literal_df(spark, rows, "a int, b int"))
        )

    assert fingerprint((1, None), (2, 3)) == fingerprint((2, 3), (1, None))
    assert fingerprint((1, None)) != fingerprint((None, 1))
    assert fingerprint((1, 1), (1, 1)) != fingerprint((2, 2), (2, 2))
