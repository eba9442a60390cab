"""Reports on how cleaning and casting affect raw values, for review before declaring a type in the catalog."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from lapledger.catalog import CATALOG, ROW_TABLES, columns_by_table
from lapledger.functions import casts, inference
from lapledger.functions.conversions import (
    NULL_MARKER,
    convert,
    has_fraction,
    span_millis,
)
from lapledger.operators import conform
from lapledger.operators.binding import declared_types
from lapledger.operators.profile import value_counts
from lapledger.runtime.session import create_literal_df, ensure_parallelism
from lapledger.sources import csv_text
from lapledger.sources.exports import filter_table_files
from lapledger.sources.landed import Landing

# A zero-padded number, such as car number 007, is an identifier that cannot be converted losslessly.
_IS_ZERO_PADDED_SQL = "value RLIKE '^[^0-9.]*0[0-9]+([^-0-9:]|$)'"

# Lossless conversions of ``value``, from the narrowest type to the widest. A span is a duration.
_CONVERSION_EXPRS = {
    "int": f"if({has_fraction('value')}, NULL, {convert('value', 'int')})",
    "double": convert("value", "double"),
    "date": f"if(contains(value, ':'), NULL, {convert('value', 'date')})",
    "timestamp": convert("value", "timestamp"),
    "span": span_millis("value"),
}


def _convert_distinct_values(
    landing: Landing, columns: Mapping[str, Sequence[str]], cast_expr: Column
) -> DataFrame:
    """Convert each distinct ``raw`` string in the given columns once, and return it with its ``value`` and count."""
    tables = {
        table: landing.raw(table).select(*names) for table, names in columns.items()
    }
    counts_df = value_counts(tables).dropna().withColumnRenamed("value", "raw")
    return counts_df.select(
        "table_name", "column_name", "raw", cast_expr.alias("value"), "n_rows"
    )


def null_sentinel(
    spark: SparkSession, data_dir: str, table: str = "results"
) -> DataFrame:
    """Replace the null marker with null in every column of a table, leaving other values unchanged."""
    return conform.replace_marker_with_null(Landing(spark, data_dir).raw(table))


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cast result for each distinct raw value in the integer columns of race and sprint results."""
    columns = columns_by_table(
        {table: ROW_TABLES[table] for table in ("results", "sprint_results")}, "int"
    )
    return _convert_distinct_values(
        Landing(spark, data_dir), columns, casts.cast_int("raw")
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cast result for each distinct raw value in the columns declared as double."""
    return _convert_distinct_values(
        Landing(spark, data_dir),
        columns_by_table(ROW_TABLES, "double"),
        casts.cast_double("raw"),
    )


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cast result for each distinct raw birth, race or session date."""
    race_date_columns = [name for name in ROW_TABLES["races"] if name.endswith("date")]
    return _convert_distinct_values(
        Landing(spark, data_dir),
        {"drivers": ["dob"], "races": race_date_columns},
        casts.cast_date("raw"),
    )


def cast_timestamp(
    spark: SparkSession,
    data_dir: str,
    anchor_date: datetime.date = datetime.date(2024, 1, 1),
) -> DataFrame:
    """Report the cast result for each distinct raw timestamp, using ``anchor_date`` for time-only values."""
    columns = columns_by_table(ROW_TABLES, "timestamp")
    return _convert_distinct_values(
        Landing(spark, data_dir), columns, casts.cast_timestamp("raw", anchor_date)
    )


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each race's typed values as canonical strings. Columns declared as strings are left as exported."""
    columns = ["circuit_id", "year", "round", "date", "name", "time"]
    string_columns = [
        casts.cast_string(name).alias(f"{name.removesuffix('_id')}_text")
        for name in columns
    ]
    return Landing(spark, data_dir).typed("races").select("race_id", *string_columns)


def conform_inferred_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema, cast to the declared numeric types, and report truncated and lost values.

    This differs from casting the raw string only for columns inferred as double, where ``1e3`` becomes a valid integer.
    Both outcomes are aggregated per file in the same pass as type inference, so the files are read once.
    """
    files_df = filter_table_files(
        ensure_parallelism(Landing(spark, data_dir).raw("csv_files")), *CATALOG
    )
    cells_df = csv_text.explode_cells(
        files_df.withColumn("kinds", F.expr(declared_types(CATALOG))), header_row=True
    )
    numeric_df = cells_df.withColumn(
        "kind", F.expr("try_element_at(kinds, column_name)")
    ).filter("kind IN ('int', 'double')")
    parsed_df = numeric_df.withColumn("number", casts.cast_double("value"))
    is_int = col("kind") == "int"
    converted_df = parsed_df.withColumns(
        {
            f"of_{name}": when(is_int, casts.cast_int(name)).otherwise(col("number"))
            for name in ("value", "number")
        }
    )

    def build_cast_stats(column: str, is_truncated: str) -> Column:
        counts_sql = f"count({column}) AS n_values, count(if(kind = 'int' AND {is_truncated}, {column}, NULL)) AS n_cut"
        return F.expr(f"struct({counts_sql}, sum({column}) AS total) AS {column}")

    file_stats_df = converted_df.groupBy("file_id", "table_name", "column_name").agg(
        F.expr(f"bit_and({inference.compatible_types_mask('value')}) AS fits"),
        count_if(col("value") != NULL_MARKER).alias("n_filled"),
        build_cast_stats("of_value", has_fraction("value")),
        build_cast_stats("of_number", "of_number <> number"),
    )
    return (
        file_stats_df.withColumn(
            "inferred_type", F.expr(inference.narrowest_type("fits"))
        )
        .withColumn(
            "outcome", F.expr("if(inferred_type = 'double', of_number, of_value)")
        )
        .groupBy("table_name", "column_name", "inferred_type")
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("sum(outcome.n_values) AS n_values"),
            F.expr("sum(n_filled - outcome.n_values) AS n_lost"),
            F.expr("sum(outcome.n_cut) AS n_cut"),
            F.expr("coalesce(sum(outcome.total), 0) AS total"),
        )
    )


def suggest_column_types(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.99,
    tolerance: float = 0.005,
) -> DataFrame:
    """Suggest a type for every string column, and report the share of values its declared type converts losslessly.

    Strict inference falls back to string on any malformed value. Here, if some type losslessly converts ``min_share``
    of a column's values, the narrowest type within ``tolerance`` of the best share is suggested. This catches
    mistakes such as a lap time declared as a timestamp, or half points declared as integers.
    """
    counts_df = value_counts(Landing(spark, data_dir).text_cells(ROW_TABLES)).filter(
        col("value") != NULL_MARKER
    )
    unpadded_count = f"if({_IS_ZERO_PADDED_SQL}, 0, n_rows)"
    share_exprs = [
        f"sum(nvl2({expr}, {unpadded_count}, 0)) / sum(n_rows) AS {name}_share"
        for name, expr in _CONVERSION_EXPRS.items()
    ]
    shares_df = counts_df.groupBy("table_name", "column_name").agg(
        F.sum("n_rows").alias("n_values"), *map(F.expr, share_exprs)
    )
    catalog_rows = [
        (table, name, dtype)
        for table, schema in ROW_TABLES.items()
        for name, dtype in schema.items()
    ]
    catalog_df = create_literal_df(
        spark,
        catalog_rows,
        "table_name string, column_name string, declared_type string",
    )
    best_share = f"greatest({', '.join(f'{name}_share' for name in _CONVERSION_EXPRS)})"
    type_cases = " ".join(
        f"WHEN {name}_share >= {best_share} - {tolerance}D THEN '{name}'"
        for name in _CONVERSION_EXPRS
    )
    share_cases = " ".join(
        f"WHEN '{name}' THEN {name}_share" for name in _CONVERSION_EXPRS
    )
    return shares_df.join(catalog_df, ["table_name", "column_name"]).selectExpr(
        "table_name",
        "column_name",
        "n_values",
        "declared_type",
        f"CASE declared_type {share_cases} ELSE 1 END AS declared_share",
        f"CASE WHEN {best_share} < {min_share}D THEN 'string' {type_cases} END AS suggested_type",
        f"CASE suggested_type {share_cases} ELSE 1 END AS suggested_share",
    )
