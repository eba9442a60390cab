"""Standalone jobs for the early ingestion steps, used to inspect an export before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lapledger.catalog import CATALOG, snake_case
from lapledger.functions import conversions, delimited, inference
from lapledger.functions.sql_text import literal
from lapledger.operators.binding import declared_types
from lapledger.runtime.session import ensure_parallelism
from lapledger.sources import csv_text
from lapledger.sources.archives import explode_archive_lines
from lapledger.sources.exports import filter_table_files
from lapledger.sources.landed import Landing

BULLETINS_PATH = "notes/bulletins.csv"
BULLETIN_HEADER = ["bulletinId", "raceId", "issued", "body"]


def zip_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every readable archive into the numbered, non-blank lines of all its members."""
    return explode_archive_lines(
        Landing(spark, data_dir).raw("zip_archives").select("archive_id", "content")
    )


def table_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table files in every export, with their table name and whether the catalog declares it."""
    files_df = filter_table_files(Landing(spark, data_dir).raw("csv_files")).drop(
        "content"
    )
    return files_df.withColumn("declared", col("table_name").isin(list(CATALOG)))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each table file using its own header and return one row per cell, without cleaning or casting."""
    cells_df = csv_text.explode_cells(
        filter_table_files(
            ensure_parallelism(Landing(spark, data_dir).raw("csv_files"))
        )
    )
    return cells_df.select("file_id", "row_no", "ordinal", "column_name", "value")


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bulletins CSV of every export, handling escaped quotes and line breaks in quoted fields."""
    files_df = (
        Landing(spark, data_dir).raw("csv_files").filter(col("path") == BULLETINS_PATH)
    )
    bulletins_df = csv_text.multiline_rows(files_df, BULLETIN_HEADER, keep=["file_id"])
    return bulletins_df.toDF("file_id", *map(snake_case, BULLETIN_HEADER))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's declared type and its type inferred across all files, with and without null markers."""
    cells_df = csv_text.explode_cells(
        filter_table_files(
            ensure_parallelism(Landing(spark, data_dir).raw("csv_files"))
        ),
        header_row=True,
    )
    column_stats_df = (
        cells_df.withColumn("unmarked", expr(conversions.without_marker("value")))
        .groupBy("table_name", "column_name")
        .agg(
            expr("count_if(row_no = 0) AS n_files"),
            expr(f"bool_or({conversions.is_null_marker('value')}) AS has_marker"),
            expr(f"bit_and({inference.compatible_types_mask('unmarked')}) AS fits"),
        )
    )
    return column_stats_df.selectExpr(
        "table_name",
        "column_name",
        "n_files",
        f"if(has_marker, 'string', {inference.narrowest_type('fits')}) AS inferred_type",
        f"{inference.narrowest_type('fits')} AS type_without_marker",
        f"try_element_at({declared_types(CATALOG)}, column_name) AS declared_type",
    )


def conform_schema(
    spark: SparkSession, data_dir: str, table: str = "pit_stops"
) -> DataFrame:
    """Conform all files of one table to its declared schema, matching columns by name to tolerate schema drift.

    Matching is case-sensitive. Values of undeclared columns are kept in ``extras`` as ``name=text;name=text``.
    """
    schema = CATALOG[table]
    is_declared = f"name IN ({', '.join(map(literal, schema))})"
    files_df = csv_text.with_header(
        filter_table_files(Landing(spark, data_dir).raw("csv_files"), table)
    ).withColumn(
        "undeclared",
        expr(
            f"array_compact(transform(header, (name, i) -> if({is_declared}, NULL, i)))"
        ),
    )
    passthrough_columns = ["file_id", "row_no", "header", "undeclared", "fields"]
    data_columns = list(map(snake_case, schema))
    typed_df = csv_text.typed_rows(files_df, schema, passthrough_columns).toDF(
        *passthrough_columns, *data_columns
    )
    key_value_expr = f"concat(get(header, i), '=', {conversions.without_marker(delimited.field_at('fields', 'i'))})"
    extras_expr = (
        f"nullif(array_join(transform(undeclared, i -> {key_value_expr}), ';'), '')"
    )
    return typed_df.selectExpr(
        "file_id", "row_no", *data_columns, f"{extras_expr} AS extras"
    )
