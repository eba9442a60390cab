"""Parse CSV text held in a ``content`` column into rows and cells.

Each file is parsed using its own header. The header is extracted once per file, before the file is
split into lines, so no join or shuffle is needed. Other input columns are passed through.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, when

from lapledger.catalog import Schema
from lapledger.functions import delimited
from lapledger.functions.conversions import DEFAULT_ANCHOR_DATE, convert
from lapledger.functions.sql_text import text_array

_CONTENT_WITHOUT_BOM = delimited.strip_byte_order_mark("content")


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` array with each file's column names, unless the column already exists."""
    return (
        files
        if "header" in files.columns
        else files.withColumn("header", expr(delimited.header_names("content")))
    )


def explode_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with ``line``, its ``fields`` and a ``line_no`` that also counts blank lines."""
    return (
        with_header(files)
        .selectExpr(
            "*",
            f"posexplode({delimited.split_lines(_CONTENT_WITHOUT_BOM)}) AS (index, line)",
        )
        .filter(delimited.is_non_blank("line"))
        .selectExpr(
            "* EXCEPT (content, index)",
            "index + 1L AS line_no",
            f"{delimited.line_fields('line')} AS fields",
        )
    )


def rows(files: DataFrame, header_row: bool = False) -> DataFrame:
    """Return one row per CSV data row, with its ``fields`` and a 1-based ``row_no``.

    ``header_row`` adds a row 0 with null ``fields``, so that header-only files still appear in aggregations.
    """
    lines_df = with_header(files).selectExpr(
        "*",
        f"posexplode({delimited.non_blank_lines(_CONTENT_WITHOUT_BOM)}) AS (index, line)",
    )
    fields_expr = f"CASE WHEN index > 0 THEN {delimited.line_fields('line')} END"
    return (lines_df if header_row else lines_df.filter("index > 0")).selectExpr(
        "* EXCEPT (content, index, line)",
        "bigint(index) AS row_no",
        f"{fields_expr} AS fields",
    )


def explode_cells(files: DataFrame, header_row: bool = False) -> DataFrame:
    """Return one row per data row and header column, with ``row_no``, ``ordinal``, ``column_name`` and ``value``.

    Short rows are padded with nulls and long rows are truncated. See :func:`rows` for ``header_row``.
    """
    return (
        rows(files, header_row)
        .selectExpr("*", "posexplode(header) AS (index, column_name)")
        .selectExpr(
            "* EXCEPT (index)",
            "index + 1 AS ordinal",
            f"{delimited.field_at('fields', 'index')} AS value",
        )
    )


def _indexed_field_exprs(num_fields: int) -> list[str]:
    return [
        f"{delimited.field_at('fields', f'get(indexes, {i})')} AS _{i}"
        for i in range(num_fields)
    ]


def typed_rows(
    files: DataFrame,
    schema: Schema,
    keep: Sequence[str],
    anchor_date: datetime.date = DEFAULT_ANCHOR_DATE,
) -> DataFrame:
    """Parse data rows into the ``keep`` columns of :func:`rows`, followed by one typed column per name in ``schema``.

    Columns are matched by exact name, regardless of header order, and are null if missing from the header. The typed
    columns are named by position, since header names may collide with each other or with ``keep``.

    Spark re-splits the line to evaluate a filter on a typed column, so filter after writing or aggregating.
    """
    indexed_df = with_header(files).selectExpr(
        "*", f"{delimited.header_indexes('header', text_array(schema))} AS indexes"
    )
    cast_exprs = [
        f"{convert(f'_{i}', column_type, anchor_date)} AS _{i}"
        for i, column_type in enumerate(schema.values())
    ]
    return (
        rows(indexed_df)
        .selectExpr(*keep, *_indexed_field_exprs(len(schema)))
        .selectExpr(*keep, *cast_exprs)
    )


def deduplicate_keep_last(
    df: DataFrame, file_cols: Sequence[str], key: str
) -> DataFrame:
    """Deduplicate each file by ``key``, keeping the row with the highest ``row_no``. Rows with a null key are all kept."""
    value_cols = [name for name in df.columns if name not in (*file_cols, key)]
    grouped = df.groupBy(*file_cols, key, when(col(key).isNull(), col("row_no")))
    return grouped.agg(max_by(struct(*value_cols), "row_no").alias("last")).select(
        *file_cols, key, "last.*"
    )


def multiline_rows(
    files: DataFrame, names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Like :func:`typed_rows`, for files with doubled quotes and line breaks in quoted fields. Values are not cast."""
    records_expr = f"filter({delimited.multiline_records(_CONTENT_WITHOUT_BOM)}, record -> {delimited.is_non_blank('record')})"
    return (
        files.selectExpr(*keep, f"{records_expr} AS records")
        .selectExpr("*", f"{delimited.multiline_fields('get(records, 0)')} AS header")
        .selectExpr(
            "*", f"{delimited.header_indexes('header', text_array(names))} AS indexes"
        )
        .selectExpr("*", "explode(slice(records, 2, size(records))) AS record")
        .selectExpr("*", f"{delimited.multiline_fields('record')} AS fields")
        .selectExpr(*keep, *_indexed_field_exprs(len(names)))
    )
