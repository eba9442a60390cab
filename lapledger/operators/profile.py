"""Table profiling. Each profile scans a table once, regardless of the number of columns and metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructField

from lapledger.catalog import Catalog, Schema, type_name
from lapledger.functions import inference
from lapledger.functions.sql_text import array, identifier, literal, text_array
from lapledger.operators.conform import with_positional_names, conform_cell
from lapledger.runtime.session import map_concurrently, create_empty_df

Measures = Callable[[str, StructField], Mapping[str, str]]
"""A function that takes a column's SQL reference and field, and returns SQL expressions keyed by metric name."""


def _aggregate_to_rows(
    df: DataFrame, row_exprs: Sequence[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all output rows in one aggregation. Each maps output column names to aggregates or constants."""
    names = list(row_exprs[0])
    agg_exprs = [
        expr(f"{array(row[name] for row in row_exprs)} AS {name}") for name in names
    ]
    return (
        df.groupBy(*by)
        .agg(*agg_exprs)
        .selectExpr(*by, f"inline(arrays_zip({', '.join(names)}))")
    )


def per_column(
    df: DataFrame,
    build_metrics: Measures,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column and ``by`` group, with ``column_name`` and the aggregates from ``build_metrics``."""
    renamed_df, fields = with_positional_names(df)
    group_columns = {
        col_ref: field.name for col_ref, field in fields.items() if field.name in by
    }
    row_exprs = [
        {"column_name": literal(field.name), **build_metrics(col_ref, field)}
        for col_ref, field in fields.items()
        if columns is None or field.name in columns
    ]
    return _aggregate_to_rows(
        renamed_df, row_exprs, list(group_columns)
    ).withColumnsRenamed(group_columns)


def report_across_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    build_report: Callable[[str, DataFrame], DataFrame],
    report_schema: str | None = None,
) -> DataFrame:
    """Build a report for every table and union the results, with ``table_name`` as the first column.

    ``report_schema`` is the report's DDL schema, required only if ``tables`` may be empty.
    """
    if not tables and report_schema:
        return create_empty_df(spark, f"table_name string, {report_schema}")

    def build_labelled_report(name: str) -> DataFrame:
        return build_report(name, tables[name]).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, build_labelled_report, tables).values()
    )


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for every table."""
    return report_across_tables(
        spark,
        tables,
        lambda _, df: df.selectExpr("count(*) AS n_rows"),
        "n_rows bigint",
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and an order-independent ``checksum`` that detects changed or duplicate rows."""
    renamed_df, fields = with_positional_names(df)
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    row_hash = (
        f"xxhash64({', '.join(f'{col_ref}, {col_ref} IS NULL' for col_ref in fields)})"
    )
    checksum = f"coalesce(sum(CAST({row_hash} AS DECIMAL(28))), 0)"
    return renamed_df.selectExpr("count(*) AS n_rows", f"{checksum} AS checksum")


def aggregate_cells(
    tables: Mapping[str, DataFrame], *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot all columns into ``value`` and aggregate by ``table_name``, ``column_name`` and ``by`` in one shuffle.

    All columns must have the same type. Grouping uses a column index, which is cheaper than grouping by name.
    """
    table_names = []
    column_names = []
    unpivoted_dfs = []
    for name, df in tables.items():
        cells_df = df.selectExpr(
            f"posexplode({array(map(identifier, df.columns))}) AS (place, value)"
        )
        unpivoted_dfs.append(
            cells_df.selectExpr(f"place + {len(column_names)} AS column_no", "value")
        )
        table_names += [name] * len(df.columns)
        column_names += df.columns
    aggregated_df = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("column_no", *by)
        .agg(*aggregates)
    )
    return aggregated_df.selectExpr(
        f"get({text_array(table_names)}, column_no) AS table_name",
        f"get({text_array(column_names)}, column_no) AS column_name",
        "* EXCEPT (column_no)",
    )


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` for every table, column and distinct ``value``, including null."""
    return aggregate_cells(tables, count("*").alias("n_rows"), by=["value"])


def infer_types(df: DataFrame, columns: Sequence[str]) -> Schema:
    """Infer the narrowest type that fits all non-null values of each given string column."""
    if not columns:
        return {}

    def build_metrics(col_ref: str, _field: StructField) -> dict[str, str]:
        return {"fits": f"bit_and({inference.compatible_types_mask(col_ref)})"}

    type_masks_df = per_column(df, build_metrics, columns)
    return dict(
        type_masks_df.selectExpr(
            "column_name", inference.narrowest_type("fits")
        ).collect()
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for each column that contains nulls."""
    return per_column(
        df, lambda col_ref, _: {"null_count": f"count(*) - count({col_ref})"}
    ).filter("null_count > 0")


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(identifier(column)).isNull())


def profile_table(df: DataFrame, schema: Schema) -> DataFrame:
    """Return each column's ordinal, type and null count per ``stage``: raw, and conformed to ``schema``."""
    renamed_df, fields = with_positional_names(df)
    row_exprs = []
    for ordinal, (col_ref, field) in enumerate(fields.items(), start=1):
        raw_type = type_name(field.dataType)
        declared_type = schema.get(field.name)
        stages = {
            "raw": (raw_type, col_ref),
            "conformed": (
                declared_type or raw_type,
                conform_cell(col_ref, field, declared_type),
            ),
        }
        row_exprs += [
            {
                "stage": literal(stage),
                "column_name": literal(field.name),
                "ordinal": str(ordinal),
                "dtype": literal(dtype),
                "nullable": str(field.nullable or value_expr != col_ref),
                "null_count": f"count(*) - count({value_expr})",
            }
            for stage, (dtype, value_expr) in stages.items()
        ]
    return _aggregate_to_rows(renamed_df, row_exprs)


def profile_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], catalog: Catalog
) -> DataFrame:
    """Run :func:`profile_table` on every table in a dataset."""
    report_schema = "stage string, column_name string, ordinal int, dtype string, nullable boolean, null_count bigint"
    profile_df = report_across_tables(
        spark,
        tables,
        lambda name, df: profile_table(df, catalog.get(name, {})),
        report_schema,
    )
    return profile_df.selectExpr("stage", "* EXCEPT (stage)")


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows or, for a deterministic result, the first ``n`` by ``order_by`` with nulls last.

    Each task keeps only its own top ``n`` rows, so there is no global sort.
    """
    sort_columns = [col(identifier(name)).asc_nulls_last() for name in order_by]
    return (df.orderBy(*sort_columns) if sort_columns else df).limit(n)
