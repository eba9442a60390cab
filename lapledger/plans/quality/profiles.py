"""Exact column profiles of the landed row tables, including duplicate and superseded rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    mean,
    row_number,
    stddev_samp,
)
from pyspark.sql.types import StructField

from lapledger.catalog import (
    ARRIVAL_COLUMN,
    RACE_ENTRY_KEY,
    EVENT_TABLES,
    ROW_TABLES,
    columns_by_table,
)
from lapledger.functions import casts, conversions
from lapledger.operators import profile
from lapledger.operators.conform import replace_marker_with_null
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import create_literal_df
from lapledger.sources.landed import Landing

COLUMN_KEY = ["table_name", "column_name"]


def _columns_to_df(spark: SparkSession, columns: Mapping[str, list[str]]) -> DataFrame:
    """Return one row per table and column, so that reports can include the columns of empty tables."""
    rows = [(table, name) for table, names in columns.items() for name in names]
    return create_literal_df(spark, rows, "table_name string, column_name string")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and null markers per column, omitting columns that have none."""
    tables = Landing(spark, data_dir).raw_tables()
    return profile.report_across_tables(
        spark,
        tables,
        lambda _, table: profile.null_counts(replace_marker_with_null(table)),
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every column's type and null count, before and after conforming."""
    return profile.profile_tables(
        spark, Landing(spark, data_dir).raw_tables(), ROW_TABLES
    )


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the results whose position is null after casting, with the raw value to help diagnose why."""
    results = (
        Landing(spark, data_dir)
        .raw("results")
        .withColumnRenamed("position", "raw_position")
    )
    null_positions = profile.null_rows(
        results.withColumn("position", casts.cast_int("raw_position")), "position"
    )
    return null_positions.select(
        "result_id", *RACE_ENTRY_KEY, "raw_position", "status_id", ARRIVAL_COLUMN
    )


def preview_rows(
    spark: SparkSession, data_dir: str, table: str = "lap_times", n: int = 20
) -> DataFrame:
    """Return a deterministic preview: the first ``n`` raw rows sorted by all columns, numbered from 1."""
    raw_df = Landing(spark, data_dir).raw(table)
    window = Window.orderBy(*(asc_nulls_last(name) for name in raw_df.columns))
    return profile.preview(raw_df, n, order_by=raw_df.columns).select(
        row_number().over(window).alias("row_no"), "*"
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each cast column that the lenient casts silently set to null or truncate."""
    landing = Landing(spark, data_dir)
    cast_columns = columns_by_table(ROW_TABLES, "int", "double", "date", "timestamp")

    def classify_cast(column: str, data_type: str) -> str:
        # A value that casts to null is encoded as '!' followed by its raw text. Null input stays null.
        is_truncated = (
            conversions.has_fraction(column) if data_type == "int" else "false"
        )
        return f"if({conversions.convert(column, data_type)} IS NULL, concat('!', {column}), if({is_truncated}, 'cut', 'whole'))"

    def count_outcomes(table: str, raw_df: DataFrame) -> DataFrame:
        # Most rows share the same combination of outcomes, so aggregate before unpivoting.
        outcome_cols = [
            expr(classify_cast(name, ROW_TABLES[table][name])).alias(name)
            for name in cast_columns[table]
        ]
        return (
            raw_df.groupBy(*outcome_cols)
            .agg(count("*").alias("n"))
            .unpivot("n", None, "column_name", "outcome")
        )

    raw_value = "substr(outcome, 2)"
    is_failed = f"outcome LIKE '!%' AND NOT {conversions.is_null_marker(raw_value)}"
    counts = (
        profile.report_across_tables(
            spark, landing.raw_tables(cast_columns), count_outcomes
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            expr("sum(n) FILTER (WHERE outcome IS NULL) AS n_null"),
            expr(
                f"sum(n) FILTER (WHERE {conversions.is_null_marker(raw_value)}) AS n_marker"
            ),
            expr(f"sum(n) FILTER (WHERE {is_failed}) AS n_failed"),
            expr("sum(n) FILTER (WHERE outcome IN ('whole', 'cut')) AS n_converted"),
            expr("sum(n) FILTER (WHERE outcome = 'cut') AS n_truncated"),
            expr(f"min({raw_value}) FILTER (WHERE {is_failed}) AS failed_example"),
        )
    )
    return (
        _columns_to_df(spark, cast_columns).join(counts, COLUMN_KEY, "left").fillna(0)
    )


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value patterns in each string column of the event tables: ``1:38.109`` has the shape ``9:9.9``.

    A run of ASCII digits becomes ``9`` and a run of ASCII letters ``A``. The null marker is reported as its own shape.
    """
    value_counts = profile.value_counts(
        Landing(spark, data_dir).text_cells(EVENT_TABLES)
    ).dropna()
    shape = "regexp_replace(regexp_replace(value, '[0-9]+', '9'), '[A-Za-z]+', 'A')"
    shapes = value_counts.groupBy(
        *COLUMN_KEY,
        expr(f"if({conversions.is_null_marker('value')}, value, {shape}) AS shape"),
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("value").alias("example"),
        F.max(length("value")).alias("max_length"),
    )
    shapes = materialize(shapes, "shapes")
    # Small enough to broadcast: one row per catalog column.
    totals = broadcast(
        shapes.groupBy(*COLUMN_KEY).agg(F.sum("n_rows").alias("n_cells"))
    )
    return shapes.join(totals, COLUMN_KEY).selectExpr(
        *COLUMN_KEY,
        "shape",
        "n_rows",
        "n_rows / n_cells AS share",
        "example",
        "max_length",
    )


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics and the exact distinct count of every numeric column after conforming."""
    landing = Landing(spark, data_dir)
    numeric_columns = columns_by_table(ROW_TABLES, "int", "double")
    numeric_dfs = {
        table: landing.typed(table).selectExpr(
            *(f"double({name}) AS {name}" for name in names)
        )
        for table, names in numeric_columns.items()
    }
    stats = profile.aggregate_cells(
        numeric_dfs,
        count("value").alias("n_values"),
        count_distinct("value").alias("n_distinct"),
        count_if(col("value") <= 0).alias("n_nonpositive"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        mean("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
    )
    report = _columns_to_df(spark, numeric_columns).join(stats, COLUMN_KEY, "left")
    return report.fillna(0, ["n_values", "n_distinct", "n_nonpositive"])


def null_coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each event column per season, to distinguish historical gaps from data errors."""
    landing = Landing(spark, data_dir)

    def build_metrics(column: str, _field: StructField) -> dict[str, str]:
        return {"n_rows": "count(*)", "n_filled": f"count({column})"}

    # Pre-aggregate by race so that the join sees only a few rows per race, regardless of skew.
    tables = {
        table: landing.typed(table).drop(ARRIVAL_COLUMN) for table in EVENT_TABLES
    }
    race_counts = profile.report_across_tables(
        spark,
        tables,
        lambda _, df: profile.per_column(df, build_metrics, by=["race_id"]),
    )
    return (
        race_counts.join(landing.race_years(), "race_id", "left")
        .groupBy("table_name", "year", "column_name")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_rows) - sum(n_filled) AS null_count"),
            expr("sum(n_filled) / sum(n_rows) AS filled_share"),
        )
    )
