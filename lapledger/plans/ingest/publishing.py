"""Publish landed row tables directly, via staging, behind a data quality gate, or with invalid rows quarantined."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lapledger.catalog import RACE_ENTRY_KEY, ROW_TABLES, Catalog, Schema
from lapledger.functions.conversions import is_conversion_failure
from lapledger.functions.sql_text import identifier, literal
from lapledger.operators.conform import (
    conform_catalog,
    conform_schema,
    conform_cell,
    is_text,
)
from lapledger.operators.profile import report_across_tables, fingerprint
from lapledger.runtime import storage
from lapledger.runtime.scratch import ScratchFolder, resolve_output_folder
from lapledger.runtime.session import (
    WIDE_TABLE_SETTINGS,
    map_concurrently,
    create_literal_df,
    temporary_settings,
    run_concurrently,
)
from lapledger.sinks import snapshots
from lapledger.sources.landed import Landing

VALIDATION_RESULTS_FOLDER = "_verdicts"

_VALIDATION_RESULT_SCHEMA = "table_name string, worst_column string, lost_cells bigint, n_rows bigint, published boolean, published_rows bigint"


class QuarantineResult(NamedTuple):
    """The accepted and quarantined rows of a load, read back from storage."""

    accepted: DataFrame
    rejected: DataFrame


def _get_columns_to_cast(raw_df: DataFrame, schema: Schema) -> list[str]:
    return [
        field.name
        for field in raw_df.schema
        if is_text(field) and schema.get(field.name, "string") != "string"
    ]


def validate_and_publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    catalog: Catalog,
    destination: str,
    max_lost_share: float = 0.05,
) -> DataFrame:
    """Publish each table unless the cast failure rate of any of its columns exceeds ``max_lost_share``.

    A table that fails validation keeps its previous snapshot. The validation results are written alongside
    the tables and returned.
    """

    def publish_if_valid(table: str) -> tuple:
        raw_df = tables[table]
        schema = catalog.get(table, {})
        cast_columns = _get_columns_to_cast(raw_df, schema)
        failure_exprs = [
            f"count_if({is_conversion_failure(identifier(name), schema[name])})"
            for name in cast_columns
        ]
        [(n_rows, *failure_counts)] = raw_df.selectExpr(
            "count(*)", *failure_exprs
        ).collect()
        max_failures = max(failure_counts, default=0)
        worst_column = (
            cast_columns[failure_counts.index(max_failures)] if max_failures else None
        )
        if max_failures > Fraction(str(max_lost_share)) * n_rows:
            return table, worst_column, max_failures, n_rows, False, None
        published_df = snapshots.write_snapshot(
            conform_schema(raw_df, schema), destination, table
        )
        return table, worst_column, max_failures, n_rows, True, published_df.count()

    results_df = create_literal_df(
        spark,
        map_concurrently(spark, publish_if_valid, tables).values(),
        _VALIDATION_RESULT_SCHEMA,
    )
    results_path = storage.child(destination, VALIDATION_RESULTS_FOLDER)
    results_df.coalesce(1).write.parquet(results_path, "overwrite")
    return spark.read.schema(results_df.schema).parquet(results_path)


def load_with_quarantine(
    raw_df: DataFrame, schema: Schema, required: list[str], root: str, table: str
) -> QuarantineResult:
    """Cast and write valid rows, quarantining those with a cast failure or a null in a ``required`` column.

    Invalid rows go to ``<table>_quarantine`` with their raw values, plus ``bad_columns`` and ``first_bad_text``.
    """
    failure_conditions = {
        name: is_conversion_failure(identifier(name), schema[name])
        for name in _get_columns_to_cast(raw_df, schema)
    }
    failure_conditions |= {
        name: f"{conform_cell(identifier(name), raw_df.schema[name], schema.get(name))} IS NULL"
        for name in required
    }
    checked_columns = [name for name in raw_df.columns if name in failure_conditions]
    bad_columns = ", ".join(
        f"CASE WHEN {failure_conditions[name]} THEN {literal(name)} END"
        for name in checked_columns
    )
    first_bad_text = " ".join(
        f"WHEN {literal(name)} THEN string({identifier(name)})"
        for name in checked_columns
    )
    is_invalid = " OR ".join(failure_conditions.values())

    rejected_df = (
        raw_df.filter(is_invalid)
        .selectExpr("*", f"concat_ws(',', {bad_columns}) AS bad_columns")
        .selectExpr(
            "*",
            f"CASE substring_index(bad_columns, ',', 1) {first_bad_text} END AS first_bad_text",
        )
    )
    outputs = {
        table: conform_schema(raw_df.filter(f"NOT ({is_invalid})"), schema),
        f"{table}_quarantine": rejected_df,
    }
    spark = raw_df.sparkSession
    with temporary_settings(spark, WIDE_TABLE_SETTINGS):
        result = QuarantineResult(
            *snapshots.write_snapshots(spark, outputs, root).values()
        )
    n_input, n_accepted, n_rejected = run_concurrently(
        spark, raw_df.count, result.accepted.count, result.rejected.count
    )
    if n_accepted + n_rejected != n_input:
        raise RuntimeError(
            f"{table}: {n_accepted} accepted and {n_rejected} rejected rows don't add up to {n_input}"
        )
    return result


def publish_tables(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the row tables without staging, and verify the output by row count and checksum."""
    tables = conform_catalog(Landing(spark, data_dir).raw_tables(), ROW_TABLES)
    published = snapshots.write_snapshots(
        spark, tables, resolve_output_folder(spark, destination)
    )
    expected_df, actual_df = (
        report_across_tables(spark, dfs, lambda _, df: fingerprint(df))
        for dfs in (tables, published)
    )
    return actual_df.join(
        expected_df.toDF("table_name", "meant_rows", "meant_checksum"), "table_name"
    ).selectExpr(
        "table_name",
        "n_rows",
        "n_rows = meant_rows AND checksum = meant_checksum AS verified",
    )


def publish_snapshots(
    spark: SparkSession, data_dir: str, destination: str | None = None, runs: int = 2
) -> DataFrame:
    """Stage and publish the row tables ``runs`` times, and report row, column and null counts of the final snapshots.

    Each run overwrites the previous one, so the destination holds a single copy of each table.
    """
    destination = resolve_output_folder(spark, destination)
    tables = conform_catalog(Landing(spark, data_dir).raw_tables(), ROW_TABLES)
    for _ in range(runs):
        with ScratchFolder(spark, "staging") as staging:
            snapshots.write_snapshots(spark, tables, staging.uri)
            published = snapshots.publish_staged(spark, staging.uri, destination)

    def compute_counts(_name: str, df: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(
            f"count(*) - count({identifier(column)})" for column in df.columns
        )
        return df.selectExpr(
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
            f"{null_count_expr} AS null_cells",
        )

    return report_across_tables(spark, published, compute_counts)


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    max_lost_share: float = 0.05,
) -> DataFrame:
    """Publish the row tables within the cast failure threshold, and return the validation result for every table."""
    tables = Landing(spark, data_dir).raw_tables()
    return validate_and_publish(
        spark,
        tables,
        ROW_TABLES,
        resolve_output_folder(spark, destination),
        max_lost_share,
    )


def quarantine_bad_results(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the race results, and return the quarantined rows with their rejection reasons."""
    raw_df = Landing(spark, data_dir).raw("results")
    result = load_with_quarantine(
        raw_df,
        ROW_TABLES["results"],
        RACE_ENTRY_KEY,
        resolve_output_folder(spark, destination),
        "results",
    )
    return result.rejected.select(
        "result_id", *RACE_ENTRY_KEY, "delivered_at", "bad_columns", "first_bad_text"
    )
