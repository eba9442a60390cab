"""Integrity checks across rows and tables: duplicate keys, orphaned foreign keys and mismatched totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from lapledger.catalog import (
    ARRIVAL_COLUMN,
    CATALOG,
    RACE_ENTRY_KEY,
    EVENT_TABLES,
    FOREIGN_KEY_TABLES,
    NATURAL_KEYS,
    ROW_TABLES,
)
from lapledger.functions.conversions import to_int
from lapledger.functions.sql_text import literal
from lapledger.operators import profile
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import create_literal_df
from lapledger.sources import exports
from lapledger.sources.csv_text import deduplicate_keep_last, typed_rows
from lapledger.sources.landed import Landing


def repeated_keys(table: str, raw: DataFrame) -> DataFrame:
    """Return the duplicate natural keys of an event table. ``seq`` is the key's lap or stop number, or 0 if none."""
    seq_expr = next(
        (to_int(name) for name in NATURAL_KEYS[table] if name not in RACE_ENTRY_KEY),
        "0",
    )
    key_cols = [*RACE_ENTRY_KEY, "seq"]
    return (
        raw.withColumn("seq", expr(seq_expr))
        .dropna(subset=key_cols)
        .groupBy("seq", *ROW_TABLES[table])
        .agg(
            count("*").alias("n_copies"),
            F.min(ARRIVAL_COLUMN).alias("first_copy"),
            F.max(ARRIVAL_COLUMN).alias("last_copy"),
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("first_copy").alias("first_delivered"),
            F.max("last_copy").alias("last_delivered"),
        )
        .filter("n_rows > 1")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate natural keys. One version indicates harmless exact duplicates; several indicate a conflict."""
    landing = Landing(spark, data_dir)
    return profile.report_across_tables(
        spark, {table: landing.raw(table) for table in EVENT_TABLES}, repeated_keys
    )


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values in every foreign key column, before analysts join on them."""
    landing = Landing(spark, data_dir)
    foreign_keys = {
        table: names
        for table, schema in ROW_TABLES.items()
        if (
            names := [
                name for name in schema if FOREIGN_KEY_TABLES.get(name, table) != table
            ]
        )
    }
    id_counts = profile.value_counts(
        {
            table: landing.raw(table).select(names)
            for table, names in foreign_keys.items()
        }
    )
    parent_dfs = {
        parent: landing.raw(parent).selectExpr(literal(name), name)
        for name, parent in FOREIGN_KEY_TABLES.items()
    }
    parent_ids = profile.report_across_tables(spark, parent_dfs, lambda _, df: df).toDF(
        "found_in", "column_name", "value"
    )
    is_orphan = "value IS NOT NULL AND found_in IS NULL"
    counts = (
        id_counts.withColumnRenamed("n_rows", "n")
        .join(parent_ids, ["column_name", "value"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(n) FILTER (WHERE value IS NULL) AS n_null"),
            expr(f"sum(n) FILTER (WHERE {is_orphan}) AS n_orphans"),
            expr(f"count_if({is_orphan}) AS n_orphan_ids"),
        )
    )
    references = [
        (table, name, FOREIGN_KEY_TABLES[name])
        for table, names in foreign_keys.items()
        for name in names
    ]
    references_df = create_literal_df(
        spark, references, "table_name string, column_name string, parent_table string"
    )
    return references_df.join(counts, ["table_name", "column_name"], "left").fillna(0)


def reconcile_laps_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries whose current laps have no matching result, or differ from it in lap count or total time."""
    landing = Landing(spark, data_dir)
    _, hot_entries = landing.hot_races_and_entries("lap_times")
    lap_totals = (
        landing.current("lap_times", hot_entries)
        .groupBy(*RACE_ENTRY_KEY)
        .agg(
            expr("count(*) AS lap_rows"),
            expr(
                "CASE WHEN count(milliseconds) = count(*) THEN sum(milliseconds) END AS lap_ms"
            ),
        )
    )
    results = landing.current("results").selectExpr(
        *RACE_ENTRY_KEY,
        "true AS has_result",
        "laps AS result_laps",
        "milliseconds AS result_ms",
    )
    finding = """
        CASE WHEN has_result IS NULL THEN 'no_result'
             WHEN result_laps <> lap_rows THEN 'lap_count'
             WHEN result_ms <> lap_ms THEN 'total_time' END"""
    return (
        lap_totals.join(results, RACE_ENTRY_KEY, "full")
        .fillna(0, "lap_rows")
        .selectExpr(
            *RACE_ENTRY_KEY,
            f"{finding} AS finding",
            "result_laps",
            "lap_rows",
            "result_ms",
            "lap_ms",
        )
        .filter("finding IS NOT NULL")
    )


def reconcile_constructor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List constructors whose reported race points differ from the sum of their results, in each feed's latest export.

    An export holds the two figures in separate files, so a mismatch means that one file is stale or missing rows.
    Each file is deduplicated by id, keeping the last row. The ``finding`` is ``points``, ``not_stated`` or
    ``no_results``; or ``not_comparable`` if some points are null or the other file has no constructors at all.
    """
    latest_files = exports.newest_exports(Landing(spark, data_dir).raw("csv_files"))
    join_key = ["feed", "race_id", "constructor_id"]

    def sum_points(table: str, id_col: str, label: str) -> DataFrame:
        schema = {
            column: CATALOG[table][column]
            for column in (id_col, "raceId", "constructorId", "points")
        }
        rows = typed_rows(
            exports.filter_table_files(latest_files, table),
            schema,
            keep=["feed", "row_no"],
        )
        deduplicated = deduplicate_keep_last(
            rows.toDF("feed", "row_no", "id", *join_key[1:], "points"), ["feed"], "id"
        )
        points = expr(
            f"if(count(points) = count(*), sum(points), NULL) AS {label}_points"
        )
        totals = (
            deduplicated.dropna(subset=join_key)
            .groupBy(*join_key)
            .agg(points, lit(True).alias(label))
        )
        return materialize(totals, f"{label}-points")

    reported = sum_points("constructor_results", "constructorResultsId", "stated")
    computed = sum_points("results", "resultId", "summed")
    comparable_feeds = (
        reported.select("feed")
        .intersect(computed.select("feed"))
        .withColumn("has_both_files", lit(True))
    )
    finding = """
        CASE WHEN has_both_files IS NULL THEN 'not_comparable'
             WHEN stated IS NULL THEN 'not_stated'
             WHEN summed IS NULL THEN 'no_results'
             WHEN stated_points IS NULL OR summed_points IS NULL THEN 'not_comparable'
             WHEN abs(stated_points - summed_points) > 1e-6 THEN 'points' END"""
    return (
        reported.join(computed, join_key, "full")
        .join(comparable_feeds, "feed", "left")
        .selectExpr(
            *join_key, "stated_points", "summed_points", f"{finding} AS finding"
        )
        .filter("finding IS NOT NULL")
    )
