"""Approximate profiles. Each task emits only fixed-size sketches, so no raw values are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx
from pyspark.sql.types import StructField

from lapledger.catalog import EVENT_TABLES
from lapledger.operators import profile
from lapledger.operators.conform import replace_marker_with_null, rewrite_columns
from lapledger.operators.skew import find_hot_keys, skew_aware_lookup
from lapledger.sources.landed import Landing

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Keeps the error in frequent-value counts below 0.2% of the column's row count.
MAX_TRACKED_VALUES = 1024

# Bounds the quantile rank error at 0.1%.
QUANTILE_ACCURACY = 1000


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, excluding null markers, to identify keys and constant columns."""

    def build_metrics(column: str, _field: StructField) -> dict[str, str]:
        # An unmerged sketch's estimate depends on input order, so union it with itself to make it deterministic.
        sketch = f"hll_sketch_agg({column}, {DISTINCT_SKETCH_BITS})"
        estimate = f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
        return {
            "n_values": f"count({column})",
            "approx_distinct": f"least({estimate}, count({column}))",
        }

    def profile_table(_table: str, raw_df: DataFrame) -> DataFrame:
        # Hash the values first because the sketch ignores empty strings.
        hashed_df = rewrite_columns(
            replace_marker_with_null(raw_df),
            lambda column, _: f"nvl2({column}, xxhash64({column}), NULL)",
        )
        return profile.per_column(hashed_df, build_metrics)

    return profile.report_across_tables(
        spark, Landing(spark, data_dir).raw_tables(), profile_table
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.045
) -> DataFrame:
    """Find the most frequent values in each raw event column, such as hot keys, placeholders and null markers.

    With the default ``min_share``, every value with a frequency of at least 5% is reported, and none below 4%.
    """

    def build_metrics(column: str, _field: StructField) -> dict[str, str]:
        # At most 1 / min_share values can reach the threshold. Reserve one extra slot for null.
        k = math.ceil(1 / min_share) + 1
        top_k = f"approx_top_k({column}, {k}, {max(MAX_TRACKED_VALUES, k)})"
        return {
            "n_values": f"count({column})",
            "top": f"CAST({top_k} AS ARRAY<STRUCT<value: STRING, approx_count: BIGINT>>)",
        }

    tables = Landing(spark, data_dir).raw_tables(EVENT_TABLES)
    return (
        profile.report_across_tables(
            spark, tables, lambda _, df: profile.per_column(df, build_metrics)
        )
        .selectExpr("table_name", "column_name", "inline(top)", "n_values")
        .filter(
            col("value").isNotNull()
            & (col("approx_count") >= col("n_values") * min_share)
        )
    )


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lap time quantiles per circuit and season, for use as validation bounds on later loads."""
    landing = Landing(spark, data_dir)
    laps = (
        landing.typed("lap_times")
        .select("race_id", "milliseconds")
        .filter("milliseconds > 0")
    )
    races = landing.typed("races").select("race_id", "circuit_id", "year").dropna()
    quantiles = percentile_approx("milliseconds", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        skew_aware_lookup(
            laps, races, find_hot_keys(landing.raw("lap_times"), ["race_id"])
        )
        .groupBy("circuit_id", "year")
        .agg(
            count("*").alias("n_laps"),
            F.min("milliseconds").alias("min_ms"),
            quantiles[0].alias("p05_ms"),
            quantiles[1].alias("p50_ms"),
            quantiles[2].alias("p95_ms"),
            F.max("milliseconds").alias("max_ms"),
        )
    )
