"""Impute missing lap durations from the same car's nearest timed laps.

A lap's duration is its *driving time* plus any time in the pits. Driving time changes slowly, except at the
standing start and with fresh tyres. The baseline estimate therefore comes from the nearest usable laps in the
same stint, and the model fits a correction factor for each situation from the timed laps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when, zeroifnull

from lapledger.catalog import ARRIVAL_COLUMN, RACE_ENTRY_KEY, ROW_TABLES
from lapledger.operators.ordered import OrderedGroups, following, previous
from lapledger.operators.skew import HotKeys, skew_aware_lookup
from lapledger.plans.racing.laps import get_laps_with_stints
from lapledger.runtime.scratch import ScratchFolder, resolve_output_folder
from lapledger.sinks.snapshots import write_snapshot
from lapledger.sources.landed import Landing

# Every tenth lap, if timed, is held out from training to evaluate the model.
HOLDOUT_INTERVAL = 10

# Default estimate when the table has no timed laps.
FALLBACK_MS = 90_000.0

# Logarithms are summed as fixed-point integers scaled by _LOG_SCALE, so that results don't depend on row order.
_LOG_SCALE = 10_000


def _scaled_log_expr(value: str) -> str:
    return f"bigint(rint(ln({value}) * {_LOG_SCALE}))"


def _geometric_mean_expr(value: str) -> str:
    return f"exp(try_divide(sum({_scaled_log_expr(value)}), count({value})) / {_LOG_SCALE})"


def add_lap_features(laps_df: DataFrame, hot_entries: HotKeys) -> DataFrame:
    """Add model features to laps with stint numbers, using only the durations of laps flagged ``is_known``.

    ``nearby_ms`` is the driving time of the nearest other known laps, and ``situation`` indicates which were used.
    """
    driving_ms_expr = "CASE WHEN is_known THEN nullif(greatest(milliseconds - coalesce(pit_ms, 0), 0), 0) END"
    usable_lap_expr = "CASE WHEN driving_ms IS NOT NULL AND lap <> 1 THEN struct(stint, driving_ms) END"
    neighbours_df = OrderedGroups(RACE_ENTRY_KEY, ["lap"], hot_entries).annotate(
        laps_df.withColumn("driving_ms", expr(driving_ms_expr)),
        earlier=previous(usable_lap_expr),
        later=following(usable_lap_expr),
    )
    situation_expr = """
        CASE WHEN lap = 1 THEN 'start'
             WHEN earlier.stint = stint AND later.stint = stint THEN 'mid_stint'
             WHEN earlier.stint = stint THEN 'end_of_stint'
             WHEN later.stint = stint THEN 'fresh_tyres'
             ELSE 'other_tyres' END"""
    nearby_ms_expr = """
        CASE situation WHEN 'mid_stint' THEN (earlier.driving_ms + later.driving_ms) / 2
                       WHEN 'end_of_stint' THEN earlier.driving_ms
                       ELSE coalesce(later.driving_ms, earlier.driving_ms) END"""
    return neighbours_df.withColumn("situation", expr(situation_expr)).selectExpr(
        *laps_df.columns, "driving_ms", "situation", f"{nearby_ms_expr} AS nearby_ms"
    )


@dataclass(frozen=True)
class LapImputationModel:
    """The median ratio of ``driving_ms`` to ``nearby_ms`` per situation, and the global geometric mean driving time."""

    factors: dict[str, float]
    typical_ms: float

    @classmethod
    def fit(cls, features_df: DataFrame) -> LapImputationModel:
        """Fit the model on the known laps in a single pass."""
        # Durations are 32-bit integers, which bounds the number of buckets in the log-ratio histogram.
        bucket_col = expr(f"{_scaled_log_expr('driving_ms / nearby_ms')} AS step")
        histogram_df = features_df.groupBy("situation", bucket_col).agg(
            expr("count(driving_ms) AS n_laps"),
            expr(f"sum({_scaled_log_expr('driving_ms')}) AS log_total"),
        )
        situation_stats = (
            histogram_df.filter("n_laps > 0")
            .groupBy("situation")
            .agg(
                expr(f"exp(percentile(step, 0.5, n_laps) / {_LOG_SCALE}) AS factor"),
                expr("sum(n_laps) AS n_laps"),
                expr("sum(log_total) AS log_total"),
            )
            .collect()
        )
        if not situation_stats:
            return cls({}, FALLBACK_MS)
        mean_log = (
            sum(row.log_total for row in situation_stats)
            / sum(row.n_laps for row in situation_stats)
            / _LOG_SCALE
        )
        return cls(
            {row.situation: row.factor for row in situation_stats if row.factor},
            math.exp(mean_log),
        )

    def predict(self, features_df: DataFrame, hot_races: HotKeys) -> DataFrame:
        """Add ``predicted_ms``. Laps with no usable neighbours fall back to the race's mean pace, then the global mean."""
        race_pace_df = features_df.groupBy("race_id").agg(
            expr(f"{_geometric_mean_expr('driving_ms')} AS race_ms")
        )
        factor_cols = [
            when(col("situation") == situation, factor)
            for situation, factor in self.factors.items()
        ]
        driving_ms = coalesce("nearby_ms", "race_ms", lit(self.typical_ms)) * coalesce(
            *factor_cols, lit(1.0)
        )
        fallback_df = skew_aware_lookup(
            features_df.filter("nearby_ms IS NULL"), race_pace_df, hot_races, "left"
        )
        laps_df = features_df.filter("nearby_ms IS NOT NULL").unionByName(
            fallback_df, allowMissingColumns=True
        )
        return laps_df.withColumn("predicted_ms", driving_ms + zeroifnull("pit_ms"))


def impute_lap_milliseconds(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the current laps with missing durations imputed and flagged; return predictions for missing and holdout laps.

    Holdout laps keep their actual duration in the output table, and report it as ``actual_ms`` next to the prediction.
    """
    landing = Landing(spark, data_dir)
    hot_races, hot_entries = landing.hot_races_and_entries("lap_times", "pit_stops")
    laps_df = (
        get_laps_with_stints(landing, hot_entries)
        .withColumn("is_imputed", expr("(milliseconds > 0) IS NOT TRUE"))
        .withColumn(
            "is_known", expr(f"NOT is_imputed AND lap % {HOLDOUT_INTERVAL} <> 0")
        )
    )

    with ScratchFolder(spark, "imputation") as scratch:
        features_df = scratch.materialize(
            add_lap_features(laps_df, hot_entries), "laps"
        )
        clamped_prediction_expr = (
            f"int(least(greatest(rint(predicted_ms), 1), {2**31 - 1}))"
        )
        imputed_df = (
            LapImputationModel.fit(features_df)
            .predict(features_df, hot_races)
            .withColumn(
                "milliseconds",
                expr(f"if(is_imputed, {clamped_prediction_expr}, milliseconds)"),
            )
            .withColumn("predicted_ms", expr("if(is_known, NULL, predicted_ms)"))
            .select(
                *ROW_TABLES["lap_times"], ARRIVAL_COLUMN, "is_imputed", "predicted_ms"
            )
        )
        snapshot_df = write_snapshot(
            imputed_df, resolve_output_folder(spark, destination), "lap_times"
        )

    return snapshot_df.filter("predicted_ms IS NOT NULL").selectExpr(
        *RACE_ENTRY_KEY,
        "lap",
        "CASE WHEN NOT is_imputed THEN milliseconds END AS actual_ms",
        "predicted_ms",
    )
