"""Season points per constructor, updated incrementally as results are corrected or retracted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from lapledger.catalog import struct_type
from lapledger.operators.skew import find_hot_keys, skew_aware_lookup
from lapledger.operators.versions import to_mergeable
from lapledger.plans.history.merges import upsert
from lapledger.runtime.scratch import resolve_output_folder
from lapledger.sinks.partitions import BucketedTable, BucketLayout, compute_range_layout
from lapledger.sinks.snapshots import get_table_folder
from lapledger.sources.landed import Landing
from lapledger.streaming.replay import replay

_TOTALS_SCHEMA = struct_type(
    "year int, constructor_id bigint, n_entries bigint, points double, wins bigint"
)


def get_totals_store(
    spark: SparkSession, root: str, buckets: int | BucketLayout
) -> BucketedTable:
    """Return the table of season totals under ``root``."""
    season_layout = BucketLayout(
        buckets.buckets if isinstance(buckets, BucketLayout) else buckets, span=1
    )
    return BucketedTable(
        spark,
        get_table_folder(root, "constructor_points"),
        _TOTALS_SCHEMA,
        "year",
        season_layout,
    )


def upsert_constructor_points(
    results_df: DataFrame,
    race_years_df: DataFrame,
    root: str,
    buckets: int | BucketLayout,
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch into the current results and recomputes the affected seasons.

    Results are bucketed by race range, with subtotals per bucket. Each micro-batch re-aggregates only the affected
    buckets, then rolls the subtotals up into season totals. A correction therefore removes the old row's points from
    whichever constructor had them, and a replayed batch is never double-counted.
    """
    spark = results_df.sparkSession
    totals_store = get_totals_store(spark, root, buckets)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with_year_df = skew_aware_lookup(
            batch_df, race_years_df.dropna(), find_hot_keys(batch_df, ["race_id"])
        )
        schema = to_mergeable(with_year_df, "results").schema
        results_store = BucketedTable(
            spark, get_table_folder(root, "current_results"), schema, "race_id", buckets
        )
        affected_buckets = upsert(results_store, with_year_df, "results")
        subtotals_df = (
            results_store.read(affected_buckets)
            .dropna(subset="constructor_id")
            .groupBy(results_store.bucket().alias("races"), "year", "constructor_id")
            .agg(
                expr("count(*) AS n_entries"),
                expr("coalesce(sum(points), 0) AS points"),
                expr("count_if(position = 1) AS wins"),
            )
        )
        subtotals_layout = BucketLayout(results_store.buckets, span=1)
        subtotals_store = BucketedTable(
            spark,
            get_table_folder(root, "subtotals"),
            subtotals_df.schema,
            "races",
            subtotals_layout,
        )
        subtotals_store.replace(subtotals_df, affected_buckets)
        season_buckets = totals_store.buckets_of(with_year_df)
        grouped = (
            subtotals_store.read()
            .filter(totals_store.bucket().isin(season_buckets))
            .groupBy("year", "constructor_id")
        )
        totals_store.replace(
            grouped.agg(
                *(F.sum(name).alias(name) for name in ("n_entries", "points", "wins"))
            ),
            season_buckets,
        )

    return results_df.writeStream.foreachBatch(process_batch)


def stream_constructor_points(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stream the results into entries, points and wins per constructor and season, and return the stored totals."""
    landing = Landing(spark, data_dir)
    root = resolve_output_folder(spark, destination)
    buckets = compute_range_layout(
        landing.raw("races"), "race_id", landing.size("results")
    )
    replay(
        landing,
        ["results"],
        lambda results_df: upsert_constructor_points(
            results_df, landing.race_years(), root, buckets
        ),
    )
    return get_totals_store(spark, root, buckets).read()
