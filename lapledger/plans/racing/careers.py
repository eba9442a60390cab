"""Career statistics for racing drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, zeroifnull

from lapledger.operators.ordered import OrderedGroups, sum_before
from lapledger.operators.skew import find_hot_keys, skew_aware_lookup
from lapledger.runtime.scratch import materialize
from lapledger.sources.landed import Landing


def _compute_timeline_stats(landing: Landing, results: DataFrame) -> DataFrame:
    """Compute each driver's first and last race dates, entries to first win and longest streak from dated results."""
    raw_results = landing.raw("results")
    race_dates = landing.typed("races").select("race_id", "date").dropna()
    driver_groups = OrderedGroups(
        ["driver_id"], ["date", "race_id"], find_hot_keys(raw_results, ["driver_id"])
    )
    with_running_counts = driver_groups.annotate(
        skew_aware_lookup(results, race_dates, find_hot_keys(raw_results, ["race_id"])),
        n_before=sum_before("1"),
        blanks_before=sum_before("if(points > 0, 0, 1)"),
    )
    # Gaps and islands: results in the same streak have the same number of preceding non-scoring results.
    streaks = with_running_counts.groupBy("driver_id", "blanks_before").agg(
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("min(n_before + 1) FILTER (WHERE position = 1) AS first_win"),
        expr("count_if(points > 0) AS streak"),
    )
    return streaks.groupBy("driver_id").agg(
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
        expr("min(first_win) AS entries_to_first_win"),
        expr("max(streak) AS longest_points_streak"),
    )


def driver_career_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time table of drivers: entries, wins, podiums, poles, points and scoring streaks.

    Drivers rank by wins and then podiums, sharing ranks on a tie. Dates and streaks use only races with a known date.
    """
    landing = Landing(spark, data_dir)
    results = landing.current("results").select(
        "driver_id", "race_id", "position", "points"
    )
    aggregated = results.groupBy("driver_id").agg(
        expr("count(*) AS n_entries"),
        expr("count_if(position = 1) AS wins"),
        expr("count_if(position BETWEEN 1 AND 3) AS podiums"),
        expr("coalesce(sum(points), 0) AS points"),
    )
    totals = materialize(aggregated, "career-totals")
    # Rank distinct (wins, podiums) pairs rather than drivers to keep the unpartitioned window small.
    # It would take about a billion podiums to produce a million pairs.
    higher_ranked_window = Window.orderBy(desc("wins"), desc("podiums")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    driver_counts = totals.groupBy("wins", "podiums").count()
    ranks = driver_counts.select(
        "wins",
        "podiums",
        (1 + zeroifnull(F.sum("count").over(higher_ranked_window))).alias(
            "all_time_rank"
        ),
    )
    poles = (
        landing.current("qualifying")
        .groupBy("driver_id")
        .agg(expr("count_if(position = 1) AS poles"))
    )
    timeline_stats = _compute_timeline_stats(landing, results)
    return (
        totals.join(poles, "driver_id", "left")
        .join(timeline_stats, "driver_id", "left")
        .join(materialize(ranks, "tally-ranks"), ["wins", "podiums"])
        .fillna(0, ["poles", "longest_points_streak"])
        .select(*totals.columns, "poles", "all_time_rank", *timeline_stats.columns[1:])
    )
