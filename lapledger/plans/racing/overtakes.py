"""On-track overtake counts.

Regular-sized races are shuffled once and each is counted within a single task. Larger races are distributed across
the cluster and counted without pairwise comparison of their cars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lapledger.catalog import ARRIVAL_COLUMN, RACE_ENTRY_KEY
from lapledger.operators.membership import BloomFilter
from lapledger.operators.ordered import (
    OrderedGroups,
    group_sum,
    min_before,
    previous,
    sum_before,
)
from lapledger.operators.skew import HotKeys, find_hot_keys
from lapledger.operators.versions import get_latest_typed_rows, repartition_typed
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import get_shuffle_partitions, temporary_settings
from lapledger.sources.landed import Landing

# Maximum number of cars, raw lap rows and raw pit stop rows in a regular-sized race.
MAX_ORDINARY_CARS = 64
MAX_ORDINARY_LAPS = 50_000
MAX_ORDINARY_STOPS = 2_000

# Target number of laps per task, chosen so that the sort fits in memory.
LAPS_PER_TASK = 1_000_000

# By default, Spark reshuffles join inputs unless they are partitioned by all join keys. This allows a subset of the keys.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}

_RACE_LAP_KEY = ["race_id", "lap"]
_POSITION_CHANGE_KEY = [*_RACE_LAP_KEY, "start_place", "position"]


def _count_overtakes(position_changes_df: DataFrame, hot_races: HotKeys) -> DataFrame:
    """Count the overtakes ``made`` and ``suffered`` per car for each position change, shared by ``n_cars`` cars.

    At the most significant bit where two start positions differ, the trailing car has a 1. Each pair of cars is
    therefore compared in exactly one group, keyed by that bit's index and the higher bits. Within each group, a
    running count ordered by end position gives the overtakes.
    """
    race_lap_window = OrderedGroups(
        _RACE_LAP_KEY, ["from_the_back", "position"], hot_races
    )
    with_last_place_df = race_lap_window.annotate(
        position_changes_df.withColumn("from_the_back", -col("start_place")),
        last=min_before("from_the_back"),
    )
    bits_df = with_last_place_df.selectExpr(
        *position_changes_df.columns,
        "explode(sequence(1, length(bin(-coalesce(last, from_the_back))))) AS bit",
    )
    bit_groups_df = bits_df.selectExpr(
        "*",
        "shiftright(start_place, bit) AS above",
        "getbit(start_place, bit - 1) = 1 AS behind",
    )
    running_counts_df = OrderedGroups(
        [*_RACE_LAP_KEY, "bit", "above"], ["position", "start_place"], hot_races
    ).annotate(
        bit_groups_df,
        n_ahead=group_sum("if(behind, 0, n_cars)"),
        n_stayed_ahead=sum_before("if(behind, 0, n_cars)"),
        n_got_ahead=sum_before("if(behind, n_cars, 0)"),
    )
    return running_counts_df.groupBy(*_POSITION_CHANGE_KEY).agg(
        expr("sum(if(behind, n_ahead - n_stayed_ahead, 0)) AS made"),
        expr("sum(if(behind, 0, n_got_ahead)) AS suffered"),
    )


def _get_lap_positions(laps_df: DataFrame, hot_entries: HotKeys) -> DataFrame:
    """Return the latest lap records that have both a ``position`` and a ``start_place`` from the previous lap."""
    positions_df = (
        get_latest_typed_rows(laps_df, "lap_times")
        .select(*RACE_ENTRY_KEY, "lap", "position")
        .filter("position > 0")
    )
    lagged_df = OrderedGroups(RACE_ENTRY_KEY, ["lap"], hot_entries).annotate(
        positions_df, lap_before=previous("lap"), start_place=previous("position")
    )
    return lagged_df.filter("lap_before >= 1 AND lap_before + 1 = lap").drop(
        "lap_before"
    )


def _aggregate_by_entry(contested_laps_df: DataFrame) -> DataFrame:
    return contested_laps_df.groupBy(*RACE_ENTRY_KEY).agg(
        expr("count(*) AS laps_contested"),
        expr("sum(made) AS passes_made"),
        expr("sum(suffered) AS passes_suffered"),
    )


def _count_overtakes_in_regular_races(
    laps_df: DataFrame, stops_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Count overtakes per entry by comparing the cars on each lap pairwise. All steps share one shuffle by race."""
    positions_df = _get_lap_positions(
        repartition_typed(laps_df, "lap_times", num_partitions, "race_id"),
        HotKeys(list(RACE_ENTRY_KEY), MAX_ORDINARY_LAPS),
    )
    stops_by_race_df = (
        get_latest_typed_rows(
            repartition_typed(stops_df, "pit_stops", num_partitions, "race_id"),
            "pit_stops",
        )
        .groupBy(col("race_id").alias("stopped_in"))
        .agg(expr("collect_set(struct(lap, driver_id)) AS stops"))
    )
    is_pit_lap = expr(
        "race_id = stopped_in AND array_contains(stops, struct(lap, driver_id))"
    )
    cars_agg = expr("collect_list(struct(driver_id, start_place, position)) AS cars")
    cars_by_lap_df = (
        positions_df.join(stops_by_race_df, is_pit_lap, "left_anti")
        .groupBy(*_RACE_LAP_KEY)
        .agg(cars_agg)
    )
    made_expr = "size(filter(cars, rival -> car.start_place > rival.start_place AND car.position < rival.position))"
    suffered_expr = "size(filter(cars, rival -> car.start_place < rival.start_place AND car.position > rival.position))"
    counts_expr = f"struct(car.driver_id AS driver_id, {made_expr} AS made, {suffered_expr} AS suffered)"
    return _aggregate_by_entry(
        cars_by_lap_df.selectExpr(
            "race_id", f"inline(transform(cars, car -> {counts_expr}))"
        )
    )


def _count_overtakes_in_large_races(
    laps_df: DataFrame,
    stops_df: DataFrame,
    num_partitions: int,
    hot_races: HotKeys,
    hot_entries: HotKeys,
) -> DataFrame:
    """Count overtakes per entry without requiring all rows of a race, race lap or entry to fit in one task."""
    positions_df = _get_lap_positions(
        hot_entries.gather(laps_df, num_partitions), hot_entries
    )
    contested_laps_df = positions_df.join(
        get_latest_typed_rows(stops_df, "pit_stops"),
        [*RACE_ENTRY_KEY, "lap"],
        "left_anti",
    )
    # Keep the laps partitioned by entry and shuffle only the stops, unless the stops are skewed by entry.
    hot_stops = find_hot_keys(stops_df, RACE_ENTRY_KEY, hot_entries.above)
    with temporary_settings(
        laps_df.sparkSession, {} if hot_stops else _COPARTITIONED_JOIN_SETTINGS
    ):
        contested_laps_df = materialize(contested_laps_df, "contested-laps")
    position_changes_df = materialize(
        contested_laps_df.groupBy(*_POSITION_CHANGE_KEY).agg(
            count("*").alias("n_cars")
        ),
        "moves",
    )
    return _aggregate_by_entry(
        contested_laps_df.join(
            materialize(_count_overtakes(position_changes_df, hot_races), "passes"),
            _POSITION_CHANGE_KEY,
        )
    )


def _find_large_races(laps_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Return the IDs of the races that exceed the car, lap or pit stop limit."""
    entry_sizes_df = laps_df.groupBy(*RACE_ENTRY_KEY).agg(count("*").alias("n_laps"))
    race_sizes_df = entry_sizes_df.groupBy("race_id").agg(
        count("driver_id").alias("n_cars"), F.sum("n_laps").alias("n_laps")
    )
    large_by_laps_df = race_sizes_df.filter(
        f"n_cars > {MAX_ORDINARY_CARS} OR n_laps > {MAX_ORDINARY_LAPS}"
    )
    large_by_stops_df = (
        stops_df.groupBy("race_id").count().filter(col("count") > MAX_ORDINARY_STOPS)
    )
    return materialize(
        large_by_laps_df.select("race_id").union(large_by_stops_df.select("race_id")),
        "large-races",
    )


def on_track_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each driver overtook or was overtaken in each race, excluding pit stops and retirements.

    A lap counts as contested if the driver has a position before and after it and makes no pit stop on it.
    """
    landing = Landing(spark, data_dir)
    race_id_col = col("race_id")
    laps_df = landing.raw("lap_times").select(
        *RACE_ENTRY_KEY, "lap", "position", ARRIVAL_COLUMN
    )
    stops_df = landing.raw("pit_stops").select(
        *RACE_ENTRY_KEY, "stop", "lap", ARRIVAL_COLUMN
    )
    num_partitions = max(
        get_shuffle_partitions(spark), laps_df.count() // LAPS_PER_TASK
    )
    hot_races, hot_entries = landing.hot_races_and_entries("lap_times")
    large_races_df = _find_large_races(laps_df, stops_df)
    if hot_races:
        large_races_df = large_races_df.union(hot_races.keys)
    if large_races_df.isEmpty():
        return _count_overtakes_in_regular_races(laps_df, stops_df, num_partitions)
    bloom_filter = BloomFilter(large_races_df, race_id_col)
    return _count_overtakes_in_regular_races(
        bloom_filter.absent(laps_df, race_id_col),
        bloom_filter.absent(stops_df, race_id_col),
        num_partitions,
    ).union(
        _count_overtakes_in_large_races(
            bloom_filter.possible(laps_df, race_id_col),
            bloom_filter.possible(stops_df, race_id_col),
            num_partitions,
            hot_races,
            hot_entries,
        )
    )
