"""Reports built on the latest version of each lap record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, isnotnull, regr_slope

from lapledger.catalog import RACE_ENTRY_KEY
from lapledger.operators.ordered import (
    OrderedGroups,
    following,
    min_before,
    previous,
    sum_before,
)
from lapledger.operators.skew import HotKeys, find_hot_keys
from lapledger.operators.versions import get_latest_typed_rows
from lapledger.sources.landed import Landing


def get_laps_with_stints(landing: Landing, hot_entries: HotKeys) -> DataFrame:
    """Return the latest lap records with their ``stint`` number and, for laps with a pit stop, its duration ``pit_ms``.

    A pit stop ends a stint even if the corresponding lap record is missing.
    """
    raw_laps_df = landing.raw("lap_times")
    stops_df = landing.current("pit_stops", hot_entries)
    stop_ms_expr = "CASE WHEN milliseconds > 0 THEN milliseconds WHEN duration > 0 THEN try_cast(duration * 1000 AS INT) END"
    pit_ms = expr(f"coalesce(sum({stop_ms_expr}), 0) AS pit_ms")
    stop_laps_df = stops_df.groupBy(*RACE_ENTRY_KEY, expr("string(lap) AS lap")).agg(
        pit_ms
    )
    # Union the stops with the laps to avoid a join. Each stop row sorts directly after its lap.
    combined_df = raw_laps_df.unionByName(
        stop_laps_df, allowMissingColumns=True
    ).withColumn("is_stop", isnotnull("pit_ms"))
    timeline_df = OrderedGroups(
        RACE_ENTRY_KEY, ["lap", "is_stop"], hot_entries
    ).annotate(
        get_latest_typed_rows(
            hot_entries.gather(combined_df), "lap_times", per=["is_stop"]
        ),
        stops_before=sum_before("int(is_stop)"),
        next_lap=following("lap"),
        next_pit_ms=following("pit_ms"),
    )
    return timeline_df.filter("NOT is_stop").selectExpr(
        *raw_laps_df.columns,
        "int(stops_before + 1) AS stint",
        "if(next_lap = lap, next_pit_ms, NULL) AS pit_ms",
    )


def gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car's elapsed time and its gaps to the leader and to the car ahead, for every lap of a race.

    A car's rows end at its first missing or untimed lap, since its elapsed time is unknown from then on.
    """
    landing = Landing(spark, data_dir)
    hot_races, hot_entries = landing.hot_races_and_entries("lap_times")
    hot_race_laps = hot_races.narrow(landing.typed("lap_times"), ["race_id", "lap"])
    entry_window = OrderedGroups(RACE_ENTRY_KEY, ["lap"], hot_entries)
    race_lap_window = OrderedGroups(
        ["race_id", "lap"], ["elapsed_ms", "driver_id"], hot_race_laps
    )

    laps_df = landing.current("lap_times", hot_entries)
    timed_laps_df = laps_df.select(*RACE_ENTRY_KEY, "lap", "milliseconds").filter(
        "lap >= 1 AND milliseconds > 0"
    )
    elapsed_df = (
        entry_window.annotate(
            timed_laps_df,
            laps_before=sum_before("1"),
            ms_before=sum_before("milliseconds"),
        )
        .filter("laps_before = lap - 1")
        .selectExpr(*RACE_ENTRY_KEY, "lap", "ms_before + milliseconds AS elapsed_ms")
    )
    return race_lap_window.annotate(
        elapsed_df, leader_ms=min_before("elapsed_ms"), ahead_ms=previous("elapsed_ms")
    ).selectExpr(
        *RACE_ENTRY_KEY,
        "lap",
        "elapsed_ms",
        "coalesce(elapsed_ms - leader_ms, 0) AS leader_gap_ms",
        "elapsed_ms - ahead_ms AS ahead_gap_ms",
    )


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each entry's laps into stints at pit stops and compute the median lap time and degradation per lap.

    Pace uses only clean laps, which excludes untimed laps, the first lap (a standing start) and laps with a pit stop.
    """
    landing = Landing(spark, data_dir)
    _, hot_entries = landing.hot_races_and_entries("lap_times", "pit_stops")
    stint_laps_df = get_laps_with_stints(landing, hot_entries).selectExpr(
        *RACE_ENTRY_KEY,
        "stint",
        "lap",
        "if(milliseconds > 0 AND lap <> 1 AND pit_ms IS NULL, milliseconds, NULL) AS clean_ms",
    )
    return (
        OrderedGroups([*RACE_ENTRY_KEY, "stint"], ["clean_ms", "lap"], hot_entries)
        .mark_middle(stint_laps_df)
        .groupBy(*RACE_ENTRY_KEY, "stint")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            count("*").alias("n_laps"),
            avg("middle").alias("median_ms"),
            regr_slope("clean_ms", "lap").alias("ms_per_lap"),
        )
    )


def circuit_lap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the races that set a circuit lap record, with the improvement and the number of days the record stood."""
    landing = Landing(spark, data_dir)
    races_df = (
        landing.typed("races")
        .selectExpr("race_id", "circuit_id", "date AS race_date")
        .dropna()
    )
    best_laps_df = (
        landing.current("lap_times")
        .filter("milliseconds > 0")
        .groupBy("race_id")
        .agg(expr("min(struct(milliseconds AS record_ms, lap, driver_id)) AS best"))
        .select("race_id", "best.*")
        .join(races_df, "race_id")
    )
    circuit_window = OrderedGroups(
        ["circuit_id"],
        ["race_date", "race_id"],
        find_hot_keys(races_df, ["circuit_id"]),
    )
    candidates_df = circuit_window.annotate(
        best_laps_df, to_beat=min_before("record_ms")
    )
    lap_records_df = candidates_df.filter("to_beat IS NULL OR record_ms < to_beat")
    return circuit_window.annotate(
        lap_records_df, beaten_on=following("race_date")
    ).selectExpr(
        "circuit_id",
        "race_id",
        "race_date",
        "driver_id",
        "lap",
        "record_ms",
        "to_beat - record_ms AS improved_ms",
        "datediff(beaten_on, race_date) AS days_held",
    )
