"""Reports built on the latest version of each race result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from lapledger.catalog import RACE_ENTRY_KEY
from lapledger.operators.ordered import OrderedGroups, sum_before
from lapledger.operators.skew import find_hot_keys
from lapledger.runtime.scratch import materialize, resolve_output_folder
from lapledger.sinks.snapshots import write_snapshot
from lapledger.sources.landed import Landing


def results_wide(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the latest results, denormalized with race, circuit, driver, team, qualifying position and pit stop count.

    Every joined table is unique on its join key and unmatched IDs yield nulls, so no result is dropped or duplicated.
    """
    landing = Landing(spark, data_dir)
    qualifying_df = landing.current("qualifying").selectExpr(
        *RACE_ENTRY_KEY, "position AS qualifying_position"
    )
    stop_counts_df = (
        landing.current("pit_stops")
        .groupBy(*RACE_ENTRY_KEY)
        .agg(count("*").alias("n_stops"))
    )
    circuits_df = landing.typed("circuits").selectExpr(
        "circuit_id", "name AS circuit_name"
    )
    races_df = landing.typed("races").selectExpr(
        "race_id", "circuit_id", "year", "date", "name AS race_name"
    )
    drivers_df = landing.typed("drivers").selectExpr(
        "driver_id",
        "dob",
        "coalesce(concat(forename, ' ', surname), forename, surname) AS driver_name",
    )
    constructors_df = landing.typed("constructors").selectExpr(
        "constructor_id", "name AS constructor_name"
    )
    is_before_birthday = "month(date) * 100 + day(date) < month(dob) * 100 + day(dob)"

    wide_df = (
        landing.current("results")
        .join(qualifying_df, RACE_ENTRY_KEY, "left")
        .join(stop_counts_df, RACE_ENTRY_KEY, "left")
        .join(races_df.join(circuits_df, "circuit_id", "left"), "race_id", "left")
        .join(drivers_df, "driver_id", "left")
        .join(constructors_df, "constructor_id", "left")
        .join(landing.typed("finish_status"), "status_id", "left")
        .selectExpr(
            *RACE_ENTRY_KEY,
            "year",
            "race_name",
            "circuit_name",
            "driver_name",
            f"year(date) - year(dob) - int({is_before_birthday}) AS driver_age",
            "constructor_name",
            "qualifying_position",
            "grid",
            "position",
            "points",
            "status",
            "coalesce(n_stops, 0) AS n_stops",
        )
    )
    return write_snapshot(
        wide_df, resolve_output_folder(spark, destination), "results_wide"
    )


def season_points_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's cumulative season points and wins after every race. Sprints add points but not wins."""
    landing = Landing(spark, data_dir)
    race_results_df = landing.current("results").selectExpr(
        *RACE_ENTRY_KEY, "points AS race_points", "position"
    )
    sprint_results_df = landing.current("sprint_results").selectExpr(
        *RACE_ENTRY_KEY, "points AS sprint_points"
    )
    weekends_df = (
        race_results_df.join(sprint_results_df, RACE_ENTRY_KEY, "full")
        .fillna(0, ["race_points", "sprint_points"])
        .selectExpr(
            *RACE_ENTRY_KEY,
            "race_points + sprint_points AS weekend_points",
            "int(position <=> 1) AS won",
        )
        .join(
            landing.typed("races").select("race_id", "year", "date").dropna(), "race_id"
        )
    )

    driver_ids_df = (
        landing.raw("results")
        .select("driver_id")
        .union(landing.raw("sprint_results").select("driver_id"))
    )
    season_window = OrderedGroups(
        ["driver_id", "year"],
        ["date", "race_id"],
        find_hot_keys(driver_ids_df, ["driver_id"]),
    )
    running_totals_df = season_window.annotate(
        weekends_df,
        points_before=sum_before("weekend_points"),
        wins_before=sum_before("won"),
    )
    return running_totals_df.selectExpr(
        *RACE_ENTRY_KEY,
        "year",
        "weekend_points",
        "points_before + weekend_points AS season_points",
        "wins_before + won AS season_wins",
    )


def finish_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by season and finish status, with subtotals, a grand total and each row's share of its parent."""
    landing = Landing(spark, data_dir)
    rollup_df = (
        landing.current("results")
        .groupBy("race_id", "status_id")
        .agg(count("*").alias("n"), count("position").alias("n_placed"))
        .join(landing.race_years(), "race_id", "left")
        .join(landing.typed("finish_status"), "status_id", "left")
        .rollup("year", "status")
        .agg(
            expr("int(grouping(year) + grouping(status)) AS height"),
            expr("sum(n) AS n_entries"),
            expr("sum(n - n_placed) AS n_unplaced"),
        )
    )
    rollup_df = materialize(rollup_df, "status-levels")
    parents_df = rollup_df.selectExpr(
        "height AS parent_height", "year AS parent_year", "n_entries AS parent_entries"
    )
    is_parent = "parent_height = least(height + 1, 2) AND parent_year <=> if(height = 0, year, NULL)"
    return rollup_df.join(parents_df, expr(is_parent)).selectExpr(
        "get(array('status', 'year', 'total'), height) AS level",
        "year",
        "status",
        "n_entries",
        "n_unplaced",
        "n_entries / parent_entries AS share",
    )
