"""Entity resolution for drivers registered under multiple driver ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lapledger.functions.conversions import ascii_lower, trim_whitespace
from lapledger.operators.graphs import connected_components
from lapledger.operators.skew import find_hot_keys, skew_aware_lookup
from lapledger.runtime.scratch import materialize
from lapledger.sources.landed import Landing


def _normalize_expr(cell: str) -> str:
    return f"nullif({ascii_lower(trim_whitespace(cell))}, '') AS {cell}"


def build_match_edges(drivers_df: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` between typed driver records with the same URL, or the same name and date of birth.

    Each record is linked only to the lowest id that shares its match key, so n duplicates produce n - 1 edges.
    """
    # Prefix the forename's length so "a b" + "c" doesn't collide with "a" + "b c". Any null part makes the key null.
    name_key_expr = "concat('name ', length(forename), ' ', forename, ' ', surname, ' ', string(dob))"
    match_keys_df = (
        drivers_df.selectExpr(
            "driver_id", "dob", *map(_normalize_expr, ["url", "forename", "surname"])
        )
        .selectExpr(
            "driver_id AS a",
            f"explode(array(concat('url ', url), {name_key_expr})) AS clue",
        )
        .dropna()
    )
    match_keys_df = materialize(match_keys_df, "clues")
    duplicate_keys_df = (
        match_keys_df.groupBy("clue")
        .agg(F.min("a").alias("b"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        skew_aware_lookup(
            match_keys_df, duplicate_keys_df, find_hot_keys(match_keys_df, ["clue"])
        )
        .filter("a <> b")
        .select("a", "b")
    )


def driver_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster driver records that refer to the same person, using connected components to follow transitive matches."""
    drivers_df = Landing(spark, data_dir).typed("drivers")
    components_df = materialize(
        connected_components(build_match_edges(drivers_df)).toDF(
            "driver_id", "component"
        ),
        "clusters",
    )
    cluster_stats_df = components_df.groupBy("component").agg(
        F.min("driver_id").alias("lowest_id"), count("*").alias("n_records")
    )
    clustered_df = skew_aware_lookup(
        components_df, cluster_stats_df, find_hot_keys(components_df, ["component"])
    )
    return drivers_df.join(clustered_df, "driver_id", "left").selectExpr(
        "driver_id",
        "coalesce(lowest_id, driver_id) AS cluster_id",
        "coalesce(n_records, 1) AS cluster_size",
    )
