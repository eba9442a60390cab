"""Reports that compare teams with each other and drivers with their teammates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, xxhash64

from lapledger.catalog import RACE_ENTRY_KEY
from lapledger.functions.casts import cast_span
from lapledger.operators.graphs import pagerank
from lapledger.operators.membership import BloomFilter
from lapledger.operators.ordered import OrderedGroups, group_sum
from lapledger.operators.skew import HotKeys, find_hot_keys, skew_aware_lookup
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import get_shuffle_partitions, run_concurrently
from lapledger.sources.landed import Landing

# Identifies a team within a race.
TEAM_KEY = ["race_id", "constructor_id"]

QUALIFYING_SESSIONS = ["q1", "q2", "q3"]

# Teams with up to this many cars use a plain self-join. Larger teams are processed across multiple tasks.
MAX_SMALL_TEAM_SIZE = 32


def pit_stop_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each season by their exact median pit stop duration. Ties share a rank."""
    landing = Landing(spark, data_dir)
    stops_df = materialize(
        landing.current("pit_stops")
        .select(*RACE_ENTRY_KEY, "stop", "milliseconds")
        .filter("milliseconds > 0")
        .join(
            landing.current("results")
            .select(*RACE_ENTRY_KEY, "constructor_id")
            .dropna(),
            RACE_ENTRY_KEY,
        )
        .join(landing.race_years().dropna(), "race_id"),
        "team-stops",
    )
    hot_years = find_hot_keys(stops_df, ["year"])
    season_team_key = ["year", "constructor_id"]
    team_stats_df = (
        OrderedGroups(
            season_team_key,
            ["milliseconds", *RACE_ENTRY_KEY, "stop"],
            hot_years.narrow(stops_df, season_team_key),
        )
        .mark_middle(stops_df)
        .groupBy(*season_team_key)
        .agg(
            count("*").alias("n_stops"),
            F.min("milliseconds").alias("best_ms"),
            avg("middle").alias("median_ms"),
        )
    )
    ranked_df = OrderedGroups(
        ["year"], ["median_ms", "constructor_id"], hot_years
    ).sum_below(team_stats_df, "n_quicker", "1")
    return ranked_df.selectExpr(
        *season_team_key,
        "n_stops",
        "best_ms",
        "median_ms",
        "int(n_quicker + 1) AS season_rank",
    )


def _build_join_side(entries: DataFrame, alias: str, *extra_exprs: str) -> DataFrame:
    return entries.selectExpr(
        *TEAM_KEY, f"struct(* EXCEPT ({', '.join(TEAM_KEY)})) AS {alias}", *extra_exprs
    )


def _pair_teammates(entries: DataFrame) -> DataFrame:
    """Self-join small teams into pairs of entry structs ``a`` and ``b``, where ``b`` has the higher ``driver_id``."""
    return (
        _build_join_side(entries, "a")
        .join(_build_join_side(entries, "b"), TEAM_KEY)
        .filter("a.driver_id < b.driver_id")
        .select("a", "b")
    )


def _pair_teammates_tiled(entries: DataFrame) -> DataFrame:
    """Like :func:`_pair_teammates`, but split the self-join into a grid of tiles to spread large teams across tasks."""
    grid_size = 2 * math.isqrt(get_shuffle_partitions(entries.sparkSession))
    bucket_expr = f"pmod(hash(driver_id), {grid_size})"
    all_buckets_expr = f"explode(sequence(0, {grid_size - 1}))"
    tile_key = [*TEAM_KEY, "tile_a", "tile_b"]
    # Set the partition count explicitly, since Spark would size partitions by the small input, not the large output.
    left_df = _build_join_side(
        entries, "a", f"{bucket_expr} AS tile_a", f"{all_buckets_expr} AS tile_b"
    ).repartition(grid_size * grid_size, *tile_key)
    right_df = _build_join_side(
        entries, "b", f"{all_buckets_expr} AS tile_a", f"{bucket_expr} AS tile_b"
    ).hint("merge")
    return (
        left_df.join(right_df, tile_key)
        .filter("a.driver_id < b.driver_id")
        .select("a", "b")
    )


def _pair_all_teammates(entries: DataFrame, large_teams_df: DataFrame) -> DataFrame:
    """Pair all teammates, tiling any number of large teams. Bloom filter false positives yield the same pairs."""
    if large_teams_df.isEmpty():
        return _pair_teammates(entries)
    team_hash = xxhash64(*TEAM_KEY)
    bloom_filter = BloomFilter(large_teams_df, team_hash)
    return _pair_teammates(bloom_filter.absent(entries, team_hash)).union(
        _pair_teammates_tiled(bloom_filter.possible(entries, team_hash))
    )


def teammate_qualifying_duels(
    spark: SparkSession, data_dir: str, max_paired_team: int = MAX_SMALL_TEAM_SIZE
) -> DataFrame:
    """Compute the head-to-head qualifying record and mean time gap for each pair of teammates.

    The gap comes from the last of the three sessions in which both drivers set a time. The output has one row
    per pair of teammates, so the pairwise join can be distributed but not avoided.
    """
    landing = Landing(spark, data_dir)
    entries = (
        landing.current("qualifying")
        .dropna(subset=["constructor_id", "position"])
        .select(
            *TEAM_KEY,
            "driver_id",
            "position",
            *(cast_span(session).alias(session) for session in QUALIFYING_SESSIONS),
        )
    )
    team_sizes_df = (
        landing.raw("qualifying").select(*TEAM_KEY).dropna().groupBy(*TEAM_KEY).count()
    )
    pairs_df = _pair_all_teammates(
        entries,
        materialize(
            team_sizes_df.filter(col("count") > max_paired_team), "large-teams"
        ),
    )

    gap_exprs = ", ".join(
        f"a.{session} - b.{session}" for session in reversed(QUALIFYING_SESSIONS)
    )
    return pairs_df.groupBy(
        expr("a.driver_id AS driver_a"), expr("b.driver_id AS driver_b")
    ).agg(
        expr("count(*) AS n_duels"),
        expr("count_if(a.position < b.position) AS a_ahead"),
        expr("count_if(b.position < a.position) AS b_ahead"),
        expr(f"avg(coalesce({gap_exprs})) AS mean_gap_ms"),
    )


def _add_sum_behind(
    entries: DataFrame, hot_teams: HotKeys, output_col: str, value_expr: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_expr`` over the teammates who finished behind each entry."""
    reversed_df = entries.selectExpr("*", "-bigint(position) AS reversed")
    return (
        OrderedGroups(TEAM_KEY, ["reversed", "node"], hot_teams)
        .sum_below(reversed_df, output_col, value_expr)
        .drop("reversed")
    )


def _get_contested_entries(results_df: DataFrame, hot_teams: HotKeys) -> DataFrame:
    """Return classified entries with a teammate ahead (``n_ahead``) or behind (``n_behind``). ``node`` is the driver ID."""
    classified_df = results_df.selectExpr(
        *TEAM_KEY, "driver_id AS node", "position"
    ).dropna()
    team_window = OrderedGroups(TEAM_KEY, ["position", "node"], hot_teams)
    ranked_df = team_window.sum_below(
        team_window.annotate(classified_df, team_size=group_sum("1")), "n_ahead", "1"
    )
    return _add_sum_behind(ranked_df, hot_teams, "n_behind", "1").filter(
        "n_ahead + n_behind > 0"
    )


def _compute_loss_shares(entries: DataFrame, win_loss_df: DataFrame) -> DataFrame:
    """Compute edge weights for small teams: the ``share`` of each ``node``'s total losses that went to each ``winner``."""
    pairs_df = _pair_teammates(
        entries.selectExpr(*TEAM_KEY, "node AS driver_id", "position")
    ).filter("a.position <> b.position")
    loser = expr("if(a.position > b.position, a.driver_id, b.driver_id) AS node")
    winner = expr("if(a.position > b.position, b.driver_id, a.driver_id) AS winner")
    loss_counts_df = pairs_df.groupBy(loser, winner).count()
    return loss_counts_df.join(win_loss_df, "node").selectExpr(
        "node", "winner", "count / losses AS share"
    )


def teammate_strength_rank(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 20,
    damping: float = 0.85,
    max_paired_team: int = MAX_SMALL_TEAM_SIZE,
) -> DataFrame:
    """Rate drivers across eras with PageRank, propagating each driver's score to the teammates who finished ahead.

    Small teams are expanded into explicit edges between drivers. In large teams, each driver instead receives a running
    sum of the per-loss contributions of the teammates behind, so the work scales with entries rather than pairs.
    """
    landing = Landing(spark, data_dir)
    raw_df = landing.raw("results")
    hot_teams = find_hot_keys(raw_df, ["race_id"]).narrow(raw_df, TEAM_KEY)
    entries = materialize(
        _get_contested_entries(landing.current("results"), hot_teams), "team-entries"
    )
    win_loss_df = entries.groupBy("node").agg(
        F.sum("n_behind").alias("wins"), F.sum("n_ahead").alias("losses")
    )
    win_loss_df = materialize(win_loss_df, "driver-records")

    is_small_team = col("team_size") <= max_paired_team
    large_team_entries_df = entries.filter(~is_small_team)
    edges_df, hot_nodes, all_teams_small = run_concurrently(
        spark,
        lambda: materialize(
            _compute_loss_shares(entries.filter(is_small_team), win_loss_df), "defeats"
        ),
        lambda: find_hot_keys(entries, ["node"]),
        large_team_entries_df.isEmpty,
    )

    def propagate_mass(mass_df: DataFrame) -> DataFrame:
        edge_contribs_df = skew_aware_lookup(edges_df, mass_df, hot_nodes).selectExpr(
            "winner AS node", "mass * share AS mass"
        )
        if all_teams_small:
            return edge_contribs_df
        mass_per_loss_df = mass_df.join(
            win_loss_df.filter("losses > 0"), "node"
        ).selectExpr("node", "mass / losses AS per_defeat")
        weighted_entries_df = skew_aware_lookup(
            large_team_entries_df, mass_per_loss_df, hot_nodes, "left"
        )
        large_team_contribs_df = _add_sum_behind(
            weighted_entries_df, hot_teams, "mass", "coalesce(per_defeat, 0)"
        )
        return edge_contribs_df.union(large_team_contribs_df.select("node", "mass"))

    # Iterations can share a job only if each references the previous result once; otherwise the plan doubles each time.
    scores_df = pagerank(
        win_loss_df,
        propagate_mass,
        iterations,
        damping,
        hops_per_job=5 if all_teams_small and not hot_nodes else 1,
    )
    return win_loss_df.join(scores_df, "node").withColumnRenamed("node", "driver_id")
