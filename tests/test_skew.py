"""Tests that skew handling preserves results and distributes hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import median, spark_partition_id

from lapledger import crosscheck
from lapledger.operators import ordered, skew
from lapledger.runtime.session import create_literal_df
from tests.support.compare import assert_same_rows, tuples
from tests.support.datasets import fork_session


@pytest.fixture(scope="module")
def rows(awkward_spark):
    """Return a skewed DataFrame (about two thirds key 0) with auto-broadcast and AQE partition coalescing disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    rng = random.Random(4)
    records = [
        (
            rng.choice([0, 0, rng.randint(1, 40)]),
            place,
            rng.randint(1, 4),
            None if 100 < place < 400 else rng.randint(-9, 9),
        )
        for place in range(600)
    ]
    session = fork_session(awkward_spark, settings)
    return create_literal_df(
        session, records, "key int, place int, tier int, value int"
    ).repartition(8)


def largest_task_share(df):
    sizes = Counter(
        partition_id
        for key, partition_id in tuples(df.select("key", spark_partition_id()))
        if key == 0
    )
    return max(sizes.values()) / sizes.total()


def test_only_keys_above_threshold_are_hot(rows):
    hot_keys = skew.find_hot_keys(rows, ["key"], above=100)
    assert tuples(hot_keys.keys) == [(0,)]
    assert not hot_keys.narrow(rows, ["key", "place"])
    assert not skew.find_hot_keys(rows, ["key"], above=600)


def test_default_hot_key_threshold_requires_large_count_and_partition_skew(spark):
    def detect_hot_keys(n_rows, n_with_key):
        df = spark.range(n_rows).selectExpr(
            f"if(id < {n_with_key}, -1, id % 1000) AS key"
        )
        return skew.find_hot_keys(df, ["key"])

    assert detect_hot_keys(600_000, 200_000)
    assert not detect_hot_keys(2_000_000, 200_000)
    assert not detect_hot_keys(600, 200)


def test_range_bucketed_windows_match_standard_windows(rows):
    groups = ordered.OrderedGroups(
        ["key"], ["place"], skew.find_hot_keys(rows, ["key"])
    )
    measures = [
        ordered.sum_before,
        ordered.group_sum,
        ordered.min_before,
        ordered.previous,
        ordered.following,
    ]
    result_df = groups.annotate(
        rows, **{f"m{i}": measure("value") for i, measure in enumerate(measures)}
    )

    records, expected = sorted(tuples(rows)), []
    for row in records:
        group = [
            (place, value)
            for key, place, _, value in records
            if key == row[0] and value is not None
        ]
        before = [v for place, v in group if place < row[1]]
        after = [v for place, v in group if place > row[1]]
        total = sum(value for _, value in group) if group else None
        expected.append(
            (
                *row,
                sum(before),
                total,
                min(before, default=None),
                [None, *before][-1],
                [*after, None][0],
            )
        )
    assert_same_rows(result_df, expected)
    assert largest_task_share(result_df) < 0.6


def test_ties_share_rank_across_range_buckets(rows):
    groups = ordered.OrderedGroups(
        ["key"], ["tier", "place"], skew.find_hot_keys(rows, ["key"])
    )
    expected_df = rows.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY tier) - 1"
    )
    assert_same_rows(groups.sum_below(rows, "n_lower", "1"), expected_df)


def test_mark_middle_yields_exact_median(rows):
    groups = ordered.OrderedGroups(
        ["key"], ["value", "place"], skew.find_hot_keys(rows, ["key"])
    )
    assert_same_rows(
        groups.mark_middle(rows).groupBy("key").avg("middle"),
        rows.groupBy("key").agg(median("value")),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_lookup_matches_join_and_distributes_hot_key(rows, how):
    lookup_df = create_literal_df(
        rows.sparkSession,
        [(key, str(key)) for key in range(20)],
        "key int, name string",
    )
    result_df = skew.skew_aware_lookup(
        rows, lookup_df, skew.find_hot_keys(rows, ["key"]), how
    )

    assert_same_rows(result_df, rows.join(lookup_df, "key", how))
    assert (
        largest_task_share(result_df)
        < 0.6
        < largest_task_share(rows.join(lookup_df, "key", how))
    )


def test_results_are_unchanged_when_hot_keys_exceed_limit(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    hot_keys = skew.find_hot_keys(rows, ["key"], above=1)
    lookup_df = create_literal_df(
        rows.sparkSession,
        [(key, str(key)) for key in range(20)],
        "key int, name string",
    )
    ranked_df = ordered.OrderedGroups(["key"], ["tier", "place"], hot_keys).sum_below(
        rows, "n_lower", "1"
    )

    assert len(detected_keys := tuples(hot_keys.keys)) == 2 and (0,) in detected_keys
    assert_same_rows(
        skew.skew_aware_lookup(rows, lookup_df, hot_keys, "left"),
        rows.join(lookup_df, "key", "left"),
    )
    assert_same_rows(
        ranked_df,
        rows.selectExpr("*", "rank() OVER (PARTITION BY key ORDER BY tier) - 1"),
    )


def test_tiled_qualifying_duels_match_reference_query(messy):
    expected = messy.duck.sql(
        crosscheck.load_statements()["teammate_qualifying_duels"]
    ).fetchall()
    assert_same_rows(
        messy.run("teammate_qualifying_duels", max_paired_team=3), expected
    )
