"""Tests for connected components and PageRank, checked against textbook reference results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from lapledger.operators.graphs import connected_components
from lapledger.runtime.session import create_literal_df
from tests.support.compare import assert_same_rows, tuples


def test_long_chains_stars_and_self_loops_each_form_one_component(spark):
    shuffled_nodes = random.Random(5).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_nodes),
        *((-1, leaf) for leaf in range(-99, -1)),
        (500, 500),
    ]

    nodes_by_component = defaultdict(set)
    for node, component in tuples(
        connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component[component].add(node)

    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(-99, 0)),
        set(range(300)),
        {500},
        set(shuffled_nodes),
    ]


def reference_ratings(dataset, iterations):
    edges = dataset.query("""SELECT a.driver_id AS loser, b.driver_id AS winner
           FROM current_results a JOIN current_results b USING (race_id, constructor_id)
           WHERE a.position > b.position""")
    losses = Counter(loser for loser, _ in edges)
    wins = Counter(winner for _, winner in edges)
    drivers = {*losses, *wins}
    scores = dict.fromkeys(drivers, 1 / len(drivers))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            drivers,
            sum(scores[driver] for driver in drivers if not losses[driver])
            / len(drivers),
        )
        for loser, winner in edges:
            contributions[winner] += scores[loser] / losses[loser]
        scores = {
            driver: 0.15 / len(drivers) + 0.85 * contributions[driver]
            for driver in drivers
        }
    return [
        (driver, wins[driver], losses[driver], scores[driver]) for driver in drivers
    ]


def test_teammate_strength_rank(sample):
    ratings = tuples(sample.run("teammate_strength_rank"))
    assert_same_rows(ratings, reference_ratings(sample, 20))
    assert sum(row[-1] for row in ratings) == pytest.approx(1)


def test_running_sums_for_large_teams_match_pairwise_reference(messy):
    assert_same_rows(
        messy.run("teammate_strength_rank", iterations=3, max_paired_team=2),
        reference_ratings(messy, 3),
    )
