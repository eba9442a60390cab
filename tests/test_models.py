"""Tests for the ML jobs: accuracy on held-out data and absence of target leakage."""

import datetime as dt
import random
import re
import statistics

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import plain_rules
from tests.support.compare import assert_same_rows, tuples
from tests.support.datasets import write_landing


def compute_roc_auc(scores, labels):
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


@pytest.fixture(scope="module")
def lap_estimates(sample):
    return tuples(sample.run("impute_lap_milliseconds"))


@pytest.fixture(scope="module")
def chances(sample):
    return tuples(sample.run("predict_points_finish"))


def test_lap_estimates_beat_race_median_baseline_on_holdout_laps(sample, lap_estimates):
    training_laps_sql = "current_lap_times WHERE milliseconds > 0 AND lap % 10 <> 0"
    medians = dict(
        sample.query(
            f"SELECT race_id, median(milliseconds) FROM {training_laps_sql} GROUP BY race_id"
        )
    )
    holdout = [
        (race_id, actual, predicted)
        for race_id, _, _, actual, predicted in lap_estimates
        if actual and race_id in medians
    ]
    model_error = statistics.median(
        abs(predicted - actual) / actual for _, actual, predicted in holdout
    )
    baseline_error = statistics.median(
        abs(medians[race_id] - actual) / actual for race_id, actual, _ in holdout
    )

    assert len(holdout) > 1000
    assert model_error < 0.5 * baseline_error


def test_lap_estimates_ignore_holdout_durations_and_row_order(
    sample, lap_estimates, tmp_path
):
    def mask_holdout_duration(lap):
        is_holdout = (plain_rules.convert(lap["lap"], "int") or 1) % 10 == 0
        return lap | {"milliseconds": "1", "time": "0.001"} if is_holdout else lap

    laps = [mask_holdout_duration(lap) for lap in reversed(sample.records("lap_times"))]
    masked_dataset = write_landing(
        sample.spark, tmp_path, lap_times=laps, pit_stops=sample.records("pit_stops")
    )

    assert {
        row[:3]: row[4] for row in tuples(masked_dataset.run("impute_lap_milliseconds"))
    } == {row[:3]: row[4] for row in lap_estimates}


def test_estimates_all_missing_and_holdout_laps_and_writes_imputed_table(
    messy, tmp_path
):
    estimates = tuples(messy.run("impute_lap_milliseconds", destination=str(tmp_path)))
    current_laps = messy.query(
        "SELECT race_id, driver_id, lap, if(milliseconds > 0, milliseconds, NULL) FROM current_lap_times"
    )
    written_laps = tuples(
        pq.read_table(
            tmp_path / "lap_times",
            columns=["race_id", "driver_id", "lap", "milliseconds", "is_imputed"],
        )
    )

    assert_same_rows(
        [row[:4] for row in estimates],
        [row for row in current_laps if row[3] is None or row[2] % 10 == 0],
    )
    assert all(0 < row[4] < float("inf") for row in estimates)
    assert_same_rows(
        [(*key, None if is_imputed else ms) for *key, ms, is_imputed in written_laps],
        current_laps,
    )
    assert all(row[3] > 0 for row in written_laps)


def test_driver_without_timed_laps_falls_back_to_race_then_global_estimate(
    spark, tmp_path
):
    laps = [(1, 1, "40000"), (1, 2, None), (2, 1, "160000"), (3, 1, "0")]
    records = [
        {
            "race_id": race_id,
            "driver_id": driver_id,
            "lap": "2",
            "milliseconds": ms,
            "delivered_at": dt.datetime(2024, 1, 1),
        }
        for race_id, driver_id, ms in laps
    ]
    estimates = tuples(
        write_landing(spark, tmp_path, lap_times=records).run("impute_lap_milliseconds")
    )
    assert {row[0]: row[4] for row in estimates} == pytest.approx(
        {1: 40_000, 3: 80_000}, rel=1e-3
    )


def test_points_predictions_beat_grid_baseline_on_holdout_seasons(sample, chances):
    grid_positions = {
        row[:2]: row[2]
        for row in sample.query(
            "SELECT race_id, driver_id, if(grid >= 1, grid, 1e10) FROM current_results"
        )
    }
    labels = [row[3] for row in chances]

    assert compute_roc_auc([row[4] for row in chances], labels) > compute_roc_auc(
        [-grid_positions[row[:2]] for row in chances], labels
    )


def test_points_predictions_do_not_leak_current_or_future_race_outcomes(
    sample, chances, tmp_path
):
    race_ids = [
        race_id
        for (race_id,) in sample.query(
            "SELECT race_id FROM typed_races WHERE year >= 2010 AND date >= '2010-01-01' ORDER BY date"
        )
    ]
    altered_results = [
        row | {"points": "25", "position": "1"} if row["race_id"] in race_ids else row
        for row in reversed(sample.records("results"))
    ]
    altered_dataset = write_landing(
        sample.spark,
        tmp_path,
        results=altered_results,
        **{t: sample.records(t) for t in ("races", "qualifying")},
    )

    expected = {row[:2]: row[4] for row in chances if row[0] == race_ids[0]}
    assert expected
    assert (
        expected.items()
        <= {
            row[:2]: row[4]
            for row in tuples(altered_dataset.run("predict_points_finish"))
        }.items()
    )


@pytest.mark.parametrize(
    "first_year", [-(2**31), 2005], ids=["nothing_to_learn_from", "few_examples"]
)
def test_predicts_probability_for_every_holdout_entry(messy, first_year):
    predictions = tuples(messy.run("predict_points_finish", first_year=first_year))
    expected = messy.query(
        f"""SELECT race_id, driver_id, year, points > 0 FROM current_results JOIN typed_races USING (race_id)
            WHERE points IS NOT NULL AND year >= {first_year}"""
    )
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(0 <= row[4] <= 1 for row in predictions)


def test_flags_only_corrupted_exports_with_expected_signal(spark, tmp_path):
    rng = random.Random(6)

    def make_laps_csv(count, time="1:38.109", milliseconds="98109"):
        lines = [
            f"1,1,{lap},1,{time},{rng.choice([milliseconds] * 30 + [''])}"
            for lap in range(count)
        ]
        return "\n".join(["raceId,driverId,lap,position,time,milliseconds", *lines])

    # Synthetic anomalies keyed by expected signal, one for each of the first four feeds.
    anomalies = {
        "log_shrinkage": ("lap_times.csv", make_laps_csv(20)),
        "filled_share": ("lap_times.csv", make_laps_csv(150, milliseconds="\\N")),
        "numeric_share": ("lap_times.csv", make_laps_csv(150, time="98.109")),
        "file_present": ("readme.txt", "nothing today"),
    }
    exports = {
        (feed, day): ("lap_times.csv", make_laps_csv(rng.randint(90, 110) + 20 * day))
        for feed in range(20)
        for day in (1, 2)
    }
    exports |= {
        (feed, 1 if signal == "file_present" else 2): anomalies[signal]
        for feed, signal in enumerate(anomalies)
    }
    files = [
        {
            "file_id": file_id,
            "feed": str(feed),
            "export_date": dt.date(2024, 1, day),
            "path": path,
            "content": content,
        }
        for file_id, ((feed, day), (path, content)) in enumerate(exports.items())
    ]

    scored_df = write_landing(spark, tmp_path, csv_files=files).run(
        "flag_unusual_exports"
    )

    assert scored_df.count() == len(exports)
    flagged_df = scored_df.filter("flagged").select("feed", "suspect_tables", "signal")
    assert_same_rows(
        flagged_df,
        [(str(feed), "lap_times", signal) for feed, signal in enumerate(anomalies)],
    )


@pytest.mark.parametrize(
    ("n_exports", "emptied"), [(4, "results"), (6, "results"), (4, "weather")]
)
def test_flags_emptied_declared_or_undeclared_table_with_few_exports(
    spark, tmp_path, n_exports, emptied
):
    files = [
        {
            "file_id": 2 * day + i,
            "feed": "f",
            "export_date": dt.date(2024, 1, day),
            "path": f"{table}.csv",
            "content": "raceId,points\n"
            + "1,2\n" * (0 if (day, table) == (n_exports, emptied) else 500),
        }
        for day in range(1, n_exports + 1)
        for i, table in enumerate(["results", "weather"])
    ]
    scored_df = (
        write_landing(spark, tmp_path, csv_files=files)
        .run("flag_unusual_exports")
        .orderBy("export_date")
    )
    assert tuples(scored_df.select("flagged", "suspect_tables")) == [(False, "")] * (
        n_exports - 1
    ) + [(True, emptied)]


def test_flags_only_severe_corruption_and_row_loss_in_noisy_data(sample, tmp_path):
    files = sample.records("csv_files")
    corrupted_export = files[0]["feed"], files[0]["export_date"]
    # Simulate corruption: in one export, replace every integer between two commas with the null marker.
    for file in files:
        if (file["feed"], file["export_date"]) == corrupted_export:
            file["content"] = re.sub(r"(?<=,)\d+(?=,)", r"\\N", file["content"])

    scored_rows = (
        write_landing(sample.spark, tmp_path, csv_files=files)
        .run("flag_unusual_exports")
        .collect()
    )

    row_loss_exports = sample.query(
        """SELECT feed, export_date
           FROM (SELECT DISTINCT feed, export_date, table_name FROM csv_files, (SELECT table_name FROM table_files))
           LEFT JOIN file_totals USING (feed, export_date, table_name)
           QUALIFY coalesce(n_rows, 0) < lag(n_rows) OVER (PARTITION BY feed, table_name ORDER BY export_date) / 2"""
    )
    assert max(scored_rows, key=lambda row: row.score)[:2] == corrupted_export
    assert {row[:2] for row in scored_rows if row.flagged} == {
        corrupted_export,
        *row_loss_exports,
    }
