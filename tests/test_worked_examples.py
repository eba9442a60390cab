"""Test reports on small synthetic datasets against hand-computed results."""

import datetime as dt

import pytest

from tests.support.compare import assert_same_rows
from tests.support.datasets import write_landing


def build_raw_records(columns, *rows):
    """Build raw records, casting non-null, non-ID values to strings. Only event tables use ``delivered_at``."""
    row_items = (zip(columns.split(), row, strict=True) for row in rows)
    records = (
        {
            column: value if value is None or column.endswith("_id") else str(value)
            for column, value in items
        }
        for items in row_items
    )
    return [record | {"delivered_at": dt.datetime(2024, 1, 1)} for record in records]


def files(*rows):
    return [
        {
            "file_id": file_id,
            "feed": feed,
            "export_date": dt.date(2024, 1, day),
            "path": f"{table}.csv",
            "content": content,
        }
        for file_id, (feed, day, table, content) in enumerate(rows)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: write_landing(
        spark, tmp_path / job_name, **tables
    ).run(job_name)


def test_export_diff_ignores_formatting_and_compares_consecutive_exports(run):
    exports = files(
        ("f", 1, "results", "resultId,points\n1,5\n2,1\n3,0"),
        ("f", 2, "results", "points,resultId\n9,1\n5.0,001\n2,2\n7,\\N"),
        ("f", 3, "seasons", "year"),
        ("f", 4, "results", "resultId,grid,points\n1,3,6\n2,,2\n4,,"),
    )
    actual_df = run("export_diff", csv_files=exports)
    assert_same_rows(
        actual_df.selectExpr(
            "day(previous_date)", "result_id", "change", "changed_columns"
        ),
        [
            (1, 2, "changed", "points"),
            (1, 3, "removed", None),
            (2, 1, "changed", "grid,points"),
            (2, 4, "added", None),
        ],
    )


def test_constructor_points_mismatch_requires_both_values_non_null(run):
    constructor_header = "constructorResultsId,raceId,constructorId,points\n"
    results_header = "resultId,raceId,constructorId,points\n"
    exports = files(
        (
            "f",
            1,
            "constructor_results",
            constructor_header + "1,1,1,14\n2,1,2,5\n3,1,3,2\n4,1,4,1",
        ),
        (
            "f",
            1,
            "results",
            results_header + "1,1,1,8\n1,1,1,8\n2,1,1,6\n3,1,2,4\n4,1,3,\\N\n5,1,5,3",
        ),
        ("no results file", 1, "constructor_results", constructor_header + "1,1,1,9"),
    )
    expected = [
        ("f", 1, 2, 5.0, 4.0, "points"),
        ("f", 1, 3, 2.0, None, "not_comparable"),
        ("f", 1, 4, 1.0, None, "no_results"),
        ("f", 1, 5, None, 3.0, "not_stated"),
        ("no results file", 1, 1, 9.0, None, "not_comparable"),
    ]
    assert_same_rows(run("reconcile_constructor_points", csv_files=exports), expected)


def test_standings_are_reconciled_against_cumulative_results_per_round(run):
    exports = files(
        ("f", 1, "races", "raceId,year,round\n1,2000,1\n2,2000,2"),
        (
            "f",
            1,
            "results",
            "resultId,raceId,driverId,points,position\n1,1,7,10,1\n2,2,7,1,9\n2,2,7,6,2",
        ),
        ("f", 1, "sprint_results", "resultId,raceId,driverId,points\n1,2,7,3"),
        (
            "f",
            1,
            "driver_standings",
            "raceId,driverId,points,wins\n1,7,10,1\n2,7,16,1\n2,7,19,2\n2,7,11,1\n2,8,0,0",
        ),
    )
    expected_findings = [
        "agrees",
        "sprints_omitted",
        "wins_differ",
        "points_differ",
        "unchecked",
    ]
    actual_df = run("reconcile_standings", csv_files=exports).select(
        "row_no", "finding"
    )
    assert_same_rows(actual_df, enumerate(expected_findings, start=1))


def test_suggested_types_preserve_codes_and_leading_zeros(run):
    results = build_raw_records(
        "position_text grid time",
        *((position, 1, "1:38.109") for position in [*range(1, 20), "R"]),
    )
    drivers = build_raw_records(
        "number", *((number,) for number in ["007", *range(10, 29)])
    )
    actual_df = run("suggest_column_types", results=results, drivers=drivers).select(
        "column_name", "suggested_type"
    )
    assert_same_rows(
        actual_df,
        [
            ("position_text", "string"),
            ("grid", "int"),
            ("time", "span"),
            ("number", "string"),
        ],
    )


def test_overtakes_exclude_pit_stops_and_tied_positions(run):
    positions_by_driver = {1: (1, 4), 2: (2, 2), 3: (3, 2), 4: (4, 1)}
    laps = [
        (1, driver_id, lap, position)
        for driver_id, positions in positions_by_driver.items()
        for lap, position in enumerate(positions, start=1)
    ]
    actual_df = run(
        "on_track_overtakes",
        lap_times=build_raw_records("race_id driver_id lap position", *laps),
        pit_stops=build_raw_records("race_id driver_id stop lap", (1, 1, 1, 2)),
    )
    assert_same_rows(actual_df, [(1, 2, 1, 0, 1), (1, 3, 1, 0, 1), (1, 4, 1, 2, 0)])


def test_null_points_end_streak_and_undated_races_count_only_in_totals(run):
    races = build_raw_records(
        "race_id date", *((day, f"2000-01-0{day}") for day in range(1, 5))
    )
    results = [
        (1, 1, 2, 6),
        (2, 1, 5, None),
        (3, 1, 1, 10),
        (4, 1, 4, 3),
        (9, 1, 1, 10),
        (9, 2, 8, 0),
        (9, 3, 9, 0),
    ]
    actual_df = run(
        "driver_career_records",
        races=races,
        results=build_raw_records("race_id driver_id position points", *results),
    )
    expected_winner = (
        1,
        5,
        2,
        3,
        29.0,
        0,
        1,
        dt.date(2000, 1, 1),
        dt.date(2000, 1, 4),
        3,
        2,
    )
    assert_same_rows(
        actual_df,
        [
            expected_winner,
            *(
                (driver_id, 1, 0, 0, 0.0, 0, 2, None, None, None, 0)
                for driver_id in (2, 3)
            ),
        ],
    )


LAP_COLUMNS = "race_id driver_id lap milliseconds"


def test_gap_to_leader_stops_at_missing_or_untimed_lap_and_breaks_ties_by_driver_id(
    run,
):
    laps = [
        (1, 1, 1, 100),
        (1, 1, 2, 110),
        (1, 1, 4, 90),
        (1, 2, 1, 100),
        (1, 2, 2, 95),
    ]
    laps += [(1, 3, 1, 107), (1, 3, 2, 0), (1, 3, 3, 80), (1, 4, 2, 50)]
    assert_same_rows(
        run("gap_to_leader", lap_times=build_raw_records(LAP_COLUMNS, *laps)).drop(
            "race_id"
        ),
        [
            (1, 1, 100, 0, None),
            (2, 1, 100, 0, 0),
            (3, 1, 107, 7, 7),
            (2, 2, 195, 0, None),
            (1, 2, 210, 15, 15),
        ],
    )


def test_pit_stop_lap_ends_stint_and_is_excluded_from_pace(run):
    laps = (
        (1, 1, lap, lap_ms)
        for lap, lap_ms in enumerate([120, 100, 103, 140, 98, 150, None], start=1)
    )
    stops = build_raw_records(
        "race_id driver_id stop lap",
        (1, 1, 1, 4),
        (1, 1, 2, 4),
        (1, 1, 3, 6),
        (1, 1, 4, None),
    )
    assert_same_rows(
        run(
            "stint_pace",
            lap_times=build_raw_records(LAP_COLUMNS, *laps),
            pit_stops=stops,
        ).drop("race_id", "driver_id"),
        [(1, 1, 4, 4, 101.5, 3.0), (2, 5, 6, 2, 98.0, None), (3, 7, 7, 1, None, None)],
    )


def test_constructors_with_equal_median_stop_duration_share_rank(run):
    stops = [
        (1, 1, 1, 20),
        (1, 1, 2, 30),
        (1, 2, 1, 25),
        (1, 2, 2, 0),
        (1, 3, 1, 900),
        (1, 4, 1, 5),
    ]
    actual_df = run(
        "pit_stop_ranking",
        pit_stops=build_raw_records("race_id driver_id stop milliseconds", *stops),
        results=build_raw_records(
            "race_id driver_id constructor_id",
            (1, 1, 10),
            (1, 2, 20),
            (1, 3, 30),
            (1, 4, None),
        ),
        races=build_raw_records("race_id year", (1, 2000)),
    )
    assert_same_rows(
        actual_df,
        [
            (2000, 10, 2, 20, 25.0, 1),
            (2000, 20, 1, 25, 25.0, 1),
            (2000, 30, 1, 900, 900.0, 3),
        ],
    )


def test_tied_lap_time_does_not_set_new_record(run):
    races = build_raw_records(
        "race_id circuit_id date",
        *((day, 5, f"2000-01-0{day}") for day in (1, 2, 4)),
        (9, 5, "soon"),
    )
    laps = build_raw_records(
        LAP_COLUMNS,
        (1, 1, 3, 100),
        (1, 2, 2, 100),
        (2, 1, 1, 100),
        (4, 8, 1, 93),
        (4, 7, 1, 93),
        (9, 1, 1, 1),
    )
    assert_same_rows(
        run("circuit_lap_records", races=races, lap_times=laps),
        [
            (5, 1, dt.date(2000, 1, 1), 2, 2, 100, None, 3),
            (5, 4, dt.date(2000, 1, 4), 7, 1, 93, 7, None),
        ],
    )


def test_season_points_accumulate_by_date_and_truncate_fractional_sprint_points(run):
    columns = "race_id driver_id position points"
    races = [
        (1, 2000, "2000-06-01"),
        (2, 2000, "2000-05-01"),
        (3, 2001, "2001-05-01"),
        (4, 2001, None),
    ]
    actual_df = run(
        "season_points_progress",
        races=build_raw_records("race_id year date", *races),
        results=build_raw_records(
            columns, (1, 7, 1, 12.5), (3, 7, 4, None), (4, 7, 1, 25)
        ),
        sprint_results=build_raw_records(columns, (1, 7, 2, 1.5), (2, 7, 1, 3)),
    )
    assert_same_rows(
        actual_df,
        [
            (2, 7, 2000, 3.0, 3.0, 0),
            (1, 7, 2000, 13.5, 16.5, 1),
            (3, 7, 2001, 0.0, 0.0, 0),
        ],
    )


def test_teammates_are_compared_in_last_session_where_both_set_a_time(run):
    rows = [
        (1, 1, 5, 1, "1:30.0", "1:29.0"),
        (1, 2, 5, 2, "1:30.5", " 1:29.25 "),
        (1, 3, 5, 2, "1:31", "\\N"),
    ]
    rows += [
        (1, 4, 6, 4, "1:32", None),
        (1, 5, 6, 3, None, None),
        (1, 6, 6, None, "1:20", None),
    ]
    qualifying = build_raw_records(
        "race_id driver_id constructor_id position q1 q2", *rows
    )
    assert_same_rows(
        run("teammate_qualifying_duels", qualifying=qualifying),
        [
            (1, 2, 1, 1, 0, -250.0),
            (1, 3, 1, 1, 0, -1000.0),
            (2, 3, 1, 0, 0, -500.0),
            (4, 5, 1, 0, 1, None),
        ],
    )


def test_rollup_distinguishes_null_years_and_statuses_from_totals(run):
    results = [(1, 1, 1, 1), (1, 2, 2, 2), (1, 3, 99, None), (9, 1, 1, "\\N")]
    actual_df = run(
        "finish_status_rollup",
        results=build_raw_records("race_id driver_id status_id position", *results),
        races=build_raw_records("race_id year", (1, 2000)),
        finish_status=build_raw_records(
            "status_id status", (1, "Finished"), (2, "Finished")
        ),
    )
    expected_statuses = [
        (2000, "Finished", 2, 0, 2 / 3),
        (2000, None, 1, 1, 1 / 3),
        (None, "Finished", 1, 1, 1.0),
    ]
    expected_totals = [
        ("year", 2000, None, 3, 1, 0.75),
        ("year", None, None, 1, 1, 0.25),
        ("total", None, None, 4, 2, 1.0),
    ]
    assert_same_rows(
        actual_df, [*(("status", *row) for row in expected_statuses), *expected_totals]
    )


def test_reports_only_mismatched_or_missing_durations(run):
    laps = [
        (1, "1:38.109", 98109),
        (2, "1:38", 98001),
        (3, "1:75.000", 5),
        (4, "\\N", None),
    ]
    actual_df = run(
        "recover_durations",
        lap_times=build_raw_records("lap time milliseconds", *laps),
        pit_stops=build_raw_records("stop duration milliseconds", (1, " 26.9", "\\N")),
    )
    expected = [
        ("lap_times", 2, "1:38", 98000, 98001, "mismatch", 98001),
        ("lap_times", 3, "1:75.000", None, 5, "bad_text", 5),
        ("lap_times", 4, "\\N", None, None, "unknown", None),
        ("pit_stops", 1, " 26.9", 26900, None, "recovered", 26900),
    ]
    assert_same_rows(actual_df.drop("race_id", "driver_id"), expected)


def test_stop_rolls_over_to_next_day_only_if_more_than_twelve_hours_before_start(run):
    stops = (
        (1, 1, stop, time_of_day)
        for stop, time_of_day in enumerate(
            ["23:30:00.5", "0:10", "11:00", "1:38.109"], start=1
        )
    )
    actual_df = run(
        "anchor_pit_stop_times",
        races=build_raw_records("race_id date time", (1, "2000-12-31", "23:00")),
        pit_stops=build_raw_records("race_id driver_id stop time", *stops),
    )
    expected = [
        (1, "2000-12-31 23:30:00.5", 1800.5),
        (2, "2001-01-01 00:10:00", 4200.0),
    ]
    expected += [(3, "2000-12-31 11:00:00", -43200.0), (4, None, None)]
    assert_same_rows(
        actual_df.selectExpr("stop", "string(stopped_at)", "seconds_after_start"),
        expected,
    )


def test_missing_session_time_does_not_default_to_midnight(run):
    race = (1, "2000-03-05", "14:00", "2000-03-03", "\\N", "2000-02-30", "15:00", "\\N")
    races = build_raw_records(
        "race_id date time fp1_date fp1_time quali_date quali_time sprint_date", race
    )
    expected = [
        (1, "fp1", dt.date(2000, 3, 3), None, 2),
        (1, "quali", None, None, None),
    ]
    expected += [(1, "race", dt.date(2000, 3, 5), dt.datetime(2000, 3, 5, 14), 0)]
    assert_same_rows(run("race_session_schedule", races=races), expected)


def test_results_wide_keeps_unmatched_ids_and_computes_age_in_completed_years(run):
    results = [(1, 1, 3, 4, 2, 1, 10), (9, 9, None, 9, 0, "\\N", 0)]
    actual_df = run(
        "results_wide",
        results=build_raw_records(
            "race_id driver_id constructor_id status_id grid position points", *results
        ),
        races=build_raw_records(
            "race_id year circuit_id name date",
            (1, 2000, 2, "Spring Cup", "2000-03-05"),
        ),
        circuits=build_raw_records("circuit_id name", (2, "Ring")),
        drivers=build_raw_records(
            "driver_id forename surname dob", (1, "\\N", "Solo", "1980-03-06")
        ),
        constructors=build_raw_records("constructor_id name", (3, "Works")),
        finish_status=build_raw_records("status_id status", (4, "Finished")),
        qualifying=build_raw_records("race_id driver_id position", (1, 1, 5)),
        pit_stops=build_raw_records(
            "race_id driver_id stop", (1, 1, 1), (1, 1, 1), (1, 1, 2)
        ),
    )
    matched_row = (
        1,
        1,
        2000,
        "Spring Cup",
        "Ring",
        "Solo",
        19,
        "Works",
        5,
        2,
        1,
        10.0,
        "Finished",
        2,
    )
    assert_same_rows(
        actual_df, [matched_row, (9, 9, *[None] * 7, 0, None, 0.0, None, 0)]
    )
