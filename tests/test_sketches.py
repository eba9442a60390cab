"""Tests that approximate profiles stay within their error bounds relative to exact results."""

from tests.support.compare import assert_same_rows, tuples
from tests.support.datasets import write_landing


def test_distinct_counts_are_within_five_percent(dataset):
    exact = dataset.query(
        """SELECT table_name, column_name, count(as_string(cell)) AS n, count(DISTINCT as_string(cell)) AS n_distinct
           FROM landed_cells GROUP BY ALL ORDER BY ALL"""
    )
    estimated = sorted(tuples(dataset.run("approx_distinct_profile")))

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, n_values, estimate), (*_, n_distinct) in zip(
        estimated, exact, strict=True
    ):
        assert abs(estimate - n_distinct) <= max(2, 0.05 * n_distinct)
        assert estimate <= n_values and (estimate == 0) == (n_values == 0)


def test_distinct_counts_ignore_row_order_and_include_empty_strings(spark, tmp_path):
    teams = [
        {"constructor_id": number, "name": f"team {number}", "url": ""}
        for number in range(20_000)
    ]
    forward, backward = (
        tuples(
            write_landing(spark, tmp_path / str(step), constructors=teams[::step]).run(
                "approx_distinct_profile"
            )
        )
        for step in (1, -1)
    )
    assert_same_rows(forward, backward)
    assert ("constructors", "url", 20_000, 1) in forward


def test_frequent_values_include_all_at_least_five_percent_and_none_below_four(dataset):
    counts = dataset.query("""SELECT table_name, column_name, cell, count(*) AS n,
                  sum(count(*)) OVER (PARTITION BY table_name, column_name)
           FROM landed_cells
           WHERE cell IS NOT NULL
             AND table_name IN ('lap_times', 'pit_stops', 'qualifying', 'results', 'sprint_results')
           GROUP BY table_name, column_name, cell""")
    exact = {row[:3]: row[3:] for row in counts}
    reported = {
        row[:3]: row[3:] for row in tuples(dataset.run("approx_frequent_values"))
    }

    assert {value for value, (n, total) in exact.items() if n >= 0.05 * total} <= set(
        reported
    )
    for value, (estimate, n_values) in reported.items():
        n, total = exact[value]
        assert (
            n_values == total
            and n >= 0.04 * total
            and abs(estimate - n) <= 0.01 * total
        )


def test_quantile_rank_error_is_within_one_percent(dataset):
    groups = dataset.query(
        """SELECT circuit_id, year, list(milliseconds) FROM typed_lap_times JOIN typed_races USING (race_id)
           WHERE milliseconds > 0 AND circuit_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    )
    for row, (circuit, year, laps) in zip(
        sorted(tuples(dataset.run("approx_lap_quantiles"))), groups, strict=True
    ):
        assert (*row[:4], row[-1]) == (circuit, year, len(laps), min(laps), max(laps))
        assert list(row[3:]) == sorted(row[3:])
        for p, estimate in zip((0.05, 0.5, 0.95), row[4:7], strict=True):
            assert estimate in laps
            assert sum(ms <= estimate for ms in laps) >= (p - 0.01) * len(laps) - 1
            assert sum(ms < estimate for ms in laps) <= (p + 0.01) * len(laps) + 1
