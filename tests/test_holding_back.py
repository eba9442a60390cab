"""Tests for the guard that prevents an anomalous export from overwriting valid tables."""

from lapledger import cli
from lapledger.sinks.snapshots import read_snapshot


def test_emptied_table_is_published_only_without_anomaly_guard(spark, tmp_path):
    for day, n_rows in enumerate([300, 300, 301, 0], start=1):
        export_dir = tmp_path / "exports" / "feed" / f"2024-01-0{day}"
        export_dir.mkdir(parents=True)
        (export_dir / "seasons.csv").write_text(
            "\n".join(["year", *map(str, range(n_rows))])
        )

    def ingest_and_count_rows(*options):
        cli.main(
            [
                "ingest-exports",
                str(tmp_path / "exports"),
                str(tmp_path / "out"),
                *options,
            ]
        )
        return read_snapshot(spark, str(tmp_path / "out"), "seasons").count()

    assert (ingest_and_count_rows("--hold-back-unusual"), ingest_and_count_rows()) == (
        301,
        0,
    )
