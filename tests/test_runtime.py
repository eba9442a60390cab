"""Tests for scratch storage, session helpers and the CLI."""

import datetime as dt
import json
import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from lapledger.cli import main
from lapledger.jobs import JOBS
from lapledger.runtime import scratch, session
from tests.support.compare import assert_same_rows
from tests.support.messy_data import make_zip_bytes


def mock_cluster_session(settings):
    """Return a mock SparkSession with a YARN master and the given configuration."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        scratch.shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_cluster_session({}))


def test_scratch_folder_cleans_up_only_its_own_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "other").touch()

    with scratch.ScratchFolder(spark, "test") as folder:
        assert folder.materialize(spark.range(3), "rows").count() == 3
        assert len(os.listdir(tmp_path)) == 2
    assert os.listdir(tmp_path) == ["other"]


def test_temporary_settings_restores_conf_on_error(awkward_spark):
    original_conf = awkward_spark.conf.getAll
    overrides = {"spark.sql.session.timeZone": "UTC", "spark.sql.caseSensitive": "true"}
    with pytest.raises(ZeroDivisionError), session.temporary_settings(
        awkward_spark, overrides
    ):
        raise ZeroDivisionError
    assert awkward_spark.conf.getAll == original_conf


def test_map_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.map_concurrently(
            spark, lambda n: counts.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(counts) == [3, 6]


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_extract_and_publish_use_latest_valid_archive_per_feed(self, tmp_path):
        feed = tmp_path / "downloads" / "north league"
        feed.mkdir(parents=True)
        # The latest download is deliberately corrupt; its content is synthetic.
        for age, content in enumerate(
            [
                b"cut short",
                *(make_zip_bytes([("t.csv", f"n\n{n}")]) for n in ("2.5", "1")),
            ]
        ):
            (feed / f"{age}.zip").write_bytes(content)
            os.utime(feed / f"{age}.zip", (0, 1000 - age))
        (tmp_path / "catalog.json").write_text(json.dumps({"t": "n int"}))

        main(
            [
                "extract",
                str(feed.parent),
                str(tmp_path / "staging"),
                "--catalog",
                str(tmp_path / "catalog.json"),
            ]
        )
        main(
            [
                "publish",
                str(tmp_path / "staging"),
                str(tmp_path / "out"),
                "--report",
                str(tmp_path / "report"),
            ]
        )

        assert_same_rows(pq.read_table(tmp_path / "out" / "t"), [("north league", 2)])
        assert_same_rows(pq.read_table(tmp_path / "report"), [("t", 1)])

    @pytest.mark.parametrize("command", ["ingest-exports", "sync-exports"])
    def test_loads_latest_export_folder_per_feed(self, tmp_path, command):
        for folder, year in {
            "a/2024-01-01": 1,
            "a/2024-01-02": 2,
            "a/2024-01-02/old": 3,
            "b/2023-01-01": 4,
        }.items():
            (tmp_path / "in" / folder).mkdir(parents=True)
            (tmp_path / "in" / folder / "seasons.csv").write_text(f"year\n{year}")

        main([command, str(tmp_path / "in"), str(tmp_path / "out")])

        assert_same_rows(
            pq.read_table(tmp_path / "out" / "seasons", columns=["feed", "year"]),
            [("a", 2), ("b", 4)],
        )

    def test_time_only_values_use_anchor_date_and_calendar_options(self, tmp_path):
        (tmp_path / "pit_stops.csv").write_text("time\n17:05")

        main(
            [
                "ingest-csv",
                str(tmp_path),
                str(tmp_path / "out"),
                "--anchor-date=2024-06-01",
                "--calendar=legacy",
            ]
        )

        [file] = (tmp_path / "out" / "pit_stops").glob("*.parquet")
        assert pq.read_table(file)["time"].to_pylist() == [
            dt.datetime(2024, 6, 1, 17, 5)
        ]
        assert b"org.apache.spark.legacyINT96" in pq.read_metadata(file).metadata

    def test_run_writes_job_tables_to_destination(self, sample, tmp_path):
        main(["run", "load_races", sample.folder, "--destination", str(tmp_path)])
        assert pq.read_table(tmp_path / "races").num_rows == len(
            sample.records("races")
        )

        with pytest.raises(SystemExit):
            main(["run", "null_counts", sample.folder, "--destination", str(tmp_path)])

    def test_jobs_lists_every_job(self, capsys):
        main(["jobs"])
        assert [
            line.split()[0] for line in capsys.readouterr().out.splitlines()
        ] == list(JOBS)
