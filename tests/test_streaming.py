"""Streaming recovery tests: every micro-batch fails after its writes but before its commit, so it runs twice."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from lapledger.catalog import CATALOG
from lapledger.runtime.session import create_literal_df
from lapledger.sinks.feed_tables import FeedTables
from lapledger.sinks.snapshots import read_snapshot
from lapledger.sources.landed import Landing
from lapledger.streaming import downloads, lap_times, points, stops
from lapledger.streaming.replay import run_until_caught_up
from tests.support.compare import assert_same_rows
from tests.support.datasets import TABLES, make_landed_table
from tests.support.messy_data import make_zip_bytes

RACE_DRIVER_KEY = {"race_id": 1, "driver_id": 2}


def timestamp_for_day(day, microseconds=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, microseconds=microseconds)


class LandingZone:
    def __init__(self, spark, base_dir):
        self.folder = base_dir
        self.output = str(base_dir / "output")
        self.stream = Landing(spark, str(base_dir)).stream
        for table in TABLES:
            (base_dir / f"{table}.parquet").mkdir()

    def deliver(self, build_writer, **tables):
        for table, records in tables.items():
            table_dir = self.folder / f"{table}.parquet"
            pq.write_table(
                make_landed_table(table, records),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            run_until_caught_up(build_writer(), str(self.folder / "checkpoint"))
        run_until_caught_up(build_writer(), str(self.folder / "checkpoint"))


@pytest.fixture
def inbox(spark, tmp_path, monkeypatch):
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = set()

    def flaky_foreach_batch(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise ConnectionError("lost before the commit")

        return original_foreach_batch(writer, process_and_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", flaky_foreach_batch)
    return LandingZone(spark, tmp_path)


def test_deduplicates_laps_regardless_of_arrival_delay(spark, inbox):
    store = lap_times.get_lap_store(spark, inbox.output, buckets=2)

    def build_writer():
        return lap_times.append_distinct_laps(inbox.stream("lap_times"), store)

    inbox.deliver(
        build_writer,
        lap_times=[
            {**RACE_DRIVER_KEY, "lap": "7", "delivered_at": timestamp_for_day(0)}
        ],
    )
    inbox.deliver(
        build_writer,
        lap_times=[
            {
                **RACE_DRIVER_KEY,
                "lap": "007",
                "milliseconds": ms,
                "delivered_at": timestamp_for_day(900),
            }
            for ms in ("\\N", "5")
        ],
    )

    assert_same_rows(
        store.read(), [(1, 2, 7, None, None, None), (1, 2, 7, None, None, 5)]
    )


def test_daily_profile_counts_late_laps_under_their_delivery_date(spark, inbox):
    def build_writer():
        return lap_times.write_daily_profile(inbox.stream("lap_times"), inbox.output)

    inbox.deliver(
        build_writer,
        lap_times=[
            {**RACE_DRIVER_KEY, "lap": "\\N", "delivered_at": timestamp_for_day(day)}
            for day in (0, 90)
        ],
    )
    inbox.deliver(
        build_writer,
        lap_times=[
            {**RACE_DRIVER_KEY, "lap": "L1", "delivered_at": timestamp_for_day(1, -1)}
        ],
    )

    profile_df = read_snapshot(spark, inbox.output, lap_times.PROFILE_TABLE).filter(
        "column_name = 'lap'"
    )
    assert_same_rows(
        profile_df,
        [
            (timestamp_for_day(0).date(), "lap", 2, 0, 1, 1),
            (timestamp_for_day(90).date(), "lap", 1, 0, 1, 0),
        ],
    )


def test_upsert_reassigns_constructor_points_and_ignores_stale_rows(spark, inbox):
    race_years_df = create_literal_df(spark, [(1, 2020)], "race_id bigint, year int")

    def build_writer():
        return points.upsert_constructor_points(
            inbox.stream("results"), race_years_df, inbox.output, buckets=2
        )

    def make_result(constructor_id, delivered_at):
        return {
            **RACE_DRIVER_KEY,
            "result_id": 1,
            "constructor_id": constructor_id,
            "position": "1",
            "points": "12.5",
            "delivered_at": delivered_at,
        }

    inbox.deliver(build_writer, results=[make_result(10, timestamp_for_day(5))])
    assert_same_rows(
        points.get_totals_store(spark, inbox.output, 2).read(), [(2020, 10, 1, 12.5, 1)]
    )
    inbox.deliver(
        build_writer,
        results=[
            make_result(20, timestamp_for_day(6)),
            make_result(30, timestamp_for_day(4)),
        ],
    )
    assert_same_rows(
        points.get_totals_store(spark, inbox.output, 2).read(), [(2020, 20, 1, 12.5, 1)]
    )


def test_joins_stops_and_laps_within_seven_days_inclusive_in_either_order(spark, inbox):
    def build_writer():
        return stops.append_matches(
            inbox.stream("pit_stops"),
            inbox.stream("lap_times"),
            inbox.output,
            buckets=2,
        )

    def make_stop(lap, delivered_at):
        return {
            **RACE_DRIVER_KEY,
            "lap": str(lap),
            "stop": "1",
            "milliseconds": "20",
            "delivered_at": delivered_at,
        }

    def make_lap(lap, delivered_at):
        return {
            **RACE_DRIVER_KEY,
            "lap": str(lap),
            "milliseconds": "90",
            "delivered_at": delivered_at,
        }

    # The stop on lap 4 is delivered both before and after its lap, each time outside the join window.
    first_batch_stops = [
        make_stop(1, timestamp_for_day(10)),
        make_stop(3, timestamp_for_day(10)),
        make_stop(4, timestamp_for_day(2)),
        make_stop(4, timestamp_for_day(18)),
    ]
    inbox.deliver(
        build_writer,
        pit_stops=first_batch_stops,
        lap_times=[
            make_lap(2, timestamp_for_day(10)),
            make_lap(9, timestamp_for_day(400)),
        ],
    )
    inbox.deliver(
        build_writer,
        pit_stops=[make_stop(2, timestamp_for_day(3))],
        lap_times=[
            make_lap(1, timestamp_for_day(17)),
            make_lap(3, timestamp_for_day(17, 1)),
            make_lap(4, timestamp_for_day(10)),
        ],
    )

    assert_same_rows(
        stops.get_match_store(spark, inbox.output, 2).read(),
        [(1, 2, lap, 1, 20, 90, 70) for lap in (1, 2)],
    )


def test_stop_batch_prunes_lap_partitions_outside_join_window(spark, inbox):
    def build_writer():
        return stops.append_matches(
            inbox.stream("pit_stops"),
            inbox.stream("lap_times"),
            inbox.output,
            buckets=2,
        )

    lap = {**RACE_DRIVER_KEY, "lap": "1", "milliseconds": "90"}
    stop = {**lap, "stop": "1", "milliseconds": "20"}
    early = {"delivered_at": timestamp_for_day(0)}
    late = {"delivered_at": timestamp_for_day(100)}
    inbox.deliver(build_writer, pit_stops=[stop | early], lap_times=[lap | early])
    # Corrupt the file so that any batch that reads it fails.
    [old_laps_file] = Path(inbox.output, "_laps_seen").rglob("*.parquet")
    old_laps_file.write_bytes(b"no longer Parquet")
    inbox.deliver(
        build_writer, pit_stops=[stop | late | {"stop": "2"}], lap_times=[lap | late]
    )

    actual_df = stops.get_match_store(spark, inbox.output, 2).read()
    assert_same_rows(
        actual_df, [(1, 2, 1, stop_number, 20, 90, 70) for stop_number in (1, 2)]
    )


def test_newer_archive_overwrites_feed_in_all_tables_and_stale_archive_is_ignored(
    spark, inbox
):
    feed_tables = FeedTables(spark, inbox.output, CATALOG, buckets=2)

    def build_writer():
        return downloads.build_refresh_writer(inbox.stream("zip_archives"), feed_tables)

    def make_archive(archive_id, feed, **tables):
        content = make_zip_bytes(
            (f"{table}.csv", text) for table, text in tables.items()
        )
        return {
            "archive_id": archive_id,
            "feed": feed,
            "fetched_at": timestamp_for_day(archive_id),
            "content": content,
        }

    inbox.deliver(
        build_writer,
        zip_archives=[
            make_archive(2, "a", seasons="year\n1", status="statusId\n1"),
            make_archive(5, "b"),
        ],
    )
    inbox.deliver(
        build_writer,
        zip_archives=[
            make_archive(3, "a", seasons="year\n2"),
            make_archive(4, "b", seasons="year\n9"),
        ],
    )

    assert_same_rows(downloads.get_loaded_files(feed_tables), [("a", "seasons", 3)])
    assert_same_rows(feed_tables.read()["seasons"], [("a", 2)])
    assert_same_rows(feed_tables.read()["status"], [])
