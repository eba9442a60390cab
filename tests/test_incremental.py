"""Tests for incremental table updates: the resulting rows, and which data files are left untouched."""

import datetime as dt

import pytest

from lapledger.catalog import CATALOG, struct_type
from lapledger.operators import versions
from lapledger.plans.history import merges
from lapledger.plans.ingest.incremental import sync_exports
from lapledger.plans.ingest.refresh import ingest_exports
from lapledger.runtime.session import create_literal_df, create_empty_df
from lapledger.sinks import partitions
from lapledger.sinks.feed_tables import FeedTables
from lapledger.sinks.partitions import BucketedTable, BucketLayout
from lapledger.sources.landed import Landing
from tests.support.compare import assert_same_rows, list_data_files
from tests.support.datasets import make_landed_df
from tests.support.messy_data import TIMESTAMPS

KEY_VALUE_SCHEMA = "key bigint, value string"


def make_export_df(spark, **feeds):
    files = [
        (feed, path, content)
        for feed, contents in feeds.items()
        for path, content in contents.items()
    ]
    records = [
        {
            "file_id": file_id,
            "feed": feed,
            "export_date": dt.date(2024, 1, 1),
            "path": path,
            "content": content,
        }
        for file_id, (feed, path, content) in enumerate(files)
    ]
    return make_landed_df(spark, "csv_files", records)


def test_replace_keys_rewrites_only_affected_buckets_and_can_empty_them(
    spark, tmp_path
):
    df = create_literal_df(
        spark, [(key, "old") for key in [*range(12), None]], KEY_VALUE_SCHEMA
    )
    BucketedTable(
        spark, str(tmp_path), struct_type(KEY_VALUE_SCHEMA), "key", buckets=4
    ).append_new(df, df)
    table = BucketedTable(
        spark, str(tmp_path), struct_type(KEY_VALUE_SCHEMA), "key", buckets=99
    )
    files_before = list_data_files(tmp_path)

    table.replace_keys(
        df.select("key").filter("key IS NULL"),
        create_literal_df(spark, [(None, "new")], KEY_VALUE_SCHEMA),
    )
    assert table.buckets == 4
    assert len({path.parent for path in files_before ^ list_data_files(tmp_path)}) == 1
    assert_same_rows(
        table.read(), [*((key, "old") for key in range(12)), (None, "new")]
    )

    table.replace_keys(df.select("key"), create_empty_df(spark, KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [])


@pytest.mark.parametrize("max_listed_keys", [0, 100])
def test_append_new_skips_existing_rows_even_with_nulls(
    spark, tmp_path, monkeypatch, max_listed_keys
):
    monkeypatch.setattr(partitions, "MAX_LISTED_KEYS", max_listed_keys)
    table = BucketedTable(
        spark, str(tmp_path), struct_type(KEY_VALUE_SCHEMA), "key", buckets=3
    )
    for batch in (
        [(1, None), (1, None), (None, "a")],
        [(1, None), (None, "a"), (1, "b")],
        [],
    ):
        batch_df = create_literal_df(spark, batch, KEY_VALUE_SCHEMA)
        table.append_new(batch_df, batch_df)
    assert_same_rows(table.read(), [(1, None), (None, "a"), (1, "b")])


def test_sync_applies_added_replaced_and_removed_files_and_is_idempotent(
    spark, tmp_path
):
    feed_tables = FeedTables(spark, str(tmp_path), CATALOG, buckets=3)
    unchanged = {"seasons.csv": "year\n1950"}
    sync_exports(
        make_export_df(
            spark,
            a=unchanged,
            b={"seasons.csv": "year\n1\n2", "tyres.csv": "sets\n007"},
        ),
        feed_tables,
    )
    updated_df = make_export_df(
        spark, a=unchanged, b={"seasons.csv": "YEAR,year\nx,3"}, c=unchanged
    )

    actions_df = sync_exports(updated_df, feed_tables)

    expected = [
        ("a", "seasons", "kept"),
        ("b", "seasons", "replaced"),
        ("b", "tyres", "removed"),
        ("c", "seasons", "added"),
    ]
    assert_same_rows(actions_df, expected)
    assert_same_rows(
        feed_tables.read()["seasons"],
        [("a", 1950, None), ("b", 3, "x"), ("c", 1950, None)],
    )
    assert_same_rows(feed_tables.read()["tyres"], [])

    files_before = list_data_files(tmp_path)
    assert_same_rows(
        sync_exports(updated_df, feed_tables),
        [(feed, "seasons", "kept") for feed in "abc"],
    )
    assert list_data_files(tmp_path) == files_before


def assert_equals_full_load(feed_tables, files_df, output_dir):
    synced_dfs = {
        table: df for table, df in feed_tables.read().items() if df.columns != ["feed"]
    }
    full_load_dfs = ingest_exports(files_df, str(output_dir)).tables
    assert synced_dfs.keys() == full_load_dfs.keys()
    for table, df in full_load_dfs.items():
        assert synced_dfs[table].schema == df.schema
        assert_same_rows(synced_dfs[table], df)


def test_changed_files_refresh_matches_full_load(dataset, tmp_path):
    dataset.run("changed_files_refresh", destination=str(tmp_path / "synced"))
    feed_tables = FeedTables(
        dataset.spark, str(tmp_path / "synced"), CATALOG, buckets=1
    )
    assert_equals_full_load(
        feed_tables,
        Landing(dataset.spark, dataset.folder).raw("csv_files"),
        tmp_path / "full",
    )


def test_unchanged_rows_reflect_type_widening_narrowing_and_dropped_columns(
    spark, tmp_path
):
    feed_tables = FeedTables(spark, str(tmp_path / "synced"), CATALOG, buckets=5)
    for changed_csv, expected_row in [
        ("sets,note\n1,x", ("a", 7, None)),
        ("sets\nmany", ("a", "007")),
        ("sets", ("a", 7)),
    ]:
        files_df = make_export_df(
            spark, a={"tyres.csv": "sets\n007"}, b={"tyres.csv": changed_csv}
        )
        sync_exports(files_df, feed_tables)
        assert_same_rows(
            feed_tables.read()["tyres"].filter("feed = 'a'"), [expected_row]
        )
    assert_equals_full_load(feed_tables, files_df, tmp_path / "full")


def test_upsert_of_adjacent_races_does_not_read_or_rewrite_other_partitions(
    spark, tmp_path
):
    def make_results_df(race_ids, delivered_at):
        records = [
            {"race_id": race_id, "driver_id": 1, "delivered_at": delivered_at}
            for race_id in race_ids
        ]
        return make_landed_df(spark, "results", records)

    schema = versions.to_mergeable(make_results_df([], None), "results").schema
    target = BucketedTable(
        spark, str(tmp_path), schema, "race_id", BucketLayout(buckets=16, span=100)
    )
    merges.upsert(target, make_results_df(range(1600), TIMESTAMPS[0]), "results")
    other_files = {
        path
        for path in list_data_files(tmp_path)
        if not path.parent.name.endswith(("=3", "=4"))
    }
    # Corrupt the other partitions' files so that any attempt to read them fails.
    for path in other_files:
        (tmp_path / path).write_bytes(b"not Parquet")

    affected_buckets = merges.upsert(
        target, make_results_df(range(390, 410), TIMESTAMPS[3]), "results"
    )

    assert (
        sorted(affected_buckets) == [3, 4]
        and len({path.parent for path in other_files}) == 14
        and other_files < list_data_files(tmp_path)
    )
    assert_same_rows(
        target.read(affected_buckets).groupBy("delivered_at").count(),
        [(TIMESTAMPS[0], 180), (TIMESTAMPS[3], 20)],
    )


def test_syncing_old_export_reverts_sync_that_failed_after_writing(spark, tmp_path):
    class FailingFeedTables(FeedTables):
        def replace(self, changed, files):
            super().replace(changed, files)
            raise ConnectionError

    old_df, new_df = (
        make_export_df(spark, a={"seasons.csv": f"year\n{year}"})
        for year in (1950, 1951)
    )
    feed_tables = FeedTables(spark, str(tmp_path), CATALOG, buckets=1)
    sync_exports(old_df, feed_tables)
    with pytest.raises(ConnectionError):
        sync_exports(
            new_df, FailingFeedTables(spark, str(tmp_path), CATALOG, buckets=1)
        )

    sync_exports(old_df, feed_tables)

    assert_same_rows(feed_tables.read()["seasons"], [("a", 1950)])


@pytest.mark.parametrize("table", ["lap_times", "pit_stops"])
def test_repartition_typed_preserves_latest_rows(messy, table):
    raw_df = Landing(messy.spark, messy.folder).raw(table)
    repartitioned_df = versions.repartition_typed(raw_df, table, 3, "race_id")
    assert_same_rows(
        versions.get_latest_typed_rows(repartitioned_df, table).select(raw_df.columns),
        versions.get_latest_typed_rows(raw_df, table),
    )


def test_mergeable_format_round_trips_raw_rows(messy):
    for table in ("results", "pit_stops"):
        raw_df = Landing(messy.spark, messy.folder).raw(table)
        assert_same_rows(
            versions.from_mergeable(versions.to_mergeable(raw_df, table)), raw_df
        )


def test_upsert_applies_tie_breaker_across_batches(messy, tmp_path):
    reader = Landing(messy.spark, messy.folder)
    records = messy.records("results")
    schema = versions.to_mergeable(reader.raw("results"), "results").schema
    target = BucketedTable(messy.spark, str(tmp_path), schema, "race_id", buckets=3)

    for start in (1, 0, 1):
        merges.upsert(
            target, make_landed_df(messy.spark, "results", records[start::2]), "results"
        )

    assert_same_rows(
        target.read().drop(versions.RAW_VALUES_COLUMN),
        messy.query("SELECT * EXCLUDE stored FROM current_results"),
    )


def test_late_arriving_laps_rewrite_only_their_season_partitions(spark, tmp_path):
    def make_laps_df(*rows):
        records = [
            {
                "race_id": race_id,
                "driver_id": 1,
                "lap": "1",
                "milliseconds": ms,
                "delivered_at": delivered_at,
            }
            for race_id, ms, delivered_at in rows
        ]
        return make_landed_df(spark, "lap_times", records).selectExpr(
            "*", "int(nullif(race_id, 0)) AS year"
        )

    merges.write_laps_by_season(
        make_laps_df(*((race_id, "10", TIMESTAMPS[0]) for race_id in (0, 2001, 2002))),
        str(tmp_path),
    )
    untouched_files = list_data_files(tmp_path / "lap_times" / "year=2001")

    for _ in range(2):
        merged_df = merges.merge_laps_by_season(
            make_laps_df(
                *((race_id, "9", TIMESTAMPS[3]) for race_id in (0, 2002, 2003))
            ),
            str(tmp_path),
        )
        assert_same_rows(
            merged_df.select("year", "milliseconds"),
            [(None, 9), (2001, 10), (2002, 9), (2003, 9)],
        )
    assert (
        list_data_files(tmp_path / "lap_times" / "year=2001")
        == untouched_files
        != set()
    )
