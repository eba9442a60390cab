"""Tests for snapshot overwrites, publishing, retries, data quality validation and historical timestamps."""

import datetime as dt
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from lapledger.catalog import CATALOG
from lapledger.operators.binding import bind_columns, get_header_name
from lapledger.plans.ingest import publishing, refresh
from lapledger.plans.ingest.recovery import FailOnceWriter
from lapledger.runtime import task_files
from lapledger.runtime.session import create_literal_df
from lapledger.sinks import calendars, snapshots
from tests.support.compare import assert_same_rows, list_data_files, tuples
from tests.support.datasets import make_landed_df
from tests.support.messy_data import TIMESTAMPS, make_zip_bytes


def create_partitioned_range(spark, count):
    return spark.range(count, numPartitions=max(count, 1))


def create_zip_archive_df(spark, **tables):
    content = make_zip_bytes((f"{table}.csv", text) for table, text in tables.items())
    return make_landed_df(
        spark,
        "zip_archives",
        [
            {
                "archive_id": 1,
                "feed": "f",
                "fetched_at": TIMESTAMPS[0],
                "content": content,
            }
        ],
    )


def read_snapshot_rows(spark, root):
    return {
        table: tuples(df)
        for table, df in snapshots.read_snapshots(spark, str(root)).items()
    }


def test_write_snapshot_overwrites_previous_snapshot(spark, tmp_path):
    for count in (4, 1, 0):
        snapshots.write_snapshot(
            create_partitioned_range(spark, count), tmp_path.as_uri(), "t"
        )
        assert_same_rows(read_snapshot_rows(spark, tmp_path)["t"], zip(range(count)))
        assert snapshots.read_snapshot(spark, str(tmp_path), "t").columns == ["id"]


def test_table_name_cannot_target_non_table_paths(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("not a table")

    with pytest.raises(FileExistsError):
        snapshots.write_snapshot(
            create_partitioned_range(spark, 1), str(tmp_path), "notes"
        )
    for name in ["", "..", "_hidden"]:
        with pytest.raises(ValueError):
            snapshots.get_table_folder(str(tmp_path), name)
    assert snapshots.get_table_folder("root", "a/../b") == "root/a%2F..%2Fb"
    assert (tmp_path / "notes" / "keep.txt").exists()


def test_publish_copies_each_staged_write_once(spark, tmp_path):
    staging = str(tmp_path / "staging")
    destination = tmp_path / "destination"
    snapshots.write_snapshots(
        spark,
        {
            "a": create_partitioned_range(spark, 3),
            "b": create_partitioned_range(spark, 1),
        },
        staging,
    )
    snapshots.publish_staged(spark, staging, destination.as_uri())
    table_b_files = list_data_files(destination / "b")

    snapshots.write_snapshot(create_partitioned_range(spark, 1), staging, "a")
    snapshots.publish_staged(spark, staging, destination.as_uri())

    assert read_snapshot_rows(spark, destination) == {"a": [(0,)], "b": [(0,)]}
    assert list_data_files(destination / "b") == table_b_files
    with pytest.raises(ValueError, match="different folders"):
        snapshots.publish_staged(spark, staging, f"file://{staging}/")


def test_large_tables_are_published_by_file_copy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "FILE_COPY_BYTES", 0)
    staging = tmp_path / "staged 100%"
    out = tmp_path / "out [ä]"
    for count in (1, 6, 4):
        snapshots.write_snapshot(
            create_partitioned_range(spark, count), str(staging), "t"
        )
        published = snapshots.publish_staged(spark, str(staging), str(out))
        assert_same_rows(published["t"], zip(range(count)))

    copied = list_data_files(staging) & list_data_files(out)
    assert len(copied) == 3 and all(
        (staging / name).read_bytes() == (out / name).read_bytes() for name in copied
    )


def test_publish_falls_back_when_tasks_cannot_access_storage(
    spark, tmp_path, monkeypatch
):
    def failing_copy(spark, names, source, target):
        task_files.copy_files(spark, names, source + "-absent", target)

    monkeypatch.setattr(snapshots, "FILE_COPY_BYTES", 0)
    monkeypatch.setattr(snapshots, "copy_files", failing_copy)
    snapshots.write_snapshot(
        create_partitioned_range(spark, 2), str(tmp_path / "staging"), "t"
    )
    snapshots.publish_staged(spark, str(tmp_path / "staging"), str(tmp_path / "out"))
    assert_same_rows(read_snapshot_rows(spark, tmp_path / "out")["t"], [(0,), (1,)])


def test_publish_preserves_special_characters_in_folder_names(spark, tmp_path):
    names = {"lap times", "100%", "pit%20stops", "runden [ä]"}
    for name in names:
        create_partitioned_range(spark, 1).write.parquet(
            str(tmp_path / "staging" / name)
        )

    published = snapshots.publish_staged(
        spark, str(tmp_path / "staging"), str(tmp_path / "out")
    )

    assert {path.name for path in (tmp_path / "out").iterdir()} == names
    assert list(map(tuples, published.values())) == [[(0,)]] * len(names)


def test_corrupt_destination_fails_verification(messy, monkeypatch):
    write = snapshots.write_snapshot

    def corrupting_write(df, root, table):
        # Simulate corruption: change one table's values while preserving its row count.
        return write(
            (
                df.withColumn("circuit_id", df.circuit_id + 1)
                if table == "circuits"
                else df
            ),
            root,
            table,
        )

    monkeypatch.setattr(snapshots, "write_snapshot", corrupting_write)
    assert tuples(
        messy.run("publish_tables").filter("NOT verified").select("table_name")
    ) == [("circuits",)]


@pytest.mark.parametrize("entry_point", ["refresh", "ingest_exports", "ingest_folder"])
def test_refresh_applies_anchor_date_and_calendar(awkward_spark, tmp_path, entry_point):
    text = "dob\n17:05\n1500-03-01"
    timestamp_options = refresh.TimestampOptions(dt.date(2024, 6, 1), "LEGACY")
    (tmp_path / "drivers.csv").write_text(text)
    file = {
        "file_id": 1,
        "feed": "f",
        "export_date": dt.date(2024, 1, 1),
        "path": "drivers.csv",
        "content": text,
    }
    sources = {
        "refresh": [create_zip_archive_df(awkward_spark, drivers=text)],
        "ingest_exports": [make_landed_df(awkward_spark, "csv_files", [file])],
        "ingest_folder": [awkward_spark, str(tmp_path)],
    }
    original_conf = awkward_spark.conf.getAll
    out = tmp_path / "out"

    getattr(refresh, entry_point)(
        *sources[entry_point], str(out), times=timestamp_options
    )

    dob_df = calendars.read_int96_timestamps(awkward_spark, str(out), "drivers").select(
        "dob"
    )
    assert_same_rows(
        dob_df, [(dt.datetime(2024, 6, 1, 17, 5),), (dt.datetime(1500, 3, 1),)]
    )
    assert (
        b"org.apache.spark.legacyINT96"
        in pq.read_metadata(out / min(list_data_files(out))).metadata
    )
    assert awkward_spark.conf.getAll == original_conf


def test_corrupt_large_archive_leaves_destination_unchanged(spark, tmp_path):
    archive = tmp_path / "large export.zip"
    out = tmp_path / "out"
    archive.write_bytes(
        make_zip_bytes(
            [("seasons.csv", 'year,url\n1950,"a\nb"'), ("old/status.csv", "status")]
        )
    )
    refresh.ingest_archive(spark, str(archive), str(out))
    # Simulate corruption in an archive member that is not a table.
    updated_zip = make_zip_bytes(
        [("seasons.csv", "year\n1951"), ("readme.txt", "sound")], zipfile.ZIP_STORED
    )
    archive.write_bytes(updated_zip.replace(b"sound", b"wrong"))

    with pytest.raises(PythonException, match="BadZipFile"):
        refresh.ingest_archive(spark, str(archive), str(out))
    assert read_snapshot_rows(spark, out) == {"seasons": [(1950, "a\nb")]}


def test_incomplete_staging_publishes_nothing(spark, tmp_path):
    snapshots.write_snapshot(
        create_partitioned_range(spark, 1), str(tmp_path / "staging"), "a"
    )
    snapshots.write_snapshot(
        create_partitioned_range(spark, 1),
        str(tmp_path / "staging"),
        "b",
        mark_finished=False,
    )

    with pytest.raises(snapshots.UnfinishedSnapshotError):
        snapshots.publish_staged(
            spark, str(tmp_path / "staging"), str(tmp_path / "destination")
        )
    assert not (tmp_path / "destination").exists()


def test_interrupted_refresh_is_unreadable_until_rerun(spark, tmp_path):
    archives_df = create_zip_archive_df(
        spark, seasons="year\n1950", drivers="dob\n1896-12-28"
    )

    with pytest.raises(InterruptedError):
        refresh.refresh(archives_df, str(tmp_path), retries=0, write=FailOnceWriter())
    with pytest.raises(snapshots.UnfinishedSnapshotError):
        read_snapshot_rows(spark, tmp_path)

    refresh.refresh(archives_df, str(tmp_path))
    assert read_snapshot_rows(spark, tmp_path) == {
        "drivers": [("f", dt.datetime(1896, 12, 28))],
        "seasons": [("f", 1950)],
    }


def test_refresh_fails_when_retries_are_exhausted(spark, tmp_path):
    attempts = []

    def failing_write(_df, _root, table):
        attempts.append(table)
        raise ConnectionError(table)

    with pytest.raises(ConnectionError):
        refresh.refresh(
            create_zip_archive_df(spark, seasons="year\n1950"),
            str(tmp_path),
            retries=1,
            write=failing_write,
        )
    assert attempts == ["seasons", "seasons"]


def test_colliding_header_names_are_stored_as_separate_columns(spark, tmp_path):
    refresh.refresh(
        create_zip_archive_df(
            spark, seasons="Year,year,feed,URL,source.rev\n1,2.5,x,\\N,007"
        ),
        str(tmp_path),
    )
    seasons_df = snapshots.read_snapshot(spark, str(tmp_path), "seasons")

    assert seasons_df.columns == [
        "feed",
        "Year_2",
        "year",
        "feed_2",
        "URL_2",
        "source.rev",
    ]
    assert [get_header_name(field) for field in seasons_df.schema][1:] == [
        "Year",
        "year",
        "feed",
        "URL",
        "source.rev",
    ]
    assert tuples(seasons_df) == [("f", 1, 2, "x", None, 7)]


def test_bind_columns_avoids_reserved_and_empty_names():
    columns = bind_columns(
        dict.fromkeys(["feed", "", "A", "a_2"], "string"),
        {"feed": "int", "a": "int"},
        ["feed"],
    )
    assert [column.name for column in columns] == ["feed_2", "_2", "A_2", "a_2_2"]


def test_ingest_folder_casts_all_catalog_tables_to_declared_types(spark, tmp_path):
    for table, schema in {**CATALOG, "weather": {"wet": "int"}}.items():
        (tmp_path / f"{table}.csv").write_text(
            "\n".join(
                ",".join(row) for row in (schema, ["2021"] * len(schema), ["\\N"])
            )
        )

    tables = refresh.ingest_folder(spark, str(tmp_path), str(tmp_path / "out"))

    assert tuples(tables.pop("weather")) == [("2021",), (None,)]
    assert set(tables) == set(CATALOG)
    for table, df in tables.items():
        assert [
            (name, dtype.removesuffix("_ntz")) for name, dtype in df.dtypes
        ] == list(CATALOG[table].items())
        assert [row.count(None) for row in tuples(df)] == [0, len(CATALOG[table])]


def test_validation_passes_at_loss_threshold_and_keeps_previous_snapshot_above_it(
    spark, tmp_path
):
    def publish(values):
        tables = {"t": create_literal_df(spark, zip(values), "n string")}
        return publishing.validate_and_publish(
            spark, tables, {"t": {"n": "int"}}, str(tmp_path), max_lost_share=0.29
        )

    assert tuples(publish(["x"] * 29 + ["\\N"] * 71)) == [
        ("t", "n", 29, 100, True, 100)
    ]
    files = list_data_files(tmp_path / "t")
    assert tuples(publish(["x"] * 30 + ["1"] * 70)) == [
        ("t", "n", 30, 100, False, None)
    ]
    assert list_data_files(tmp_path / "t") == files
    assert pq.read_table(tmp_path / publishing.VALIDATION_RESULTS_FOLDER)[
        "published"
    ].to_pylist() == [False]


def test_rerun_overwrites_table_and_quarantine(messy, tmp_path):
    for _ in range(2):
        messy.run("quarantine_bad_results", destination=str(tmp_path))

    accepted, rejected = (
        pq.read_table(tmp_path / name) for name in ("results", "results_quarantine")
    )
    assert accepted.num_rows + rejected.num_rows == len(messy.records("results"))
    assert rejected.drop_columns(["bad_columns", "first_bad_text"]).to_pylist()[
        0
    ] in messy.records("results")


@pytest.mark.parametrize("rebase", calendars.CALENDARS)
def test_historical_timestamps_round_trip_without_changing_session_conf(
    awkward_spark, tmp_path, rebase
):
    timestamps = [
        (dt.datetime(1, 1, 1),),
        (dt.datetime(1500, 3, 1, 1, 2, 3, 4),),
        (dt.datetime(1896, 12, 28),),
        (None,),
    ]
    original_conf = awkward_spark.conf.getAll

    calendars.write_int96_timestamps(
        create_literal_df(awkward_spark, timestamps, "at timestamp"),
        str(tmp_path),
        "t",
        rebase,
    )

    assert awkward_spark.conf.getAll == original_conf
    assert_same_rows(
        calendars.read_int96_timestamps(awkward_spark, str(tmp_path), "t"), timestamps
    )
    footer = pq.read_metadata(tmp_path / min(list_data_files(tmp_path)))
    assert footer.schema.column(0).physical_type == "INT96"
    assert (b"org.apache.spark.legacyINT96" in footer.metadata) == (rebase == "LEGACY")
