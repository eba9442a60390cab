"""Properties of the physical plans that the jobs' speed at scale rests on."""

import csv
import io
import random
import re
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from lapledger.catalog import CATALOG, ROW_TABLES
from lapledger.crosscheck import load_statements
from lapledger.operators import selection
from lapledger.operators.conform import conform_schema
from lapledger.operators.skew import HOT_KEY_ROWS_CONF
from lapledger.plans.ingest import refresh
from lapledger.plans.racing import overtakes
from lapledger.runtime.scratch import ScratchFolder
from lapledger.sources import unzip
from lapledger.sources.csv_folders import csv_scan
from lapledger.sources.csv_text import typed_rows
from lapledger.sources.exports import newest_exports, filter_table_files
from lapledger.sources.landed import Landing
from lapledger.sources.large_archives import unpack_large_archive
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.datasets import fork_session, write_landing
from tests.support.messy_data import TIMESTAMPS, make_zip_bytes


@pytest.fixture(scope="module")
def landing(sample):
    return Landing(sample.spark, sample.folder)


def test_parsing_and_typing_need_one_scan_and_neither_a_shuffle_nor_python(
    landing, tmp_path
):
    (tmp_path / "seasons.csv").write_text("year,url\n1950,a\n")
    for rows in (
        landing.typed("lap_times"),
        typed_rows(
            filter_table_files(landing.raw("csv_files"), "lap_times"),
            CATALOG["lap_times"],
            keep=["feed"],
        ),
        conform_schema(
            csv_scan(landing.spark, str(tmp_path / "seasons.csv")), CATALOG["seasons"]
        ),
    ):
        plan = get_physical_plan(rows)
        assert plan.count("FileScan") == 1
        assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


@pytest.fixture(scope="module")
def no_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "4k",
    }
    return fork_session(spark, settings)


@pytest.fixture
def written(monkeypatch):
    """The plan of every Parquet write, by the name of its folder."""
    plans, write = {}, DataFrameWriter.parquet

    def recording(writer, path, *arguments, **options):
        plans[path.rpartition("/")[2]] = get_physical_plan(writer._df)
        return write(writer, path, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording)
    return plans


def count_shuffles(plan):
    return len(re.findall(r"\bExchange\b", plan))


def test_a_refresh_shuffles_no_content_and_verifies_an_archive_once(
    no_broadcast, written, tmp_path, monkeypatch
):
    text = "year,note\n1950,1"
    verify = unzip._open_if_sound
    log = str(tmp_path / "verified")

    def logged(content):
        with open(log, "a") as file:
            file.write("once")
        return verify(content)

    logged.__module__ = unzip.__name__
    monkeypatch.setattr(unzip, "_open_if_sound", logged)
    archive = {
        "archive_id": 1,
        "feed": "f",
        "fetched_at": TIMESTAMPS[0],
        "content": make_zip_bytes([("seasons.csv", text)]),
    }
    file = {
        "file_id": 1,
        "feed": "f",
        "export_date": TIMESTAMPS[0].date(),
        "path": "seasons.csv",
        "content": text,
    }
    landed = write_landing(
        no_broadcast, tmp_path / "landed", zip_archives=[archive], csv_files=[file]
    )

    for load, table in (
        (refresh.refresh, "zip_archives"),
        (refresh.ingest_exports, "csv_files"),
    ):
        load(Landing(no_broadcast, landed.folder).raw(table), str(tmp_path / "out"))
        assert (
            count_shuffles(written.pop("by-table"))
            == count_shuffles(written.pop("seasons"))
            == 0
        )
    assert (tmp_path / "verified").read_text() == "once"


def test_too_many_chosen_exports_to_broadcast_are_filtered_before_the_shuffle(
    landing, monkeypatch
):
    files = Landing(
        fork_session(landing.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        landing.folder,
    )
    expected = newest_exports(files.raw("csv_files"))
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", 0)

    newest = newest_exports(files.raw("csv_files"))

    assert re.search(
        r"\bExchange\b.*\n.*BroadcastHashJoin.*_filter_word", get_physical_plan(newest)
    )
    assert_same_rows(newest, expected)


def test_declared_parts_are_read_once_and_multiline_files_by_many_tasks(
    no_broadcast, written, tmp_path
):
    (tmp_path / "seasons.csv").mkdir()
    for part in range(3):
        (tmp_path / "seasons.csv" / str(part)).write_text("year,url\n1950,a\n")
    refresh.ingest_folder(no_broadcast, str(tmp_path), str(tmp_path / "out"))
    assert (
        written["seasons"].count("FileScan"),
        count_shuffles(written["seasons"]),
    ) == (1, 0)

    (tmp_path / "notes").write_text("id,text\n" + '1,"a\n\nb"\n' * 3000)
    notes = csv_scan(no_broadcast, str(tmp_path / "notes"), multiline=True)
    _, below_shuffle = get_physical_plan(notes).split("Exchange")
    assert (
        "Filter isnotnull(record" in below_shuffle and notes.rdd.getNumPartitions() > 5
    )
    assert_same_rows(notes, [("1", "a\n\nb")] * 3000)


NOTES_SCHEMA = {"notes": {"id": "int", "text": "string"}}

# Made-up rows: repeats, missing cells and quotes, with a line break in the first one only.
NOTE_ROWS = [
    (0, "a\nb"),
    *[(1, 'c, "d"'), (1, 'c, "d"'), (None, "e"), (2, None), (None, None)] * 5000,
]


def build_notes_csv(rows):
    text = io.StringIO()
    csv.writer(text).writerows([NOTES_SCHEMA["notes"], *rows])
    return text.getvalue()


@pytest.fixture(scope="module")
def few_splits(spark):
    return fork_session(spark, {"spark.sql.files.maxPartitionBytes": "64k"})


@contextmanager
def started_jobs(spark):
    """A list that holds, once the block has ended, the ids of the Spark jobs started in it."""
    context = spark.sparkContext
    group = uuid.uuid4().hex
    jobs = []
    context.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield jobs
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    jobs += context.statusTracker().getJobIdsForGroup(group)


def test_a_multiline_file_that_is_cut_between_records_is_read_once(
    few_splits, written, tmp_path
):
    source = tmp_path / "one + 100% [a]"
    source.mkdir()
    # Made-up damage: the last quote is never closed.
    (source / "notes.csv").write_text(
        build_notes_csv(NOTE_ROWS) + ' \n\n3,"open\nend', newline=""
    )

    with started_jobs(few_splits) as jobs:
        tables = refresh.ingest_folder(
            few_splits, str(source), str(tmp_path / "out"), NOTES_SCHEMA, multiline=True
        )

    assert (
        len(jobs),
        written["notes"].count("FileScan"),
        count_shuffles(written["notes"]),
    ) == (1, 1, 0)
    assert len(tables["notes"].inputFiles()) > 2
    assert_same_rows(tables["notes"], [*NOTE_ROWS, (3, "open\nend")])


@pytest.mark.parametrize("catalog", [NOTES_SCHEMA, {}], ids=["declared", "inferred"])
@pytest.mark.parametrize(
    ("rows", "is_read_again"),
    [
        ([(1, "a\n\n\n\nb")] * 8000, False),
        ([(1, "2,looks like a row\n" * 5000), (3, None)], True),
    ],
    ids=["quotes near the cut", "quotes far from the cut"],
)
def test_records_that_span_splits_are_published_whole(
    few_splits, tmp_path, caplog, catalog, rows, is_read_again
):
    (tmp_path / "notes.csv").write_text(build_notes_csv(rows), newline="")
    few_splits.range(1).write.parquet(str(tmp_path / "out" / "notes"))

    tables = refresh.ingest_folder(
        few_splits, str(tmp_path), str(tmp_path / "out"), catalog, multiline=True
    )

    assert_same_rows(tables["notes"], rows)
    assert ("is read again" in caplog.text) == is_read_again


def test_an_unpacked_member_is_read_once(few_splits, written, tmp_path):
    archive = tmp_path / "export.zip"
    archive.write_bytes(make_zip_bytes([("notes.csv", build_notes_csv(NOTE_ROWS))]))
    with started_jobs(few_splits) as unpacking:
        unpack_large_archive(few_splits, str(archive), str(tmp_path / "unpacked"))

    with started_jobs(few_splits) as jobs:
        tables = refresh.ingest_archive(
            few_splits, str(archive), str(tmp_path / "out"), NOTES_SCHEMA
        )

    assert (len(jobs) - len(unpacking), written["notes"].count("FileScan")) == (1, 1)
    assert len(tables["notes"].inputFiles()) > 2
    assert_same_rows(tables["notes"], NOTE_ROWS)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "2,looks like a row\n" * 5000), (3, None)]],
    ids=["no rows", "long field"],
)
def test_odd_members_are_published_whole(few_splits, tmp_path, rows):
    archive = tmp_path / "export.zip"
    archive.write_bytes(make_zip_bytes([("notes.csv", build_notes_csv(rows))]))
    assert_same_rows(
        refresh.ingest_archive(
            few_splits, str(archive), str(tmp_path / "out"), NOTES_SCHEMA
        )["notes"],
        rows,
    )


@pytest.mark.parametrize(
    "job",
    [
        "null_counts",
        "profile_tables",
        "approx_distinct_profile",
        "suggest_column_types",
    ],
)
def test_profiles_scan_each_table_once(sample, job):
    assert get_physical_plan(sample.run(job)).count("FileScan") == len(ROW_TABLES)


def test_typing_does_not_get_in_the_way_of_pruning_and_pushdown(landing):
    plan = get_physical_plan(landing.race_years().filter("race_id = 1"))
    assert "ReadSchema: struct<race_id:bigint,year:string>" in plan
    assert "EqualTo(race_id,1)" in plan


def test_copies_of_a_key_are_dropped_before_the_shuffle(landing):
    _, below_shuffle = get_physical_plan(landing.current("lap_times")).split("Exchange")
    assert "WindowGroupLimit" in below_shuffle


def test_gaps_take_one_shuffle_per_entry_and_one_per_lap(sample):
    assert get_physical_plan(sample.run("gap_to_leader")).count("Exchange") == 2


def generate_shuffled_races(*field_sizes):
    """Four laps of each race, with tied places, corrections that arrive together with the original, and stops."""
    draw = random.Random(1).randint
    laps = []
    stops = []
    for race, n_cars in enumerate(field_sizes):
        for driver in range(n_cars):
            entry = {
                "race_id": race,
                "driver_id": driver,
                "delivered_at": TIMESTAMPS[0],
            }
            for lap in ("1", "2", "3", "3", "4"):
                laps.append(
                    {
                        **entry,
                        "lap": lap,
                        "position": str(draw(0, n_cars)),
                        "milliseconds": str(draw(1, 9)),
                    }
                )
            stops += [
                {**entry, "stop": "1", "lap": str(draw(1, 6)), "milliseconds": ms}
                for ms in ("1", "2")
            ]
    return {"lap_times": laps, "pit_stops": stops}


def test_passes_in_ordinary_races_take_one_narrow_shuffle_per_table(
    no_broadcast, tmp_path
):
    landed = write_landing(no_broadcast, tmp_path, **generate_shuffled_races(20, 60))
    plan = get_physical_plan(landed.run("on_track_overtakes"))
    assert count_shuffles(plan) == plan.count("FileScan") == 2
    assert "position:string,delivered_at" in plan and "milliseconds" not in plan


def test_ordinary_races_are_shuffled_and_sorted_as_numbers(no_broadcast, tmp_path):
    plan = get_physical_plan(
        write_landing(no_broadcast, tmp_path, **generate_shuffled_races(20)).run(
            "on_track_overtakes"
        )
    )

    assert (
        len(re.findall(r"\bSort\b.*\n.*\bExchange\b.*\n.*Project.*try_cast", plan)) == 2
    )
    after_shuffle_of_laps, _, _ = plan.partition("Exchange")
    assert (
        after_shuffle_of_laps.count("Sort [") == 1
        and "try_cast" not in after_shuffle_of_laps
    )


def test_passes_are_right_on_both_sides_of_the_ordinary_size(no_broadcast, tmp_path):
    landed = write_landing(
        no_broadcast, tmp_path, **generate_shuffled_races(1, 64, 65, 300)
    )
    assert_same_rows(
        landed.run("on_track_overtakes"),
        landed.duck.sql(load_statements()["on_track_overtakes"]).fetchall(),
    )


def add_duplicate_and_dirty_rows(tables):
    """The same tables, in which some rows come twice and others again with one cell missing or spelled otherwise."""
    rng = random.Random(2)

    def odd(row):
        name = rng.choice(
            [name for name in row if name not in ("race_id", "delivered_at")]
        )
        spellings = [
            form.format(row[name])
            for form in ("0{}", " {}", "+{}", "{}.5", "{} ", "{}x", "", "\\N")
        ]
        return {
            **row,
            name: rng.choice(
                [None, row[name], *(spellings if name != "driver_id" else [])]
            ),
        }

    return {table: [*rows, *map(odd, rows)] for table, rows in tables.items()}


@pytest.mark.parametrize(("n_stops", "lap_shuffles"), [(3, 1), (2000, 2)])
def test_laps_of_large_races_are_shuffled_again_only_for_a_car_with_too_many_stops(
    no_broadcast, written, tmp_path, monkeypatch, n_stops, lap_shuffles
):
    session = fork_session(
        no_broadcast,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_CONF: "1000"},
    )
    tables = generate_shuffled_races(100)
    settings = session.conf.getAll
    tables["pit_stops"] += [
        {**tables["pit_stops"][0], "stop": str(n), "lap": str(n)}
        for n in range(n_stops)
    ]
    landed = write_landing(session, tmp_path, **tables)
    monkeypatch.setattr(
        overtakes, "materialize", ScratchFolder(session, "steps").materialize
    )

    landed.run("on_track_overtakes")

    above_laps, _, _ = written["contested-laps"].partition("FileScan")
    assert "lag(position" in above_laps and count_shuffles(above_laps) == lap_shuffles
    assert session.conf.getAll == settings


def test_the_tasks_for_large_races_grow_with_the_laps(
    no_broadcast, written, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        overtakes, "materialize", ScratchFolder(no_broadcast, "steps").materialize
    )
    monkeypatch.setattr(overtakes, "LAPS_PER_TASK", 50)

    write_landing(no_broadcast, tmp_path, **generate_shuffled_races(100)).run(
        "on_track_overtakes"
    )

    assert (
        len(
            re.findall(
                r"hashpartitioning\(race_id#\w+, driver_id#\w+, 10\)",
                written["contested-laps"],
            )
        )
        == 2
    )


@pytest.mark.parametrize("hot_rows", ["100000", "9"], ids=["no hot key", "hot entries"])
def test_passes_are_right_with_repeated_missing_and_oddly_spelled_cells(
    no_broadcast, tmp_path, hot_rows
):
    session = fork_session(
        no_broadcast,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_CONF: hot_rows},
    )
    landed = write_landing(
        session,
        tmp_path,
        **add_duplicate_and_dirty_rows(generate_shuffled_races(1, 30, 60, 100))
    )
    assert_same_rows(
        landed.run("on_track_overtakes"),
        landed.duck.sql(load_statements()["on_track_overtakes"]).fetchall(),
    )


def test_laps_without_a_stop_are_dropped_before_the_shuffle(
    no_broadcast, written, tmp_path
):
    landed = write_landing(no_broadcast, tmp_path, **generate_shuffled_races(20))

    matches = landed.run("stream_stops_with_laps")

    assert (
        len(
            re.findall(
                r"\bExchange\b.*\n.*BroadcastHashJoin.*_filter_word",
                written["stops_with_laps"],
            )
        )
        == 2
    )
    assert_same_rows(
        matches, landed.duck.sql(load_statements()["stream_stops_with_laps"]).fetchall()
    )


def test_a_preview_never_sorts_or_shuffles_the_table(sample):
    plan = get_physical_plan(sample.run("preview_rows"))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
