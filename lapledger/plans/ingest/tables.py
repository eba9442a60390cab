"""Load individual tables as typed snapshots. Each job overwrites the table's folder and reads the result back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.catalog import CATALOG, snake_case
from lapledger.operators.profile import report_across_tables
from lapledger.runtime.scratch import ScratchFolder, resolve_output_folder
from lapledger.sinks import calendars
from lapledger.sinks.snapshots import write_snapshot, write_snapshots
from lapledger.sources import csv_text, exports
from lapledger.sources.archives import get_latest_table_files
from lapledger.sources.landed import Landing


def load_row_table(
    spark: SparkSession, data_dir: str, table: str, destination: str | None = None
) -> DataFrame:
    """Cast a landed row table to its declared types and write it in one pass, with no shuffle and no rows dropped."""
    return write_snapshot(
        Landing(spark, data_dir).typed(table),
        resolve_output_folder(spark, destination),
        table,
    )


def read_declared_columns(
    files_df: DataFrame, table: str, lineage_columns: Sequence[str] = ("feed",)
) -> DataFrame:
    """Parse one table's files into its lineage and declared columns, using snake_case names like the landed tables."""
    typed_df = csv_text.typed_rows(
        files_df.filter(files_df.table_name == table), CATALOG[table], lineage_columns
    )
    return typed_df.toDF(*lineage_columns, *map(snake_case, CATALOG[table]))


def _load_from_files(
    files_df: DataFrame, tables: Sequence[str], destination: str | None
) -> dict[str, DataFrame]:
    spark = files_df.sparkSession
    with ScratchFolder(spark, "files") as scratch:
        # Materialize when writing multiple tables so that the source is read only once.
        source_df = (
            scratch.materialize(files_df, "chosen", **exports.FILE_TABLE_OPTIONS)
            if len(tables) > 1
            else files_df
        )
        typed_dfs = {table: read_declared_columns(source_df, table) for table in tables}
        return write_snapshots(
            spark, typed_dfs, resolve_output_folder(spark, destination)
        )


def _load_from_exports(
    spark: SparkSession, data_dir: str, tables: Sequence[str], destination: str | None
) -> dict[str, DataFrame]:
    latest_files_df = exports.newest_exports(Landing(spark, data_dir).raw("csv_files"))
    return _load_from_files(
        exports.filter_table_files(latest_files_df, *tables), tables, destination
    )


def load_lap_times(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load lap times. ``time`` is declared as a timestamp, so a typical lap time such as 1:38.109 becomes null."""
    return load_row_table(spark, data_dir, "lap_times", destination)


def load_pit_stops(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load pit stops, with times of day anchored to 1970-01-01 and durations in seconds."""
    return load_row_table(spark, data_dir, "pit_stops", destination)


def load_results(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load race results, preserving fractional points."""
    return load_row_table(spark, data_dir, "results", destination)


def load_sprint_results(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load sprint results. Unlike in race results, ``points`` is an integer and ``fastest_lap`` is a string."""
    return load_row_table(spark, data_dir, "sprint_results", destination)


def load_qualifying(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load qualifying results. The three session times remain strings."""
    return load_row_table(spark, data_dir, "qualifying", destination)


def load_races(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the race calendar. Only the race date is cast to a date; session dates remain strings."""
    return load_row_table(spark, data_dir, "races", destination)


def load_drivers(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load racing drivers, including those born before 1900."""
    return load_row_table(spark, data_dir, "drivers", destination)


def load_constructors(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load constructors. All columns remain strings."""
    return load_row_table(spark, data_dir, "constructors", destination)


def load_circuits(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load circuits from each feed's latest export."""
    return _load_from_exports(spark, data_dir, ["circuits"], destination)["circuits"]


def load_constructor_results(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load constructor results from each feed's latest export."""
    return _load_from_exports(spark, data_dir, ["constructor_results"], destination)[
        "constructor_results"
    ]


def load_lookup_tables(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load ``seasons`` and ``status`` from each feed's latest export, and return their union as code/label pairs."""
    lookup_dfs = _load_from_exports(spark, data_dir, ["seasons", "status"], destination)
    return report_across_tables(
        spark, lookup_dfs, lambda _, df: df.toDF("feed", "code", "label")
    )


def load_standings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load driver and constructor standings from each feed's latest readable archive, and return their union."""
    tables = ["driver_standings", "constructor_standings"]
    files_df = get_latest_table_files(
        Landing(spark, data_dir).raw("zip_archives"), *tables
    )
    output_columns = [
        "feed",
        "standing_id",
        "race_id",
        "entrant_id",
        "points",
        "position",
        "position_text",
        "wins",
    ]
    return report_across_tables(
        spark,
        _load_from_files(files_df, tables, destination),
        lambda _, df: df.toDF(*output_columns),
    )


def parquet_old_timestamps(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Round-trip dates of birth through Parquet in each calendar rebase mode, and return the results side by side."""
    root = resolve_output_folder(spark, destination)
    birth_dates_df = (
        Landing(spark, data_dir).typed("drivers").select("driver_id", "dob")
    )

    def round_trip(calendar: str) -> DataFrame:
        name = f"dob_{calendar.lower()}"
        calendars.write_int96_timestamps(birth_dates_df, root, name, calendar)
        reloaded_df = calendars.read_int96_timestamps(spark, root, name)
        return reloaded_df.selectExpr(
            "driver_id", f"substring_index(string(dob), '.', 1) AS {name}"
        )

    return round_trip("CORRECTED").join(round_trip("LEGACY"), "driver_id")
