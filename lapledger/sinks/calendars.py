"""Parquet snapshots for readers that expect INT96 timestamps, in the proleptic Gregorian or legacy hybrid calendar.

Regular snapshots don't need this: their wall-clock timestamps (TIMESTAMP_NTZ) are stored without rebasing for any year.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from lapledger.functions import wall_clock
from lapledger.functions.sql_text import identifier
from lapledger.runtime.session import temporary_settings
from lapledger.sinks.snapshots import read_snapshot, write_snapshot

# CORRECTED is proleptic Gregorian. LEGACY is Julian before 15 October 1582, as Spark 2 and Hive assume.
CALENDARS = ("CORRECTED", "LEGACY")


def settings(calendar: str | None) -> dict[str, str]:
    """Return the session settings for writing in the given calendar. Pass ``None`` for a regular snapshot."""
    if calendar is None:
        return {}
    if calendar not in CALENDARS:
        raise ValueError(f"the calendar must be one of {CALENDARS}")
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "INT96",
        "spark.sql.parquet.int96RebaseModeInWrite": calendar,
        "spark.sql.parquet.datetimeRebaseModeInWrite": calendar,
    }


def _convert_columns_of_type(
    df: DataFrame, data_type: DataType, conversion: Callable[[str], str]
) -> DataFrame:
    converted_cols = {
        field.name: expr(conversion(identifier(field.name))).alias(
            field.name, metadata=field.metadata
        )
        for field in df.schema
        if field.dataType == data_type
    }
    return df.withColumns(converted_cols) if converted_cols else df


def to_storage_timestamps(df: DataFrame, calendar: str | None) -> DataFrame:
    """Convert wall-clock timestamps to UTC instants for writing. Does nothing if ``calendar`` is ``None``."""
    return (
        _convert_columns_of_type(df, TimestampNTZType(), wall_clock.as_utc_instant)
        if calendar
        else df
    )


def to_wall_clock_timestamps(df: DataFrame) -> DataFrame:
    """Convert UTC instants back to wall-clock timestamps, reversing :func:`to_storage_timestamps`."""
    return _convert_columns_of_type(df, TimestampType(), wall_clock.utc_wall_clock)


def write_int96_timestamps(
    df: DataFrame, root: str, table: str, rebase_mode: str = "CORRECTED"
) -> None:
    """Write a snapshot, storing its wall-clock timestamps as INT96 instants in UTC.

    Spark reads the rebase mode from the session, so other writes on that session must not run concurrently.
    The session settings are restored afterwards.
    """
    with temporary_settings(df.sparkSession, settings(rebase_mode)):
        write_snapshot(to_storage_timestamps(df, rebase_mode), root, table)


def read_int96_timestamps(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read an INT96 snapshot back as wall-clock timestamps. The calendar is detected from the file metadata."""
    return to_wall_clock_timestamps(read_snapshot(spark, root, table))
