"""Recover durations and timestamps that the declared schema loses or leaves as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, expr, struct

from lapledger.catalog import RACE_ENTRY_KEY, NATURAL_KEYS, ROW_TABLES
from lapledger.functions import casts, conversions, wall_clock
from lapledger.operators.conform import conform_schema
from lapledger.operators.profile import report_across_tables
from lapledger.operators.versions import get_latest_raw_rows
from lapledger.runtime.scratch import resolve_output_folder
from lapledger.sinks.snapshots import write_snapshots
from lapledger.sources.landed import Landing

# Maps each table to the column that holds the text representation of its ``milliseconds``.
DURATION_TEXT_COLUMNS = {"lap_times": "time", "pit_stops": "duration"}

# Maps each session of a race weekend to the prefix of its date and time columns.
SESSION_PREFIXES = {
    "fp1": "fp1_",
    "fp2": "fp2_",
    "fp3": "fp3_",
    "quali": "quali_",
    "sprint": "sprint_",
    "race": "",
}


def with_best_duration(raw_df: DataFrame, table: str) -> DataFrame:
    """Cast laps or pit stops to their schema and add the ``raw`` duration text, its parsed ``text_ms`` and ``best_ms``.

    ``best_ms`` is ``milliseconds``, falling back to ``text_ms`` when null.
    """
    typed_df = conform_schema(
        raw_df.withColumn("kept", struct(DURATION_TEXT_COLUMNS[table])),
        ROW_TABLES[table],
    )
    return (
        typed_df.withColumn("raw", col("kept")[DURATION_TEXT_COLUMNS[table]])
        .drop("kept")
        .withColumn("text_ms", casts.cast_span("raw"))
        .withColumn("best_ms", coalesce("milliseconds", "text_ms"))
    )


def recover_durations(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write laps and pit stops with their best known duration, and report rows where the two sources differ or are null."""
    landing = Landing(spark, data_dir)
    tables = {
        table: with_best_duration(landing.raw(table), table)
        for table in DURATION_TEXT_COLUMNS
    }
    finding_expr = """
        CASE WHEN best_ms IS NULL THEN 'unknown' WHEN milliseconds IS NULL THEN 'recovered'
             WHEN text_ms IS NULL THEN 'bad_text' ELSE 'mismatch' END"""

    def find_discrepancies(table: str, snapshot_df: DataFrame) -> DataFrame:
        return snapshot_df.filter("(text_ms = milliseconds) IS NOT TRUE").selectExpr(
            *RACE_ENTRY_KEY,
            f"{NATURAL_KEYS[table][-1]} AS seq",
            "raw",
            "text_ms",
            "milliseconds AS stored_ms",
            f"{finding_expr} AS finding",
            "best_ms",
        )

    return report_across_tables(
        spark,
        write_snapshots(spark, tables, resolve_output_folder(spark, destination)),
        find_discrepancies,
    )


def anchor_pit_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each latest pit stop record's time of day to a timestamp on the race date and an offset from the start.

    A stop more than 12 hours before the start is moved to the next day, since the race must have run past midnight.
    """
    landing = Landing(spark, data_dir)
    stops_df = get_latest_raw_rows(landing.raw("pit_stops"), "pit_stops")
    races_df = landing.typed("races").select(
        "race_id", "date", casts.cast_time_of_day("time", "date").alias("started_at")
    )
    stopped_at_expr = "if(started_at - on_race_day > INTERVAL 12 HOURS, on_race_day + INTERVAL 1 DAY, on_race_day)"
    return (
        stops_df.join(races_df, "race_id", "left")
        .withColumns(
            {
                "stop": casts.cast_int("stop"),
                "on_race_day": casts.cast_time_of_day("time", "date"),
            }
        )
        .withColumn("stopped_at", expr(stopped_at_expr))
        .selectExpr(
            *RACE_ENTRY_KEY,
            "stop",
            "stopped_at",
            f"double({wall_clock.seconds_between('started_at', 'stopped_at')}) AS seconds_after_start",
        )
    )


def race_session_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the race calendar's twelve date and time columns into one typed row per session with a non-null raw date."""
    stack_args = ", ".join(
        f"'{session}', {prefix}date, {prefix}time"
        for session, prefix in SESSION_PREFIXES.items()
    )
    return (
        Landing(spark, data_dir)
        .raw("races")
        .withColumn("race_date", casts.cast_date("date"))
        .selectExpr(
            "race_id",
            "race_date",
            f"stack({len(SESSION_PREFIXES)}, {stack_args}) AS (session, day, clock)",
        )
        .filter(f"{conversions.without_marker('day')} IS NOT NULL")
        .withColumn("session_date", casts.cast_date("day"))
        .select(
            "race_id",
            "session",
            "session_date",
            casts.cast_time_of_day("clock", "session_date").alias("starts_at"),
            datediff("race_date", "session_date").alias("days_before_race"),
        )
    )
