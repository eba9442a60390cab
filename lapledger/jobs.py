"""Job registry, keyed by name. Each job takes a SparkSession and a landing directory, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lapledger.plans.history import changes, merges
from lapledger.plans.ingest import (
    conversions,
    incremental,
    publishing,
    reading,
    recovery,
    refresh,
    tables,
)
from lapledger.plans.models import (
    identities,
    lap_imputation,
    points_forecast,
    unusual_exports,
)
from lapledger.plans.quality import files, integrity, profiles, sketches, standings
from lapledger.plans.racing import careers, laps, overtakes, results, teams, times
from lapledger.streaming import downloads, lap_times, points, stops

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in [
        refresh.daily_full_refresh,
        refresh.refresh_for_run_date,
        refresh.extract_typed_snapshots,
        refresh.ingest_csv_folders,
        refresh.conform_catalog,
        refresh.refresh_replaces_previous,
        recovery.refresh_retry_after_stop,
        incremental.changed_files_refresh,
        publishing.publish_tables,
        publishing.publish_snapshots,
        publishing.gated_publish,
        publishing.quarantine_bad_results,
        tables.load_circuits,
        tables.load_constructor_results,
        tables.load_constructors,
        tables.load_drivers,
        tables.load_lap_times,
        tables.load_lookup_tables,
        tables.load_pit_stops,
        tables.load_qualifying,
        tables.load_races,
        tables.load_results,
        tables.load_sprint_results,
        tables.load_standings,
        tables.parquet_old_timestamps,
        reading.zip_expand,
        reading.table_discovery,
        reading.csv_scan,
        reading.csv_scan_multiline,
        reading.csv_infer_schema,
        reading.conform_schema,
        conversions.null_sentinel,
        conversions.cast_int,
        conversions.cast_double,
        conversions.cast_string,
        conversions.cast_date,
        conversions.cast_timestamp,
        conversions.conform_inferred_numbers,
        conversions.suggest_column_types,
        files.explore_exports,
        files.archive_integrity_check,
        files.ragged_line_report,
        files.schema_drift_report,
        profiles.null_counts,
        profiles.null_rows,
        profiles.profile_tables,
        profiles.preview_rows,
        profiles.cast_loss_report,
        profiles.value_shape_profile,
        profiles.numeric_column_profile,
        profiles.null_coverage_by_season,
        sketches.approx_distinct_profile,
        sketches.approx_frequent_values,
        sketches.approx_lap_quantiles,
        integrity.duplicate_key_report,
        integrity.orphan_reference_report,
        integrity.reconcile_laps_with_results,
        standings.reconcile_standings,
        integrity.reconcile_constructor_points,
        merges.upsert_results,
        merges.late_laps_backfill,
        changes.result_history,
        changes.export_diff,
        times.recover_durations,
        times.anchor_pit_stop_times,
        times.race_session_schedule,
        results.results_wide,
        results.season_points_progress,
        careers.driver_career_records,
        results.finish_status_rollup,
        laps.gap_to_leader,
        laps.stint_pace,
        laps.circuit_lap_records,
        overtakes.on_track_overtakes,
        teams.pit_stop_ranking,
        teams.teammate_qualifying_duels,
        teams.teammate_strength_rank,
        identities.driver_identity_clusters,
        lap_imputation.impute_lap_milliseconds,
        points_forecast.predict_points_finish,
        unusual_exports.flag_unusual_exports,
        downloads.stream_ingest_archives,
        lap_times.stream_load_lap_times,
        lap_times.stream_daily_null_profile,
        points.stream_constructor_points,
        stops.stream_stops_with_laps,
    ]
}
