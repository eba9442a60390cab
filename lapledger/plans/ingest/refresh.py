"""Full refresh jobs that rebuild and overwrite every table from the latest export of each feed."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructField

from lapledger.catalog import CATALOG, Catalog
from lapledger.functions.conversions import DEFAULT_ANCHOR_DATE
from lapledger.functions.sql_text import identifier, literal
from lapledger.operators.binding import (
    StagedFiles,
    bind_columns,
    bind_table,
    get_header_name,
    infer_schemas,
    apply_stored_names,
)
from lapledger.operators.conform import conform_schema
from lapledger.operators.profile import (
    report_across_tables,
    infer_types,
    per_column,
    row_counts,
)
from lapledger.plans.ingest import audit
from lapledger.runtime.scratch import ScratchFolder, materialize, resolve_output_folder
from lapledger.runtime.session import (
    WIDE_TABLE_SETTINGS,
    map_concurrently,
    create_literal_df,
    temporary_settings,
    run_concurrently,
    with_retries,
)
from lapledger.sinks import calendars, snapshots
from lapledger.sources import csv_folders, exports, multiline_files
from lapledger.sources.archives import get_latest_table_files
from lapledger.sources.landed import Landing
from lapledger.sources.large_archives import unpack_large_archive

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TimestampOptions:
    """The anchor date for time-only values, and the optional Parquet ``calendar`` used to write timestamps.

    See :mod:`lapledger.sinks.calendars`. Tables are returned with wall-clock timestamps regardless of the calendar.
    """

    anchor_date: datetime.date = DEFAULT_ANCHOR_DATE
    calendar: str | None = None

    @property
    def settings(self) -> dict[str, str]:
        """The session settings for writing the tables."""
        return WIDE_TABLE_SETTINGS | calendars.settings(self.calendar)

    def write(self, df: DataFrame, root: str, table: str) -> DataFrame:
        """Overwrite a snapshot and read it back. The caller must apply :attr:`settings` first."""
        return calendars.to_wall_clock_timestamps(
            snapshots.write_snapshot(
                calendars.to_storage_timestamps(df, self.calendar), root, table
            )
        )


class LoadResult(NamedTuple):
    """The output tables and source files of a refresh."""

    tables: dict[str, DataFrame]
    """The output tables, read back from storage."""
    files: DataFrame
    """One row of metadata per source file, excluding its content."""


def load_tables(
    files: DataFrame,
    destination: str,
    catalog: Catalog = CATALOG,
    times: TimestampOptions = TimestampOptions(),
) -> LoadResult:
    """Load table files into one typed snapshot per table name.

    Every row keeps its ``feed``. Declared columns are cast to their catalog types; all other types are inferred.
    Destination tables with no source file are left unchanged.
    """
    spark = files.sparkSession
    with ScratchFolder(spark, "files") as scratch, temporary_settings(
        spark, times.settings
    ):
        staged = StagedFiles(files, catalog, scratch.child("by-table"))
        manifest_df = staged.files.select(*files.drop("content").columns).distinct()
        schemas, manifest_df = run_concurrently(
            spark,
            lambda: infer_schemas(staged.evidence()),
            lambda: materialize(manifest_df, "listing"),
        )

        def write_table(table: str) -> DataFrame:
            columns = bind_columns(
                schemas[table], catalog.get(table, {}), taken=["feed"]
            )
            typed_df = bind_table(
                staged.of_table(table), columns, anchor_date=times.anchor_date
            )
            return times.write(typed_df, destination, table)

        return LoadResult(map_concurrently(spark, write_table, schemas), manifest_df)


def extract(
    archives: DataFrame,
    staging: str,
    catalog: Catalog = CATALOG,
    times: TimestampOptions = TimestampOptions(),
) -> LoadResult:
    """Extract the tables in each feed's latest readable archive into typed snapshots."""
    return load_tables(get_latest_table_files(archives), staging, catalog, times)


def refresh(
    archives: DataFrame,
    destination: str,
    catalog: Catalog = CATALOG,
    retries: int = 1,
    write: snapshots.SnapshotWriter | None = None,
    times: TimestampOptions = TimestampOptions(),
) -> LoadResult:
    """Extract to a staging folder, then publish to the destination only if the extraction succeeded.

    Each step is retried up to ``retries`` times. ``write``, if given, replaces the default copy used to
    publish each table.
    """
    spark = archives.sparkSession
    with ScratchFolder(spark, "staging") as staging, temporary_settings(
        spark, times.settings
    ):
        staged = with_retries(
            lambda: extract(archives, staging.uri, catalog, times), retries
        )

        def publish_table(table: str) -> DataFrame:
            schema = calendars.to_storage_timestamps(
                staged.tables[table], times.calendar
            ).schema
            staged_df = snapshots.read_snapshot(spark, staging.uri, table, schema)
            return calendars.to_wall_clock_timestamps(
                snapshots.copy_snapshot(
                    staged_df, staging.uri, destination, table, write
                )
            )

        return LoadResult(
            with_retries(
                lambda: map_concurrently(spark, publish_table, staged.tables), retries
            ),
            staged.files,
        )


def ingest_exports(
    files: DataFrame,
    destination: str,
    catalog: Catalog = CATALOG,
    times: TimestampOptions = TimestampOptions(),
) -> LoadResult:
    """Publish the tables in each feed's latest unpacked export."""
    return load_tables(
        exports.filter_table_files(exports.newest_exports(files)),
        destination,
        catalog,
        times,
    )


def ingest_folder(
    spark: SparkSession,
    source: str,
    destination: str,
    catalog: Catalog = CATALOG,
    times: TimestampOptions = TimestampOptions(),
    **options,
) -> dict[str, DataFrame]:
    """Publish the large CSV tables in one folder and read them back."""
    return ingest_files(
        spark,
        csv_folders.discover_tables(spark, source),
        destination,
        catalog,
        times,
        **options,
    )


def ingest_files(
    spark: SparkSession,
    found: Mapping[str, str],
    destination: str,
    catalog: Catalog,
    times: TimestampOptions,
    **options,
) -> dict[str, DataFrame]:
    """Publish large CSV tables and read them back. ``found`` maps table names to source paths.

    Each table is converted to Parquet without shuffling its rows. Only undeclared columns need an extra pass for type
    inference. Empty files with no header are skipped. ``options`` are passed to :func:`csv_folders.csv_scan`.
    """

    def ingest_table(table: str, optimistic: bool) -> DataFrame | None:
        raw_df = csv_folders.csv_scan(
            spark, found[table], optimistic=optimistic, **options
        )
        declared_schema = catalog.get(table, {})
        if not raw_df.columns:
            return None
        inferred_types = infer_types(
            raw_df, [name for name in raw_df.columns if name not in declared_schema]
        )
        columns = bind_columns(
            {name: inferred_types.get(name, "string") for name in raw_df.columns},
            declared_schema,
        )
        typed_df = conform_schema(
            raw_df,
            {column.header: column.kind for column in columns},
            times.anchor_date,
        )
        return times.write(apply_stored_names(typed_df, columns), destination, table)

    def ingest_with_fallback(table: str) -> DataFrame | None:
        try:
            return ingest_table(table, optimistic=True)
        except Exception as exc:
            if not multiline_files.is_split_in_quotes_error(exc):
                raise
        log.warning(
            "a record of %s spans two splits, so the table is read again", table
        )
        return ingest_table(table, optimistic=False)

    # Pin the minimum partition count: a multiline file must get the same splits in every query plan,
    # even if executors are added or removed in between.
    split_settings = {
        _MIN_PARTITIONS_SETTING: spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or str(spark.sparkContext.defaultParallelism)
    }
    with temporary_settings(spark, times.settings | split_settings):
        return {
            table: df
            for table, df in map_concurrently(
                spark, ingest_with_fallback, found
            ).items()
            if df is not None
        }


def ingest_folder_report(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    catalog: Catalog = CATALOG,
    **options,
) -> DataFrame:
    """Run :func:`ingest_folder`, and report row count, null count and total text length for each published column."""
    published = ingest_folder(
        spark, source, resolve_output_folder(spark, destination), catalog, **options
    )
    return audit.compute_column_totals(spark, published, catalog).selectExpr(
        "table_name",
        "column_name",
        "n_rows",
        "null_count",
        "CASE WHEN dtype = 'string' THEN bigint(coalesce(total, 0)) END AS text_length",
    )


def ingest_archive(
    spark: SparkSession,
    archive: str,
    destination: str,
    catalog: Catalog = CATALOG,
    times: TimestampOptions = TimestampOptions(),
) -> dict[str, DataFrame]:
    """Publish the multiline CSV tables in one ZIP file of any size, and read them back.

    The whole archive is unpacked and validated first, so a corrupt one fails the job before any table is overwritten.
    """
    with ScratchFolder(spark, "unpacked") as scratch:
        table_paths = unpack_large_archive(spark, archive, scratch.uri)
        return ingest_files(
            spark, table_paths, destination, catalog, times, multiline=True
        )


def ingest_archive_report(
    spark: SparkSession,
    archive: str,
    destination: str | None = None,
    catalog: Catalog = CATALOG,
    **options,
) -> DataFrame:
    """Run :func:`ingest_archive`, and report each table's row count and the control totals of its declared columns."""
    published = ingest_archive(
        spark, archive, resolve_output_folder(spark, destination), catalog, **options
    )

    def compute_totals(table: str, df: DataFrame) -> DataFrame:
        schema = catalog.get(table, {})
        column_types = {
            identifier(field.name): schema[get_header_name(field)]
            for field in df.schema
            if get_header_name(field) in schema
        }
        terms_by_metric = {
            "filled_cells": [f"count({column})" for column in column_types],
            "int_total": [
                f"zeroifnull(sum({column}))"
                for column, dtype in column_types.items()
                if dtype == "int"
            ],
            "text_length": [
                f"zeroifnull(sum(length({column})))"
                for column, dtype in column_types.items()
                if dtype == "string"
            ],
        }
        total_exprs = (
            f"{' + '.join(['0L', *terms])} AS {name}"
            for name, terms in terms_by_metric.items()
        )
        return df.selectExpr("count(*) AS n_rows", *total_exprs)

    report_schema = (
        "n_rows bigint, filled_cells bigint, int_total bigint, text_length bigint"
    )
    return report_across_tables(spark, published, compute_totals, report_schema)


def _compute_column_totals(
    spark: SparkSession, load: LoadResult, catalog: Catalog
) -> DataFrame:
    return audit.compute_column_totals(
        spark, {table: df.drop("feed") for table, df in load.tables.items()}, catalog
    )


def daily_full_refresh(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run the daily job on the downloaded archives, and report control totals for each published table."""
    load = refresh(
        Landing(spark, data_dir).raw("zip_archives"),
        resolve_output_folder(spark, destination),
    )
    return audit.add_row_totals(
        load.tables,
        CATALOG,
        load.files.groupBy("table_name").agg(count("*").alias("n_files")),
    )


def refresh_for_run_date(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_date: datetime.date = datetime.date(2024, 6, 1),
    calendar: str = "LEGACY",
) -> DataFrame:
    """Run the daily job for ``run_date``, by default for legacy-calendar readers, and profile every timestamp column."""
    archives = Landing(spark, data_dir).raw("zip_archives")
    load = refresh(
        archives,
        resolve_output_folder(spark, destination),
        times=TimestampOptions(run_date, calendar),
    )

    def build_metric_exprs(column: str, field: StructField) -> dict[str, str]:
        return {
            "column_name": literal(get_header_name(field)),
            "n_values": f"count({column})",
            "n_on_run_date": f"count_if(date({column}) = DATE '{run_date}')",
            "n_before_1900": f"count_if(year({column}) < 1900)",
            "earliest": f"min({column})",
            "latest": f"max({column})",
        }

    timestamp_dfs = {
        table: df.select(*timestamp_columns)
        for table, df in load.tables.items()
        if (
            timestamp_columns := [
                identifier(name)
                for name, dtype in df.dtypes
                if dtype == "timestamp_ntz"
            ]
        )
    }
    counts_schema = "column_name string, n_values bigint, n_on_run_date bigint, n_before_1900 bigint"
    report_schema = f"{counts_schema}, earliest timestamp, latest timestamp"
    return report_across_tables(
        spark,
        timestamp_dfs,
        lambda _, df: per_column(df, build_metric_exprs),
        report_schema,
    )


def extract_typed_snapshots(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run only the extract step, and report the type, null count and control total of each declared column."""
    load = extract(
        Landing(spark, data_dir).raw("zip_archives"),
        resolve_output_folder(spark, destination),
    )
    return (
        _compute_column_totals(spark, load, CATALOG).filter("declared").drop("declared")
    )


def ingest_csv_folders(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the latest unpacked exports, and report totals per feed and table."""
    load = ingest_exports(
        Landing(spark, data_dir).raw("csv_files"),
        resolve_output_folder(spark, destination),
    )
    manifest_df = load.files.select("feed", "table_name", "export_date")
    return audit.add_row_totals(load.tables, CATALOG, manifest_df).drop("int_total")


def conform_catalog(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Load the latest exports using the given catalog, and report the resulting type of every column.

    The default catalog omits ``drivers`` and ``pit_stops``, so their types are inferred.
    """
    if catalog is None:
        catalog = {
            table: schema
            for table, schema in CATALOG.items()
            if table not in ("drivers", "pit_stops")
        }
    load = ingest_exports(
        Landing(spark, data_dir).raw("csv_files"),
        resolve_output_folder(spark, destination),
        catalog,
    )
    return _compute_column_totals(spark, load, catalog).selectExpr(
        "table_name",
        "column_name",
        "declared",
        "dtype",
        "n_rows - null_count AS n_filled",
    )


def refresh_replaces_previous(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish each feed's earliest export and then its latest to the same destination, and compare row counts."""
    files = Landing(spark, data_dir).raw("csv_files")
    destination = resolve_output_folder(spark, destination)
    initial_tables = load_tables(
        exports.filter_table_files(exports.get_earliest_exports(files)), destination
    ).tables
    initial_counts = dict(row_counts(spark, initial_tables).collect())
    final_tables = initial_tables | ingest_exports(files, destination).tables
    initial_count_rows = [(table, initial_counts.get(table)) for table in final_tables]
    initial_counts_df = create_literal_df(
        spark, initial_count_rows, "table_name string, rows_first bigint"
    )
    return (
        audit.add_row_totals(final_tables, CATALOG, initial_counts_df)
        .withColumnRenamed("n_rows", "rows_second")
        .drop("int_total")
    )
