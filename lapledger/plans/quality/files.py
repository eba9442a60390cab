"""File-level checks for problems that the readers silently ignore."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by, sha2, struct

from lapledger.catalog import CATALOG, Catalog
from lapledger.functions import conversions, inference
from lapledger.functions.sql_text import text_array
from lapledger.operators.binding import declared_types
from lapledger.operators.profile import preview
from lapledger.operators.skew import find_hot_keys, skew_aware_lookup
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import ensure_parallelism
from lapledger.sources import csv_text
from lapledger.sources.archives import describe_archives, get_latest_table_files
from lapledger.sources.exports import (
    FILE_TABLE_OPTIONS,
    TABLE_SUFFIX,
    filter_table_files,
)
from lapledger.sources.landed import Landing

log = logging.getLogger(__name__)


def profile_files(files: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Report the type and null count of each column in each feed's table files, before and after conforming."""
    column_types = (
        f"transform(header, name -> try_element_at({declared_types(catalog)}, name))"
    )
    cells = csv_text.explode_cells(
        csv_text.with_header(files).withColumn("kinds", expr(column_types)),
        header_row=True,
    )
    is_convertible = conversions.is_convertible("value", "coalesce(declared, 'string')")
    return (
        cells.withColumn("declared", expr("get(kinds, ordinal - 1)"))
        .groupBy("feed", "table_name", "ordinal", "column_name", "declared")
        .agg(
            expr(f"bit_and({inference.compatible_types_mask('value')}) AS fits"),
            expr("count_if(row_no > 0) AS n_rows"),
            expr("count(value) AS n_read"),
            expr(f"count_if({is_convertible}) AS n_kept"),
        )
        .selectExpr(
            "feed",
            "table_name",
            "ordinal",
            "column_name",
            f"{inference.narrowest_type('fits')} AS inferred_type",
            "n_rows - n_read AS nulls_before",
            f"coalesce(declared, {inference.narrowest_type('fits')}) AS final_type",
            "n_rows - n_kept AS nulls_after",
        )
    )


def preview_and_profile_archives(
    archives: DataFrame, catalog: Catalog = CATALOG, preview_table: str = "circuits"
) -> DataFrame:
    """Extract each feed's latest readable archive once, log a preview of one table, and profile every file."""
    files = materialize(get_latest_table_files(archives), "files", **FILE_TABLE_OPTIONS)
    preview_df = preview(
        csv_text.rows(files.filter(col("table_name") == preview_table))
    )
    for row in preview_df.select("feed", "header", "fields").collect():
        log.info(
            "%s of %s: %s",
            preview_table,
            row.feed,
            dict(zip(row.header, row.fields, strict=False)),
        )
    return profile_files(ensure_parallelism(files), catalog)


def detect_header_drift(files: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Compare the file headers of declared tables with the catalog to find recased, extra, missing or moved columns."""
    lower = conversions.ascii_lower

    def is_in_ignore_case(name: str, names: str) -> str:
        return f"exists({names}, other -> {lower('other')} = {lower(name)})"

    def position_in_intersection(names: str, other_names: str) -> str:
        return f"array_position(array_intersect({names}, {other_names}), column_name)"

    headers = csv_text.with_header(
        files.filter(col("table_name").isin(list(catalog)))
    ).selectExpr(
        "file_id",
        "table_name",
        "header",
        f"map_keys({declared_types(catalog)}) AS declared",
    )
    missing_columns = (
        f"filter(declared, name -> NOT {is_in_ignore_case('name', 'header')})"
    )
    names_to_check = (
        f"CASE WHEN header <> declared THEN concat(header, {missing_columns}) END"
    )
    drift_type = f"""
        CASE WHEN index >= size(header) THEN 'missing'
             WHEN NOT array_contains(declared, column_name)
             THEN if({is_in_ignore_case("column_name", "declared")}, 'recased', 'extra')
             WHEN {position_in_intersection("header", "declared")} <> {position_in_intersection("declared", "header")} THEN 'moved' END"""
    ordinal = "if(index < size(header), index + 1, NULL)"
    return (
        headers.selectExpr("*", f"posexplode({names_to_check}) AS (index, column_name)")
        .selectExpr(
            "file_id",
            "column_name",
            "table_name",
            f"{drift_type} AS kind",
            f"{ordinal} AS ordinal",
        )
        .filter("kind IS NOT NULL")
    )


def explore_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latest archives: every file's columns, types and null counts, before and after cleaning."""
    return preview_and_profile_archives(Landing(spark, data_dir).raw("zip_archives"))


def archive_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is readable, which catalog tables it lacks, and which earlier one it duplicates."""
    archives = (
        Landing(spark, data_dir)
        .raw("zip_archives")
        .withColumn("digest", sha2("content", 256))
    )
    archive_metadata = materialize(describe_archives(archives), "archives")

    content_key = ["feed", "digest"]
    originals = archive_metadata.groupBy(*content_key).agg(
        min_by("archive_id", struct("fetched_at", "archive_id")).alias("first")
    )
    tables = text_array(sorted(CATALOG))
    missing_tables = f"filter({tables}, name -> NOT array_contains(filled_members, concat(name, '{TABLE_SUFFIX}')))"
    return skew_aware_lookup(
        archive_metadata, originals, find_hot_keys(archive_metadata, content_key)
    ).selectExpr(
        "archive_id",
        "readable",
        "n_members",
        "unpacked_bytes",
        f"CASE WHEN readable THEN array_join({missing_tables}, ',') END AS missing_tables",
        "nullif(first, archive_id) AS copy_of",
    )


def ragged_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines whose field count differs from the header's, which the reader would silently truncate or pad."""
    lines = csv_text.explode_lines(
        filter_table_files(
            ensure_parallelism(Landing(spark, data_dir).raw("csv_files"))
        )
    )
    return lines.selectExpr(
        "file_id",
        "line_no",
        "table_name",
        "size(header) AS expected_fields",
        "size(fields) AS found_fields",
        "line",
    ).filter("found_fields <> expected_fields")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every file's header with the catalog, since conforming skips missing or misspelled columns."""
    return detect_header_drift(
        filter_table_files(Landing(spark, data_dir).raw("csv_files"))
    )
