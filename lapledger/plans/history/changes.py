"""Track changes to results across deliveries and between consecutive exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, lead, struct

from lapledger.catalog import ARRIVAL_COLUMN, CATALOG, RACE_ENTRY_KEY, Schema
from lapledger.functions.sql_text import identifier, literal
from lapledger.operators.ordered import OrderedGroups, following, previous, sum_before
from lapledger.operators.versions import get_latest_typed_rows
from lapledger.runtime.scratch import materialize, resolve_output_folder
from lapledger.runtime.session import WIDE_TABLE_SETTINGS, temporary_settings
from lapledger.sinks.snapshots import write_snapshot
from lapledger.sources.csv_text import typed_rows
from lapledger.sources.exports import filter_table_files
from lapledger.sources.landed import Landing

# A change in any of these columns creates a new version of a result.
TRACKED_COLUMNS = ["position", "points", "milliseconds", "status_id"]


def result_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write every version of each result with its validity period (SCD Type 2), so past reports can be reproduced.

    Re-sending unchanged values does not create a new version, but reverting to earlier values does.
    """
    landing = Landing(spark, data_dir)
    _, hot_entries = landing.hot_races_and_entries("results")
    entry_groups = OrderedGroups(RACE_ENTRY_KEY, [ARRIVAL_COLUMN], hot_entries)
    deliveries_df = get_latest_typed_rows(
        hot_entries.gather(landing.raw("results")), "results", per=[ARRIVAL_COLUMN]
    )
    states_df = deliveries_df.select(
        *RACE_ENTRY_KEY, ARRIVAL_COLUMN, struct(*TRACKED_COLUMNS).alias("state")
    )
    changes_df = entry_groups.annotate(
        states_df, state_before=previous("state")
    ).filter("NOT state <=> state_before")
    history_df = entry_groups.annotate(
        changes_df, n_before=sum_before("1"), valid_to=following(ARRIVAL_COLUMN)
    ).selectExpr(
        *RACE_ENTRY_KEY,
        "int(n_before + 1) AS version",
        "state.*",
        f"{ARRIVAL_COLUMN} AS valid_from",
        "valid_to",
    )
    return write_snapshot(
        history_df, resolve_output_folder(spark, destination), "result_history"
    )


def diff_exports(files_df: DataFrame, schema: Schema, key_column: str) -> DataFrame:
    """Return the rows added, removed or changed between each feed's consecutive exports of one table.

    Rows are matched on ``key_column`` and compared on the declared columns, both after casting. If a file
    contains duplicate keys, the last row is used.
    """
    # This window is cheap: a feed has at most one export a day, and file content is not shuffled.
    feed_window = Window.partitionBy("feed").orderBy("export_date")
    previous_date = lag("export_date").over(feed_window)
    next_date = lead("export_date").over(feed_window)
    adjacent_dates_df = files_df.select(
        "file_id",
        "export_date",
        previous_date.alias("before"),
        next_date.alias("after"),
    )
    # Each file is the later side of one comparison and the earlier side of the next.
    sides_expr = "stack(2, before, export_date, true, export_date, after, false) AS (previous_date, export_date, is_later)"
    comparisons_df = adjacent_dates_df.selectExpr("file_id", sides_expr).dropna()

    lineage_columns = ["file_id", "feed", "row_no"]
    with temporary_settings(files_df.sparkSession, WIDE_TABLE_SETTINGS):
        rows_df = materialize(
            typed_rows(files_df, schema, lineage_columns).toDF(
                *lineage_columns, *schema
            ),
            "export-rows",
        )

    row_struct = f"struct(row_no, {', '.join(map(identifier, schema))})"
    pairs_df = (
        rows_df.dropna(subset=[key_column])
        .join(comparisons_df, "file_id")
        .groupBy("feed", "export_date", key_column, "previous_date")
        .agg(
            expr(f"max({row_struct}) FILTER (WHERE NOT is_later) AS earlier"),
            expr(f"max({row_struct}) FILTER (WHERE is_later) AS later"),
        )
    )
    changed_names_sql = ", ".join(
        f"if(earlier.{identifier(name)} <=> later.{identifier(name)}, NULL, {literal(name)})"
        for name in schema
    )
    return pairs_df.selectExpr(
        "* EXCEPT (earlier, later)",
        "CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"CASE WHEN earlier IS NOT NULL AND later IS NOT NULL THEN concat_ws(',', {changed_names_sql}) END AS changed_columns",
    ).filter("changed_columns IS DISTINCT FROM ''")


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results added, changed or removed between consecutive exports, which a full overwrite would hide."""
    files_df = filter_table_files(Landing(spark, data_dir).raw("csv_files"), "results")
    return diff_exports(files_df, CATALOG["results"], "resultId").withColumnRenamed(
        "resultId", "result_id"
    )
