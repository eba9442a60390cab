"""Detect anomalous exports before they overwrite valid tables.

Each export is summarised as *signals*: each table's row count and its change since the feed's previous export,
and the fraction of each column that is null, numeric or a date or time. A signal's normal range is estimated
from all exports using the median and median absolute deviation (MAD), which are robust to a minority of broken
exports. Row loss is never treated as normal. Undeclared tables and columns are included, since a refresh
overwrites them as well.

A table is *suspect* if one of its signals is far outside the normal range. Where minor faults are common, most
exports have a suspect table. An export is therefore *flagged* only if its anomaly score is an outlier among
all exports, or if loading it would delete a large fraction of the rows that its feed previously delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    lag,
    least,
    lit,
    log1p,
    percentile,
    struct,
)

from lapledger.catalog import CATALOG, Catalog
from lapledger.functions import conversions
from lapledger.functions.sql_text import array, text_array
from lapledger.operators.binding import declared_types
from lapledger.operators.selection import fetch_rows_by_key
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import ensure_parallelism
from lapledger.sources import csv_text
from lapledger.sources.exports import is_table_path, filter_table_files, table_name
from lapledger.sources.landed import Landing

EXPORT_KEY = ["feed", "export_date"]
SIGNAL_KEY = ["table_name", "column_name", "signal"]

# Half-width of the normal range, in MADs from the median. Covers 80% of normally distributed data.
NORMAL_RANGE_DEVIATIONS = 1.9

# Noise floors that apply even to a constant signal: for fractions and for log row counts, respectively.
SHARE_NOISE = 0.05
SIZE_NOISE = 0.15

# A table is suspect if a signal lies this many range widths outside its normal range.
ANOMALY_THRESHOLD = 4.0


def _compute_file_metrics(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute ``n_rows`` and per-column cell counts for each export and each table declared or ever in its feed."""
    column_metrics = (
        csv_text.explode_cells(
            filter_table_files(ensure_parallelism(files)), header_row=True
        )
        .groupBy(*EXPORT_KEY, "table_name", "column_name")
        .agg(
            expr("max(row_no) AS n_rows"),
            expr(f"count({conversions.without_marker('value')}) AS n_filled"),
            expr(f"count({conversions.to_double('value')}) AS n_numeric"),
            expr("count_if(value RLIKE '[0-9][:-][0-9]') AS n_temporal"),
        )
    )
    file_metrics = column_metrics.groupBy(*EXPORT_KEY, "table_name").agg(
        expr("max(n_rows) AS n_rows"),
        expr(
            "map_from_entries(collect_list((column_name, (n_filled, n_numeric, n_temporal)))) AS counts"
        ),
    )
    exports = files.select(*EXPORT_KEY).distinct()
    delivered_tables = (
        files.filter(is_table_path("path"))
        .selectExpr("feed", table_name("path"))
        .distinct()
    )
    declared_tables = exports.selectExpr(
        "*", f"explode({text_array(catalog)}) AS table_name"
    )
    expected_tables = declared_tables.union(
        exports.join(delivered_tables, "feed")
    ).distinct()
    return expected_tables.join(file_metrics, [*EXPORT_KEY, "table_name"], "left")


def compute_export_signals(files: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Return one row per export and signal, with its ``value`` and the expected ``noise`` for a file of that size."""
    # A feed has at most one export per day, which bounds the window size.
    date_window = Window.partitionBy("feed", "table_name").orderBy("export_date")
    log_rows = log1p(coalesce("n_rows", lit(0)))
    metrics = _compute_file_metrics(files, catalog).withColumns(
        {
            "log_rows": log_rows,
            "shrinkage": least(log_rows - lag(log_rows).over(date_window), lit(0.0)),
            "counts_before": lag("counts").over(date_window),
        }
    )

    def build_signal(column: str, name: str, value: str, noise: str) -> str:
        numeric_fields = f"double({value}) AS value, double({noise}) AS noise"
        return f"struct(string({column}) AS column_name, '{name}' AS signal, {numeric_fields})"

    def build_ratio_signal(name: str, count: str, total: str) -> str:
        return build_signal(
            "name",
            name,
            f"try_divide({count}, {total})",
            f"{SHARE_NOISE} + try_divide(0.5, sqrt({total}))",
        )

    table_signals = [
        build_signal(
            "NULL", "file_present", "int(n_rows IS NOT NULL)", str(SHARE_NOISE)
        ),
        build_signal("NULL", "has_rows", "int(n_rows > 0)", str(SIZE_NOISE)),
        build_signal("NULL", "log_rows", "log_rows", "1"),
        build_signal("NULL", "log_shrinkage", "shrinkage", str(SIZE_NOISE)),
    ]
    counts = "try_element_at(counts, name)"
    column_signals = [
        build_ratio_signal("filled_share", f"coalesce({counts}.n_filled, 0)", "n_rows"),
        build_ratio_signal(
            "numeric_share", f"{counts}.n_numeric", f"{counts}.n_filled"
        ),
        build_ratio_signal(
            "date_or_time_share", f"{counts}.n_temporal", f"{counts}.n_filled"
        ),
    ]
    name_arrays = array(
        f"map_keys({column_map})"
        for column_map in (declared_types(catalog), "counts", "counts_before")
    )
    all_column_signals = f"flatten(transform(array_distinct(flatten(array_compact({name_arrays}))), name -> {array(column_signals)}))"
    signals = metrics.selectExpr(
        *EXPORT_KEY,
        "table_name",
        f"inline(concat({array(table_signals)}, {all_column_signals}))",
    )
    return signals.dropna(subset="value")


def compute_normal_ranges(signals: DataFrame) -> DataFrame:
    """Compute the ``usual_low`` and ``usual_high`` bounds for each signal ``key``."""
    # Rounding leaves at most a few thousand distinct values per signal, which bounds the window size.
    value_counts = signals.groupBy(
        struct(*SIGNAL_KEY).alias("key"), F.round("value", 2).alias("value")
    ).count()
    with_median = value_counts.withColumn(
        "median", percentile("value", 0.5, col("count")).over(Window.partitionBy("key"))
    )
    half_width = expr(
        f"{NORMAL_RANGE_DEVIATIONS} * percentile(abs(value - median), 0.5, count) AS reach"
    )
    bounds = {"usual_low": "median - reach", "usual_high": "median + reach"}
    bound_exprs = (
        f"if(key.signal = 'log_shrinkage', 0, {bound}) AS {name}"
        for name, bound in bounds.items()
    )
    return materialize(
        with_median.groupBy("key", "median")
        .agg(half_width)
        .selectExpr("key", *bound_exprs),
        "usual-ranges",
    )


def score_exports(
    signals: DataFrame, normal_ranges: DataFrame, threshold: float
) -> DataFrame:
    """Return each export's ``suspect_tables``, their combined ``score``, ``loses_rows`` and its most anomalous signal.

    A signal's ``deviation`` is its distance from the normal range, divided by the sum of the range width and noise.
    """
    distance = "greatest(usual_low - value, value - usual_high, 0)"
    suspect_filter = f"FILTER (WHERE worst.deviation >= {threshold})"
    return (
        signals.withColumn("key", struct(*SIGNAL_KEY))
        .join(normal_ranges, "key")
        .withColumn("deviation", expr(f"{distance} / (usual_high - usual_low + noise)"))
        .groupBy(*EXPORT_KEY, "table_name")
        .agg(
            F.max(
                struct("deviation", *SIGNAL_KEY, "value", "usual_low", "usual_high")
            ).alias("worst"),
            expr(
                f"bool_or(signal = 'log_shrinkage' AND deviation >= {threshold}) AS shrank"
            ),
            expr(
                f"sum(ceil(deviation)) FILTER (WHERE deviation >= {threshold}) AS damage"
            ),
        )
        .groupBy(*EXPORT_KEY)
        .agg(
            expr("coalesce(sum(ceil(log2(1 + damage))), 0) AS score"),
            expr(
                f"array_join(sort_array(collect_list(table_name) {suspect_filter}), ',') AS suspect_tables"
            ),
            bool_or("shrank").alias("loses_rows"),
            F.max("worst").alias("worst_of_all"),
        )
        .select(*EXPORT_KEY, "score", "suspect_tables", "loses_rows", "worst_of_all.*")
    )


def flag_anomalous_exports(
    files: DataFrame, catalog: Catalog = CATALOG, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score the exports in ``files`` with :func:`score_exports` and add a ``flagged`` column.

    An export is flagged if ``loses_rows`` is true or its score exceeds Tukey's upper fence for all export scores.
    A dataset with a single export has no baseline to compare against, so ``flagged`` is null.
    """
    signals = materialize(compute_export_signals(files, catalog), "signals")
    scores = materialize(
        score_exports(signals, compute_normal_ranges(signals), threshold),
        "export-scores",
    )
    n_exports, quartiles = scores.agg(
        F.count("*"), percentile("score", [0.25, 0.75])
    ).first()
    q1, q3 = quartiles or (0, 0)
    is_flagged = (
        f"loses_rows OR score > {q3 + 1.5 * (q3 - q1)}"
        if n_exports > 1
        else "boolean(NULL)"
    )
    return scores.selectExpr(
        *EXPORT_KEY, f"{is_flagged} AS flagged", "* EXCEPT (feed, export_date)"
    )


def get_latest_unflagged_exports(
    files: DataFrame, catalog: Catalog = CATALOG
) -> DataFrame:
    """Return the files of each feed's latest unflagged export.

    If all of a feed's exports are flagged, there are no valid tables to protect, so its latest export is used.
    """
    preferred_date = expr(
        "max_by(export_date, (flagged IS NOT TRUE, export_date)) AS export_date"
    )
    selected_exports = materialize(
        flag_anomalous_exports(files, catalog).groupBy("feed").agg(preferred_date),
        "chosen-exports",
    )
    return fetch_rows_by_key(files, selected_exports, EXPORT_KEY, "export_date")


def flag_unusual_exports(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Report whether each export should be quarantined, along with its suspect tables and most anomalous signal."""
    return flag_anomalous_exports(
        Landing(spark, data_dir).raw("csv_files"), threshold=threshold
    )
