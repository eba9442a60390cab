"""Reconcile the standings reported in an export against the results in the same export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, when

from lapledger.catalog import CATALOG, snake_case
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import map_concurrently
from lapledger.sources.csv_text import deduplicate_keep_last, typed_rows
from lapledger.sources.exports import filter_table_files
from lapledger.sources.landed import Landing

# Maps each standings table to its entrant id column.
STANDINGS_ID_COLUMNS = {
    "driver_standings": "driverId",
    "constructor_standings": "constructorId",
}
TOLERANCE = 0.001

_EXPORT_KEY = ["feed", "export_date"]
_ENTRANT_KEY = [*_EXPORT_KEY, "table_name", "entrant_id"]
_RESULT_COLUMNS = [
    "resultId",
    "raceId",
    *STANDINGS_ID_COLUMNS.values(),
    "points",
    "position",
]
_COLUMNS_BY_TABLE = {
    "races": ["raceId", "year", "round"],
    "results": _RESULT_COLUMNS,
    "sprint_results": _RESULT_COLUMNS,
    **{
        table: ["raceId", id_col, "points", "wins"]
        for table, id_col in STANDINGS_ID_COLUMNS.items()
    },
}


def _read(files: DataFrame, table: str) -> DataFrame:
    metadata_cols = ["file_id", "row_no", *_EXPORT_KEY, "header"]
    schema = {name: CATALOG[table][name] for name in _COLUMNS_BY_TABLE[table]}
    df = typed_rows(filter_table_files(files, table), schema, metadata_cols).toDF(
        *metadata_cols, *map(snake_case, schema)
    )
    df = df.selectExpr(
        "* EXCEPT (header)", "array_contains(header, 'position') AS has_position"
    )
    return materialize(
        (
            df
            if table in STANDINGS_ID_COLUMNS
            else deduplicate_keep_last(
                df, _EXPORT_KEY, snake_case(_COLUMNS_BY_TABLE[table][0])
            )
        ),
        table,
    )


def _unpivot_results_by_entrant(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Unpivot each race and sprint result into two rows: one for its driver and one for its constructor."""
    stack_args = ", ".join(
        f"'{table}', {snake_case(id_col)}"
        for table, id_col in STANDINGS_ID_COLUMNS.items()
    )
    common_cols = [
        *_EXPORT_KEY,
        "race_id",
        f"stack(2, {stack_args}) AS (table_name, entrant_id)",
    ]
    win_flag = "if(has_position, int(position <=> 1), NULL) AS won"
    return results.selectExpr(
        *common_cols, "'race' AS kind", "points AS scored", win_flag
    ).unionByName(
        sprints.selectExpr(
            *common_cols, "'sprint' AS kind", "double(points) AS scored"
        ),
        allowMissingColumns=True,
    )


def reconcile_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's driver and constructor standings against the running totals of its results and sprints.

    Every standings row gets a ``finding``: ``points_differ``, ``wins_differ``, ``sprints_omitted``, ``unchecked`` if a
    required value is missing, or ``agrees``. No group or window partition is larger than one export's files.
    """
    files = Landing(spark, data_dir).raw("csv_files")
    tables = map_concurrently(
        spark, lambda table: _read(files, table), _COLUMNS_BY_TABLE
    )
    standings_dfs = (
        tables[table]
        .withColumnRenamed(snake_case(id_col), "entrant_id")
        .withColumn("table_name", lit(table))
        for table, id_col in STANDINGS_ID_COLUMNS.items()
    )
    entrant_results = _unpivot_results_by_entrant(
        tables["results"], tables["sprint_results"]
    ).dropna(subset="entrant_id")
    combined = reduce(DataFrame.union, standings_dfs).unionByName(
        entrant_results, allowMissingColumns=True
    )
    timeline = combined.join(
        tables["races"].select(*_EXPORT_KEY, "race_id", "year", "round"),
        [*_EXPORT_KEY, "race_id"],
        "left",
    )

    entrant_window = Window.partitionBy(*_ENTRANT_KEY)
    season_to_date = Window.partitionBy(*_ENTRANT_KEY, "year").orderBy("round")
    has_undated_result = expr(
        "bool_or(kind IS NOT NULL AND (year IS NULL OR round IS NULL))"
    ).over(entrant_window)
    is_checkable = ~col("undated") & expr("bool_or(kind = 'race')").over(season_to_date)

    def running_total(value_col: str, kind: str) -> Column:
        has_nulls = expr(f"bool_or(kind <=> '{kind}' AND {value_col} IS NULL)").over(
            season_to_date
        )
        return when(
            is_checkable & ~has_nulls,
            expr(f"sum(if(kind = '{kind}', {value_col}, 0))").over(season_to_date),
        )

    totals = {
        "race_points": running_total("scored", "race"),
        "sprint_points": running_total("scored", "sprint").cast("bigint"),
        "race_wins": running_total("won", "race"),
    }
    differs_without_sprints = f"abs(points - race_points) > {TOLERANCE}D"
    differs_with_sprints = f"abs(points - (race_points + sprint_points)) > {TOLERANCE}D"
    finding = f"""
        CASE WHEN {differs_without_sprints} AND {differs_with_sprints} THEN 'points_differ'
             WHEN wins <> race_wins THEN 'wins_differ'
             WHEN {differs_with_sprints} THEN 'sprints_omitted'
             WHEN ({differs_with_sprints}) IS NULL OR (wins <> race_wins) IS NULL THEN 'unchecked'
             ELSE 'agrees' END AS finding"""
    standings_with_totals = (
        timeline.withColumn("undated", has_undated_result)
        .withColumns(totals)
        .filter("kind IS NULL")
    )
    output_cols = [
        "file_id",
        "row_no",
        *_EXPORT_KEY,
        "table_name",
        "race_id",
        "entrant_id",
        "points",
        "wins",
    ]
    return standings_with_totals.selectExpr(*output_cols, *totals, finding)
