"""Control totals for stored tables. Jobs compute these from the data read back, so they reflect what was written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructField

from lapledger.catalog import Catalog, type_name
from lapledger.functions import wall_clock
from lapledger.functions.sql_text import identifier, literal
from lapledger.operators.binding import get_header_name
from lapledger.operators.profile import report_across_tables, per_column

# SQL templates, by type, for the value summed into a column's control total. IDs and flags have no total.
_CONTROL_TOTAL_EXPRS = {
    "int": "{}",
    "double": "{}",
    "string": "length({})",
    "date": "unix_date({})",
    "timestamp": wall_clock.seconds_between(wall_clock.EPOCH, "{}"),
}


def add_row_totals(
    tables: Mapping[str, DataFrame], catalog: Catalog, listing_df: DataFrame
) -> DataFrame:
    """Add control totals to ``listing_df`` per table, or per feed and table if it has a ``feed`` column.

    ``n_rows`` counts stored rows, ``filled_cells`` counts non-null values in declared columns, and ``int_total`` sums
    the columns declared as int. All three are 0 when there are no stored rows.
    """

    def compute_row_metrics(name: str, df: DataFrame) -> DataFrame:
        schema = catalog.get(name, {})
        fields = [field for field in df.schema if field.name != "feed"]
        column_types = {
            identifier(field.name): schema[get_header_name(field)]
            for field in fields
            if get_header_name(field) in schema
        }
        non_null_exprs = [f"int({col_ref} IS NOT NULL)" for col_ref in column_types]
        int_exprs = [
            f"coalesce({col_ref}, 0)"
            for col_ref, dtype in column_types.items()
            if dtype == "int"
        ]
        return df.selectExpr(
            "feed",
            f"{' + '.join(['0L', *non_null_exprs])} AS filled_cells",
            f"{' + '.join(['0L', *int_exprs])} AS int_total",
        )

    join_keys = [name for name in ("feed", "table_name") if name in listing_df.columns]
    row_metrics_df = report_across_tables(
        listing_df.sparkSession,
        tables,
        compute_row_metrics,
        "feed string, filled_cells bigint, int_total bigint",
    )
    totals_df = row_metrics_df.groupBy(*join_keys).agg(
        count("*").alias("n_rows"),
        F.sum("filled_cells").alias("filled_cells"),
        F.sum("int_total").alias("int_total"),
    )
    return listing_df.join(totals_df, join_keys, "left").fillna(
        0, ["n_rows", "filled_cells", "int_total"]
    )


def compute_column_totals(
    spark: SparkSession, tables: Mapping[str, DataFrame], catalog: Catalog
) -> DataFrame:
    """Return one row per stored column with its header name, declared flag, type, null count and control total.

    ``total`` sums numeric values, string lengths, or days (dates) and seconds (timestamps) since the Unix epoch.
    """

    def build_report(name: str, df: DataFrame) -> DataFrame:
        def build_metrics(col_ref: str, field: StructField) -> dict[str, str]:
            dtype = type_name(field.dataType)
            total_expr = (
                f"sum({_CONTROL_TOTAL_EXPRS[dtype].format(col_ref)})"
                if dtype in _CONTROL_TOTAL_EXPRS
                else "NULL"
            )
            return {
                "column_name": literal(get_header_name(field)),
                "declared": str(get_header_name(field) in catalog.get(name, {})),
                "dtype": literal(dtype),
                "n_rows": "count(*)",
                "null_count": f"count(*) - count({col_ref})",
                "total": f"double({total_expr})",
            }

        return per_column(df, build_metrics)

    report_schema = "column_name string, declared boolean, dtype string, n_rows bigint, null_count bigint, total double"
    return report_across_tables(spark, tables, build_report, report_schema)
