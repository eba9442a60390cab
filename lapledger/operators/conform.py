"""Clean and cast table columns. Each step is a single projection and never drops or merges rows."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from lapledger.catalog import SPARK_TYPES, Catalog, Schema, parse_schema
from lapledger.functions import conversions


def is_text(field: StructField) -> bool:
    """Return whether the field is a string column."""
    return isinstance(field.dataType, StringType)


def with_positional_names(df: DataFrame) -> tuple[DataFrame, dict[str, StructField]]:
    """Rename columns by position and return the DataFrame with a map of new names to original fields.

    Header names may contain any character or differ only in case, which makes them ambiguous to Spark.
    """
    fields = {f"_{position}": field for position, field in enumerate(df.schema)}
    return df.toDF(*fields), fields


def rewrite_columns(
    df: DataFrame, build_expr: Callable[[str, StructField], str]
) -> DataFrame:
    """Replace each column with the SQL expression returned by ``build_expr(column, field)``."""
    renamed_df, fields = with_positional_names(df)
    select_exprs = [
        f"{build_expr(column, field)} AS {column}" for column, field in fields.items()
    ]
    return renamed_df.selectExpr(*select_exprs).toDF(*df.columns)


def conform_cell(
    column: str,
    field: StructField,
    data_type: str | None,
    anchor_date: datetime.date = conversions.DEFAULT_ANCHOR_DATE,
) -> str:
    """Build SQL to convert ``column``, described by ``field``, to ``data_type``. Without a type, only clean it."""
    if is_text(field):
        return conversions.convert(column, data_type or "string", anchor_date)
    if data_type is None or field.dataType == SPARK_TYPES[data_type]:
        return column
    if isinstance(field.dataType, NumericType) and isinstance(
        SPARK_TYPES[data_type], NumericType
    ):
        return f"try_cast({column} AS {data_type})"
    return conversions.convert(f"string({column})", data_type, anchor_date)


def replace_marker_with_null(
    df: DataFrame, marker: str = conversions.NULL_MARKER
) -> DataFrame:
    """Replace strings that exactly match ``marker`` with null, leaving all other values unchanged."""
    return rewrite_columns(
        df,
        lambda column, field: (
            conversions.without_marker(column, marker) if is_text(field) else column
        ),
    )


def conform_schema(
    df: DataFrame,
    schema: Schema | StructType | str,
    anchor_date: datetime.date = conversions.DEFAULT_ANCHOR_DATE,
) -> DataFrame:
    """Replace null markers in all columns and cast declared columns to their types in ``schema``.

    Columns are matched by exact name. Missing columns aren't added, undeclared columns keep their type,
    and column order is preserved. Values that can't be converted become null.
    """
    declared = parse_schema(schema)
    return rewrite_columns(
        df,
        lambda column, field: conform_cell(
            column, field, declared.get(field.name), anchor_date
        ),
    )


def conform_catalog(
    tables: Mapping[str, DataFrame], catalog: Catalog
) -> dict[str, DataFrame]:
    """Conform each table to its catalog schema. Tables not in the catalog only have null markers replaced."""
    return {
        name: conform_schema(df, catalog.get(name, {})) for name, df in tables.items()
    }
