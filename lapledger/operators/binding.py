"""Combine CSV files with differing headers into one typed table per table name."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, count, expr
from pyspark.sql.types import StructField, StructType

from lapledger.catalog import SPARK_TYPES, Catalog, Schema
from lapledger.functions import delimited, inference
from lapledger.functions.conversions import DEFAULT_ANCHOR_DATE
from lapledger.functions.sql_text import identifier, literal
from lapledger.sources import csv_text
from lapledger.sources.exports import FILE_TABLE_OPTIONS

_HEADER_METADATA = "header"


class BoundColumn(NamedTuple):
    """Maps a CSV header name to its stored column name and data type."""

    header: str
    name: str
    kind: str

    @property
    def metadata(self) -> dict[str, str]:
        """Column metadata that preserves the original header name if the column was renamed."""
        return {} if self.name == self.header else {_HEADER_METADATA: self.header}


def get_header_name(field: StructField) -> str:
    """Return the original CSV header name of a stored column."""
    return field.metadata.get(_HEADER_METADATA, field.name)


def bind_columns(
    inferred: Schema, declared: Schema, taken: Iterable[str] = ()
) -> list[BoundColumn]:
    """Resolve the stored name and type of each header name in ``inferred``. Declared types take precedence.

    Spark can't store both ``Lap`` and ``lap``. A name that collides with an earlier name, a ``taken`` name or another
    declared name gets a numeric suffix (``Lap_2``). :func:`get_header_name` still returns the original.
    """
    used = {name.casefold() for name in ("", *taken)}
    reserved = {name.casefold() for name in declared}
    columns = []
    for header, data_type in inferred.items():
        name, suffix = header, 1
        while name.casefold() in (
            used if name == header and header in declared else used | reserved
        ):
            suffix += 1
            name = f"{header}_{suffix}"
        used.add(name.casefold())
        columns.append(BoundColumn(header, name, declared.get(header, data_type)))
    return columns


def stored_schema(columns: Sequence[BoundColumn]) -> StructType:
    """Build the Spark schema used to store ``columns``."""
    return StructType(
        [
            StructField(col.name, SPARK_TYPES[col.kind], True, col.metadata)
            for col in columns
        ]
    )


def apply_stored_names(
    df: DataFrame, columns: Sequence[BoundColumn], lineage: Sequence[str] = ()
) -> DataFrame:
    """Apply stored names and metadata by position. ``df`` must have the ``lineage`` columns followed by ``columns``."""
    renamed_df = df.toDF(*lineage, *(column.name for column in columns))
    columns_with_metadata = {
        column.name: F.col(identifier(column.name)).alias(
            column.name, metadata=column.metadata
        )
        for column in columns
        if column.metadata
    }
    return (
        renamed_df.withColumns(columns_with_metadata)
        if columns_with_metadata
        else renamed_df
    )


def bind_table(
    files_df: DataFrame,
    columns: Sequence[BoundColumn],
    lineage: Sequence[str] = ("feed",),
    anchor_date: datetime.date = DEFAULT_ANCHOR_DATE,
) -> DataFrame:
    """Parse one table's files into typed rows, each with the ``lineage`` columns of its source file."""
    typed_df = csv_text.typed_rows(
        files_df,
        {column.header: column.kind for column in columns},
        lineage,
        anchor_date,
    )
    return apply_stored_names(typed_df, columns, lineage)


def declared_types(catalog: Catalog) -> str:
    """Build SQL for the map of declared column types for a row's ``table_name``; empty if not in the catalog."""
    empty_map = "CAST(map() AS MAP<STRING, STRING>)"
    entries = []
    for table_name, schema in catalog.items():
        pairs = ", ".join(
            f"{literal(name)}, {literal(data_type)}"
            for name, data_type in schema.items()
        )
        entries.append(
            f"{literal(table_name)}, CAST(map({pairs}) AS MAP<STRING, STRING>)"
        )
    return (
        f"coalesce(try_element_at(map({', '.join(entries)}), table_name), {empty_map})"
        if entries
        else empty_map
    )


class StagedFiles:
    """Source files staged in a scratch folder, partitioned by table.

    Tables have different schemas, so each needs a separate write. Staging lets the source be read and unpacked
    once rather than once per table. Files are sorted within each partition, so no shuffle is needed.
    """

    def __init__(self, files_df: DataFrame, catalog: Catalog, staging_path: str):
        undeclared_expr = f"array_except(header, map_keys({declared_types(catalog)}))"
        prepared_df = csv_text.with_header(files_df).selectExpr(
            "*",
            f"size({undeclared_expr}) > 0 AS has_undeclared",
            "md5(table_name) AS table_key",
        )
        sorted_df = prepared_df.sortWithinPartitions("table_key", "has_undeclared")
        sorted_df.write.options(**FILE_TABLE_OPTIONS).parquet(
            staging_path, partitionBy="table_key"
        )
        self.files = files_df.sparkSession.read.schema(prepared_df.schema).parquet(
            staging_path
        )
        self._undeclared = undeclared_expr

    def of_table(self, table_name: str) -> DataFrame:
        """Return one table's files. Partition pruning skips the other tables."""
        return self.files.filter(f"table_key = md5({literal(table_name)})")

    def evidence(self, *group_cols: str) -> DataFrame:
        """Aggregate schema inference statistics per table, header name and ``group_cols``.

        Returns the file count (``n_files``), the sum of header positions (``places``) and a bitmask of compatible
        types (``fits``). Only values in undeclared columns are inspected.
        """
        keys = [*group_cols, "table_name"]
        headers_df = self.files.selectExpr(
            *keys,
            "posexplode(header) AS (place, column_name)",
            f"{inference.ALL_TYPES_MASK} AS fits",
        )
        positions = expr(delimited.header_indexes("header", self._undeclared))
        rows_df = csv_text.rows(
            self.files.filter("has_undeclared").withColumn("places", positions)
        )
        cells_df = rows_df.selectExpr("*", "explode(places) AS place").selectExpr(
            *keys,
            "header[place] AS column_name",
            f"{delimited.field_at('fields', 'place')} AS value",
        )
        union_df = headers_df.union(
            cells_df.selectExpr(
                *keys, "NULL", "column_name", inference.compatible_types_mask("value")
            )
        )
        return union_df.groupBy(*keys, "column_name").agg(
            count("place").alias("n_files"),
            F.sum("place").alias("places"),
            bit_and("fits").alias("fits"),
        )


def infer_schemas(stats_df: DataFrame) -> Mapping[str, Schema]:
    """Infer each table's schema, ordering columns by average header position. Declared columns are left as strings."""
    columns_df = stats_df.groupBy("table_name", "column_name").agg(
        expr("round(sum(places) / sum(n_files)) AS usual_place"),
        expr("sum(n_files) AS n_files"),
        expr(f"{inference.narrowest_type('bit_and(fits)')} AS kind"),
    )
    schemas: dict[str, dict[str, str]] = {}
    for column in sorted(
        columns_df.collect(),
        key=lambda row: (row.usual_place, -row.n_files, row.column_name),
    ):
        schemas.setdefault(column.table_name, {})[column.column_name] = column.kind
    return schemas
