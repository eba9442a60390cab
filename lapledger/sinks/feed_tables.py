"""Tables that are updated incrementally per feed, with the same result as a full load."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import MapType, StringType, StructType

from lapledger.catalog import Catalog, struct_type
from lapledger.functions import delimited
from lapledger.functions.conversions import convert
from lapledger.functions.sql_text import identifier, literal, text_array
from lapledger.operators.binding import (
    BoundColumn,
    StagedFiles,
    bind_columns,
    infer_schemas,
    apply_stored_names,
    stored_schema,
)
from lapledger.runtime import storage
from lapledger.runtime.scratch import ScratchFolder
from lapledger.runtime.session import (
    WIDE_TABLE_SETTINGS,
    map_concurrently,
    create_literal_df,
    temporary_settings,
    run_concurrently,
)
from lapledger.sinks.partitions import BucketedTable
from lapledger.sinks.snapshots import get_table_folder
from lapledger.sources import csv_text

FILE_KEY = ["feed", "table_name"]

# Map column that stores the raw text of a row's undeclared columns, keyed by header name.
UNDECLARED_TEXT_COLUMN = "_undeclared_text"

_FEED_COLUMN = BoundColumn("feed", "feed", "string")
_HEADER_STATS_SCHEMA = struct_type(
    "feed string, table_name string, column_name string, n_files bigint, places bigint, fits int"
)
_COLUMN_METADATA_SCHEMA = struct_type(
    "table_name string, version int, settled boolean, ordinal int, header string, name string, kind string"
)


class _TableSchema(NamedTuple):
    """A versioned list of columns, ``feed`` first. ``settled`` means all data files are known to match it."""

    version: int
    settled: bool
    columns: list[BoundColumn]


@dataclass(frozen=True)
class FeedTables:
    """One Parquet table per table name under ``root``, bucketed by ``feed``.

    The ``_headers`` folder tracks each loaded file's columns and their compatible types, so a table's inferred schema
    reflects the currently loaded files. When the schema changes, the table is migrated using the raw text in
    ``UNDECLARED_TEXT_COLUMN``, without reparsing any file. The ``_columns`` folder stores the resulting schemas.
    """

    spark: SparkSession
    root: str
    catalog: Catalog
    buckets: int

    def ledger(self, columns_ddl: str) -> BucketedTable:
        """Return the load-state table: one row per feed and table, plus the caller's columns from ``columns_ddl``."""
        schema = struct_type(f"feed string, table_name string, {columns_ddl}")
        return BucketedTable(
            self.spark,
            storage.child(self.root, "_ledger"),
            schema,
            "feed",
            self.buckets,
        )

    def read(self) -> dict[str, DataFrame]:
        """Read all tables. A table whose source files have all been removed is empty and has only the ``feed`` column."""
        schemas = {
            table: stored_schema(table_schema.columns)
            for table, table_schema in self._shapes().items()
        }
        return map_concurrently(
            self.spark, lambda table: self._table(table, schemas[table]).read(), schemas
        )

    def replace(self, changed_keys_df: DataFrame, files_df: DataFrame) -> None:
        """Delete the rows of each feed and table in ``changed_keys_df``, and load its file from ``files_df``, if any.

        This operation is idempotent.
        """
        with ScratchFolder(self.spark, "files") as scratch, temporary_settings(
            self.spark, WIDE_TABLE_SETTINGS
        ):
            staged_files, old_schemas, changed_tables = run_concurrently(
                self.spark,
                lambda: StagedFiles(
                    files_df.select(*FILE_KEY, "content"),
                    self.catalog,
                    scratch.child("by-table"),
                ),
                self._shapes,
                changed_keys_df.select("table_name").distinct().collect,
            )
            header_stats = BucketedTable(
                self.spark,
                storage.child(self.root, "_headers"),
                _HEADER_STATS_SCHEMA,
                "feed",
                self.buckets,
            )
            header_stats.replace_keys(changed_keys_df, staged_files.evidence("feed"))
            inferred_schemas = infer_schemas(header_stats.read())
            new_schemas = {}
            for (table,) in changed_tables:
                old_schema = old_schemas.get(table, _TableSchema(0, False, []))
                columns = bind_columns(
                    inferred_schemas.get(table, {}),
                    self.catalog.get(table, {}),
                    ["feed", UNDECLARED_TEXT_COLUMN],
                )
                is_unchanged = old_schema.settled and set(old_schema.columns) == {
                    _FEED_COLUMN,
                    *columns,
                }
                new_schemas[table] = _TableSchema(
                    old_schema.version + 1, is_unchanged, [_FEED_COLUMN, *columns]
                )
            # Record schema changes first, so that if this run fails mid-migration, the next run completes it.
            self._record(
                {
                    table: schema
                    for table, schema in new_schemas.items()
                    if schema[1:] != old_schemas.get(table, ())[1:]
                }
            )

            def update_table(table: str) -> None:
                feeds_df = changed_keys_df.filter(col("table_name") == table).select(
                    "feed"
                )
                self._update(
                    table, new_schemas[table], feeds_df, staged_files.of_table(table)
                )

            map_concurrently(self.spark, update_table, new_schemas)
            self._record(
                {
                    table: schema._replace(settled=True)
                    for table, schema in new_schemas.items()
                    if not schema.settled
                }
            )

    def _update(
        self,
        table: str,
        table_schema: _TableSchema,
        feeds_df: DataFrame,
        files_df: DataFrame,
    ) -> None:
        """Rewrite the feeds' buckets (all buckets during a migration), reading only columns unaffected by schema changes."""
        columns = table_schema.columns[1:]
        declared_columns = [
            column for column in columns if column.header in self.catalog.get(table, {})
        ]
        stable_schema = stored_schema([_FEED_COLUMN, *declared_columns]).add(
            UNDECLARED_TEXT_COLUMN, MapType(StringType(), StringType())
        )
        target_table = self._table(table, stable_schema)
        buckets = sorted(
            {
                *target_table.buckets_of(feeds_df),
                *([] if table_schema.settled else target_table.stored_buckets()),
            }
        )
        unchanged_df = target_table.read(buckets).join(feeds_df, "feed", "left_anti")

        declared_schema = {column.header: column.kind for column in declared_columns}
        with_extras_df = files_df.withColumn(
            "extras", expr(f"array_except(header, {text_array(declared_schema)})")
        )
        field_expr = delimited.field_at(
            "fields", "int(array_position(header, name)) - 1"
        )
        incoming_df = csv_text.typed_rows(
            with_extras_df, declared_schema, ["feed", "header", "extras", "fields"]
        ).selectExpr(
            "* EXCEPT (header, extras, fields)",
            f"map_from_arrays(extras, transform(extras, name -> {field_expr}))",
        )

        def build_column_expr(column: BoundColumn) -> str:
            text_expr = (
                f"try_element_at({UNDECLARED_TEXT_COLUMN}, {literal(column.header)})"
            )
            return (
                identifier(column.name)
                if column in declared_columns
                else convert(text_expr, column.kind)
            )

        typed_df = unchanged_df.union(incoming_df).selectExpr(
            "feed", UNDECLARED_TEXT_COLUMN, *map(build_column_expr, columns)
        )
        target_table.replace(
            apply_stored_names(typed_df, columns, ["feed", UNDECLARED_TEXT_COLUMN]),
            buckets,
        )

    def _table(self, table: str, schema: StructType) -> BucketedTable:
        return BucketedTable(
            self.spark, get_table_folder(self.root, table), schema, "feed", self.buckets
        )

    def _shapes(self) -> dict[str, _TableSchema]:
        folder = storage.child(self.root, "_columns")
        schemas = {}
        if storage.exists(self.spark, folder):
            metadata_rows = (
                self.spark.read.schema(_COLUMN_METADATA_SCHEMA)
                .parquet(folder)
                .collect()
            )
            for table, version, settled, ordinal, *column in sorted(metadata_rows):
                if ordinal == 0:
                    schemas[table] = _TableSchema(version, settled, [])
                schemas[table].columns.append(BoundColumn(*column))
        return schemas

    def _record(self, schemas: dict[str, _TableSchema]) -> None:
        rows = [
            (table, schema.version, schema.settled, ordinal, *column)
            for table, schema in schemas.items()
            for ordinal, column in enumerate(schema.columns)
        ]
        if rows:
            metadata_df = create_literal_df(
                self.spark, rows, _COLUMN_METADATA_SCHEMA
            ).coalesce(1)
            metadata_df.write.parquet(storage.child(self.root, "_columns"), "append")
