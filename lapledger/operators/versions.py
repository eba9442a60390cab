"""Deduplicate and merge re-sent and corrected records in event tables.

The *latest* version of a natural key is the one that arrived last. Ties go to the greatest row,
comparing raw values from left to right with null lowest, so the result never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import nullif

from lapledger.catalog import ARRIVAL_COLUMN, NATURAL_KEYS, ROW_TABLES
from lapledger.functions.conversions import convert
from lapledger.functions.sql_text import identifier
from lapledger.operators.conform import conform_schema, is_text

RAW_VALUES_COLUMN = "as_delivered"


def _version_order_exprs(df: DataFrame, table: str) -> list[str]:
    """Return the SQL expressions that order a record's versions: arrival time, then raw values as tie-breakers."""
    return [
        (
            f"coalesce(spelled_{name}, string({name}))"
            if f"spelled_{name}" in df.columns
            else identifier(name)
        )
        for name in [
            ARRIVAL_COLUMN,
            *(name for name in ROW_TABLES[table] if name in df.columns),
        ]
    ]


def _deduplicate_versions(
    raw_df: DataFrame, table: str, per: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the latest rows with typed copies of their string key columns, and a mapping to the copies' names.

    Spark applies a ``row_number() = 1`` filter both before and after the shuffle, so each task shuffles
    at most one row per key, however many duplicates there are.
    """
    schema = ROW_TABLES[table]
    typed_names = {
        name: f"typed_{name}"
        for name in NATURAL_KEYS[table]
        if is_text(raw_df.schema[name])
    }
    key_columns = [typed_names.get(name, name) for name in NATURAL_KEYS[table]]
    order_by_sql = ", ".join(
        f"{expr} DESC NULLS LAST" for expr in _version_order_exprs(raw_df, table)
    )
    latest_df = (
        raw_df.selectExpr(
            "*",
            *(
                f"{convert(name, schema[name])} AS {alias}"
                for name, alias in typed_names.items()
            ),
        )
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in key_columns))
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join([*key_columns, *per])} ORDER BY {order_by_sql}) AS recency",
        )
        .filter("recency = 1")
    )
    return latest_df, typed_names


def get_latest_raw_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Return the latest raw row per natural key. Keys are compared after casting, so lap ``7`` equals lap ``07``."""
    latest_df, _ = _deduplicate_versions(raw_df, table, per=())
    return latest_df.selectExpr(*map(identifier, raw_df.columns))


def get_latest_typed_rows(
    raw_df: DataFrame, table: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per natural key and any ``per`` columns, cast to the table's schema.

    Rows with a null in the natural key are dropped. ``raw_df`` may omit the table's trailing columns, since those only
    break ties between versions that match in all other columns.
    """
    latest_df, typed_names = _deduplicate_versions(raw_df, table, per)
    typed_key_df = latest_df.selectExpr(
        *(
            f"{identifier(typed_names.get(name, name))} AS {identifier(name)}"
            for name in raw_df.columns
        )
    )
    return conform_schema(typed_key_df, ROW_TABLES[table])


def repartition_typed(
    raw_df: DataFrame, table: str, n_partitions: int, by: str
) -> DataFrame:
    """Repartition raw rows by a key column for :func:`get_latest_typed_rows`, casting first since strings are larger.

    Ties are broken on raw strings, so a value that doesn't round-trip through the cast, such as ``007`` or malformed
    input, keeps its raw string in an added ``spelled_<name>`` column.
    """
    schema = ROW_TABLES[table]
    typed_columns = {
        field.name: F.expr(convert(field.name, schema[field.name]))
        for field in raw_df.schema
        if is_text(field)
    }
    raw_columns = {
        f"spelled_{name}": nullif(name, column.cast("string"))
        for name, column in typed_columns.items()
    }
    repartitioned_df = raw_df.withColumns(typed_columns | raw_columns).repartition(
        n_partitions, by
    )
    # The window's own sort would buffer every row's raw strings. This sort replaces it and only builds them on ties.
    latest_first = [
        F.expr(expr).desc_nulls_last()
        for expr in _version_order_exprs(repartitioned_df, table)
    ]
    return repartitioned_df.sortWithinPartitions(*NATURAL_KEYS[table], *latest_first)


def to_mergeable(raw_df: DataFrame, table: str) -> DataFrame:
    """Cast rows for storage, preserving the raw values that later merges need to break ties.

    The added ``as_delivered`` struct holds the raw strings that don't round-trip through the cast,
    such as ``007`` or malformed input. Its fields are otherwise null, so the storage overhead is negligible.
    """
    schema = ROW_TABLES[table]
    cast_exprs = {
        name: convert(identifier(name), dtype)
        for name, dtype in schema.items()
        if is_text(raw_df.schema[name])
    }
    raw_fields_sql = ", ".join(
        f"nullif({identifier(name)}, string({expr})) AS {name}"
        for name, expr in cast_exprs.items()
    )
    select_exprs = [
        f"{cast_exprs.get(name, identifier(name))} AS {identifier(name)}"
        for name in raw_df.columns
    ]
    return raw_df.selectExpr(
        *select_exprs, f"struct({raw_fields_sql}) AS {RAW_VALUES_COLUMN}"
    )


def from_mergeable(stored_df: DataFrame) -> DataFrame:
    """Restore the exact raw rows from the output of :func:`to_mergeable`."""
    raw_names = stored_df.schema[RAW_VALUES_COLUMN].dataType.names
    raw_exprs = {
        name: f"coalesce({RAW_VALUES_COLUMN}.{name}, string({identifier(name)})) AS {name}"
        for name in raw_names
    }
    return stored_df.selectExpr(
        *(
            raw_exprs.get(name, identifier(name))
            for name in stored_df.columns
            if name != RAW_VALUES_COLUMN
        )
    )


def merge_versions(stored_df: DataFrame, batch_df: DataFrame, table: str) -> DataFrame:
    """Merge a raw batch into the stored latest rows. The merge is idempotent and independent of batch order."""
    return to_mergeable(
        get_latest_raw_rows(batch_df.unionByName(from_mergeable(stored_df)), table),
        table,
    )


def merge_small_batch(
    stored_df: DataFrame, batch_df: DataFrame, table: str
) -> DataFrame:
    """Run :func:`merge_versions` for a batch much smaller than the table, passing unmatched stored rows through."""
    key_columns = list(NATURAL_KEYS[table])
    batch_keys_df = conform_schema(
        batch_df.select(*key_columns), ROW_TABLES[table]
    ).distinct()
    matched_df = stored_df.join(batch_keys_df, key_columns, "left_semi")
    return merge_versions(matched_df, batch_df, table).unionByName(
        stored_df.join(batch_keys_df, key_columns, "left_anti")
    )
