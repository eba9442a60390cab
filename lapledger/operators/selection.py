"""Fetch a few large rows, selected by their metadata, from a large history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64
from pyspark.sql.types import DataType

from lapledger.operators.membership import BloomFilter

MAX_BROADCAST_KEYS = 1_000_000


def _typed_literals(values: Sequence[str | None], kind: DataType) -> tuple[Column, ...]:
    """Cast strings to typed literals. Dates and timestamps are collected as strings to avoid Python's year limits."""
    return tuple(lit(value).cast(kind) for value in values)


def compute_value_range(
    df: DataFrame, min_column: str, max_column: str
) -> tuple[Column, Column]:
    """Eagerly compute a minimum and a maximum, and return them as literals usable for predicate pushdown."""
    [bounds] = df.select(
        F.min(min_column).cast("string"), F.max(max_column).cast("string")
    ).collect()
    return _typed_literals(bounds, df.schema[min_column].dataType)


def fetch_rows_by_key(
    history_df: DataFrame, chosen: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Return the rows of ``history_df`` whose ``key`` is in ``chosen``, a materialized table with their ``time_column``.

    Files and row groups outside the selected time range are skipped. Up to ``MAX_BROADCAST_KEYS``, the keys are
    broadcast and no large row is shuffled. Above that, a Bloom filter prunes non-matching rows before a single shuffle.
    """
    bound_exprs = F.min(time_column).cast("string"), F.max(time_column).cast("string")
    n_keys, *time_range = chosen.select(count("*"), *bound_exprs).first()
    in_range_df = history_df.filter(
        col(time_column).between(
            *_typed_literals(time_range, chosen.schema[time_column].dataType)
        )
    )
    keys_df = chosen.select(*key)
    key_hash = xxhash64(*key)
    if n_keys <= MAX_BROADCAST_KEYS:
        return in_range_df.join(broadcast(keys_df), list(key), "left_semi")
    return (
        BloomFilter(keys_df, key_hash)
        .possible(in_range_df, key_hash)
        .join(keys_df, list(key), "left_semi")
    )
