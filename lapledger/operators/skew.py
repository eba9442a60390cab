"""Hot key detection and skew-aware joins.

A key is *hot* if it has more rows than both an average shuffle partition and ``MIN_HOT_KEY_ROWS``.
Setting ``spark.lapledger.hotKeyRows`` overrides this rule with a fixed row count threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from lapledger.runtime.session import create_literal_df, get_shuffle_partitions

HOT_KEY_ROWS_CONF = "spark.lapledger.hotKeyRows"
MIN_HOT_KEY_ROWS = 100_000

# Capped because the hot keys are broadcast. Any key past the cap holds under 0.01% of the rows
# and takes the regular shuffle path, which gives the same result.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` that have more than ``above`` rows. Falsy if there are none."""

    columns: list[str]
    above: int
    keys: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.keys is not None

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return (
            df.join(broadcast(self.keys), self.columns, "left_semi")
            if self
            else df.limit(0)
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return df.join(broadcast(self.keys), self.columns, "left_anti") if self else df

    def gather(self, df: DataFrame, n_partitions: int | None = None) -> DataFrame:
        """Repartition by the key if no key is hot, so that downstream per-key operations reuse one shuffle.

        Without ``n_partitions``, Spark coalesces partitions by compressed size, which is a poor proxy for memory use.
        """
        if self:
            return df
        return (
            df.repartition(n_partitions, *self.columns)
            if n_partitions
            else df.repartition(*self.columns)
        )

    def narrow(self, df: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Find hot keys for a superset of the key columns. Only rows with a hot key, usually none, need counting."""
        return (
            find_hot_keys(self.only(df), columns, self.above)
            if self
            else HotKeys(list(columns), self.above)
        )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], above: int | None = None
) -> HotKeys:
    """Eagerly count rows per non-null key and return the hot keys, using ``above`` as the threshold if given.

    ``df`` may be any cheaper proxy with at least as many rows per key, such as the table before deduplication.
    """
    spark = df.sparkSession
    fixed_threshold = above or int(spark.conf.get(HOT_KEY_ROWS_CONF, "0"))
    above = fixed_threshold or MIN_HOT_KEY_ROWS
    counts_df = df.select(*columns).dropna().groupBy(*columns).count()
    candidates = (
        counts_df.filter(col("count") > above)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if candidates and not fixed_threshold:
        above = max(above, df.count() // get_shuffle_partitions(spark))
    hot_keys = [key for *key, n_rows in candidates if n_rows > above]
    return HotKeys(
        list(columns),
        above,
        (
            create_literal_df(spark, hot_keys, counts_df.drop("count").schema)
            if hot_keys
            else None
        ),
    )


def skew_aware_lookup(
    df: DataFrame, dimension_df: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join on ``hot_keys.columns`` to a dimension with one row per key, without shuffling the hot keys.

    Rows with a hot key are broadcast-joined to just the dimension rows for those keys.
    Spark's built-in skew join optimization is skipped when the next operation could reuse the join's partitioning,
    or when the dimension was just aggregated by the key. This function handles those cases too.
    """
    joined_df = hot_keys.others(df).join(dimension_df, hot_keys.columns, how)
    if not hot_keys:
        return joined_df
    return joined_df.unionByName(
        hot_keys.only(df).join(
            broadcast(hot_keys.only(dimension_df)), hot_keys.columns, how
        )
    )
