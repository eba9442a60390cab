"""Window functions that stay distributed when partition keys are skewed.

A window processes each group in a single task, which is fine for non-skewed keys. Hot keys are instead
range-partitioned into *bands* of consecutive rows: one window runs within each band, a second runs over one
summary row per band, and the results are combined. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapledger.operators.skew import HotKeys
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import get_shuffle_partitions

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation, defined by SQL templates that can be evaluated per band and then combined."""

    value: str
    """The input expression, evaluated for each row."""
    over: str
    """The window function of ``{x}`` over ``{window}``, applied to both a band's rows and a group's band summaries."""
    summary: str
    """The aggregate of ``{x}`` that summarizes one band, whose rows are ordered by ``{order}``."""
    combined: str
    """The final expression, combining the results from ``{within}`` the band and ``{across}`` bands."""


def sum_before(value: str) -> WindowMeasure:
    """Return a measure for the sum over preceding rows, or 0 if there are none."""
    return WindowMeasure(
        value,
        "coalesce(sum({x}) OVER ({window} " + _PRECEDING_ROWS_FRAME + "), 0)",
        "sum({x})",
        "{within} + {across}",
    )


def group_sum(value: str) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return WindowMeasure(
        value,
        "sum({x}) OVER ({window} " + _UNBOUNDED_FRAME + ")",
        "sum({x})",
        "{across}",
    )


def min_before(value: str) -> WindowMeasure:
    """Return a measure for the minimum over preceding rows, or null if there are none."""
    return WindowMeasure(
        value,
        "min({x}) OVER ({window} " + _PRECEDING_ROWS_FRAME + ")",
        "min({x})",
        "least({within}, {across})",
    )


def previous(value: str) -> WindowMeasure:
    """Return a measure for the previous non-null value."""
    last_non_null = "max_by({x}, {order}) FILTER (WHERE {x} IS NOT NULL)"
    return WindowMeasure(
        value,
        "lag({x}) IGNORE NULLS OVER ({window})",
        last_non_null,
        "coalesce({within}, {across})",
    )


def following(value: str) -> WindowMeasure:
    """Return a measure for the next non-null value."""
    first_non_null = "min_by({x}, {order}) FILTER (WHERE {x} IS NOT NULL)"
    return WindowMeasure(
        value,
        "lead({x}) IGNORE NULLS OVER ({window})",
        first_non_null,
        "coalesce({within}, {across})",
    )


def _window_spec(partition_cols: Sequence[str], order_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)}"


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by ``keys`` and sorted by ``order``, which must be unique within each group.

    ``hot`` identifies the skewed groups to split into bands, using all or a subset of the keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        non_skewed_df = self._windowed(self.hot.others(df), self.keys, measures)
        return (
            non_skewed_df.unionByName(self._banded(self.hot.only(df), measures))
            if self.hot
            else non_skewed_df
        )

    def mark_middle(self, df: DataFrame) -> DataFrame:
        """Add a ``middle`` column holding the one or two middle non-null values of the first sort column.

        It is null on all other rows, so its average over a group is the exact median.
        """
        sort_col = self.order[0]
        non_null_flag = f"if({sort_col} IS NULL, 0, 1)"
        ranked_df = self.annotate(
            df, n_below=sum_before(non_null_flag), n_values=group_sum(non_null_flag)
        )
        middle_expr = f"CASE WHEN 2 * n_below BETWEEN n_values - 2 AND n_values THEN {sort_col} END"
        return ranked_df.selectExpr(
            "* EXCEPT (n_below, n_values)", f"{middle_expr} AS middle"
        )

    def sum_below(self, df: DataFrame, output_col: str, amount: str) -> DataFrame:
        """Add ``output_col``, the sum of ``amount`` over rows with a strictly lower value in the first sort column.

        The sort column must not be null. An amount of 1 gives a zero-based rank, with ties ranked equally.
        """
        sort_col = self.order[0]
        cumulative_df = self.annotate(
            df, amount_before=sum_before(amount), value_before=previous(sort_col)
        )
        tie_start_sum = (
            f"CASE WHEN NOT {sort_col} <=> value_before THEN amount_before END"
        )
        return self.annotate(
            cumulative_df, carried_in_tie=previous(tie_start_sum)
        ).selectExpr(
            "* EXCEPT (amount_before, value_before, carried_in_tie)",
            f"coalesce({tie_start_sum}, carried_in_tie) AS {output_col}",
        )

    def _windowed(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        window = _window_spec(partition_cols, self.order)
        exprs = [
            f"{measure.over.format(x=measure.value, window=window)} AS {name}"
            for name, measure in measures.items()
        ]
        return df.selectExpr("*", *exprs)

    def _banded(self, df: DataFrame, measures: dict[str, WindowMeasure]) -> DataFrame:
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *self.keys, *self.order
        )
        # Spark resamples range boundaries on every evaluation. Materialize so that both windows see the same bands.
        banded_df = materialize(
            partitioned_df.selectExpr("*", "spark_partition_id() AS band"), "bands"
        )

        band_keys = [*self.keys, "band"]
        sort_key = f"struct({', '.join(self.order)})"
        window = _window_spec(self.keys, ["band"])
        summary_exprs = []
        across_exprs = []
        final_exprs = []
        for name, measure in measures.items():
            summary_exprs.append(
                expr(
                    f"{measure.summary.format(x=f'({measure.value})', order=sort_key)} AS {name}"
                )
            )
            across_exprs.append(
                f"{measure.over.format(x=name, window=window)} AS across_{name}"
            )
            final_exprs.append(
                f"{measure.combined.format(within=name, across=f'across_{name}')} AS {name}"
            )
        across_df = (
            banded_df.groupBy(*band_keys)
            .agg(*summary_exprs)
            .selectExpr(*band_keys, *across_exprs)
        )
        return (
            self._windowed(banded_df, band_keys, measures)
            .join(across_df, band_keys)
            .selectExpr(*df.columns, *final_exprs)
        )
