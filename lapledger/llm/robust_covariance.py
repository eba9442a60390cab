"""Distributed minimum covariance determinant (MCD) estimation per group, without sampling.

*Points* are rows of ``group`` and ``vector``. A *fit* is a row of ``group``, ``weight`` (the number of supporting
points), ``center`` and ``scatter`` (row-major). Vectors must be scaled so that a difference of 1 is barely significant:
the identity is added to every scatter matrix before inversion, which keeps distances finite when most points are
identical (Boudt et al., "The minimum regularized covariance determinant estimator", 2020).
This coarse variance floor is used to locate the inliers; ``variance_floors`` then estimates a tighter one from them.

Fits stay in DataFrames and points are pre-aggregated before every shuffle, so this scales in group count and size.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    least,
    lit,
    log2,
    min_by,
    struct,
)

from lapledger.llm import chi_square
from lapledger.operators.skew import find_hot_keys, skew_aware_lookup
from lapledger.runtime.scratch import ScratchFolder

# Points are aggregated into buckets ("shells") of squared distance, so one pass finds the nearest points and their
# moments. The bucket in which the target count is reached gets a fractional weight.
SHELLS_PER_DOUBLING = 8

REWEIGHTING_QUANTILE = 0.975

# Quantile of the absolute deviations used to estimate spread. The median would be zero for a sparse feature.
SPREAD_QUANTILE = 0.99

# Maximum number of groups for which all fits, about a kilobyte each, are broadcast.
MAX_BROADCAST_GROUPS = 20_000

FitJoiner = Callable[[DataFrame, DataFrame], DataFrame]


def make_fit_joiner(points: DataFrame) -> FitJoiner:
    """Return a function that left-joins points to fits without shuffling a large group into a single task.

    If there are too many groups to broadcast all fits, only the fits for hot keys are broadcast.
    """
    if points.select("group").distinct().count() <= MAX_BROADCAST_GROUPS:
        return lambda df, fits: df.join(broadcast(fits), "group", "left")
    hot_keys = find_hot_keys(points, ["group"])
    return lambda df, fits: skew_aware_lookup(df, fits, hot_keys, "left")


class MinimumCovarianceDeterminant:
    """Finds the ``coverage`` fraction of each group's points whose covariance has the smallest determinant.

    Concentration steps (Rousseeuw and Van Driessen, 1999) run from two deterministic initial estimates, the sample
    covariance and a ball around the median, until the mean log-determinant decreases by less than ``tolerance``.
    """

    def __init__(self, dimensions: int, coverage: float = 0.5, tolerance: float = 0.01):
        self._axes = range(dimensions)
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._coverage = coverage
        self._tolerance = tolerance
        self._terms = {
            "weight": "1D",
            **{f"sum_{i}": f"vector[{i}]" for i in self._axes},
            **{f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self._pairs},
        }

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of ``vector``, given ``center`` and ``inverse`` columns."""
        deltas = [f"(vector[{i}] - center[{i}])" for i in self._axes]
        terms = (
            f"{1 + (i < j)} * inverse[{i * len(deltas) + j}] * {deltas[i]} * {deltas[j]}"
            for i, j in self._pairs
        )
        return expr(f"abs({' + '.join(terms)})")

    def inverted(self, fits: DataFrame, ridge: float = 1.0) -> DataFrame:
        """Add the ``inverse`` and ``log_determinant`` of each fit's regularised scatter matrix."""
        n_dims = len(self._axes)

        def invert(scatters: pa.Array) -> pa.Array:
            matrices = scatters.flatten().to_numpy().reshape(
                -1, n_dims, n_dims
            ) + ridge * np.eye(n_dims)
            offsets = np.arange(len(matrices) + 1, dtype=np.int32) * n_dims * n_dims
            inverses = pa.ListArray.from_arrays(
                offsets, np.linalg.inv(matrices).ravel()
            )
            log_determinants = np.linalg.slogdet(matrices)[1]
            return pa.StructArray.from_arrays(
                [inverses, log_determinants], ["inverse", "log_determinant"]
            )

        inversion = arrow_udf(invert, "inverse array<double>, log_determinant double")(
            "scatter"
        )
        return fits.withColumn("solved", inversion).select(*fits.columns, "solved.*")

    def concentrate(
        self, points: DataFrame, join_fits: FitJoiner, scratch: ScratchFolder
    ) -> DataFrame:
        """Run concentration steps from both initial estimates. Return each group's raw fit of smallest determinant."""
        fits = scratch.materialize(self.inverted(self._starts(points)), "step-0")
        step = 0
        previous_objective = float("inf")
        while True:
            step, observation = step + 1, Observation()
            objective = expr(
                "coalesce(try_divide(sum(weight * log_determinant), sum(weight)), 0D) AS objective"
            )
            updated_fits = self.inverted(
                self._nearest(join_fits(points, fits.drop("weight")))
            )
            fits = scratch.materialize(
                updated_fits.observe(observation, objective), f"step-{step}"
            )
            if previous_objective - observation.get["objective"] < self._tolerance:
                break
            previous_objective = observation.get["objective"]
        best_fit = min_by(
            struct("weight", "center", "scatter"),
            struct(F.round("log_determinant", 9), "start"),
        )
        return (
            fits.groupBy("group").agg(best_fit.alias("best")).select("group", "best.*")
        )

    def reweight(self, fitted_points: DataFrame) -> DataFrame:
        """Refit each group on the inliers of its inverted fit. Groups without inliers are dropped."""
        inliers = self._ordinary(fitted_points)
        return (
            inliers.groupBy("group")
            .agg(*self._sums())
            .selectExpr("group", *self._fit(REWEIGHTING_QUANTILE))
        )

    def variance_floors(self, fitted_points: DataFrame) -> DataFrame:
        """Return each group's ``floors``: per axis, the variance of a normal distribution with the inliers' spread."""
        deviation_expr = "posexplode(zip_with(vector, center, (value, middle) -> abs(value - middle))) AS (axis, gap)"
        deviations = self._ordinary(fitted_points).selectExpr("group", deviation_expr)
        histogram = deviations.groupBy(
            "group", "axis", expr("rint(32 * gap) / 32 AS gap")
        ).count()
        spreads = (
            f"percentile(gap, {SPREAD_QUANTILE}, count) FILTER (WHERE axis = {i})"
            for i in self._axes
        )
        variances = (
            f"pow({spread}, 2) / {chi_square.quantile(SPREAD_QUANTILE, 1)}D"
            for spread in spreads
        )
        return histogram.groupBy("group").agg(
            expr(f"array({', '.join(variances)}) AS floors")
        )

    def floored(self, fits: DataFrame, ridge: float) -> DataFrame:
        """Invert fits, regularising each axis with its ``floors`` entry plus ``ridge``, capped at 1."""
        diagonal_stride = len(self._axes) + 1
        floor = f"IF(place % {diagonal_stride} = 0, least(floors[int(place / {diagonal_stride})], {1 - ridge}D), 0D)"
        floored_fits = fits.withColumn(
            "scatter", expr(f"transform(scatter, (cell, place) -> cell + {floor})")
        )
        return self.inverted(floored_fits, ridge)

    def _ordinary(self, fitted_points: DataFrame) -> DataFrame:
        return fitted_points.filter(
            self.squared_distance()
            <= chi_square.quantile(REWEIGHTING_QUANTILE, len(self._axes))
        )

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._terms.items()]

    def _fit(self, fraction: float) -> list[str]:
        """Build fit expressions from sums over the central ``fraction`` of points, bias-corrected for normal data."""
        n_dims = len(self._axes)
        scale = (
            fraction / chi_square.cdf(chi_square.quantile(fraction, n_dims), n_dims + 2)
            if fraction < 1
            else 1.0
        )
        center = (f"sum_{i} / weight" for i in self._axes)
        scatter = (
            f"{scale}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / weight) / weight"
            for i, j in product(self._axes, repeat=2)
        )
        return [
            "weight",
            f"array({', '.join(center)}) AS center",
            f"array({', '.join(scatter)}) AS scatter",
        ]

    def _starts(self, points: DataFrame) -> DataFrame:
        mean_fits = (
            points.groupBy("group")
            .agg(*self._sums())
            .selectExpr("group", "'mean' AS start", *self._fit(1.0))
        )
        # Rounding bounds the number of distinct values that the exact median must hold in memory.
        coordinates = points.selectExpr("group", "posexplode(vector) AS (axis, value)")
        histogram = coordinates.groupBy(
            "group", "axis", expr("rint(4 * value) / 4 AS value")
        ).count()
        medians = (
            f"percentile(value, 0.5, count) FILTER (WHERE axis = {i})"
            for i in self._axes
        )
        median_centers = histogram.groupBy("group").agg(
            expr(f"array({', '.join(medians)}) AS center")
        )
        zero_scatter = f"array_repeat(0D, {len(self._axes) ** 2})"
        return mean_fits.union(
            median_centers.selectExpr("group", "'median'", "0D", "center", zero_scatter)
        )

    def _nearest(self, fitted_points: DataFrame) -> DataFrame:
        """Run one concentration step: refit on the points with the smallest distances under the current fit."""
        bucket = F.floor(SHELLS_PER_DOUBLING * log2(1 + 16 * self.squared_distance()))
        bucket_sums = fitted_points.groupBy(
            "group", "start", bucket.alias("shell")
        ).agg(*self._sums())
        window = Window.partitionBy("group", "start")
        preceding_weight = F.sum("weight").over(window.orderBy("shell")) - col("weight")
        fraction = least(
            lit(1.0),
            (self._coverage * F.sum("weight").over(window) - preceding_weight)
            / col("weight"),
        )
        selected = bucket_sums.withColumn("part", fraction).filter("part > 0")
        sums = selected.groupBy("group", "start").agg(
            *(expr(f"sum(part * {name}) AS {name}") for name in self._terms)
        )
        return sums.selectExpr("group", "start", *self._fit(self._coverage))


def shrink_to_priors(
    fits: DataFrame, priors: DataFrame, prior_weight: float
) -> DataFrame:
    """Return one fit per row of ``priors``, averaging the group's fit, if any, with ``prior_weight`` prior points."""
    joined_df = priors.select("group", struct("center", "scatter").alias("prior")).join(
        fits, "group", "left"
    )
    weighted_mean = f"(own, other) -> (weight * own + {prior_weight} * other) / (weight + {prior_weight})"
    columns = "center", "scatter"
    shrunk_exprs = (
        f"coalesce(zip_with({name}, prior.{name}, {weighted_mean}), prior.{name}) AS {name}"
        for name in columns
    )
    return joined_df.selectExpr(
        "group", "coalesce(weight, 0D) AS weight", *shrunk_exprs
    )
