"""Predict the probability that a race entry scores points, using only pre-race features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, expr, lit

from lapledger.catalog import RACE_ENTRY_KEY
from lapledger.operators.skew import find_hot_keys, skew_aware_lookup
from lapledger.runtime.scratch import materialize
from lapledger.sources.landed import Landing

# Features are integer bins: start position and field size on a log scale, and form in tenths. Each is scaled
# by its expected weight per bin, so that the start position dominates when there is little training data.
FEATURES = {
    "start_place": 0.2,
    "field_size": 0.02,
    "team_form": 0.03,
    "driver_form": 0.03,
}
BINS_PER_DOUBLING = 16

TYPICAL_FIELD_SIZE = 20


def _compute_form(entries: DataFrame, entrant_col: str, output_col: str) -> DataFrame:
    """Compute the Laplace-smoothed scoring rate over earlier dates, in tenths, per entrant and race date."""
    by_entrant_date = entries.dropna(subset=[entrant_col, "date"]).groupBy(
        entrant_col, "date"
    )
    # Aggregating to one row per date bounds the window size, regardless of how many entries an entrant has.
    prior_window = (
        Window.partitionBy(entrant_col)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scoring_rate = (F.sum("n_scored").over(prior_window) + 1) / (
        F.sum("n_entries").over(prior_window) + 2
    )
    return by_entrant_date.agg(
        count("*").alias("n_entries"), count_if("scored").alias("n_scored")
    ).select(
        entrant_col, "date", F.round(scoring_rate * 10).cast("int").alias(output_col)
    )


def build_entry_features(landing: Landing) -> DataFrame:
    """Build the ``scored`` label and starting grid features for current results with non-null points and ``year``."""
    qualifying = landing.current("qualifying").selectExpr(
        *RACE_ENTRY_KEY, "position AS qualified"
    )
    field_sizes = qualifying.groupBy("race_id").agg(count("*").alias("n_qualified"))
    races = (
        landing.typed("races").select("race_id", "year", "date").dropna(subset="year")
    )
    races = races.join(field_sizes, "race_id", "left")
    results = (
        landing.current("results")
        .dropna(subset="points")
        .join(qualifying, RACE_ENTRY_KEY, "left")
    )

    field_size = f"coalesce(n_qualified, {TYPICAL_FIELD_SIZE})"
    start_position = f"CASE WHEN grid >= 1 THEN grid WHEN qualified >= 1 THEN qualified ELSE {field_size} END"
    entries = skew_aware_lookup(
        results, races, find_hot_keys(landing.raw("results"), ["race_id"])
    ).selectExpr(
        *RACE_ENTRY_KEY,
        "constructor_id",
        "year",
        "date",
        "points > 0 AS scored",
        f"int(rint({BINS_PER_DOUBLING} * log2({start_position}))) AS start_place",
        f"int(rint({BINS_PER_DOUBLING} * log2({field_size}))) AS field_size",
    )
    return materialize(entries, "entries")


def add_form_features(entries: DataFrame) -> DataFrame:
    """Add ``team_form`` and ``driver_form``, computed from the rows of ``entries`` with earlier dates."""
    return (
        entries.join(
            _compute_form(entries, "constructor_id", "team_form"),
            ["constructor_id", "date"],
            "left",
        )
        .join(
            _compute_form(entries, "driver_id", "driver_form"),
            ["driver_id", "date"],
            "left",
        )
        .fillna(5, ["team_form", "driver_form"])
    )


@dataclass(frozen=True)
class PointsModel:
    """A logistic regression over the ``FEATURES``."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, entries: DataFrame) -> PointsModel:
        """Fit on featurized entries. If either class is absent, fall back to favouring the front half of the grid.

        Entries are pre-aggregated by label and features, with the counts as sample weights, which gives the same fit.
        Coefficients are rounded so that they don't depend on task completion order.
        """
        counts = materialize(
            entries.groupBy("scored", *FEATURES).count(), "combinations"
        )
        class_counts = dict(counts.groupBy("scored").sum("count").collect())
        if len(class_counts) < 2:
            return cls(intercept=5.3, weights={"start_place": -0.1})

        scaled = array([col(name) * scale for name, scale in FEATURES.items()])
        train_df = counts.withColumns(
            {"label": expr("double(scored)"), "features": array_to_vector(scaled)}
        )
        # An L2 penalty of 1 / (number of entries) is equivalent to a standard normal prior on each scaled weight.
        reg_param = 1 / sum(class_counts.values())
        model = LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False
        ).fit(train_df)
        weights = zip(
            FEATURES.items(), model.coefficients.toArray().tolist(), strict=True
        )
        return cls(
            round(model.intercept, 5),
            {name: round(weight * scale, 5) for (name, scale), weight in weights},
        )

    def probability(self) -> Column:
        """Return a column with the predicted probability that a featurized entry scores points."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def predict_points_finish(
    spark: SparkSession, data_dir: str, first_year: int = 2005
) -> DataFrame:
    """Train on the seasons before ``first_year`` and predict the scoring probability of entries from that year on."""
    entries = build_entry_features(Landing(spark, data_dir))
    is_train = col("year") < first_year
    # Compute form on the training split alone, so that even a misdated later race can't leak into the model.
    model = PointsModel.fit(add_form_features(entries.filter(is_train)))
    test_df = add_form_features(entries).filter(~is_train)
    return test_df.select(
        *RACE_ENTRY_KEY, "year", "scored", model.probability().alias("probability")
    )
