"""Linear models fitted with MLlib on pre-aggregated feature combinations.

All features have low cardinality, so the training rows are first aggregated to a count per combination.
The data is scanned once, and the solver iterates over the aggregate, whose size doesn't grow with the
input. Counts are exact, so the fit doesn't depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from wardhouse.session import materialize_with_metric

# L2 regularization strength, as an equivalent number of rows. Stabilizes the fit on small samples.
PRIOR_ROWS = 2

# Weights are rounded to this many decimals to mask differences from floating-point summation order.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. `features` maps feature names to SQL expressions."""

    features: Mapping[str, str]
    intercept: float
    weights: Mapping[str, float]

    def margin(self) -> Column:
        terms = [
            f"{weight}D * double({self.features[name]})"
            for name, weight in self.weights.items()
        ]
        return expr(" + ".join([f"{self.intercept}D", *terms]))


def fit_least_squares(
    df: DataFrame, features: Mapping[str, str], label_col: str
) -> LinearModel:
    """Fit a linear regression whose margin predicts `label_col`. The margin is 0 if `df` is empty."""
    counts_df, label_stats = _count_feature_combinations(df, features, label_col)
    if label_stats.low == label_stats.high:
        return LinearModel(features, label_stats.low or 0.0, {})
    estimator = LinearRegression(
        solver="normal", weightCol="count", regParam=PRIOR_ROWS / label_stats.size
    )
    return _to_linear_model(estimator.fit(_with_feature_vectors(counts_df)), features)


def fit_logistic(
    df: DataFrame, features: Mapping[str, str], label_col: str
) -> LinearModel:
    """Fit a logistic regression whose margin is the log-odds of `label_col`, or 0 unless both classes occur."""
    counts_df, label_stats = _count_feature_combinations(df, features, label_col)
    if label_stats.low == label_stats.high:
        return LinearModel(features, 0.0, {})
    estimator = LogisticRegression(
        weightCol="count", regParam=PRIOR_ROWS / label_stats.size, maxIter=30, tol=1e-5
    )
    return _to_linear_model(estimator.fit(_with_feature_vectors(counts_df)), features)


def _count_feature_combinations(
    df: DataFrame, features: Mapping[str, str], label_col: str
) -> tuple[DataFrame, Row]:
    """Return row counts per feature and label combination, and the label count (`size`), min (`low`) and max (`high`)."""
    features_sql = ", ".join(f"double({sql})" for sql in features.values())
    counts_df = df.groupBy(
        expr(f"array({features_sql}) AS x"), expr(f"double({label_col}) AS label")
    ).count()
    label_stats = expr(
        "struct(sum(count) AS size, min(label) AS low, max(label) AS high)"
    )
    return materialize_with_metric(
        counts_df.sortWithinPartitions("x", "label"), label_stats
    )


def _with_feature_vectors(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("features", array_to_vector("x"))


def _to_linear_model(mllib_model, features: Mapping[str, str]) -> LinearModel:
    weights = [
        round(float(weight), WEIGHT_DECIMALS)
        for weight in mllib_model.coefficients.toArray()
    ]
    return LinearModel(
        features,
        round(mllib_model.intercept, WEIGHT_DECIMALS),
        dict(zip(features, weights)),
    )
