"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import sum_or_zero
from tallymart.runtime import materialize


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None = None,
    *,
    feature_decimals: int = 1,
    max_log_odds: float = 12.0,
) -> Column:
    """Fit a model on non-null ``features`` and return the predicted probability of the boolean ``label``.

    All rows are used, without sampling. If either class is missing, the probability is a smoothed constant.

    Args:
        feature_decimals: Rows that match at this precision are aggregated into one weighted row, which bounds the
            training set size. One decimal suits log-scaled features. Features are not rounded for scoring.
        max_log_odds: Log odds are clipped to this magnitude to keep the probability strictly between 0 and 1.
    """
    bin_cols = [F.round(name, feature_decimals).alias(name) for name in features]
    bin_cols.append(F.col(label).cast("double").alias("label"))
    bins = materialize(
        train_df.groupBy(*bin_cols).agg(
            (F.sum(weight) if weight else F.count("*")).alias("weight")
        )
    )
    total, positive = bins.agg(
        sum_or_zero("weight"), sum_or_zero(F.col("weight") * F.col("label"))
    ).first()
    if positive in (0, total):
        return F.lit((positive + 1) / (total + 2))

    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(bins)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        assembled_df
    )
    log_odds = (
        sum(
            F.col(name) * float(coef)
            for name, coef in zip(features, model.coefficients)
        )
        + model.intercept
    )
    return 1 / (
        1
        + F.exp(
            -F.greatest(F.least(log_odds, F.lit(max_log_odds)), F.lit(-max_log_odds))
        )
    )
