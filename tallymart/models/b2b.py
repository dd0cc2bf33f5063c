"""B2B probability estimation for sales with a missing B2B flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import sum_or_zero
from tallymart.models.logistic import fit_logistic_regression
from tallymart.operators.cleaning import filter_not_null
from tallymart.operators.joins import lookup
from tallymart.runtime import materialize

_GROUP_COLUMNS = ("material_type", "customer_id")
_PRIOR_SALES = 2


def estimate_b2b(training_sales: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``p_b2b`` to ``sales`` using a model fitted on labelled ``training_sales``. Flags in ``sales`` are ignored.

    The features are the log absolute amount and the target-encoded customer and material type. Group B2B rates are
    smoothed towards the overall rate, which is also the fallback for unseen customers.
    """
    log_amount = F.round(F.log(F.abs("amount")), 1)
    label = F.col("b2b_status").cast("int")
    count = F.col("count")
    labelled_sales = filter_not_null(training_sales, "b2b_status")
    examples = materialize(
        labelled_sales.groupBy(
            *_GROUP_COLUMNS, log_amount.alias("size"), "b2b_status"
        ).count()
    )
    overall_rate, mean_log_amount = examples.agg(
        (sum_or_zero(label * count) + 1) / (sum_or_zero(count) + 2),
        F.zeroifnull(
            F.sum(F.col("size") * count) / F.sum(F.when(F.isnotnull("size"), count))
        ),
    ).first()

    train_df = examples
    scoring_df = sales.withColumn("size", log_amount)
    for group_col in _GROUP_COLUMNS:
        counts = materialize(
            examples.groupBy(group_col).agg(
                F.sum(count).alias("seen"), F.sum(label * count).alias("seen_b2b")
            )
        )
        train_df = _add_log_odds(
            train_df, counts, group_col, overall_rate, are_counted=True
        )
        scoring_df = _add_log_odds(
            scoring_df, counts, group_col, overall_rate, are_counted=False
        )

    features = ["size", *(f"{group_col}_odds" for group_col in _GROUP_COLUMNS)]
    probability = fit_logistic_regression(
        train_df.fillna({"size": mean_log_amount}), features, "b2b_status", "count"
    )
    return scoring_df.fillna({"size": mean_log_amount}).select(
        *sales.columns, probability.alias("p_b2b")
    )


def _add_log_odds(
    df: DataFrame, counts: DataFrame, group_col: str, prior: float, *, are_counted: bool
) -> DataFrame:
    """Add ``<group_col>_odds``, the smoothed log odds of B2B in each row's group.

    Set ``are_counted`` if the rows are included in ``counts``. Leave-one-out encoding then prevents target leakage.
    """
    total_count = F.zeroifnull("seen")
    b2b_count = F.zeroifnull("seen_b2b")
    if are_counted:
        total_count = F.zeroifnull(F.col("seen") - 1)
        b2b_count = F.zeroifnull(F.expr("seen_b2b - int(b2b_status)"))
    rate = (b2b_count + _PRIOR_SALES * prior) / (total_count + _PRIOR_SALES)
    return lookup(df, counts, [group_col]).select(
        *df.columns, F.log(rate / (1 - rate)).alias(f"{group_col}_odds")
    )
