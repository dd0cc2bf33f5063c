"""Lapse (churn) risk: the probability that a recently active customer makes no purchase in the next quarter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.models.logistic import fit_logistic_regression
from tallymart.operators.cleaning import filter_dated_sales
from tallymart.runtime import materialize

QUARTER_DAYS = 91
RECENT_DAYS = 365


def score_lapse_risk(
    sales: DataFrame, as_of: date, training_quarters: int = 4
) -> DataFrame:
    """Score the lapse risk of customers with a purchase in the 365 days up to ``as_of``.

    The model is trained on snapshots from each of the ``training_quarters`` before ``as_of``, whose labels were all
    known by that date. Each snapshot aggregates the customer's full history to that point. Sales after ``as_of`` affect
    only ``lapsed``, the actual outcome, which is returned for evaluating ``risk``.
    """
    recency_days = F.col("days_since")
    purchase_rate = F.expr("days_bought / (days_known - days_since + 30)")
    features = {
        "silence": F.log1p(recency_days),
        "activity_in_quarter": F.log1p("days_bought_in_quarter"),
        "activity_in_year": F.log1p("days_bought_in_year"),
        "pace": F.log(purchase_rate),
        "purchases_overdue": F.log1p(purchase_rate * recency_days),
    }
    snapshots = materialize(
        _build_customer_snapshots(sales, as_of, training_quarters)
    ).withColumns(features)
    risk = fit_logistic_regression(
        snapshots.where(F.col("quarters_back") > 0), list(features), "lapsed"
    )
    last_purchase = F.date_sub(F.lit(as_of), recency_days)
    current_snapshot = snapshots.where(F.col("quarters_back") == 0)
    return current_snapshot.select(
        "customer_id",
        last_purchase.alias("last_purchase"),
        "lapsed",
        risk.alias("risk"),
    )


def _build_customer_snapshots(
    sales: DataFrame, as_of: date, training_quarters: int
) -> DataFrame:
    """Build point-in-time features and lapse labels for active customers at ``as_of`` and each training quarter."""
    age_days = F.col("age")
    past_age_days = F.when(age_days >= 0, age_days)
    return (
        filter_dated_sales(sales, "customer_id")
        .select("customer_id", "sale_date")
        .distinct()
        .withColumn(
            "quarters_back", F.explode(F.sequence(F.lit(0), F.lit(training_quarters)))
        )
        .withColumn(
            "age",
            F.datediff(F.lit(as_of), "sale_date")
            - F.col("quarters_back") * QUARTER_DAYS,
        )
        .where(age_days >= -QUARTER_DAYS)
        .groupBy("customer_id", "quarters_back")
        .agg(
            F.min(past_age_days).alias("days_since"),
            F.max(past_age_days).alias("days_known"),
            F.count(past_age_days).alias("days_bought"),
            F.count_if(past_age_days < QUARTER_DAYS).alias("days_bought_in_quarter"),
            F.count_if(past_age_days < RECENT_DAYS).alias("days_bought_in_year"),
            (F.min(age_days) >= 0).alias("lapsed"),
        )
        .where(F.col("days_bought_in_year") > 0)
    )
