"""Average sale amount and B2B share per customer over trailing windows of calendar months.

Both metrics are unweighted means of monthly values, and months without sales are skipped. Sales are pre-aggregated
by customer and month, so the window functions process one row per month even for the largest customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import month_number
from tallymart.functions.numbers import (
    precise_ratio,
    ratio_if_positive,
    rounded_mean,
    sum_or_zero,
)
from tallymart.operators.cleaning import filter_dated_sales, filter_not_null
from tallymart.operators.joins import lookup
from tallymart.runtime import materialize
from tallymart.schemas import AMOUNT_SUM_TYPE, Schema

TRAILING_WINDOW_MONTHS = (3, 6)
TRAILING_INPUT_COLUMNS = ["customer_id", "sale_date", "amount", "b2b_status"]

MONTHLY_TOTALS_SCHEMA: Schema = {
    "month": "date",
    "last_sale": "date",
    "priced_sales": "bigint",
    "total_amount": AMOUNT_SUM_TYPE,
    "b2b_amount": AMOUNT_SUM_TYPE,
}

# (metric name, monthly column to average, decimal places to round to)
_METRICS = (("avg_amount", "month_mean", 2), ("b2b_share", "month_share", 4))


def compute_monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate parsed sales by customer and month into ``MONTHLY_TOTALS_SCHEMA``. Undated sales get a null month."""
    return (
        filter_not_null(sales, "customer_id")
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
        .agg(
            F.max("sale_date").alias("last_sale"),
            F.count("amount").alias("priced_sales"),
            F.sum("amount").alias("total_amount"),
            sum_or_zero(F.when(F.col("b2b_status"), F.col("amount"))).alias(
                "b2b_amount"
            ),
        )
    )


def merge_monthly_totals(totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge two sets of monthly totals, partitioning by customer as the trailing metrics require."""
    sums = (
        F.sum(name).cast(MONTHLY_TOTALS_SCHEMA[name]).alias(name)
        for name in ("priced_sales", "total_amount", "b2b_amount")
    )
    combined_df = totals.unionByName(new_totals).repartition("customer_id")
    return combined_df.groupBy("customer_id", "month").agg(
        F.max("last_sale").alias("last_sale"), *sums
    )


def compute_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Compute unrounded B2B revenue, total revenue, mean sale amount and B2B share per customer and month."""
    total = F.col("total_amount")
    b2b = F.col("b2b_amount")
    return compute_monthly_totals(filter_dated_sales(sales)).select(
        "customer_id",
        "month",
        b2b.cast("double"),
        total.cast("double"),
        ratio_if_positive(total, F.col("priced_sales")).alias("mean_amount"),
        F.zeroifnull(ratio_if_positive(b2b, total)).alias("b2b_share"),
    )


def compute_trailing_metrics(
    totals: DataFrame, window_months: Sequence[int] = TRAILING_WINDOW_MONTHS
) -> DataFrame:
    """Compute each customer's last purchase date and metrics for windows ending in that month, from monthly totals.

    ``recent_months`` holds the monthly totals of the longest window. The last purchase date only moves forward, so
    this is the only state needed to update the metrics incrementally when new sales arrive.
    """
    age_months = F.zeroifnull(month_number("last_purchase") - month_number("month"))
    recent_totals = (
        totals.withColumn(
            "last_purchase", F.max("last_sale").over(Window.partitionBy("customer_id"))
        )
        .withColumn("age", age_months)
        .where(F.col("age") < max(window_months))
    )
    metrics = []
    for metric, monthly_col, scale in _METRICS:
        for months in window_months:
            window_value = F.when(
                F.isnotnull("month") & (F.col("age") < months), F.col(monthly_col)
            )
            metrics.append(
                _rounded_mean_as_double(
                    F.sum(window_value), F.count(window_value), scale
                ).alias(f"{metric}_{months}m")
            )
    return (
        _with_monthly_metrics(recent_totals)
        .groupBy("customer_id", "last_purchase")
        .agg(
            *metrics,
            F.array_sort(F.collect_list(F.struct(*MONTHLY_TOTALS_SCHEMA))).alias(
                "recent_months"
            ),
        )
    )


def customer_trailing(
    sales: DataFrame, window_months: Sequence[int] = TRAILING_WINDOW_MONTHS
) -> DataFrame:
    """Compute each customer's last purchase date and trailing metrics from parsed sales (null if none are dated)."""
    return compute_trailing_metrics(compute_monthly_totals(sales), window_months).drop(
        "recent_months"
    )


def trailing_by_month(
    sales: DataFrame, window_months: Sequence[int] = TRAILING_WINDOW_MONTHS
) -> DataFrame:
    """Compute the trailing metrics as of each month in which a customer made a purchase."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_number")
    metrics = []
    for metric, monthly_col, scale in _METRICS:
        for months in window_months:
            window = customer_window.rangeBetween(1 - months, 0)
            metrics.append(
                _rounded_mean_as_double(
                    F.sum(monthly_col).over(window),
                    F.count(monthly_col).over(window),
                    scale,
                ).alias(f"{metric}_{months}m")
            )
    monthly_df = _with_monthly_metrics(
        compute_monthly_totals(filter_dated_sales(sales))
    ).withColumn("month_number", month_number("month"))
    return monthly_df.select("customer_id", "month", *metrics)


def flag_trailing_windows(
    sales: DataFrame, window_months: Sequence[int] = TRAILING_WINDOW_MONTHS
) -> DataFrame:
    """Add the customer's last purchase date, window start dates and in-window flags. Drop sales with no customer."""
    sales = filter_not_null(sales, "customer_id")
    last_purchases = materialize(
        sales.groupBy("customer_id").agg(F.max("sale_date").alias("last_purchase"))
    )
    month = F.trunc("sale_date", "month")
    return (
        lookup(sales, last_purchases, ["customer_id"])
        .withColumns(
            {
                f"start_{months}m": F.add_months("last_purchase", -months)
                for months in window_months
            }
        )
        .withColumns(
            {
                f"in_{months}m": (month > F.col(f"start_{months}m")).eqNullSafe(True)
                for months in window_months
            }
        )
    )


def _with_monthly_metrics(totals: DataFrame) -> DataFrame:
    """Add the monthly mean sale amount and B2B share. The share is 0 unless the monthly total is positive."""
    total = F.col("total_amount")
    return totals.withColumns(
        {
            "month_mean": precise_ratio(total, F.col("priced_sales")),
            "month_share": F.when(
                total > 0, precise_ratio(F.col("b2b_amount"), total)
            ).otherwise(0),
        }
    )


def _rounded_mean_as_double(total: Column, count: Column, scale: int) -> Column:
    return rounded_mean(total, count, scale).cast("double")
