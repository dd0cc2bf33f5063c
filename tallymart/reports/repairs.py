"""Suggested corrections for invalid values, to be confirmed by the data providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import parse_date_candidates, parse_date
from tallymart.functions.text import is_postal_code
from tallymart.operators.cleaning import filter_dated_sales


def suggest_date_repairs(staged: DataFrame) -> DataFrame:
    """Return each unparseable date string with a suggested date, the matching rule, and the affected sales totals."""
    candidates = parse_date_candidates(F.col("date_raw"))
    return (
        staged.groupBy("date_raw")
        .agg(F.count("*").alias("sale_count"), F.sum("amount").alias("amount"))
        .where(F.isnotnull("date_raw") & parse_date(F.col("date_raw")).isNull())
        .select(
            "date_raw",
            F.coalesce(
                *(
                    F.when(candidate.isNotNull(), rule)
                    for rule, candidate in candidates.items()
                )
            ).alias("rule"),
            F.coalesce(*candidates.values()).alias("suggested_date"),
            "sale_count",
            "amount",
        )
    )


def suggest_postal_code_repairs(sales: DataFrame) -> DataFrame:
    """Suggest a postal code for each customer and day with missing or invalid ones by forward-filling valid codes.

    Each day uses its lowest valid code, so the window processes one row per day even for the largest customer.
    """
    is_valid = is_postal_code("zip_code").eqNullSafe(True)
    running_window = Window.partitionBy("customer_id").orderBy("sale_date")
    return (
        filter_dated_sales(sales, "customer_id")
        .groupBy("customer_id", "sale_date")
        .agg(
            F.count_if(~is_valid).alias("sale_count"),
            F.sum(F.when(~is_valid, F.col("amount"))).alias("amount"),
            F.min(F.when(is_valid, F.col("zip_code")).try_cast("int")).alias("code"),
        )
        .withColumns(
            {
                "suggested_code": F.lpad(
                    F.last("code", ignorenulls=True)
                    .over(running_window)
                    .cast("string"),
                    8,
                    "0",
                ),
                "last_used": F.max(
                    F.when(F.isnotnull("code"), F.col("sale_date"))
                ).over(running_window),
            }
        )
        .where(F.col("sale_count") > 0)
        .drop("code")
    )
