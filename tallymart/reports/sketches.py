"""Sketch-based reports that shuffle bounded-size summaries instead of every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.cleaning import filter_dated_sales, filter_not_null
from tallymart.operators.frequent import find_frequent_values, is_frequent_value
from tallymart.runtime import materialize


def customer_sketches(sales: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of customers per brand id, year and month.

    At the default precision a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    valid_sales = filter_dated_sales(sales, "customer_id", "brand_id")
    sketch = F.hll_sketch_agg("customer_id", precision_bits)
    return valid_sales.groupBy(
        "brand_id", "year", F.month("sale_date").alias("month")
    ).agg(sketch.alias("sketch"))


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at the ``brand_month``, ``brand_year`` and ``year`` levels by merging sketches.

    A month may have several sketches, so sketches from a new batch can be appended to the stored ones.
    """
    level = (
        F.when(F.isnull("brand_id"), "year")
        .when(F.isnull("month"), "brand_year")
        .otherwise("brand_month")
    )
    group_cols = ["brand_id", "year", "month"]
    return (
        sketches.groupingSets([group_cols, ["brand_id", "year"], ["year"]], *group_cols)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
        .select(level.alias("level"), *group_cols, "customers")
    )


def estimate_amount_quantiles(
    sales: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99), accuracy: int = 5000
) -> DataFrame:
    """Estimate sale amount percentiles per brand id and year, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        F.col("amount").cast("double"),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    percentile_cols = (
        F.col("quantiles")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return (
        filter_dated_sales(sales, "amount")
        .groupBy("brand_id", "year")
        .agg(F.count("*").alias("sale_count"), quantiles.alias("quantiles"))
        .select("brand_id", "year", "sale_count", *percentile_cols)
    )


def find_heavy_buyers(sales: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find the customer-brand pairs that account for at least ``1 / inverse_support`` of the sale count.

    A sketch yields at most ``2 * inverse_support`` candidates. A second pass counts the candidates exactly and
    aggregates all other pairs into a single group.
    """
    key_cols = ["customer_id", "brand_id"]
    valid_sales = filter_not_null(sales, *key_cols)
    hash_expr = "xxhash64(customer_id, brand_id)"
    is_candidate = is_frequent_value(
        hash_expr, find_frequent_values(valid_sales, hash_expr, inverse_support)
    )
    group_cols = (F.when(is_candidate, F.col(name)).alias(name) for name in key_cols)
    counts = materialize(
        valid_sales.groupBy(*group_cols).agg(F.count("*").alias("sale_count"))
    )
    total = F.lit(counts.agg(F.sum("sale_count")).first()[0]).cast("bigint")
    return (
        filter_not_null(counts, *key_cols)
        .where(F.col("sale_count") * inverse_support >= total)
        .withColumn("total_sales", total)
    )
