"""Exact and approximate sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.queries.inputs import InputReader
from tallymart.reports.sales import (
    compute_brand_affinity,
    rollup_by_geography,
    build_daily_series,
    match_returns,
    material_mix,
    compute_monthly_growth,
    compute_revenue_bridge,
)
from tallymart.reports.sketches import (
    estimate_amount_quantiles,
    customer_sketches,
    estimate_customers,
    find_heavy_buyers,
)
from tallymart.schemas import cast_decimals_to_double
from tallymart.storage.tables import Layer


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly sales and distinct customers by city, with state subtotals and a national total."""
    inputs = InputReader(spark, data_dir)
    return cast_decimals_to_double(
        rollup_by_geography(inputs.sales(), inputs.addresses())
    )


def material_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over year, material type, pack size and B2B flag, with all subtotals."""
    return cast_decimals_to_double(material_mix(InputReader(spark, data_dir).sales()))


def brand_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's monthly sales, market share, and month-over-month and year-over-year growth."""
    return cast_decimals_to_double(
        compute_monthly_growth(InputReader(spark, data_dir).sales())
    )


def brand_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily sales series per brand, with a weekend flag and a 28-day moving average."""
    return cast_decimals_to_double(
        build_daily_series(InputReader(spark, data_dir).sales())
    )


def brand_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for brand pairs bought by the same customer on the same day."""
    return compute_brand_affinity(InputReader(spark, data_dir).sales())


def brand_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each brand's year-over-year revenue change into new customers, expansion, contraction and churn."""
    return cast_decimals_to_double(
        compute_revenue_bridge(InputReader(spark, data_dir).sales())
    )


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to the customer's latest purchase of the material and flag those exceeding cumulative purchases."""
    return cast_decimals_to_double(match_returns(InputReader(spark, data_dir).sales()))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer sketches per brand and month, then estimate monthly and yearly distinct counts from them alone."""
    sketches = Layer.scratch(spark).table("customer_sketches")
    return estimate_customers(
        sketches.overwrite(
            customer_sketches(InputReader(spark, data_dir).sales())
        ).read()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amount per brand and year."""
    return estimate_amount_quantiles(InputReader(spark, data_dir).sales())


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (customer-brand pairs with at least 0.1% of all sales) without counting every pair."""
    return find_heavy_buyers(InputReader(spark, data_dir).read("staged_sales"))
