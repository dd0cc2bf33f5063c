"""Customer report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.trailing import (
    flag_trailing_windows,
    compute_monthly_revenue,
    trailing_by_month,
)
from tallymart.queries.inputs import InputReader
from tallymart.reports.customers import (
    assign_abc_classes,
    cluster_customers_by_address,
    build_address_history,
    compute_cohort_retention,
    get_top_customers,
    compute_yearly_movement,
)
from tallymart.schemas import cast_decimals_to_double
from tallymart.storage.tables import Layer


def monthly_b2b_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute B2B revenue, total revenue, average sale and B2B share per customer and month."""
    return compute_monthly_revenue(InputReader(spark, data_dir).sales())


def attach_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's last purchase date and trailing window flags to each sale, for metric drill-through."""
    sales = InputReader(spark, data_dir).sales()
    return flag_trailing_windows(
        sales.select("customer_id", "sale_date", "amount", "b2b_status")
    )


def trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 3- and 6-month average sale and B2B share for each month a customer made a purchase."""
    return trailing_by_month(InputReader(spark, data_dir).sales())


def top_customers_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per brand and year, with their share of brand revenue."""
    return cast_decimals_to_double(
        get_top_customers(InputReader(spark, data_dir).sales())
    )


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each year's customers by cumulative revenue: A for the first 80%, B for the next 15%, C for the rest."""
    return cast_decimals_to_double(
        assign_abc_classes(InputReader(spark, data_dir).sales())
    )


def customer_yearly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lost customers per year."""
    return compute_yearly_movement(InputReader(spark, data_dir).sales())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    return cast_decimals_to_double(
        compute_cohort_retention(InputReader(spark, data_dir).sales())
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer postal code history as a type 2 slowly changing dimension."""
    inputs = InputReader(spark, data_dir)
    history = build_address_history(inputs.sales(), inputs.addresses())
    return (
        Layer.scratch(spark).table("customer_address_history").overwrite(history).read()
    )


def customer_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers linked directly or transitively by shared postal codes, as account merge candidates."""
    return cluster_customers_by_address(InputReader(spark, data_dir).sales())
