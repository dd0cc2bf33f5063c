"""Customer reports: rankings, acquisition, retention and churn, and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import month_number
from tallymart.functions.numbers import ratio_if_positive
from tallymart.functions.text import is_postal_code
from tallymart.operators.allocation import aggregate_customer_volumes
from tallymart.operators.cleaning import (
    prevent_filter_pushdown,
    filter_dated_sales,
    filter_not_null,
)
from tallymart.operators.components import connected_components
from tallymart.operators.goals import GOAL_KEY
from tallymart.operators.joins import lookup
from tallymart.operators.postal import enrich_with_addresses
from tallymart.operators.ranking import rank_within_groups, top_n_per_group
from tallymart.runtime import materialize

# Placeholder that data providers enter when the postal code is unknown.
PLACEHOLDER_POSTAL_CODE = "00000000"


def get_top_customers(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by volume per brand name and year, with their share. Ties go to the lower id."""
    volumes = aggregate_customer_volumes(sales)
    totals = volumes.groupBy(*GOAL_KEY).agg(F.sum("volume").alias("brand_volume"))
    share = ratio_if_positive(F.col("volume"), F.col("brand_volume"))
    top_customers = top_n_per_group(
        volumes, GOAL_KEY, [F.desc("volume"), "customer_id"], top_n
    )
    return top_customers.join(totals, GOAL_KEY).select(
        *GOAL_KEY, "place", "customer_id", "volume", share.alias("share")
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank positive-volume customers per year and assign ABC classes by the revenue share of those ranked higher."""
    volumes = (
        filter_dated_sales(sales, "customer_id")
        .groupBy("year", "customer_id")
        .agg(F.sum("amount").alias("volume"))
    )
    ranked = rank_within_groups(
        volumes.where(F.col("volume") > 0),
        ["year"],
        [F.desc("volume"), "customer_id"],
        "volume",
    )
    running_total = F.col("running_total")
    total = F.col("group_total")
    preceding_x100 = (running_total - F.col("volume")) * 100
    abc_class = (
        F.when(preceding_x100 < total * a_percent, "A")
        .when(preceding_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    share = ratio_if_positive(running_total, total).alias("cumulative_share")
    return ranked.select(
        "year", "customer_id", "volume", "place", share, abc_class.alias("abc_class")
    )


def compute_yearly_movement(sales: DataFrame) -> DataFrame:
    """Count each year's active customers (new, retained or reactivated) and those churned since the prior year."""
    last_active_year = F.lag("year").over(
        Window.partitionBy("customer_id").orderBy("year")
    )
    counts = materialize(
        filter_dated_sales(sales, "customer_id")
        .select("customer_id", "year")
        .distinct()
        .withColumn("gap", F.col("year") - last_active_year)
        .groupBy("year")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("gap")).alias("new_customers"),
            F.count_if(F.col("gap") == 1).alias("retained"),
            F.count_if(F.col("gap") > 1).alias("returned"),
        )
    )
    years = counts.agg(F.sequence(F.min("year"), F.max("year")).alias("years")).select(
        F.explode("years").alias("year")
    )
    prior_year_counts = counts.select(
        (F.col("year") + 1).alias("year"), F.col("active").alias("active_before")
    )
    movement = (
        years.join(counts, "year", "left")
        .join(prior_year_counts, "year", "left")
        .fillna(0)
    )
    return movement.withColumn("lost", F.col("active_before") - F.col("retained")).drop(
        "active_before"
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month cohort and ``age`` in months."""
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        filter_dated_sales(sales, "customer_id")
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy(
            "cohort", (month_number("month") - month_number("cohort")).alias("age")
        )
        .agg(F.count("*").alias("customers"), F.sum("amount").alias("amount"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("customers") / F.col("cohort_size"))
        .select("cohort", "age", "customers", "cohort_size", "retention", "amount")
    )


def build_address_history(sales: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history, with a new version whenever a customer's valid postal code changes.

    Each day uses its lowest valid code, so the windows process one row per day even for the largest customer.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    periods = (
        prevent_filter_pushdown(filter_dated_sales(sales, "customer_id"), "zip_code")
        .where(is_postal_code("zip_code"))
        .groupBy("customer_id", F.col("sale_date").alias("valid_from"))
        # Valid codes have the same order as integers, and a numeric min avoids a sort before the shuffle.
        .agg(F.min(F.col("zip_code").try_cast("int")).alias("code"))
        .withColumn(
            "moved", ~F.lag("code").over(customer_window).eqNullSafe(F.col("code"))
        )
        .where("moved")
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("version"),
            F.format_string("%08d", "code").alias("zip_code"),
            "valid_from",
            F.lead("valid_from").over(customer_window).alias("valid_to"),
        )
    )
    enriched = enrich_with_addresses(materialize(periods), addresses)
    return enriched.select(
        "customer_id", "version", "zip_code", "city", "state", "valid_from", "valid_to"
    )


def cluster_customers_by_address(sales: DataFrame) -> DataFrame:
    """Group customers into connected components by shared postal code. A group's id is its lowest customer id."""
    zip_code = F.col("zip_code")
    valid_zip_code = F.when(
        is_postal_code(zip_code) & (zip_code != PLACEHOLDER_POSTAL_CODE), zip_code
    ).alias("zip_code")
    customer_codes = materialize(
        filter_not_null(sales, "customer_id")
        .select("customer_id", valid_zip_code)
        .distinct()
    )

    # Linking each customer to the lowest customer id per postal code yields the same components as linking all pairs.
    valid_customer_codes = filter_not_null(customer_codes, "zip_code")
    min_id_per_code = materialize(
        valid_customer_codes.groupBy("zip_code").agg(F.min("customer_id").alias("b"))
    )
    edges = lookup(valid_customer_codes, min_id_per_code, ["zip_code"]).select(
        F.col("customer_id").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")

    customers = (
        customer_codes.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    labelled = materialize(
        customers.withColumn("component", F.coalesce("component", "customer_id"))
    )
    groups = labelled.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(labelled, materialize(groups), ["component"]).drop("component")
