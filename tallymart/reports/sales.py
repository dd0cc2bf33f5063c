"""Sales reports: rollups, time series, brand affinity, and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import month_number, weekend_flag
from tallymart.functions.numbers import ratio_if_positive, sum_or_zero
from tallymart.functions.text import UNKNOWN, fill_unknown
from tallymart.operators.allocation import aggregate_customer_volumes
from tallymart.operators.cleaning import filter_dated_sales
from tallymart.operators.cooccurrence import count_cooccurrences, count_distinct_baskets
from tallymart.operators.grouping import group_by_key_and_partition
from tallymart.operators.joins import lookup
from tallymart.operators.postal import enrich_with_addresses
from tallymart.runtime import materialize, estimate_num_partitions
from tallymart.schemas import get_schema


def rollup_by_geography(sales: DataFrame, addresses: DataFrame) -> DataFrame:
    """Roll up yearly sale counts, exact distinct customers and revenue to ``city``, ``state`` and ``total`` levels."""
    customer_totals = materialize(
        filter_dated_sales(sales)
        .groupBy("year", "zip_code", "customer_id")
        .agg(F.count("*").alias("sales"), F.sum("amount").alias("amount"))
    )
    level = (
        F.when(F.grouping("state") == 1, "total")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        enrich_with_addresses(customer_totals, addresses)
        .fillna(UNKNOWN, ["state", "city"])
        .groupingSets(
            [["year", "state", "city"], ["year", "state"], ["year"]],
            "year",
            "state",
            "city",
        )
        .agg(
            level.alias("level"),
            F.sum("sales").alias("sale_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("amount"),
        )
        .select("year", "level", "state", "city", "sale_count", "customers", "amount")
    )


def material_mix(sales: DataFrame) -> DataFrame:
    """Build a sales cube over year, material type, pack size and B2B flag.

    ``rolled_up`` is a bitmask of the attributes omitted from the grouping: 8, 4, 2 and 1 respectively.
    """
    attributes = ["year", "material_type", "packaging", "b2b_status"]
    # The cube expands each input row into sixteen, so pre-aggregate to the finest grain first.
    return (
        filter_dated_sales(sales)
        .withColumn("material_type", fill_unknown("material_type"))
        .groupBy(*attributes)
        .agg(F.count("*").alias("sales"), F.sum("amount").alias("amount"))
        .cube(*attributes)
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("sales").alias("sale_count"),
            F.sum("amount").alias("amount"),
        )
        .select(F.col("rolled_up").cast("int"), *attributes, "sale_count", "amount")
    )


def aggregate_by_brand_month(sales: DataFrame) -> DataFrame:
    """Sum ``amount`` by brand id and ``month``, excluding sales with a null date, brand id or amount."""
    valid_sales = filter_dated_sales(sales, "brand_id", "amount")
    return valid_sales.groupBy(
        "brand_id", F.trunc("sale_date", "month").alias("month")
    ).agg(F.sum("amount").alias("amount"))


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute each brand's monthly sales, market share, and month-over-month and year-over-year growth."""
    amount = F.col("amount")
    brand_window = Window.partitionBy("brand_id").orderBy("month_number")

    def compute_growth(months: int) -> Column:
        prior_amount = F.max(amount).over(brand_window.rangeBetween(-months, -months))
        return ratio_if_positive(amount - prior_amount, prior_amount)

    return (
        aggregate_by_brand_month(sales)
        .withColumn("month_number", month_number("month"))
        .select(
            "brand_id",
            "month",
            amount,
            ratio_if_positive(
                amount, F.sum(amount).over(Window.partitionBy("month"))
            ).alias("market_share"),
            compute_growth(1).alias("growth_month"),
            compute_growth(12).alias("growth_year"),
        )
    )


def build_daily_series(sales: DataFrame, window_days: int = 28) -> DataFrame:
    """Build a zero-filled daily series per brand from its first sale to its last, with a moving average."""
    brand_window = Window.partitionBy("brand_id")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("sale_date").over(brand_window.orderBy("sale_date")), 1),
        "sale_date",
    )
    has_sales = F.col("date") == F.col("sale_date")
    daily_window = brand_window.orderBy("date")
    moving_sum = F.col("so_far") - F.lag("so_far", window_days, 0).over(daily_window)
    days_in_window = F.least(F.row_number().over(daily_window), F.lit(window_days))
    return (
        filter_dated_sales(sales, "brand_id")
        .groupBy("brand_id", "sale_date")
        .agg(F.count("*").alias("sales"), sum_or_zero("amount").alias("amount"))
        .withColumn("until", gap_end_date)
        .withColumn("date", F.explode(F.sequence("sale_date", "until")))
        .select(
            "brand_id",
            "date",
            weekend_flag("date").alias("weekend"),
            F.when(has_sales, F.col("sales")).otherwise(0).alias("sale_count"),
            F.when(has_sales, F.col("amount")).otherwise(0).alias("amount"),
        )
        .withColumn("so_far", F.sum("amount").over(daily_window))
        .withColumn(f"avg_{window_days}d", moving_sum.cast("double") / days_in_window)
        .drop("so_far")
    )


def compute_brand_affinity(sales: DataFrame) -> DataFrame:
    """Compute basket counts and lift for pairs of brands bought by the same customer on the same day."""
    purchases = filter_dated_sales(sales, "customer_id", "brand_id").where(
        F.col("amount") > 0
    )
    baskets = materialize(
        count_distinct_baskets(purchases, ["customer_id", "sale_date"], "brand_id")
    )
    total_baskets = baskets.agg(sum_or_zero("baskets")).first()[0]
    pair_counts = materialize(
        count_cooccurrences(baskets).toDF("brand_a", "brand_b", "baskets_both")
    )
    brand_counts = pair_counts.where(F.col("brand_a") == F.col("brand_b")).drop(
        "brand_b"
    )
    lift = (
        F.col("baskets_both")
        * float(total_baskets)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return (
        pair_counts.where(F.col("brand_a") < F.col("brand_b"))
        .join(brand_counts.toDF("brand_a", "baskets_a"), "brand_a")
        .join(brand_counts.toDF("brand_b", "baskets_b"), "brand_b")
        .select(
            "brand_a",
            "brand_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down each brand name's year-over-year volume change into gained, grown, shrunk and lost customers.

    The four components sum to ``volume - prior_volume``. A brand has a row for each year with sales, and for the
    following year unless no brand had sales that year. A brand that loses every customer thus shows a volume of 0.
    """
    current_and_prior_rows = F.array(
        F.struct("year", F.col("volume").alias("now"), F.lit(None).alias("before")),
        F.struct(
            (F.col("year") + 1).alias("year"),
            F.lit(None).alias("now"),
            F.col("volume").alias("before"),
        ),
    )
    current, prior = F.col("now"), F.col("before")
    bridges = materialize(
        aggregate_customer_volumes(sales)
        .select("brand_desc", "customer_id", F.inline(current_and_prior_rows))
        .groupBy("brand_desc", "year", "customer_id")
        .agg(F.max(current).alias("now"), F.max(prior).alias("before"))
        .groupBy("brand_desc", "year")
        .agg(
            sum_or_zero(prior).alias("prior_volume"),
            sum_or_zero(F.when(prior.isNull(), current)).alias("gained"),
            sum_or_zero(F.when(current > prior, current - prior)).alias("grown"),
            sum_or_zero(F.when(current < prior, current - prior)).alias("shrunk"),
            sum_or_zero(F.when(current.isNull(), -prior)).alias("lost"),
            F.sum(current).alias("volume"),
        )
    )
    years_with_sales = bridges.where(F.isnotnull("volume")).select("year").distinct()
    return lookup(bridges, years_with_sales, ["year"], "left_semi").withColumn(
        "volume", F.zeroifnull("volume")
    )


def match_returns(sales: DataFrame) -> DataFrame:
    """Match daily returns per customer and material to the latest purchase on or before the return date.

    ``exceeds_purchases`` flags returns that leave a negative running net amount. A window over daily sums avoids
    joining each return to all earlier purchases. The partition count scales with the input to keep task size stable.
    """
    amount = F.col("amount")
    keys = ["customer_id", "material_id"]
    running_window = Window.partitionBy(*keys).orderBy("sale_date")
    purchase_date = F.max(F.when(F.col("bought"), F.col("sale_date"))).over(
        running_window
    )
    num_partitions = estimate_num_partitions(sales.sparkSession, sales.count())
    daily_keys = [*keys, "sale_date"]
    partial_aggs = group_by_key_and_partition(
        filter_dated_sales(sales, *keys, "amount").select(*daily_keys, "amount"),
        daily_keys,
        num_partitions,
    ).agg(
        F.bool_or(amount > 0).alias("bought"),
        F.sum(F.when(amount < 0, -amount)).alias("returned"),
        F.sum(amount).alias("net"),
    )
    # The range frame includes all of a day's partial aggregates, so they share window results and can be summed last.
    return (
        partial_aggs.repartition(num_partitions, *keys)
        .select(
            *keys,
            F.col("sale_date").alias("return_date"),
            "returned",
            purchase_date.alias("purchase_date"),
            F.datediff("sale_date", purchase_date).alias("days_kept"),
            (F.sum("net").over(running_window) < 0).alias("exceeds_purchases"),
        )
        .where(F.isnotnull("returned"))
        .groupBy(
            *keys, "return_date", "purchase_date", "days_kept", "exceeds_purchases"
        )
        .agg(
            F.sum("returned")
            .cast(get_schema(partial_aggs)["returned"])
            .alias("returned")
        )
        .select(
            *keys,
            "return_date",
            "returned",
            "purchase_date",
            "days_kept",
            "exceeds_purchases",
        )
    )
