"""Reports comparing sales with yearly brand goals. All functions expect validated goals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.numbers import ratio_if_positive, sum_or_zero
from tallymart.functions.text import fold_name
from tallymart.operators.allocation import (
    aggregate_customer_volumes,
    join_goals_and_totals,
)
from tallymart.operators.cleaning import prevent_filter_pushdown, filter_dated_sales
from tallymart.operators.goals import GOAL_KEY, reaches_goal
from tallymart.runtime import materialize


def compute_brand_attainment(sales: DataFrame, goals: DataFrame) -> DataFrame:
    """Compute goal attainment per brand name and year, including sales without a goal and goals without sales."""
    return compute_attainment_from_volumes(
        filter_dated_sales(sales, "brand_desc"), goals
    )


def compute_attainment_from_volumes(amounts: DataFrame, goals: DataFrame) -> DataFrame:
    """Like ``compute_brand_attainment``, for any DataFrame with ``brand_desc``, ``year`` and ``amount`` columns."""
    volumes = amounts.groupBy(*GOAL_KEY).agg(sum_or_zero("amount").alias("sold"))
    volume, goal = F.zeroifnull("sold"), F.col("goal")
    status = (
        F.when(goal.isNull(), "no_goal")
        .when(F.isnull("sold"), "no_sales")
        .when(reaches_goal(volume), "met")
        .otherwise("missed")
    )
    return volumes.join(goals, GOAL_KEY, "full").select(
        *GOAL_KEY,
        volume.alias("brand_volume"),
        goal,
        ratio_if_positive(volume, goal).alias("attainment"),
        status.alias("status"),
    )


def compute_customer_attainment(sales: DataFrame, goals: DataFrame) -> DataFrame:
    """Allocate each goal in proportion to customers' positive prior-year volumes, and compute their attainment."""
    next_year_window = (
        Window.partitionBy("brand_desc", "customer_id")
        .orderBy("year")
        .rangeBetween(1, 1)
    )
    prior_volumes = (
        aggregate_customer_volumes(sales)
        .withColumn("sold", F.zeroifnull(F.max("volume").over(next_year_window)))
        .where(F.col("volume") > 0)
        .withColumn("year", F.col("year") + 1)
    )
    customer_goal = F.col("goal") * ratio_if_positive(
        F.col("volume"), F.col("brand_volume")
    )
    return join_goals_and_totals(prior_volumes, goals).select(
        *GOAL_KEY,
        "customer_id",
        F.col("volume").alias("prior_volume"),
        customer_goal.alias("customer_goal"),
        F.col("sold").alias("volume"),
        ratio_if_positive(F.col("sold"), customer_goal).alias("attainment"),
    )


def compute_goal_pacing(sales: DataFrame, goals: DataFrame) -> DataFrame:
    """For each goal and month, compare year-to-date sales with the goal prorated by days elapsed."""
    monthly_sales = (
        filter_dated_sales(sales, "brand_desc")
        .groupBy(*GOAL_KEY, F.month("sale_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    # A goal's year can be any integer. The calendar repeats every 400 years, so map it to an equivalent valid year.
    equivalent_year = 2000 + F.pmod("year", 400)
    days_elapsed = F.dayofyear(
        F.last_day(F.make_date(equivalent_year, "month", F.lit(1)))
    )
    days_in_year = F.dayofyear(F.make_date(equivalent_year, F.lit(12), F.lit(31)))
    return (
        goals.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(monthly_sales, [*GOAL_KEY, "month"], "left")
        .select(
            *GOAL_KEY,
            "month",
            F.zeroifnull("amount").alias("amount"),
            F.zeroifnull(
                F.sum("amount").over(Window.partitionBy(*GOAL_KEY).orderBy("month"))
            ).alias("ytd_amount"),
            (F.col("goal") * (days_elapsed / days_in_year)).alias("ytd_goal"),
        )
        .withColumn("pace", ratio_if_positive(F.col("ytd_amount"), F.col("ytd_goal")))
    )


def project_year_end(sales: DataFrame, goals: DataFrame, as_of: date) -> DataFrame:
    """Project year-end sales for each goal in the ``as_of`` year, with the daily sales still needed to meet it.

    Beverage sales are seasonal, so a linear run rate is misleading. Year-to-date sales are divided by the share of
    the prior year's total market sales reached by the same day. Without those prior-year sales the projection is null.
    """
    is_ytd = (
        F.month("sale_date") * 100 + F.dayofmonth("sale_date")
        <= as_of.month * 100 + as_of.day
    )
    totals = materialize(
        filter_dated_sales(sales)
        .where(F.col("year").between(as_of.year - 1, as_of.year))
        .groupBy(*GOAL_KEY)
        .agg(
            F.sum(F.when(is_ytd, F.col("amount"))).alias("to_date"),
            F.sum("amount").alias("whole_year"),
        )
    )
    prior_year_totals = totals.where(F.col("year") < as_of.year)
    prior_ytd_share = prior_year_totals.agg(
        ratio_if_positive(F.sum("to_date"), F.sum("whole_year"))
    ).first()[0]

    ytd_amount = F.zeroifnull("to_date")
    days_left = (date(as_of.year, 12, 31) - as_of).days
    projected = ratio_if_positive(ytd_amount, F.lit(prior_ytd_share))
    remaining_goal = F.greatest(F.col("exact_goal") - ytd_amount, F.lit(0))
    return (
        goals.where(F.col("year") == as_of.year)
        .join(totals, GOAL_KEY, "left")
        .select(
            *GOAL_KEY,
            "goal",
            ytd_amount.alias("ytd_amount"),
            projected.alias("projected"),
            ratio_if_positive(projected, F.col("goal")).alias("projected_attainment"),
            ratio_if_positive(remaining_goal, F.lit(days_left)).alias("needed_per_day"),
        )
    )


def compute_allocation_residuals(allocation: DataFrame, goals: DataFrame) -> DataFrame:
    """Return each goal minus the sum of its rounded customer allocations. A negative residual means over-allocation."""
    customer_goal = F.col("customer_goal")
    totals = allocation.groupBy(*GOAL_KEY).agg(
        F.count(customer_goal).alias("parts"), F.sum(customer_goal).alias("sum")
    )
    allocated = F.zeroifnull("sum").cast("decimal(24,2)")
    return goals.join(totals, GOAL_KEY, "left").select(
        *GOAL_KEY,
        "goal",
        F.zeroifnull("parts").alias("allocations"),
        allocated.alias("allocated"),
        (F.col("exact_goal") - allocated).alias("residual"),
    )


def find_brand_near_matches(sales: DataFrame, goals: DataFrame) -> DataFrame:
    """Find brand names in sales that match a goal only after normalizing case, outer whitespace and Unicode form."""
    unmatched = (
        filter_dated_sales(sales, "brand_desc")
        .groupBy(*GOAL_KEY)
        .agg(F.count("*").alias("sale_count"), F.sum("amount").alias("amount"))
        .join(goals, GOAL_KEY, "left_anti")
        .withColumn("folded", fold_name("brand_desc"))
    )
    goal_names = goals.select(
        F.col("brand_desc").alias("goal_brand"),
        "year",
        fold_name("brand_desc").alias("folded"),
    )
    # Block pushdown of the join's inferred null filter to the scan, which would run the Python UDF on every sale.
    near_matches = prevent_filter_pushdown(unmatched, "folded").join(
        prevent_filter_pushdown(goal_names, "folded"), ["folded", "year"]
    )
    return near_matches.select(*GOAL_KEY, "goal_brand", "sale_count", "amount")
