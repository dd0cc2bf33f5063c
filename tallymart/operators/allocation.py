"""Strategies for allocating each brand's yearly goal among its customers.

Goal keys can be heavily skewed, so no step shuffles all of a goal's rows into one partition. Per-goal values are
aggregated and joined back instead. These aggregates have one row per goal, so one broadcast size check on the goals
covers them all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.numbers import apply_share, rounded_ratio
from tallymart.functions.text import fill_unknown
from tallymart.operators.cleaning import filter_dated_sales
from tallymart.operators.dimensions import BRAND, CUSTOMER, NO_GOAL_KEY
from tallymart.operators.goals import GOAL_AMOUNT_COLUMNS, GOAL_KEY
from tallymart.operators.grouping import group_by_key_and_partition
from tallymart.operators.joins import fits_broadcast, lookup
from tallymart.operators.ranking import rank_within_groups, top_n_per_group
from tallymart.runtime import materialize, estimate_num_partitions
from tallymart.schemas import AMOUNT_TYPE, get_schema

CUSTOMER_AND_BRAND = [*CUSTOMER.columns, *BRAND.columns]


def join_goals_and_totals(
    volumes: DataFrame, goals: DataFrame, key: list[str] = GOAL_KEY
) -> DataFrame:
    """Join volumes to goals, dropping unmatched rows, and add each goal's total ``volume`` as ``brand_volume``."""
    can_broadcast = fits_broadcast(goals)
    volumes = materialize(lookup(volumes, goals, key, "left_semi", small=can_broadcast))
    totals = (
        volumes.groupBy(*key)
        .agg(F.sum("volume").alias("brand_volume"))
        .join(goals, key)
    )
    return lookup(volumes, totals, key, small=can_broadcast)


def allocate_proportionally(
    volumes: DataFrame, goals: DataFrame, prefix: str, key: list[str] = GOAL_KEY
) -> DataFrame:
    """Allocate each goal in proportion to ``volume``, adding ``brand_volume``, ``share`` and ``<prefix>_goal``.

    The share is rounded to six decimals before multiplying, and the rounding residual is not redistributed. The share
    and allocated amount are null when the volumes sum to zero. All calculations use exact decimals.
    """
    return (
        join_goals_and_totals(volumes, goals, key)
        .withColumn("share", rounded_ratio(F.col("volume"), F.col("brand_volume"), 6))
        .withColumn(f"{prefix}_goal", apply_share(F.col("share"), F.col("exact_goal")))
        .drop("exact_goal")
        .withColumnRenamed("volume", f"{prefix}_volume")
    )


def allocate_from_fact(fact: DataFrame, goal_dimension: DataFrame) -> DataFrame:
    """Allocate goals by the customer and brand surrogate keys of the sales fact table.

    The goal key identifies a brand name and year, so a goal covers all brand ids with that name.
    """
    volumes = (
        fact.where(F.col("sk_goal") != NO_GOAL_KEY)
        .groupBy("sk_customer", "sk_brand", "sk_goal")
        .agg(F.sum("amount").alias("volume"))
    )
    return allocate_proportionally(
        volumes,
        goal_dimension.select("sk_goal", "year", *GOAL_AMOUNT_COLUMNS),
        "customer",
        ["sk_goal"],
    )


def allocate_from_sales(sales: DataFrame, goals: DataFrame) -> DataFrame:
    """Allocate like ``allocate_from_fact``, but from typed sales, with dimension columns instead of surrogate keys."""
    volumes = (
        BRAND.fill(filter_dated_sales(sales))
        .groupBy(*CUSTOMER_AND_BRAND, "year")
        .agg(F.sum("amount").alias("volume"))
    )
    return allocate_proportionally(volumes, goals, "customer")


def reallocate_changed_goals(
    allocation: DataFrame, goals: DataFrame, key: list[str] = GOAL_KEY
) -> DataFrame:
    """Recompute the stored customer allocations for ``goals`` from their new amounts, keeping the existing shares."""
    joined_df = lookup(
        allocation.drop("goal"), goals.select(*key, *GOAL_AMOUNT_COLUMNS), key, "inner"
    )
    customer_goal = apply_share(
        F.col("share").cast("decimal(38,6)"), F.col("exact_goal")
    )
    return joined_df.withColumn("customer_goal", customer_goal.cast("double")).select(
        *allocation.columns
    )


def allocate_to_states(
    sales: DataFrame, goals: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Allocate goals to states in proportion to their sales. Sales with an unknown state are grouped under ``N/A``."""
    amounts = filter_dated_sales(sales, "brand_desc").select(
        *GOAL_KEY, "zip_code", "amount"
    )
    sales_with_goal = lookup(amounts, goals, GOAL_KEY, "left_semi")
    volumes = (
        lookup(sales_with_goal, addresses.select("zip_code", "state"), ["zip_code"])
        .groupBy(*GOAL_KEY, fill_unknown("state").alias("state"))
        .agg(F.sum("amount").alias("volume"))
    )
    columns = [
        *GOAL_KEY,
        "state",
        "state_volume",
        "brand_volume",
        "share",
        "goal",
        "state_goal",
    ]
    return allocate_proportionally(volumes, goals, "state").select(*columns)


def aggregate_customer_volumes(sales: DataFrame) -> DataFrame:
    """Sum sale amounts into ``volume`` per customer, brand name and year.

    The result is partitioned by brand name and customer, and the partition count scales with the number of sales.
    """
    num_partitions = estimate_num_partitions(sales.sparkSession, sales.count())
    key = [*GOAL_KEY, "customer_id"]
    valid_sales = filter_dated_sales(
        sales, "customer_id", "brand_desc", "amount"
    ).select(*key, "amount")
    partial_sums = group_by_key_and_partition(valid_sales, key, num_partitions).agg(
        F.sum("amount").alias("volume")
    )
    volume = F.sum("volume").cast(get_schema(partial_sums)["volume"]).alias("volume")
    return (
        partial_sums.repartition(num_partitions, "brand_desc", "customer_id")
        .groupBy(*key)
        .agg(volume)
    )


def allocate_largest_remainder(sales: DataFrame, goals: DataFrame) -> DataFrame:
    """Allocate each goal to customers with a positive volume, in whole cents that sum exactly to the goal.

    Quotas are rounded down, and the remaining cents go to the largest remainders, with ties broken by ascending
    customer id. Negative goals are skipped.
    """
    goal_cents = (
        (F.round("exact_goal", 2) * 100).cast("decimal(18,0)").alias("goal_cents")
    )
    goals_in_cents = goals.where(F.col("exact_goal") >= 0).select(*GOAL_KEY, goal_cents)
    quotas = join_goals_and_totals(_get_positive_volumes(sales), goals_in_cents).select(
        *GOAL_KEY,
        "customer_id",
        F.col("volume").cast("double"),
        F.col("goal_cents").cast("bigint"),
        F.expr("goal_cents * volume DIV brand_volume").alias("whole_cents"),
        F.expr("goal_cents * volume % brand_volume").alias("remainder"),
    )
    ranked = rank_within_groups(
        quotas, GOAL_KEY, [F.desc("remainder"), "customer_id"], "whole_cents"
    )
    gets_extra_cent = F.col("place") <= F.col("goal_cents") - F.col("group_total")
    cents = (F.col("whole_cents") + gets_extra_cent.cast("int")).cast("decimal(18,0)")
    return ranked.select(
        *GOAL_KEY,
        "customer_id",
        "volume",
        (cents / 100).cast(AMOUNT_TYPE).alias("customer_goal"),
    )


def allocate_with_cap(
    sales: DataFrame, goals: DataFrame, cap_share: float = 0.05
) -> DataFrame:
    """Allocate each positive goal by volume, capping each customer at ``cap_share`` of the goal.

    Repeatedly redistributing the excess converges with every customer at the cap or at their volume times a common
    factor. That factor is computed without iteration, as the maximum over k of the factor implied by capping the top k
    customers, where k is less than ``1 / cap_share``. If there are too few customers to reach the goal, all get the cap.
    """
    if not 0 < cap_share <= 1:
        raise ValueError("cap_share must be above 0 and at most 1")
    volumes, goals, can_broadcast = _prepare_allocation_inputs(sales, goals)
    rank_window = Window.partitionBy(*GOAL_KEY).orderBy("place")
    top_customers = top_n_per_group(
        volumes, GOAL_KEY, [F.desc("volume")], math.ceil(1 / cap_share)
    ).select(
        *GOAL_KEY,
        (F.col("place") - 1).alias("capped"),
        (F.sum("volume").over(rank_window) - F.col("volume")).alias("capped_volume"),
    )
    totals = volumes.groupBy(*GOAL_KEY).agg(F.sum("volume").alias("brand_volume"))
    share_per_volume = (1 - F.col("capped") * cap_share) / (
        F.col("brand_volume") - F.col("capped_volume")
    )
    factors = (
        top_customers.join(totals, GOAL_KEY)
        .groupBy(*GOAL_KEY)
        .agg(F.max(share_per_volume).alias("factor"))
    )
    volume = F.col("volume").cast("double")
    customer_goal = F.col("goal") * F.least(volume * F.col("factor"), F.lit(cap_share))
    joined_df = lookup(
        volumes, factors.join(goals, GOAL_KEY), GOAL_KEY, small=can_broadcast
    )
    return joined_df.select(
        *GOAL_KEY, "customer_id", volume, customer_goal.alias("customer_goal")
    )


def balance_goals(sales: DataFrame, goals: DataFrame, sweeps: int = 10) -> DataFrame:
    """Allocate each positive goal in full, approximately preserving each customer's share of total yearly volume.

    Uses iterative proportional fitting: each sweep scales every customer's values to their share, then every brand's
    values to its goal. The only state between sweeps is one factor per goal. Volumes are partitioned and sorted by
    customer once and then cached, so each sweep shuffles only the per-goal sums.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    volumes, goals, can_broadcast = _prepare_allocation_inputs(sales, goals)
    volumes = lookup(
        volumes.withColumn("volume", F.col("volume").cast("double")),
        goals,
        GOAL_KEY,
        small=can_broadcast,
    )
    volumes = (
        volumes.repartition("year", "customer_id")
        .sortWithinPartitions("year", "customer_id")
        .persist()
    )
    window = Window.partitionBy("year", "customer_id")
    customer_factor = F.sum("volume").over(window) / F.sum(
        F.col("volume") * F.col("factor")
    ).over(window)
    goal_factor = (F.max("goal") / F.sum("scaled")).alias("factor")

    # A customer's target is their total volume times a per-year constant that cancels out in the brand step, so the
    # unscaled volumes already satisfy the first customer step.
    df = volumes.withColumn("scaled", F.col("volume"))
    try:
        factors = materialize(df.groupBy(*GOAL_KEY).agg(goal_factor))
        for _ in range(sweeps - 1):
            df = lookup(volumes, factors, GOAL_KEY, small=can_broadcast).withColumn(
                "scaled", F.col("volume") * customer_factor
            )
            factors = materialize(df.groupBy(*GOAL_KEY).agg(goal_factor))
    finally:
        volumes.unpersist()
    df = lookup(df.drop("factor"), factors, GOAL_KEY, small=can_broadcast)
    return df.select(
        *GOAL_KEY,
        "customer_id",
        "volume",
        (F.col("scaled") * F.col("factor")).alias("customer_goal"),
    )


def _get_positive_volumes(sales: DataFrame) -> DataFrame:
    return aggregate_customer_volumes(sales).where(F.col("volume") > 0)


def _prepare_allocation_inputs(
    sales: DataFrame, goals: DataFrame
) -> tuple[DataFrame, DataFrame, bool]:
    """Filter to positive goals and their positive volumes.

    Return the materialized volumes, the goals as doubles, and whether the goals are small enough to broadcast.
    """
    goals = goals.where(F.col("exact_goal") > 0).select(*GOAL_KEY, "goal")
    can_broadcast = fits_broadcast(goals)
    return (
        materialize(
            lookup(
                _get_positive_volumes(sales),
                goals,
                GOAL_KEY,
                "left_semi",
                small=can_broadcast,
            )
        ),
        goals,
        can_broadcast,
    )
