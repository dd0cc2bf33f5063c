"""Reconciliation and referential integrity checks across the layers of a built warehouse."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import sum_or_zero
from tallymart.operators.cleaning import parse_sales
from tallymart.operators.dimensions import NO_GOAL_KEY
from tallymart.plans.mart import Mart
from tallymart.runtime import materialize
from tallymart.schemas import AMOUNT_SUM_TYPE

logger = logging.getLogger(__name__)

# Maps each fact table's foreign key columns to the dimensions they reference.
FOREIGN_KEYS = {
    "fact_sales": {
        "sk_customer": "dim_customer",
        "sk_brand": "dim_brand",
        "sk_material": "dim_material",
        "sk_goal": "dim_goal",
        "date": "dim_calendar",
    },
    "fact_goal_allocation": {"sk_customer": "dim_customer", "sk_brand": "dim_brand"},
}


def reconcile(staged: DataFrame, flat: DataFrame, mart: Mart) -> DataFrame:
    """Return yearly row counts and revenue per layer, and overwrite ``reconciliation_issues`` with any failures."""
    totals = materialize(compute_yearly_totals(staged, flat, mart))
    issues = mart.layer.table("reconciliation_issues").overwrite(
        find_total_mismatches(totals).unionByName(find_foreign_key_violations(mart))
    )
    if issue_count := issues.read().count():
        logger.warning(
            "The layers disagree in %d places; see %s", issue_count, issues.full_name
        )
    return totals


def compute_yearly_totals(staged: DataFrame, flat: DataFrame, mart: Mart) -> DataFrame:
    """Compute row counts and revenue by sale year, independently for each layer. Undated sales have a null year."""
    no_goal_amount = F.when(F.col("sk_goal") == NO_GOAL_KEY, F.col("amount"))
    layer_totals = [
        parse_sales(staged)
        .groupBy("year")
        .agg(F.count("*").alias("staged_rows"), F.sum("amount").alias("staged_amount")),
        flat.groupBy("year").agg(
            F.count("*").alias("flat_rows"), F.sum("amount").alias("flat_amount")
        ),
        mart.read("fact_sales")
        .groupBy(F.year("date").alias("year"))
        .agg(
            F.sum("amount").alias("fact_amount"),
            F.sum(no_goal_amount).alias("no_goal_amount"),
        ),
        mart.read("fact_goal_allocation")
        .groupBy("year")
        .agg(
            F.sum(F.col("customer_volume").cast(AMOUNT_SUM_TYPE)).alias(
                "allocated_volume"
            )
        ),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        layer_totals,
    )
    amount_cols = (
        "staged_amount",
        "flat_amount",
        "fact_amount",
        "no_goal_amount",
        "allocated_volume",
    )
    measure_cols = ("staged_rows", "flat_rows", *amount_cols)
    return combined_df.groupBy("year").agg(
        *(sum_or_zero(name).alias(name) for name in measure_cols)
    )


def find_total_mismatches(totals: DataFrame) -> DataFrame:
    """Return one ``issue`` row per year for each pair of totals from ``compute_yearly_totals`` that fails to match."""
    diffs: dict[str, Column] = {
        "flat rows differ from staged rows": F.expr("flat_rows - staged_rows"),
        "flat amount differs from staged amount": F.expr("flat_amount - staged_amount"),
        "fact amount differs from dated flat amount": F.expr(
            "fact_amount - if(year IS NULL, 0, flat_amount)"
        ),
        "allocated volume differs from fact amount with a goal": F.expr(
            "allocated_volume + no_goal_amount - fact_amount"
        ),
    }
    checks = (
        F.struct(F.lit(issue).alias("issue"), diff.cast("double").alias("extent"))
        for issue, diff in diffs.items()
    )
    return totals.select("year", F.inline(F.array(*checks))).where(F.col("extent") != 0)


def find_foreign_key_violations(mart: Mart) -> DataFrame:
    """Return one ``issue`` row per violated foreign key, counting values that don't match exactly one dimension row."""

    def check_foreign_key(fact: str, key: str, dimension: str) -> DataFrame:
        unique_keys = (
            mart.read(dimension).groupBy(key).count().where(F.col("count") == 1)
        )
        invalid_keys = (
            mart.read(fact)
            .select(key)
            .distinct()
            .join(unique_keys, key, "left")
            .where(F.isnull("count"))
        )
        return invalid_keys.agg(
            F.lit(None).cast("int").alias("year"),
            F.lit(f"{fact}.{key} is not in {dimension} exactly once").alias("issue"),
            F.count("*").cast("double").alias("extent"),
        )

    checks = (
        check_foreign_key(fact, key, dimension)
        for fact, keys in FOREIGN_KEYS.items()
        for key, dimension in keys.items()
    )
    return reduce(DataFrame.unionByName, checks).where(F.col("extent") > 0)
