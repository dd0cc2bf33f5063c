"""Build the small, pre-aggregated tables imported by the sales and goals dashboard."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.dimensions import NO_GOAL_KEY
from tallymart.operators.facts import denormalize_sales_fact
from tallymart.plans.mart import Mart
from tallymart.reports.goals import compute_attainment_from_volumes
from tallymart.runtime import materialize, run_concurrently
from tallymart.storage.tables import Layer

# Grouping columns for each sales dataset.
SALES_DATASETS = {
    "sales_by_brand_month": ("year", "year_month", "brand_desc"),
    "sales_by_brand_state": ("year", "brand_desc", "state"),
    "sales_by_city": ("year", "state", "city"),
    "sales_by_material_type": ("year", "quarter", "material_type", "b2b_status"),
}


def refresh_report_feed(mart: Mart, feed_layer: Layer) -> DataFrame:
    """Overwrite the report datasets in ``feed_layer`` and return the row count and revenue of each.

    The sales fact table is scanned once. Every dataset covers all dated sales, so their revenue totals match.
    """
    all_group_cols = list(
        dict.fromkeys(
            name for group_cols in SALES_DATASETS.values() for name in group_cols
        )
    )
    totals = materialize(
        denormalize_sales_fact(mart.read("fact_sales"), mart)
        .groupingSets(
            [list(group_cols) for group_cols in SALES_DATASETS.values()],
            *all_group_cols,
        )
        .agg(F.grouping_id().alias("left_out"), F.sum("amount").alias("amount"))
    )

    def select_grouping_set(group_cols: tuple[str, ...]) -> DataFrame:
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(all_group_cols))
            if name not in group_cols
        )
        return totals.where(F.col("left_out") == grouping_id).select(
            *group_cols, "amount"
        )

    def write_and_summarize(name: str, df: DataFrame) -> DataFrame:
        written_df = feed_layer.table(name).overwrite(df, replace_schema=True).read()
        label = F.lit(name).alias("data_set")
        return written_df.agg(
            label, F.count("*").alias("row_count"), F.sum("amount").alias("amount")
        )

    datasets = {
        name: select_grouping_set(group_cols)
        for name, group_cols in SALES_DATASETS.items()
    }
    goals = mart.read("dim_goal").where(F.col("sk_goal") != NO_GOAL_KEY).drop("sk_goal")
    attainment = compute_attainment_from_volumes(
        datasets["sales_by_brand_month"], goals
    )
    datasets["goal_attainment"] = attainment.withColumnRenamed("brand_volume", "amount")
    summaries = run_concurrently(
        feed_layer.spark,
        [partial(write_and_summarize, name, df) for name, df in datasets.items()],
    )
    return reduce(DataFrame.unionByName, summaries)
