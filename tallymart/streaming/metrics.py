"""Streaming jobs that maintain aggregate metrics.

None of them uses a watermark. Sales can arrive months late or be dated years ahead, and future-dated sales would
advance a watermark far enough to drop the late ones. State grows with the result size, not the number of sales.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.numbers import sum_or_zero
from tallymart.functions.text import EXACT_DECIMAL_TYPE, fill_unknown
from tallymart.operators.cleaning import filter_dated_sales, parse_sales
from tallymart.operators.dimensions import CUSTOMER
from tallymart.operators.goals import GOAL_AMOUNT_COLUMNS, GOAL_KEY, reaches_goal
from tallymart.operators.joins import broadcast_if_small, join_null_safe
from tallymart.operators.ranking import rank_within_groups
from tallymart.operators.trailing import TRAILING_INPUT_COLUMNS
from tallymart.plans.deliveries import refresh_trailing
from tallymart.runtime import materialize
from tallymart.schemas import AMOUNT_SUM_TYPE, SALES_FLAT_SCHEMA, Schema, get_schema
from tallymart.storage.merging import MergeTable
from tallymart.storage.tables import Table
from tallymart.streaming.inbox import build_foreach_batch_writer

GOAL_ALERTS_SCHEMA: Schema = {
    "brand_desc": "string",
    "year": "int",
    "goal": "double",
    "reached_at": "timestamp_ntz",
    "volume_then": AMOUNT_SUM_TYPE,
    "alert_batch": "bigint",
}
GOAL_PROGRESS_SCHEMA: Schema = {
    **GOAL_ALERTS_SCHEMA,
    "exact_goal": EXACT_DECIMAL_TYPE,
    "volume": AMOUNT_SUM_TYPE,
    "last_loaded": "timestamp_ntz",
}


def track_daily_sales(staged: DataFrame, table: Table) -> DataStreamWriter:
    """Aggregate sales by day, brand id and material type, upserting each batch's changed totals into ``table``."""
    keys = ["date", "brand_id", "material_type"]
    totals = (
        filter_dated_sales(parse_sales(staged))
        .groupBy(
            F.col("sale_date").alias("date"),
            "brand_id",
            fill_unknown("material_type").alias("material_type"),
        )
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("amount").alias("amount"),
            sum_or_zero(F.when(F.col("b2b_status"), F.col("amount"))).alias(
                "b2b_amount"
            ),
        )
        .withColumn("year", F.year("date"))
    )
    target = MergeTable(table.create(get_schema(totals), ["year"]))
    # No change id: the upsert is idempotent, and a skipped batch would not update Spark's state store.
    return build_foreach_batch_writer(
        table, totals, lambda updates, _: target.upsert(updates, keys), "update"
    )


def track_trailing(staged: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain each customer's last purchase and trailing metrics in a ``KeyedTable``, the stream's only state."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_trailing(table, batch, f"batch-{batch_id}")

    return build_foreach_batch_writer(
        table, parse_sales(staged).select(*TRAILING_INPUT_COLUMNS), process_batch
    )


def track_yearly_customers(staged: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain the exact distinct count of customer dimension members per year in ``table``.

    Known members are stored in ``<table>_members``, partitioned by year and batch, rather than in memory. Each batch
    is compared with the known members for its years, and its new members and their counts are stored. The yearly
    totals are the sums of those per-batch counts.
    """
    schema = {"year": "int", "customers": "bigint"}
    keys = ["year", *CUSTOMER.columns]
    table.create(schema)
    additions = table.layer.table(f"{table.name}_additions").create(
        {**schema, "batch_id": "bigint"}, ["batch_id"]
    )
    members = table.layer.table(f"{table.name}_members")
    members.create(
        {**{name: SALES_FLAT_SCHEMA[name] for name in keys}, "batch_id": "bigint"},
        ["year", "batch_id"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_members = materialize(
            filter_dated_sales(parse_sales(batch)).select(*keys).distinct()
        )
        years = [year for (year,) in batch_members.select("year").distinct().collect()]
        existing = members.read().where(
            F.col("year").isin(years) & (F.col("batch_id") < batch_id)
        )
        matched = join_null_safe(
            existing, broadcast_if_small(batch_members), keys, "left_semi"
        )
        new = materialize(join_null_safe(batch_members, matched, keys, "left_anti"))
        members.overwrite_partitions(new.withColumn("batch_id", F.lit(batch_id)))
        additions.overwrite_partition(
            new.groupBy("year").agg(F.count("*").alias("customers")),
            {"batch_id": batch_id},
        )
        table.overwrite(
            additions.read().groupBy("year").agg(F.sum("customers").alias("customers"))
        )

    return build_foreach_batch_writer(table, staged, process_batch)


def track_goals(
    staged: DataFrame, goals: DataFrame, progress: Table, alerts: Table
) -> DataStreamWriter:
    """Maintain each valid goal's sales volume in ``progress``, and one row in ``alerts`` for when it was first reached.

    Sales must arrive in ``loaded_at`` order. If the delivery that reached a goal continues in the next batch, its
    alert is corrected or retracted, so alerts do not depend on batch boundaries.
    """
    target = MergeTable(progress.create(GOAL_PROGRESS_SCHEMA))
    alerts.create(GOAL_ALERTS_SCHEMA)
    sales = filter_dated_sales(parse_sales(staged), "brand_desc", "amount").select(
        *GOAL_KEY, "amount", "loaded_at"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_time = F.col("loaded_at").alias("last_loaded")
        deliveries = batch.groupBy(*GOAL_KEY, load_time).agg(
            F.sum("amount").alias("volume")
        )
        target.merge(
            deliveries.join(goals, GOAL_KEY),
            partial(_update_goal_progress, batch_id),
            f"batch-{batch_id}",
        )
        alerts.overwrite(
            target.read().where(F.isnotnull("reached_at")).select(*GOAL_ALERTS_SCHEMA)
        )

    return build_foreach_batch_writer(progress, sales, process_batch)


def _update_goal_progress(
    batch_id: int, progress: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Update goal progress with a batch's totals per goal and delivery.

    The stored volume is treated as one more total, timestamped at its last delivery. If that delivery continues in
    this batch, the two are summed and checked against the goal again.
    """
    combined = progress.unionByName(deliveries, allowMissingColumns=True)
    max_aggs = (
        F.max(name).alias(name)
        for name in (*GOAL_AMOUNT_COLUMNS, "reached_at", "volume_then", "alert_batch")
    )
    totals = combined.groupBy(*GOAL_KEY, "last_loaded").agg(
        F.sum("volume").alias("volume"), *max_aggs
    )
    reached_earlier = F.when(
        F.col("reached_at") < F.col("last_loaded"),
        F.struct("reached_at", "volume_then"),
    )
    reached_now = F.struct(
        F.col("last_loaded").alias("reached_at"), F.col("so_far").alias("volume_then")
    )
    is_same_alert = F.col("reached_at") == F.col("alerted_at")
    return (
        rank_within_groups(totals, GOAL_KEY, ["last_loaded"], "volume")
        .withColumn("so_far", F.col("running_total").cast(AMOUNT_SUM_TYPE))
        .groupBy(*GOAL_KEY)
        .agg(
            *(
                F.max_by(name, "last_loaded").alias(name)
                for name in GOAL_AMOUNT_COLUMNS
            ),
            F.sum("volume").alias("volume"),
            F.max("last_loaded").alias("last_loaded"),
            F.min(
                reached_earlier.when(reaches_goal(F.col("so_far")), reached_now)
            ).alias("reached"),
            F.max("alert_batch").alias("alert_batch"),
            F.max("reached_at").alias("alerted_at"),
        )
        .select("*", "reached.*")
        .withColumn(
            "alert_batch",
            F.when(is_same_alert, F.col("alert_batch")).when(
                F.isnotnull("reached"), batch_id
            ),
        )
    )
