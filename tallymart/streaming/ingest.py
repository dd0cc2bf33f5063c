"""Streaming ingestion jobs: load workbooks, denormalize sales and deduplicate resent sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.operators.cleaning import denormalize_sales, parse_sales
from tallymart.operators.frequent import is_frequent_value
from tallymart.operators.joins import find_hot_keys, key_hash_sql
from tallymart.operators.postal import PostalLookup
from tallymart.plans.clean import quarantine_invalid_goals
from tallymart.plans.deliveries import refresh_postal_cache
from tallymart.plans.workbook_store import WorkbookStore
from tallymart.runtime import materialize, estimate_num_partitions
from tallymart.schemas import (
    SALES_SCHEMA,
    SALES_FLAT_SCHEMA,
    STAGED_SALES_SCHEMA,
    Schema,
)
from tallymart.storage.tables import Table
from tallymart.streaming.inbox import build_foreach_batch_writer

DEDUP_STATE_SCHEMA: Schema = {
    **SALES_SCHEMA,
    "last_loaded": "timestamp_ntz",
    "period": "int",
    "batch_id": "bigint",
}


def ingest_workbooks(uploads: DataFrame, workbooks: WorkbookStore) -> DataStreamWriter:
    """Update ``workbooks`` with the rows and status of the latest upload per file name, without rewriting files."""
    return build_foreach_batch_writer(
        workbooks.files.table, uploads, lambda batch, _: workbooks.load(batch)
    )


def flatten_arrivals(
    staged: DataFrame, staged_goals: DataFrame, postal: PostalLookup, flat: Table
) -> DataStreamWriter:
    """Parse and enrich incoming sales, writing each batch to its own partition of ``flat``.

    Each batch queries the postal service for new or previously failed codes. Results are cached in
    ``<flat>_postal_cache``.
    """
    goals = materialize(quarantine_invalid_goals(flat.layer, staged_goals))
    flat.create(
        {**SALES_FLAT_SCHEMA, "loaded_at": "timestamp_ntz", "batch_id": "bigint"},
        ["batch_id"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sales = parse_sales(batch)
        codes = materialize(sales.select("zip_code").distinct())
        cache = refresh_postal_cache(
            flat.layer.table(f"{flat.name}_postal_cache"),
            codes,
            postal,
            f"batch-{batch_id}",
        )
        addresses = materialize(cache.read(among=codes))
        flat.overwrite_partition(
            denormalize_sales(sales, goals, addresses), {"batch_id": batch_id}
        )

    return build_foreach_batch_writer(flat, staged, process_batch)


def drop_resent(
    staged: DataFrame, passed: Table, quiet_days: int = 30
) -> DataStreamWriter:
    """Deduplicate sales, appending to ``passed`` those with no duplicate loaded in the preceding ``quiet_days``.

    Sales must arrive in ``loaded_at`` order. A dropped duplicate resets the window, which rules out Spark's
    ``dropDuplicatesWithinWatermark``. Instead, time is bucketed into periods of ``quiet_days``: only a sale's first
    occurrence in a period can be emitted, and only its last affects the next period. This last-seen state is stored
    by period in ``<passed>_sightings``, and a batch reads back no further than the period preceding its own.

    A single shuffle co-locates a sale's duplicates and its state. Hot keys are pre-aggregated to limit skew.
    """
    passed.create({**STAGED_SALES_SCHEMA, "batch_id": "bigint"}, ["batch_id"])
    state_table = passed.layer.table(f"{passed.name}_sightings").create(
        DEDUP_STATE_SCHEMA, ["period", "batch_id"]
    )
    period = (
        F.floor(F.unix_date(F.to_date("loaded_at")) / quiet_days)
        .cast("int")
        .alias("period")
    )

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*SALES_SCHEMA, "period", "batch_id")
        return grouped.agg(
            F.min("loaded_at").alias("loaded_at"),
            F.max("last_loaded").alias("last_loaded"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state_cols = {"last_loaded": F.col("loaded_at"), "batch_id": F.lit(batch_id)}
        sales = batch.select(*SALES_SCHEMA, "loaded_at", period).withColumns(state_cols)
        row_count, first_period, last_period = sales.agg(
            F.count("*"), F.min("period"), F.max("period")
        ).first()
        if first_period is None:
            return
        state = state_table.read().where(
            (F.col("period") >= first_period - 1) & (F.col("batch_id") < batch_id)
        )
        if hot_keys := find_hot_keys(sales, list(SALES_SCHEMA)):
            is_hot = is_frequent_value(
                key_hash_sql(sales, list(SALES_SCHEMA)), hot_keys
            )
            sales = sales.where(~is_hot).unionByName(
                aggregate_duplicates(sales.where(is_hot))
            )
        n_tasks = estimate_num_partitions(batch.sparkSession, row_count + state.count())
        prev_loaded = F.lag("last_loaded").over(
            Window.partitionBy(*SALES_SCHEMA).orderBy("batch_id", "period")
        )
        window_start = F.col("loaded_at") - F.make_dt_interval(days=F.lit(quiet_days))
        deduplicated = (
            aggregate_duplicates(
                sales.unionByName(state, allowMissingColumns=True).repartition(
                    n_tasks, *SALES_SCHEMA
                )
            )
            .withColumn("previous", prev_loaded)
            .where(
                (F.col("batch_id") == batch_id)
                & (F.isnull("previous") | (F.col("previous") < window_start))
            )
        )
        passed.overwrite_partition(deduplicated, {"batch_id": batch_id})
        state_table.overwrite_partitions(
            aggregate_duplicates(sales.where(F.col("period") >= last_period - 1))
        )

    return build_foreach_batch_writer(passed, staged, process_batch)
