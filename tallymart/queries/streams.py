"""Streaming queries that replay stored input in multiple batches, restarting the stream between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.plans.workbook_store import WorkbookStore
from tallymart.queries.inputs import INPUT_SCHEMAS, InputReader
from tallymart.schemas import FACT_CUSTOMER_TRAILING_SCHEMA, cast_decimals_to_double
from tallymart.storage.keyed import KeyedTable
from tallymart.storage.tables import Layer
from tallymart.streaming.inbox import LandingZone
from tallymart.streaming.ingest import drop_resent, flatten_arrivals, ingest_workbooks
from tallymart.streaming.metrics import (
    track_daily_sales,
    track_goals,
    track_trailing,
    track_yearly_customers,
)

_ARRIVAL_ORDER = {"staged_sales": "loaded_at", "sales_workbooks": "uploaded_at"}


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as they land and return per-file totals. Re-uploading a file name replaces its rows."""
    layer = Layer.scratch(spark)
    workbooks = WorkbookStore(layer)
    _backfill(
        InputReader(spark, data_dir),
        layer,
        partial(ingest_workbooks, workbooks=workbooks),
        "sales_workbooks",
    )
    totals = (
        workbooks.sales()
        .groupBy("file_name")
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    return (
        workbooks.files.read()
        .join(totals, "file_name", "left")
        .select(
            "file_name",
            "upload_id",
            "status",
            F.zeroifnull("rows").alias("row_count"),
            F.col("amount").cast("double"),
        )
    )


def stream_sales_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and enrich incoming sales, and append them to the flat table."""
    inputs = InputReader(spark, data_dir)
    flat_table = Layer.scratch(spark).table("sales_flat")
    goals = inputs.read("staged_goals")
    _backfill(
        inputs,
        flat_table.layer,
        lambda staged: flatten_arrivals(staged, goals, inputs.postal(), flat_table),
    )
    return flat_table.read().drop("batch_id")


def stream_drop_resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming sales against those received in the previous 30 days."""
    table = Layer.scratch(spark).table("passed_sales")
    _backfill(
        InputReader(spark, data_dir),
        table.layer,
        lambda staged: drop_resent(staged, table),
    )
    return table.read().drop("batch_id")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily sales per brand and material type, with no cutoff for late-arriving data."""
    table = Layer.scratch(spark).table("daily_sales")
    _backfill(
        InputReader(spark, data_dir),
        table.layer,
        lambda staged: track_daily_sales(staged, table),
    )
    return cast_decimals_to_double(table.read().drop("year"))


def stream_customer_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's last purchase and trailing metrics."""
    table = Layer.scratch(spark).table("customer_trailing")
    _backfill(
        InputReader(spark, data_dir),
        table.layer,
        lambda staged: track_trailing(staged, table),
    )
    return KeyedTable(table).read().select(*FACT_CUSTOMER_TRAILING_SCHEMA)


def stream_customers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the exact count of customer dimension members per year."""
    table = Layer.scratch(spark).table("customers_per_year")
    _backfill(
        InputReader(spark, data_dir),
        table.layer,
        lambda staged: track_yearly_customers(staged, table),
    )
    return table.read().orderBy(F.desc("year"))


def stream_goal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a brand's sales first reach its yearly goal, and return each goal's final progress."""
    inputs = InputReader(spark, data_dir)
    layer = Layer.scratch(spark)
    progress = layer.table("goal_progress")
    alerts = layer.table("goal_alerts")
    _backfill(
        inputs,
        layer,
        lambda staged: track_goals(staged, inputs.goals(), progress, alerts),
    )
    final_progress = progress.read().select(
        "brand_desc", "year", "goal", "volume", "reached_at", "volume_then"
    )
    return cast_decimals_to_double(final_progress)


def _backfill(
    inputs: InputReader,
    layer: Layer,
    job: Callable[[DataFrame], DataStreamWriter],
    table: str = "staged_sales",
) -> None:
    landing_zone = LandingZone(
        inputs.spark, f"{layer.location}/inbox", INPUT_SCHEMAS[table]
    )
    landing_zone.replay(
        inputs.read(table), _ARRIVAL_ORDER[table], job(landing_zone.stream())
    )
