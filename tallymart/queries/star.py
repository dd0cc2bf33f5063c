"""Queries that build the star schema's dimension and fact tables, individually and end to end."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.cleaning import filter_dated_sales
from tallymart.operators.dimensions import (
    ADDRESS,
    BRAND,
    CUSTOMER,
    MATERIAL,
    build_calendar_dimension,
    build_goal_dimension,
)
from tallymart.operators.facts import (
    join_dimensions,
    enrich_sales_fact,
    count_customers_by_year,
)
from tallymart.operators.postal import enrich_with_addresses
from tallymart.operators.trailing import customer_trailing
from tallymart.plans.audit import reconcile
from tallymart.plans.clean import build_sales_flat, quarantine_invalid_goals
from tallymart.plans.mart import (
    DIMENSIONS,
    MART_TABLES,
    SALES_STAR_TABLES,
    Mart,
    compute_control_totals,
)
from tallymart.plans.progress import BuildLog
from tallymart.plans.report_feed import refresh_report_feed
from tallymart.plans.warehouse import Warehouse
from tallymart.queries.inputs import InputReader
from tallymart.schemas import cast_decimals_to_double
from tallymart.storage.tables import Layer, Table


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily calendar dimension for 2018 to 2030, extended by whole years to cover every sale date."""
    return _stored(
        "dim_calendar", build_calendar_dimension(InputReader(spark, data_dir).sales())
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per customer and postal code, with a deterministic surrogate key."""
    return _stored(CUSTOMER.table, CUSTOMER.build(InputReader(spark, data_dir).sales()))


def dim_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per postal code, with its city and state (``N/A`` if unknown) and a deterministic surrogate key."""
    inputs = InputReader(spark, data_dir)
    addresses = enrich_with_addresses(
        inputs.sales().select("zip_code").distinct(), inputs.addresses()
    )
    return _stored(ADDRESS.table, ADDRESS.build(addresses))


def dim_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per material, B2B flag, packaging and type, with a deterministic surrogate key."""
    return _stored(MATERIAL.table, MATERIAL.build(InputReader(spark, data_dir).sales()))


def dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per brand id and name, with a deterministic surrogate key."""
    return _stored(BRAND.table, BRAND.build(InputReader(spark, data_dir).sales()))


def dim_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid goals with deterministic surrogate keys, plus a default member for sales without a goal."""
    mart = Mart(Layer.scratch(spark))
    goals = quarantine_invalid_goals(
        mart.layer, InputReader(spark, data_dir).read("staged_goals")
    )
    return mart.store("dim_goal", build_goal_dimension(goals)).read().drop("exact_goal")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customer surrogate keys from 0 in natural key order, so they match across runs and systems."""
    return CUSTOMER.build(InputReader(spark, data_dir).sales())


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact and its dimensions, and return the fact rows joined to their dimension attributes."""
    inputs = InputReader(spark, data_dir)
    mart = Mart(Layer.scratch(spark)).build(
        inputs.sales(), inputs.goals(), only=SALES_STAR_TABLES
    )
    return cast_decimals_to_double(enrich_sales_fact(mart.read("fact_sales"), mart))


def fact_customer_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's last purchase date and the trailing 3- and 6-month average sale and B2B share as of it."""
    return _stored(
        "fact_customer_trailing",
        customer_trailing(InputReader(spark, data_dir).sales()),
    ).orderBy("customer_id")


def fact_goal_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each goal to customers pro rata by sales, write the fact and return it with dimension attributes."""
    inputs = InputReader(spark, data_dir)
    mart = Mart(Layer.scratch(spark)).build(
        inputs.sales(),
        inputs.goals(),
        only=(*SALES_STAR_TABLES, "fact_goal_allocation"),
    )
    allocation = join_dimensions(
        mart.read("fact_goal_allocation"), mart, (CUSTOMER, BRAND)
    )
    return allocation.orderBy("brand_desc", "sk_customer", "year")


def customers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customer dimension members with sales in each year, latest year first."""
    return count_customers_by_year(
        filter_dated_sales(InputReader(spark, data_dir).sales()),
        "sale_date",
        CUSTOMER.columns,
    )


def denormalize_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales fact with all its dimensions' attributes as one wide table for reporting tools."""
    mart = _build_from_staged(
        InputReader(spark, data_dir),
        Layer.scratch(spark),
        only=(*DIMENSIONS, "fact_sales"),
    )
    return mart.export_wide_fact(mart.layer.table("wide_sales_export"))


def visual_report_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the datasets for the sales and goals dashboard and return their row counts and revenue."""
    mart = _build_from_staged(
        InputReader(spark, data_dir),
        Layer.scratch(spark),
        only=(*DIMENSIONS, "fact_sales"),
    )
    return cast_decimals_to_double(refresh_report_feed(mart, Layer.scratch(spark)))


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six dimensions and three facts from the flat table and return their control totals."""
    mart = _build_from_staged(InputReader(spark, data_dir), Layer.scratch(spark))
    return compute_control_totals(map(mart.layer.table, MART_TABLES))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers, then reconcile yearly row counts and revenue from the staged sales to the goal allocation."""
    inputs = InputReader(spark, data_dir)
    mart = _build_from_staged(
        inputs,
        Layer.scratch(spark),
        only=(*SALES_STAR_TABLES, "dim_calendar", "fact_goal_allocation"),
    )
    return cast_decimals_to_double(
        reconcile(inputs.read("staged_sales"), mart.read("sales_flat"), mart)
    )


def warehouse_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all twelve tables of the three layers from uploaded workbooks and goal files, and return control totals."""
    inputs = InputReader(spark, data_dir)
    scratch_layer = Layer.scratch(spark)
    warehouse = Warehouse.at(spark, scratch_layer.location, scratch_layer.database)
    warehouse.build(
        inputs.read("sales_workbooks"), inputs.read("goal_files"), inputs.postal()
    )
    return warehouse.summary()


class _SimulatedFailure(Exception):
    """Raised to abort the first run in ``warehouse_restart``."""


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after writing the sales fact, resume the build, and report which run completed each table."""
    inputs = InputReader(spark, data_dir)
    layer = Layer.scratch(spark)

    def fail_on_sales_fact(table: Table) -> None:
        if table.name == "fact_sales":
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        _build_from_staged(
            inputs, layer, log=BuildLog(layer, "drill", audit=fail_on_sales_fact)
        )
    log = BuildLog(layer, "drill")
    _build_from_staged(inputs, layer, log=log)

    tables = [layer.table(name) for name in ("sales_flat", *MART_TABLES)]
    run_by_table = F.create_map(
        *(
            F.lit(value)
            for table in tables
            for value in (table.name, log.finished_in(table))
        )
    )
    measures = {"sales_flat": "amount", "fact_sales": "amount"}
    return compute_control_totals(tables, measures).withColumn(
        "finished_in_run", run_by_table[F.col("table_name")]
    )


def _stored(name: str, rows: DataFrame) -> DataFrame:
    return Mart(Layer.scratch(rows.sparkSession)).store(name, rows).read()


def _build_from_staged(
    inputs: InputReader,
    layer: Layer,
    only: tuple[str, ...] | None = None,
    log: BuildLog | None = None,
) -> Mart:
    flat = build_sales_flat(
        layer,
        inputs.view("staged_sales"),
        inputs.view("staged_goals"),
        inputs.postal(),
        log=log,
    )
    return Mart(layer).build(flat.read(), inputs.goals(), only, log)
