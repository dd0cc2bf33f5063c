"""Queries that ingest landed files and build the flat sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.postal import PostalLookup, build_postal_requests
from tallymart.plans.clean import build_sales_flat
from tallymart.plans.raw import load_goals, load_sales
from tallymart.plans.warehouse import Warehouse
from tallymart.queries.inputs import InputReader
from tallymart.sources.landing import (
    build_manifest,
    get_latest_uploads,
    repartition_uploads,
)
from tallymart.sources.postal_service import EXAMPLE_URL_TEMPLATE, HttpService
from tallymart.sources.workbooks import (
    find_dropped_cells,
    infer_layouts,
    read_workbooks,
)
from tallymart.storage.tables import Layer

POSTAL_URL_SETTING = "spark.tallymart.postalUrl"


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in both landing directories, flagging superseded and duplicate uploads."""
    inputs = InputReader(spark, data_dir)
    return build_manifest(inputs.read("sales_workbooks"), "sales").unionByName(
        build_manifest(inputs.read("goal_files"), "goals")
    )


def workbook_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every uploaded workbook to detect schema drift before loading."""
    return infer_layouts(
        repartition_uploads(InputReader(spark, data_dir).read("sales_workbooks"))
    ).drop("file_name")


def raw_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest upload of each workbook into the raw sales table, rejecting unreadable files."""
    return load_sales(
        Layer.scratch(spark), InputReader(spark, data_dir).read("sales_workbooks")
    ).read()


def read_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all values from the latest upload of each workbook, one row per cell, with the column name and type."""
    return read_workbooks(
        get_latest_uploads(InputReader(spark, data_dir).read("sales_workbooks"))
    )


def workbook_dropped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cells that the raw load converts to null, such as amounts entered as text, to report back to senders."""
    return find_dropped_cells(
        get_latest_uploads(InputReader(spark, data_dir).read("sales_workbooks"))
    )


def raw_goals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest upload of each goal file into the raw goals table, with all values as strings."""
    return load_goals(
        Layer.scratch(spark), InputReader(spark, data_dir).read("goal_files")
    ).read()


def postal_request_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup request for each valid postal code without sending it."""
    return build_postal_requests(
        InputReader(spark, data_dir).read("staged_sales"),
        _get_postal_url_template(spark),
    )


def postal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each postal code in the sales from the recorded responses, and write its city, state and status."""
    inputs = InputReader(spark, data_dir)
    return (
        Layer.scratch(spark)
        .table("postal_lookups")
        .overwrite(inputs.postal().resolve(inputs.sales()))
        .read()
    )


def postal_lookup_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each postal code in the sales over HTTP, with 16 concurrent requests and a two-second timeout.

    Set ``spark.tallymart.postalUrl`` to the service's URL template. The default is an unreachable address reserved
    for examples, so every valid code gets the ``error`` status.
    """
    lookups = PostalLookup(HttpService(_get_postal_url_template(spark))).resolve(
        InputReader(spark, data_dir).sales()
    )
    return Layer.scratch(spark).table("postal_lookups").overwrite(lookups).read()


def sales_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged sales, enrich them with the yearly brand goal, city and state, and write the flat table."""
    inputs = InputReader(spark, data_dir)
    sales_view = inputs.view("staged_sales")
    goals_view = inputs.view("staged_goals")
    return build_sales_flat(
        Layer.scratch(spark), sales_view, goals_view, inputs.postal()
    ).read()


def sales_flat_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat table with the landed workbooks' extra columns, and return the sales with ``extras`` exploded."""
    inputs = InputReader(spark, data_dir)
    scratch_layer = Layer.scratch(spark)
    warehouse = Warehouse.at(
        spark, scratch_layer.location, scratch_layer.database, extra_columns=True
    )
    warehouse.load_raw(inputs.read("sales_workbooks"), inputs.read("goal_files"))
    warehouse.build_clean(inputs.postal())
    sales_cols = [
        "file_name",
        "sheet_row",
        "customer_id",
        "amount",
        "sale_date",
        "goal",
        "state",
    ]
    return (
        warehouse.clean.table("sales_flat")
        .read()
        .select(*sales_cols, F.inline_outer("extras"))
    )


def _get_postal_url_template(spark: SparkSession) -> str:
    return spark.conf.get(POSTAL_URL_SETTING, EXAMPLE_URL_TEMPLATE)
