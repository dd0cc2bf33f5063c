"""Tests for the query plan properties that determine performance at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from tallymart.operators.joins import BROADCAST_LIMIT_SETTING
from tallymart.operators.trailing import customer_trailing
from tallymart.plans.mart import SALES_STAR_TABLES, Mart
from tallymart.queries.inputs import InputReader
from tallymart.reports.customers import get_top_customers
from tallymart.reports.goals import find_brand_near_matches
from tallymart.reports.quality import faulty_sales
from tallymart.reports.sales import material_mix
from tallymart.sources.landing import get_latest_uploads
from tallymart.sources.workbooks import parse_sales_sheets
from tallymart.storage.tables import Layer
from tests.support.inputs import make_goals


@pytest.fixture(scope="module")
def inputs(spark, data_root) -> InputReader:
    return InputReader(spark, f"{data_root}/sf0.001")


def get_physical_operators(df: DataFrame) -> list[str]:
    """Return the description of each operator in the physical plan, from the scans to the root."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return re.split(r"\n\(\d+\) ", plan.getvalue())[1:]


def test_trailing_metrics_scan_four_columns_once_and_aggregate_before_window(inputs):
    plan = get_physical_operators(customer_trailing(inputs.sales()))
    (scan,) = (op for op in plan if op.startswith("Scan"))
    assert (
        "struct<customer_id:bigint,date_raw:string,b2b_status:boolean,amount:decimal(18,2)>"
        in scan
    )
    assert "PushedFilters: [IsNotNull(customer_id)]" in scan
    op_names = [op.split()[0] for op in plan]
    assert op_names.count("Exchange") == 2
    assert (
        op_names.index("HashAggregate")
        < op_names.index("Exchange")
        < op_names.index("Window")
    )


@pytest.mark.parametrize("report", [material_mix, faulty_sales])
def test_each_date_is_parsed_once(inputs, report):
    sales = inputs.sales() if report is material_mix else inputs.read("staged_sales")
    assert (
        sum("RLIKE(date_raw" in op for op in get_physical_operators(report(sales))) == 1
    )


def test_delivery_filter_is_pushed_down_to_scan(inputs):
    _, delivery = inputs.history_and_delivery()
    assert (
        "GreaterThanOrEqual(loaded_at"
        in get_physical_operators(material_mix(delivery))[0]
    )


def test_top_customers_applies_partial_group_limit_before_brand_shuffle(inputs):
    limits = [
        op
        for op in get_physical_operators(get_top_customers(inputs.sales()))
        if op.startswith("WindowGroupLimit")
    ]
    assert "Partial" in limits[0]


def test_brand_names_are_deduplicated_before_python_udf(inputs):
    op_names = [
        op.split()[0]
        for op in get_physical_operators(
            find_brand_near_matches(inputs.sales(), inputs.goals())
        )
    ]
    assert op_names.index("HashAggregate") < op_names.index("ArrowEvalPython")


def test_workbook_bytes_are_shuffled_once_and_never_sorted(cluster_like, data_root):
    uploads = InputReader(cluster_like, f"{data_root}/sf0.001").read("sales_workbooks")
    op_names = [
        op.split()[0]
        for op in get_physical_operators(
            parse_sales_sheets(get_latest_uploads(uploads))
        )
        if "file_bytes" in op
    ]
    assert op_names.count("Exchange") == 1 and "Sort" not in op_names


def test_small_workbooks_use_full_shuffle_parallelism(spark, inputs):
    num_partitions = get_latest_uploads(
        inputs.read("sales_workbooks")
    ).rdd.getNumPartitions()
    assert num_partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_star_schema_build_scans_sales_twice_even_when_only_goals_are_broadcast(
    spark, data_root
):
    session = spark.newSession()
    rows_read = spark.sparkContext.accumulator(0)
    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    sales = InputReader(session, f"{data_root}/sf0.001").sales()
    instrumented_sales = sales.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        sales.schema,
    )
    Mart(Layer.scratch(session)).build(
        instrumented_sales,
        make_goals(session, ("A", 1, 2024)),
        only=(*SALES_STAR_TABLES, "dim_calendar"),
    )
    assert rows_read.value == 2 * sales.count()
