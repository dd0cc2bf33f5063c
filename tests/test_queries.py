"""Tests that run every offline query against sample, edge-case and empty input tables.

The edge-case inputs use a session with broadcast joins disabled, to also cover the execution paths used for large data.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallymart.queries.catalog import discover_queries
from tests.support.compare import assert_same_table, run_sql, get_sql_statements
from tests.support.inputs import write_edge_case_inputs, write_inputs

SQL_STATEMENTS = get_sql_statements()
OFFLINE_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name != "postal_lookup_live"
}
SORT_KEYS = {
    "customers_per_year": [("year", "descending")],
    "fact_customer_trailing": [("customer_id", "ascending")],
    "fact_goal_allocation": [
        ("brand_desc", "ascending"),
        ("sk_customer", "ascending"),
        ("year", "ascending"),
    ],
}


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": f"{data_root}/sf0.001",
        "awkward": write_edge_case_inputs(tmp_path_factory.mktemp("awkward")),
        "empty": write_inputs(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(
    request, spark, cluster_like, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected cases up front to run concurrently, since a single small query leaves most cores idle."""

    def run_query(name: str, inputs: str) -> pa.Table:
        return OFFLINE_QUERIES[name](
            cluster_like if inputs == "awkward" else spark, folders[inputs]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["inputs"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OFFLINE_QUERIES)
@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
def test_query_runs_and_matches_reference_sql(results, folders, name, inputs):
    result = results[name, inputs].result()
    if name in SQL_STATEMENTS:
        assert_same_table(result, run_sql(SQL_STATEMENTS[name], folders[inputs]))
    if name in SORT_KEYS:
        assert result.equals(result.sort_by(SORT_KEYS[name]))
    if inputs == "sample":
        assert result.num_rows > 0


def test_only_workbook_file_count_approximate_and_ml_queries_lack_reference_sql():
    assert OFFLINE_QUERIES.keys() - SQL_STATEMENTS.keys() == {
        "raw_sales_load",
        "read_excel",
        "workbook_dropped_cells",
        "workbook_schema_inference",
        "warehouse_from_files",
        "sales_flat_extra_columns",
        "mart_restatement",
        "delivery_compaction",
        "stream_workbook_ingest",
        "approx_active_customers",
        "approx_amount_quantiles",
        "customer_segments",
        "customer_lapse_risk",
        "b2b_flag_imputation",
        "brand_sales_forecast",
        "brand_recommendations",
    }
