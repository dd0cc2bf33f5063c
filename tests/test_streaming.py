"""Tests for streaming jobs with varied batch boundaries and arrival orders, injecting write failures in the second batch."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

import pytest

from tallymart.operators.postal import PostalLookup
from tallymart.plans.workbook_store import WorkbookStore
from tallymart.queries import streams_sql
from tallymart.queries.inputs import InputReader
from tallymart.queries.loading import raw_sales_load
from tallymart.queries.streams import stream_workbook_ingest
from tallymart.schemas import (
    GOALS_SCHEMA,
    STAGED_SALES_SCHEMA,
    UPLOADS_SCHEMA,
    cast_decimals_to_double,
)
from tallymart.sources.landing import stream_folder
from tallymart.storage.keyed import KeyedTable
from tallymart.streaming.inbox import LandingZone, process_available
from tallymart.streaming.ingest import drop_resent, flatten_arrivals, ingest_workbooks
from tallymart.streaming.metrics import (
    track_daily_sales,
    track_goals,
    track_trailing,
    track_yearly_customers,
)
from tests.support.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.support.inputs import (
    generate_edge_case_sales,
    make_dataframe,
    make_goals,
    make_sale,
    make_upload_rows,
    write_edge_case_inputs,
)
from tests.support.postal import FakePostalService
from tests.support.stops import run_with_injected_failures
from tests.support.workbooks import build_workbook

START = datetime(2024, 6, 20)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


def process_batches(layer, job, *batches, schema=STAGED_SALES_SCHEMA) -> None:
    landing_zone = LandingZone(layer.spark, f"{layer.location}/inbox", schema)
    for batch_index, rows in enumerate(batches):
        landing_zone.deliver(make_dataframe(layer.spark, rows, schema))
        if batch_index == 1:
            assert (
                run_with_injected_failures(
                    lambda: process_available(job(landing_zone.stream()))
                )
                > 0
            )
        else:
            process_available(job(landing_zone.stream()))


def make_shuffled_batches() -> list[list[tuple]]:
    return [generate_edge_case_sales()[start::3] for start in range(3)]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            track_daily_sales, streams_sql.STREAM_DAILY_SALES, id="daily sales"
        ),
        pytest.param(
            track_trailing, streams_sql.STREAM_CUSTOMER_TRAILING, id="trailing"
        ),
        pytest.param(
            track_yearly_customers,
            streams_sql.STREAM_CUSTOMERS_PER_YEAR,
            id="yearly customers",
        ),
    ],
)
def test_metrics_do_not_depend_on_arrival_order(layer, awkward, job, sql):
    table = layer.table("t")
    expected = run_sql(sql, awkward)
    process_batches(layer, partial(job, table=table), *make_shuffled_batches())
    result_table = KeyedTable(table) if job is track_trailing else table
    assert_same_table(
        cast_decimals_to_double(
            result_table.read().select(*expected.column_names)
        ).toArrow(),
        expected,
    )


def test_each_sale_is_flattened_exactly_once(spark, layer, awkward):
    inputs = InputReader(spark, awkward)
    flat_table = layer.table("t")
    job = partial(
        flatten_arrivals,
        staged_goals=inputs.read("staged_goals"),
        postal=inputs.postal(),
        flat=flat_table,
    )
    process_batches(layer, job, *make_shuffled_batches())
    assert_same_table(
        flat_table.read().drop("batch_id").toArrow(),
        run_sql(streams_sql.STREAM_SALES_FLAT, awkward),
    )


def test_each_postal_code_is_looked_up_once_across_batches(spark, layer, tmp_path):
    fake_postal = FakePostalService(tmp_path)
    flat_table = layer.table("t")
    job = partial(
        flatten_arrivals,
        staged_goals=make_dataframe(spark, [], GOALS_SCHEMA),
        postal=PostalLookup(fake_postal.service),
        flat=flat_table,
    )
    for codes in (["00000010"], ["00000010", "00000020"]):
        process_batches(layer, job, [make_sale(zip_raw=code) for code in codes])
    assert (
        fake_postal.codes() == ["00000010", "00000020"]
        and flat_table.read().where("city IS NOT NULL").count() == 3
    )


def test_dropped_duplicate_resets_deduplication_window(layer):
    after_expiry = timedelta(days=90, microseconds=1)
    offsets = (timedelta(0), timedelta(30), timedelta(60), after_expiry)
    first, second, third, late = (
        make_sale(loaded_at=START + offset) for offset in offsets
    )
    batches = ([first, first], [first, second], [], [third, late], [late])
    process_batches(layer, partial(drop_resent, passed=layer.table("t")), *batches)
    assert collect_sorted_rows(layer.table("t").read(), "loaded_at") == [
        (START,),
        (START + after_expiry,),
    ]


def make_sale_loaded_on(day, brand, amount):
    return make_sale(brand_desc=brand, amount=amount, loaded_at=START + timedelta(day))


def test_alert_from_partial_load_is_retracted_and_replaced(spark, layer):
    alerts = layer.table("alerts")
    goals = make_goals(spark, ("A", 100, 2024))
    job = partial(
        track_goals, goals=goals, progress=layer.table("progress"), alerts=alerts
    )
    for day, amount, expected in (
        (0, 120, [(START, 120)]),
        (0, -50, []),
        (60, 40, [(START + timedelta(60), 110)]),
    ):
        process_batches(layer, job, [make_sale_loaded_on(day, "A", amount)])
        assert (
            collect_sorted_rows(alerts.read(), "reached_at", "volume_then") == expected
        )


def test_each_goal_raises_one_alert_that_returns_do_not_retract(spark, layer):
    goals = make_goals(spark, ("A", 100, 2024), ("B", 100, 2024), ("C", 100, 2024))
    progress = layer.table("progress")
    alerts = layer.table("alerts")
    process_batches(
        layer,
        partial(track_goals, goals=goals, progress=progress, alerts=alerts),
        [
            make_sale_loaded_on(0, "A", 60),
            make_sale_loaded_on(0, "B", 150),
            make_sale_loaded_on(0, "B", -60),
        ],
        [
            make_sale_loaded_on(1, "A", 40),
            make_sale_loaded_on(2, "A", -70),
            make_sale_loaded_on(2, "C", 100),
        ],
        [make_sale_loaded_on(2, "C", 5), make_sale_loaded_on(3, "A", 500)],
    )
    assert collect_sorted_rows(
        progress.read(), "brand_desc", "volume", "reached_at", "volume_then"
    ) == [
        ("A", 530, START + timedelta(1), 100),
        ("B", 90, None, None),
        ("C", 105, START + timedelta(2), 105),
    ]
    assert collect_sorted_rows(
        alerts.read(), "brand_desc", "volume_then", "alert_batch"
    ) == [("A", 100, 1), ("C", 105, 1)]


def test_keeps_latest_upload_per_file_name_regardless_of_arrival_order(layer):
    def make_workbook(*amounts):
        return build_workbook([["valor"], *([amount] for amount in amounts)])

    a_old, a_late, a_new, b_old, b_corrupt, c = make_upload_rows(
        [
            ("a", make_workbook(1, 1)),
            ("a", make_workbook(2)),
            ("a", make_workbook(3)),
            ("b", make_workbook(4)),
            ("b", b"made-up junk"),
            ("c", make_workbook(5)),
        ]
    )
    workbooks = WorkbookStore(layer)
    job = partial(ingest_workbooks, workbooks=workbooks)
    process_batches(
        layer,
        job,
        [a_old, b_old],
        [a_new, b_corrupt],
        [a_late, c],
        schema=UPLOADS_SCHEMA,
    )
    assert collect_sorted_rows(workbooks.sales(), "file_name", "amount") == [
        ("a", 3),
        ("c", 5),
    ]
    file_statuses = collect_sorted_rows(
        workbooks.files.read(), "file_name", "upload_id", "status"
    )
    assert file_statuses == [
        ("a", 3, "loaded"),
        ("b", 5, "rejected"),
        ("c", 6, "loaded"),
    ]
    workbooks.compact()
    assert layer.table("workbook_rows").read().count() == workbooks.sales().count() == 2


def test_workbooks_stream_in_from_a_real_folder(spark, layer, tmp_path):
    workbooks = WorkbookStore(layer)
    for day in (1, 2):
        (tmp_path / f"day {day}").mkdir()
        (tmp_path / f"day {day}" / "may sales.xlsx").write_bytes(
            build_workbook([["valor"], [day]])
        )
        process_available(
            ingest_workbooks(stream_folder(spark, str(tmp_path), "*.xlsx"), workbooks)
        )
    assert collect_sorted_rows(workbooks.sales(), "file_name", "amount") == [
        ("may sales.xlsx", 2)
    ]


def test_streaming_workbook_ingest_matches_batch_load(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected_sql = """
        SELECT file_name, upload_id, count(sheet_row) AS row_count, sum(amount)::DOUBLE AS amount
        FROM (SELECT file_name, max(upload_id) AS upload_id FROM sales_workbooks GROUP BY ALL)
        LEFT JOIN loaded USING (file_name) GROUP BY ALL"""
    actual = stream_workbook_ingest(spark, data_dir).drop("status").toArrow()
    assert_same_table(
        actual,
        run_sql(
            expected_sql, data_dir, loaded=raw_sales_load(spark, data_dir).toArrow()
        ),
    )
