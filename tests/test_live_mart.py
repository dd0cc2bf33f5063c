"""Tests that an incrementally updated mart matches a full rebuild, including after crash recovery."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest

from tallymart.operators.allocation import allocate_from_sales
from tallymart.operators.dimensions import BRAND, CUSTOMER
from tallymart.operators.facts import join_dimensions, denormalize_sales_fact
from tallymart.operators.postal import PostalLookup
from tallymart.operators.trailing import customer_trailing
from tallymart.plans.live_mart import IncrementalMart
from tallymart.plans.raw import load_sales
from tallymart.plans.workbook_store import WorkbookStore
from tallymart.queries.inputs import InputReader
from tallymart.queries.inputs_sql import DIMENSION_COLUMNS, COMMON_CTES
from tallymart.queries.upkeep import delivery_compaction, mart_restatement
from tallymart.schemas import FACT_CUSTOMER_TRAILING_SCHEMA, cast_decimals_to_double
from tests.support.compare import data_files, collect_sorted_rows, run_sql
from tests.support.inputs import (
    make_goals,
    make_sale,
    make_typed_sales,
    make_upload_rows,
    uploads,
    write_inputs,
)
from tests.support.postal import FakePostalService
from tests.support.stops import StagedCrash, crash_after_write
from tests.support.workbooks import build_workbook


def crash_then_resume(job, *crash_points: int) -> None:
    for write_number in crash_points:
        with pytest.raises(StagedCrash), crash_after_write(write_number):
            job()
    job()


def assert_derived_facts_match_rebuild(mart, sales, goals) -> None:
    assert collect_sorted_rows(
        mart.read("fact_customer_trailing"), *FACT_CUSTOMER_TRAILING_SCHEMA
    ) == collect_sorted_rows(customer_trailing(sales))
    rebuilt = cast_decimals_to_double(allocate_from_sales(sales, goals))
    stored = join_dimensions(mart.read("fact_goal_allocation"), mart, (CUSTOMER, BRAND))
    assert collect_sorted_rows(stored, *rebuilt.columns) == collect_sorted_rows(rebuilt)


def build_sales_workbook(*sales: tuple) -> bytes:
    return build_workbook(
        [
            ["Código do Cliente", "data doc", "valor", "brand desc"],
            *((*row, "A") for row in sales),
        ]
    )


def test_deliveries_across_year_boundary_add_goals_dates_and_addresses(
    spark, layer, tmp_path
):
    mart = IncrementalMart(layer)
    fake_postal = FakePostalService(tmp_path)
    first_delivery = [
        make_sale(date_raw="2024-12-30"),
        make_sale(date_raw="2025-01-02", amount=30),
    ]
    second_delivery = [
        make_sale(customer_id=0, zip_raw="00000020", date_raw=day)
        for day in ("2025-02-03", "2033-01-01")
    ]
    mart.merge_delivery(
        make_typed_sales(spark, first_delivery),
        make_goals(spark, ("A", 100, 2024)),
        PostalLookup(fake_postal.service),
        "1",
    )
    goals = make_goals(spark, ("A", 100, 2024), ("A", 200, 2025))
    merge = partial(
        mart.merge_delivery,
        make_typed_sales(spark, second_delivery),
        goals,
        PostalLookup(fake_postal.service),
        "2",
    )
    crash_then_resume(merge, 9)

    assert collect_sorted_rows(
        denormalize_sales_fact(mart.read("fact_sales"), mart),
        "year_month",
        "zip_code",
        "goal",
        "amount",
    ) == [
        ("2024-12", "01310100", 100, 10),
        ("2025-01", "01310100", 200, 30),
        ("2025-02", "00000020", 200, 10),
        ("2033-01", "00000020", 0, 10),
    ]
    assert collect_sorted_rows(
        mart.read("dim_customer"), "customer_id", "sk_customer"
    ) == [(0, 1), (1, 0)]
    assert fake_postal.codes() == [
        code
        for (code,) in collect_sorted_rows(
            mart.read("dim_address").where("state != 'N/A'"), "zip_code"
        )
    ]
    assert_derived_facts_match_rebuild(
        mart, make_typed_sales(spark, first_delivery + second_delivery), goals
    )


def test_reload_inserts_updates_and_deletes_goals_without_reusing_surrogate_keys(
    spark, layer
):
    rows = [
        make_sale(brand_desc=brand, date_raw=f"2024-0{month}-01")
        for month, brand in enumerate("ABCD", start=1)
    ]
    mart = IncrementalMart(layer)
    sales = make_typed_sales(spark, rows)
    mart.merge_sales(
        sales,
        make_goals(spark, ("A", 10, 2024), ("B", 10, 2024), ("C", 10, 2024)),
        "all",
    )
    mart.allocate(sales)
    unchanged_partitions = [
        f"{layer.location}/fact_sales/month=2024-02-01",
        f"{layer.location}/fact_goal_allocation/sk_goal=0",
    ]
    files_before = list(map(data_files, unchanged_partitions))

    with pytest.raises(StagedCrash), crash_after_write(2):
        mart.reload_goals(make_goals(spark, ("A", 10, 2024), ("B", 15, 2024)))
    goals = make_goals(spark, ("A", 10, 2024), ("B", 20, 2024), ("D", 30, 2024))
    crash_then_resume(partial(mart.reload_goals, goals), 4)

    assert collect_sorted_rows(mart.read("dim_goal"), "sk_goal", "goal") == [
        (-1, 0),
        (0, 10),
        (1, 20),
        (3, 30),
    ]
    assert [
        key
        for _, key in collect_sorted_rows(mart.read("fact_sales"), "date", "sk_goal")
    ] == [0, 1, -1, 3]
    assert collect_sorted_rows(
        mart.read("fact_goal_allocation"), "sk_goal", "customer_goal"
    ) == [(0, 10), (1, 20), (3, 30)]
    assert (
        all(files_before)
        and list(map(data_files, unchanged_partitions)) == files_before
    )


def test_restatement_retracts_sales_exactly_once_from_all_three_fact_tables(
    spark, layer
):
    mart = IncrementalMart(layer)
    goals = make_goals(spark, ("A", 100, 2023), ("A", 100, 2024))
    expected_sales = [(1, "2023-01-05", 7), (3, "2023-02-05", 21)]
    initial_files = [
        ("a", build_sales_workbook((1, "2024-06-01", 5), (2, "2024-06-01", 5))),
        ("b", build_sales_workbook(expected_sales[0])),
    ]
    mart.restate(uploads(spark, *initial_files), goals)
    corrected_uploads = uploads(
        spark,
        *initial_files,
        ("a", b"made-up junk"),
        ("c", build_sales_workbook(expected_sales[1])),
    )
    crash_then_resume(partial(mart.restate, corrected_uploads, goals), 7)

    assert collect_sorted_rows(mart.read("fact_sales"), "date", "amount") == [
        (date(2023, 1, 5), 7),
        (date(2023, 2, 5), 21),
    ]
    assert collect_sorted_rows(
        WorkbookStore(layer).files.read().where("reason IS NOT NULL"), "file_name"
    ) == [("a",)]
    null_fields = dict.fromkeys(["zip_raw", "brand_id", "b2b_status"])
    rows = [
        make_sale(customer_id=customer, date_raw=day, amount=amount, **null_fields)
        for customer, day, amount in expected_sales
    ]
    assert_derived_facts_match_rebuild(mart, make_typed_sales(spark, rows), goals)


def test_restatement_deletes_rows_without_sales_but_keeps_net_zero_rows(
    spark, tmp_path
):
    def build_single_day_workbook(*sales):
        return build_sales_workbook(
            *((customer, "2024-06-01", amount) for customer, amount in sales)
        )

    files = [
        ("a", build_single_day_workbook((1, 5), (2, 5), (3, 5), (4, 5), (5, None))),
        ("b", build_single_day_workbook((3, None))),
        ("a", build_single_day_workbook((1, 5), (2, 5), (2, -5), (5, 0), (6, 1))),
    ]
    changes = mart_restatement(
        spark, write_inputs(tmp_path, {"sales_workbooks": make_upload_rows(files)})
    )
    assert collect_sorted_rows(
        changes, "customer_id", "action", "amount_before", "amount_after"
    ) == [
        (2, "updated", 5, 0),
        (3, "updated", 5, None),
        (4, "deleted", 5, None),
        (5, "updated", None, 0),
        (6, "inserted", None, 1),
    ]


def test_sample_restatement_matches_diff_of_full_rebuilds(spark, layer, data_root):
    data_dir = f"{data_root}/sf0.01"
    workbooks = InputReader(spark, data_dir).read("sales_workbooks")

    def rebuild_fact_amounts(files) -> dict[tuple, float | None]:
        sales = (
            load_sales(layer, files)
            .read()
            .selectExpr("*", "TIMESTAMP_NTZ '2025-01-01' AS loaded_at")
            .toArrow()
        )
        fact = run_sql(
            f"{COMMON_CTES} SELECT date, {DIMENSION_COLUMNS}, amount::DOUBLE FROM fact",
            data_dir,
            staged_sales=sales,
        )
        return {row[:-1]: row[-1] for row in zip(*fact.to_pydict().values())}

    before = rebuild_fact_amounts(
        workbooks.withColumn("upload_id", -workbooks.upload_id)
    )
    after = rebuild_fact_amounts(workbooks)
    expected = {
        (
            *key,
            (
                "deleted"
                if key not in after
                else "updated" if key in before else "inserted"
            ),
        )
        + (before.get(key), after.get(key))
        for key, _ in before.items() ^ after.items()
    }
    changes = collect_sorted_rows(mart_restatement(spark, data_dir))
    assert expected and len(changes) == len(expected) and set(changes) == expected


def test_compacted_tables_contain_each_sale_and_customer_exactly_once(spark, tmp_path):
    load_times = [datetime(2025, month, 5) for month in (5, 6, 7)]
    sales = [
        *(make_sale(loaded_at=load_time) for load_time in load_times),
        make_sale(customer_id=2, date_raw=None, loaded_at=load_times[0]),
    ]
    partition_stats = delivery_compaction(
        spark, write_inputs(tmp_path, {"staged_sales": sales})
    )
    assert collect_sorted_rows(partition_stats.drop("bytes_after")) == [
        ("fact_customer_trailing", None, 2, 10, 3, 1),
        ("sales_flat", None, 1, 10, 1, 1),
        ("sales_flat", date(2024, 6, 1), 3, 30, 3, 1),
    ]
