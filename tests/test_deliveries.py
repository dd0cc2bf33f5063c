"""Tests that incremental jobs are idempotent: retrying after a crash at any write matches a single clean run."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from tallymart.operators.allocation import allocate_from_sales
from tallymart.operators.facts import enrich_sales_fact
from tallymart.operators.goals import find_changed_goals
from tallymart.operators.trailing import customer_trailing
from tallymart.plans.deliveries import backfill_flat, refresh_trailing, upsert_customers
from tallymart.plans.live_mart import IncrementalMart
from tallymart.plans.revisions import (
    apply_goal_uploads,
    reallocate,
    write_allocation,
    write_initial_goals,
)
from tallymart.schemas import (
    FACT_CUSTOMER_TRAILING_SCHEMA,
    POSTAL_LOOKUPS_SCHEMA,
    cast_decimals_to_double,
    create_empty_df,
)
from tests.support.compare import data_files, collect_sorted_rows
from tests.support.inputs import make_goals, make_sale, make_typed_sales, uploads
from tests.support.stops import run_with_injected_failures

EARLIER = datetime(2024, 6, 16)
LATER = datetime(2024, 9, 1)
HISTORY = [
    make_sale(customer_id=5),
    make_sale(customer_id=5, date_raw="2024-01-10", amount=70),
    make_sale(customer_id=None, zip_raw=None),
]
DELIVERY = [
    make_sale(customer_id=5, amount=1, loaded_at=LATER),
    make_sale(customer_id=5, date_raw="2024-08-31", amount=2, loaded_at=LATER),
    make_sale(customer_id=2, date_raw=None, loaded_at=LATER),
]


def crash_then_retry(job) -> None:
    assert run_with_injected_failures(job) > 0
    job()


def test_upsert_assigns_new_surrogate_keys_and_preserves_existing_ones(spark, layer):
    customers = upsert_customers(layer.table("t"), make_typed_sales(spark, HISTORY))
    files_before = data_files(layer.location)
    crash_then_retry(
        partial(upsert_customers, customers.table, make_typed_sales(spark, DELIVERY))
    )
    rows = collect_sorted_rows(
        customers.read(), "customer_id", "sk_customer", "last_loaded"
    )
    assert rows == [(None, 0, EARLIER), (2, 2, LATER), (5, 1, LATER)]
    assert (
        customers.table.read().count() == 4
        and files_before.items() < data_files(layer.location).items()
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, layer):
    mart = IncrementalMart(layer)
    goals_df = make_goals(spark, ("A", 100, 2024))
    mart.merge_sales(make_typed_sales(spark, HISTORY), goals_df, "history")
    january_path = layer.table("fact_sales").location + "/month=2024-01-01"
    files_before = data_files(january_path)
    crash_then_retry(
        partial(mart.merge_sales, make_typed_sales(spark, DELIVERY), goals_df, "new")
    )
    fact_df = enrich_sales_fact(mart.read("fact_sales"), mart)
    assert collect_sorted_rows(
        fact_df,
        "customer_id",
        "sk_customer",
        "date",
        "amount",
        "added_by",
        "changed_by",
    ) == [
        (None, 0, date(2024, 6, 15), 10, "history", "history"),
        (5, 1, date(2024, 1, 10), 70, "history", "history"),
        (5, 1, date(2024, 6, 15), 11, "history", "new"),
        (5, 1, date(2024, 8, 31), 2, "new", "new"),
    ]
    assert files_before and data_files(january_path) == files_before


def test_merge_handles_boundary_dates(spark, layer):
    sales_df = make_typed_sales(
        spark,
        [make_sale(date_raw=day) for day in ("0001-01-01", "10/10/1582", "9999-12-31")],
    )
    for delivery_id in ("first", "second"):
        IncrementalMart(layer).merge_sales(sales_df, make_goals(spark), delivery_id)
    merged_df = (
        IncrementalMart(layer).read("fact_sales").selectExpr("string(date)", "amount")
    )
    assert collect_sorted_rows(merged_df) == [
        ("0001-01-01", 20),
        ("1582-10-10", 20),
        ("9999-12-31", 20),
    ]


def test_trailing_metrics_refresh_matches_full_rebuild(spark, layer):
    history = [*HISTORY, make_sale(customer_id=9)]
    trailing = refresh_trailing(
        layer.table("t"), make_typed_sales(spark, history), "history"
    )
    files_before = data_files(layer.location)
    crash_then_retry(
        partial(
            refresh_trailing, trailing.table, make_typed_sales(spark, DELIVERY), "new"
        )
    )
    rebuilt_df = customer_trailing(make_typed_sales(spark, history + DELIVERY))
    assert collect_sorted_rows(
        trailing.read(), *FACT_CUSTOMER_TRAILING_SCHEMA
    ) == collect_sorted_rows(rebuilt_df)
    assert collect_sorted_rows(trailing.latest_rows(), "customer_id") == [(2,), (5,)]
    assert files_before.items() < data_files(layer.location).items()


def test_backfill_does_not_rewrite_existing_files(spark, layer):
    addresses_df = create_empty_df(spark, POSTAL_LOOKUPS_SCHEMA)
    backfill = partial(
        backfill_flat, layer.table("t"), goals=make_goals(spark), addresses=addresses_df
    )
    table = backfill(make_typed_sales(spark, HISTORY), delivery_id="history")
    files_before = data_files(layer.location)
    backfill(make_typed_sales(spark, DELIVERY), delivery_id="2024/09 new")
    assert table.read().count() == 6
    assert files_before.items() < data_files(layer.location).items()
    crash_then_retry(
        partial(backfill, make_typed_sales(spark, DELIVERY), delivery_id="2024/10 new")
    )
    assert table.read().count() == 9


def test_goal_uploads_are_idempotent_and_record_rejected_lines(spark, layer):
    table = write_initial_goals(
        layer.table("goals"), make_goals(spark, ("A", 1, 2024), ("B", 1, 2024))
    )
    header = "Marca;Meta;Ano\n"
    first_batch_df = uploads(
        spark,
        ("a.csv", header + "A;2;2024\nC;x;2024"),
        ("a.csv", header + "A;2.0;2024\nC;5;2024"),
    )
    crash_then_retry(partial(apply_goal_uploads, table, first_batch_df))
    apply_goal_uploads(
        table, uploads(spark, ("b.csv", header + "A;1;2024"), first_id=3)
    )
    apply_goal_uploads(table, first_batch_df)
    revised_goals = collect_sorted_rows(table.read().drop("exact_goal"))
    assert revised_goals == [
        ("A", 2024, 1, 1, 3, 2),
        ("B", 2024, 1, 1, None, 0),
        ("C", 2024, 5, None, 2, 1),
    ]
    rejected_df = layer.table("goals_rejected_lines").read()
    assert collect_sorted_rows(rejected_df, "upload_id", "line_number", "verdict") == [
        (1, 3, "bad_goal")
    ]


def test_reallocating_updated_added_and_deleted_goals_matches_full_rebuild(
    spark, layer
):
    sales_df = make_typed_sales(
        spark,
        [
            make_sale(brand_desc=brand, customer_id=n, amount=n)
            for brand in "ABCD"
            for n in (1, 2)
        ],
    )
    old_goals_df = make_goals(spark, ("A", 10, 2024), ("B", 10, 2024), ("C", 10, 2024))
    new_goals_df = make_goals(spark, ("A", 10, 2024), ("B", 20, 2024), ("D", 30, 2024))
    table = write_allocation(layer.table("t"), sales_df, old_goals_df)
    assert collect_sorted_rows(
        find_changed_goals(old_goals_df, new_goals_df), "brand_desc", "goal"
    ) == [("B", 20), ("C", None), ("D", 30)]
    crash_then_retry(
        partial(
            reallocate, table, sales_df, find_changed_goals(old_goals_df, new_goals_df)
        )
    )
    rebuilt_df = cast_decimals_to_double(allocate_from_sales(sales_df, new_goals_df))
    assert collect_sorted_rows(
        table.read(), *rebuilt_df.columns
    ) == collect_sorted_rows(rebuilt_df)


def test_reallocation_uses_stored_shares_and_leaves_other_goals_unchanged(spark, layer):
    sales_df = make_typed_sales(
        spark,
        [
            make_sale(brand_desc=brand, customer_id=n, amount=n)
            for brand in "AB"
            for n in (1, 2)
        ],
    )
    table = write_allocation(
        layer.table("t"), sales_df, make_goals(spark, ("A", 10, 2024), ("B", 10, 2024))
    )
    files_before = data_files(table.location)
    reallocate(table, sales_df.limit(0), make_goals(spark, ("B", 200, 2024)))
    allocations = collect_sorted_rows(table.read(), "brand_desc", "customer_goal")
    assert allocations == [("A", 3.33), ("A", 6.67), ("B", 66.67), ("B", 133.33)]
    assert len(files_before.items() & data_files(table.location).items()) == 1
