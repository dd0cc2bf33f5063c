"""Tests that jobs avoid unnecessary scans, shuffles and sorts, even when dimensions are too large to broadcast."""

from __future__ import annotations

from datetime import datetime, timedelta

from tallymart.operators.cleaning import denormalize_sales
from tallymart.operators.facts import (
    enrich_sales_fact,
    build_sales_fact,
    denormalize_sales_fact,
)
from tallymart.operators.postal import PostalLookup
from tallymart.plans.deliveries import backfill_flat
from tallymart.plans.live_mart import IncrementalMart
from tallymart.plans.mart import DIMENSIONS, SALES_STAR_TABLES, Mart
from tallymart.reports.sales import match_returns, compute_revenue_bridge
from tallymart.runtime import ROWS_PER_TASK_SETTING, materialize
from tallymart.schemas import STAGED_SALES_SCHEMA
from tallymart.storage.merging import MergeTable
from tallymart.storage.tables import Layer
from tallymart.streaming.inbox import LandingZone, process_available
from tallymart.streaming.ingest import drop_resent
from tests.support.compare import data_files, collect_sorted_rows
from tests.support.effort import (
    with_row_counter,
    recorded_writes,
    find_operators,
    session_with_broadcast_limit,
)
from tests.support.inputs import make_dataframe, make_goals, make_sale, make_typed_sales
from tests.support.postal import FakePostalService

# At this limit, the customers are too large to broadcast, while the brands, materials and goals still fit.
BROADCAST_LIMIT = 1000
CUSTOMERS = range(40)

# At this limit, the address lookups below can only be broadcast when packed.
ADDRESS_BROADCAST_LIMIT = 600_000


def make_address_lookups(session):
    """Build synthetic address lookups for every 5,000th postal code."""
    return session.range(20_000).selectExpr(
        "lpad(id * 5000, 8, '0') AS zip_code",
        "'City ' || nullif(id % 7, 0) AS city",
        "'S' || id % 2 AS state",
        "if(id = 2, 'error', 'ok') AS status",
    )


def build_small_mart(session) -> Mart:
    rows = [
        make_sale(customer_id=customer, date_raw=f"202{customer % 2}-01-01")
        for customer in CUSTOMERS
    ]
    flat_df = make_typed_sales(session, rows).selectExpr(
        "*", "'City 1' AS city", "'S1' AS state"
    )
    return Mart(Layer.scratch(session)).build(
        flat_df, make_goals(session, ("A", 1, 2021)), (*DIMENSIONS, "fact_sales")
    )


def test_delivery_is_scanned_at_most_six_times_for_all_nine_tables(spark, tmp_path):
    session = session_with_broadcast_limit(spark, BROADCAST_LIMIT)
    sales_df, rows_read = with_row_counter(
        make_typed_sales(
            session, [make_sale(customer_id=customer) for customer in CUSTOMERS]
        )
    )
    mart = IncrementalMart(Layer.scratch(session))
    postal_lookup = PostalLookup(FakePostalService(tmp_path).service)
    mart.merge_delivery(
        sales_df, make_goals(session, ("A", 80, 2024)), postal_lookup, "first"
    )
    assert rows_read.value <= 6 * len(CUSTOMERS)
    assert collect_sorted_rows(
        mart.read("fact_goal_allocation"), "sk_customer", "customer_goal"
    ) == [(key, 2) for key in CUSTOMERS]


def test_compaction_avoids_shuffle_and_uses_one_task_per_output_file(spark, layer):
    df = spark.range(30).selectExpr("id", "int(id % 3) AS part")
    table = layer.table("t").create(dict(df.dtypes), ["part"]).append(df).append(df)
    conf_before = spark.conf.getAll
    with recorded_writes() as writes:
        MergeTable(table).compact()
    assert writes["t"] and not any(
        find_operators(written_df, "Exchange")
        for dfs in writes.values()
        for written_df in dfs
    )
    task_ids = sorted(
        path.rpartition("/")[2].split("-")[1] for path in data_files(table.location)
    )
    assert task_ids == ["00000", "00001", "00002"]
    assert (
        collect_sorted_rows(table.read()) == collect_sorted_rows(df.union(df))
        and spark.conf.getAll == conf_before
    )


def test_customer_join_and_sales_aggregation_share_one_shuffle(spark):
    session = session_with_broadcast_limit(spark, BROADCAST_LIMIT)
    natural_keys = [
        (customer, code) for customer in (None, *CUSTOMERS) for code in (None, "", "0")
    ]
    rows = [
        make_sale(customer_id=customer, zip_raw=code)
        for customer, code in natural_keys * 2
    ]
    hot_key_rows = [
        make_sale(customer_id=99, zip_raw=None, date_raw=f"{i % 25 + 1}/1/2024")
        for i in range(100)
    ]
    sales_df = make_typed_sales(session, rows + hot_key_rows)
    mart = Mart(Layer.scratch(session)).build(
        sales_df, make_goals(session, ("A", 1, 2024)), only=SALES_STAR_TABLES
    )
    expected = [(*key, 20) for key in natural_keys] + [(99, None, 40)] * 25
    for dimensions in (mart, Mart(mart.layer)):
        fact_df = build_sales_fact(sales_df, dimensions)
        assert sum(
            "sk_material" in node for node in find_operators(fact_df, "Exchange")
        ) == 1 and not find_operators(fact_df, "Sort")
        assert (
            collect_sorted_rows(
                enrich_sales_fact(fact_df, mart), "customer_id", "zip_code", "amount"
            )
            == expected
        )


def test_sales_are_not_shuffled_when_packed_addresses_can_be_broadcast(spark):
    session = session_with_broadcast_limit(spark, ADDRESS_BROADCAST_LIMIT)
    null_address = (None, None)
    expected_by_zip = {
        None: null_address,
        "": null_address,
        "00000000": (None, "S0"),
        "000005000": null_address,
        "00005000": ("City 1", "S1"),
        "00005001": null_address,
        "00010000": null_address,
        "5000": null_address,
        "99990000": ("City 6", "S0"),
        "99999999": null_address,
    }
    sales_df = make_typed_sales(
        session, [make_sale(zip_raw=code) for code in expected_by_zip]
    )
    goals_df = make_goals(session, ("A", 1, 2024))
    flat_df = denormalize_sales(sales_df, goals_df, make_address_lookups(session))
    assert not any("amount" in node for node in find_operators(flat_df, "Exchange"))
    assert collect_sorted_rows(flat_df, "zip_code", "city", "state") == [
        (code, *address) for code, address in expected_by_zip.items()
    ]

    with_short_code_df = make_address_lookups(session).union(
        session.sql("SELECT '5000', 'Short', 'S9', 'ok'")
    )
    assert collect_sorted_rows(
        denormalize_sales(sales_df, goals_df, with_short_code_df).where("state = 'S9'"),
        "zip_code",
    ) == [("5000",)]


def test_wide_export_avoids_shuffle(spark, layer):
    mart = build_small_mart(spark)
    with recorded_writes() as writes:
        mart.export_wide_fact(layer.table("export"))
        export_df = mart.export_wide_fact(layer.table("export"))
    assert [
        find_operators(written_df, "Exchange") for written_df in writes["export"]
    ] == [[], []]
    assert collect_sorted_rows(export_df, "customer_id", "year", "amount") == [
        (key, 2020 + key % 2, 10) for key in CUSTOMERS
    ]
    assert {path.split("/")[-2] for path in export_df.inputFiles()} == {
        "year=2020",
        "year=2021",
    }


def test_replace_groups_does_not_shuffle_retained_rows_or_scan_replaced_partitions(
    spark, layer
):
    df = spark.range(30).selectExpr(
        "id", "0 AS value", "int(nullif(id % 3, 2)) AS part"
    )
    table = MergeTable(layer.table("t").create(dict(df.dtypes), ["part"]).append(df))
    updates_df = df.where("id < 3").selectExpr("id", "1 AS value", "part")
    with recorded_writes() as writes:
        table.replace_groups(updates_df.select("part", "id"), updates_df)
        assert [
            find_operators(written_df, "Exchange") for written_df in writes["t"]
        ] == [[]]
        assert collect_sorted_rows(table.read(), "id", "value") == [
            (i, int(i < 3)) for i in range(30)
        ]

        table.replace_groups(
            updates_df.where("id > 0").select("part"), updates_df.where("id = 1")
        )
        assert not writes["t_staging"][-1].inputFiles()
    assert collect_sorted_rows(table.read(), "id") == [
        (i,) for i in range(30) if i % 3 == 0 or i == 1
    ]


def test_resent_sales_are_deduplicated_without_checkpointing_the_batch(
    spark, layer, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    landing_zone = LandingZone(spark, f"{layer.location}/inbox", STAGED_SALES_SCHEMA)
    sink_table = layer.table("passed")
    load_times = [datetime(2024, 1, 1) + timedelta(days) for days in (0, 20, 50, 81)]
    unique_sales = [
        make_sale(customer_id=customer, loaded_at=load_times[0])
        for customer in range(100, 200)
    ]
    for rows in (
        unique_sales + [make_sale(loaded_at=ts) for ts in load_times[:2] * 50],
        [make_sale(loaded_at=ts) for ts in load_times[2:]],
    ):
        landing_zone.deliver(make_dataframe(spark, rows, STAGED_SALES_SCHEMA))
        process_available(drop_resent(landing_zone.stream(), sink_table))
    expected = [
        (1, load_times[0]),
        (1, load_times[3]),
        *((customer, load_times[0]) for customer in range(100, 200)),
    ]
    assert (
        collect_sorted_rows(sink_table.read(), "customer_id", "loaded_at") == expected
    )


def test_backfill_shuffles_sales_once_without_sorting(spark, monkeypatch):
    session = session_with_broadcast_limit(spark, ADDRESS_BROADCAST_LIMIT)
    insert_plans = []
    original_sql = session.sql

    def explain_and_run(statement, *args, **kwargs):
        if statement.startswith("INSERT"):
            insert_plans.append(
                original_sql(f"EXPLAIN {statement}", *args, **kwargs).first()[0]
            )
        return original_sql(statement, *args, **kwargs)

    monkeypatch.setattr(session, "sql", explain_and_run)
    sales_df = make_typed_sales(
        session,
        [
            make_sale(zip_raw="00005000", date_raw=day)
            for day in ("2024-01-05", "2024-02-05", None)
        ],
    )
    table = Layer.scratch(session).table("flat")
    goals_df = materialize(make_goals(session, ("A", 1, 2024)))
    backfill_flat(table, sales_df, goals_df, make_address_lookups(session), "first")
    assert [
        (plan.count("- Exchange "), plan.count("- Sort ")) for plan in insert_plans
    ] == [(1, 0)]
    assert collect_sorted_rows(table.portions(), "files", "rows") == [(1, 1)] * 3
    assert collect_sorted_rows(table.read(), "state") == [("S1",)] * 3


def test_fact_joins_large_dimensions_without_sorting(spark):
    mart = build_small_mart(session_with_broadcast_limit(spark, BROADCAST_LIMIT))
    wide_df = denormalize_sales_fact(mart.read("fact_sales"), mart)
    # The customer and calendar dimensions exceed the broadcast limit, so each side of both joins is shuffled once.
    assert [
        "REPARTITION_BY_NUM" in node for node in find_operators(wide_df, "Exchange")
    ] == [True] * 4 and not find_operators(wide_df, "Sort")
    assert collect_sorted_rows(wide_df, "customer_id", "state", "goal", "amount") == [
        (key, "S1", key % 2, 10) for key in CUSTOMERS
    ]


def test_match_returns_scales_shuffle_partitions_with_row_count(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "4")
    transactions = [
        ("2024-01-01", 10),
        ("2024-01-04", -7),
        ("2024-01-09", 50),
        ("2024-01-04", -7),
    ]
    rows = [
        make_sale(customer_id=customer, date_raw=day, amount=amount)
        for day, amount in transactions
        for customer in CUSTOMERS
    ]
    matched_df = match_returns(make_typed_sales(session, rows))
    assert [", 40), " in node for node in find_operators(matched_df, "Exchange")] == [
        True,
        True,
    ]
    expected = [(customer, 14, 3, True) for customer in CUSTOMERS]
    assert (
        collect_sorted_rows(
            matched_df, "customer_id", "returned", "days_kept", "exceeds_purchases"
        )
        == expected
    )


def test_revenue_bridge_scales_shuffle_partitions_with_row_count(spark, monkeypatch):
    session, materialized_dfs = spark.newSession(), []
    session.conf.set(ROWS_PER_TASK_SETTING, "3")
    monkeypatch.setattr(
        "tallymart.reports.sales.materialize",
        lambda df: materialized_dfs.append(df) or df,
    )
    days = ["2024-01-01", "2023-01-01", "2024-05-01"]
    rows = [
        make_sale(customer_id=customer, date_raw=day)
        for day in days
        for customer in CUSTOMERS
    ]
    bridge_df = compute_revenue_bridge(make_typed_sales(session, rows))
    assert [
        ", 40), " in node
        for node in find_operators(materialized_dfs[0], "Exchange")
        if "customer_id" in node
    ] == [True, True]
    assert collect_sorted_rows(bridge_df, "year", "gained", "grown", "volume") == [
        (2023, 400, 0, 400),
        (2024, 0, 400, 800),
    ]
