"""Tests for reports on small sales datasets, with expected rows calculated by hand from each report's requirements."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pytest import approx

from tallymart.operators.allocation import (
    allocate_from_sales,
    allocate_to_states,
    balance_goals,
)
from tallymart.operators.cleaning import denormalize_sales
from tallymart.operators.dimensions import BRAND, CUSTOMER
from tallymart.operators.repair import REPAIRED_COLUMNS, repair_sales
from tallymart.operators.trailing import flag_trailing_windows, trailing_by_month
from tallymart.plans.mart import DIMENSIONS, Mart
from tallymart.plans.report_feed import refresh_report_feed
from tallymart.queries.star import dim_goal
from tallymart.reports import customers, goals, quality, repairs
from tallymart.reports import sales as sales_reports
from tallymart.schemas import POSTAL_LOOKUPS_SCHEMA, STAGED_SALES_SCHEMA
from tallymart.storage.tables import Layer
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import (
    make_dataframe,
    make_goals,
    make_sale,
    make_typed_sales,
    write_inputs,
)

NORTH, SOUTH = "10000000", "20000000"


@pytest.fixture
def sold(spark):
    """Return a factory that builds a typed sales DataFrame from space-separated column names and rows of values."""
    return lambda columns, *rows: make_typed_sales(
        spark, [make_sale(**dict(zip(columns.split(), row))) for row in rows]
    )


@pytest.fixture
def addresses(spark):
    return make_dataframe(
        spark,
        [(NORTH, "Alto", "NN", "ok"), (SOUTH, "Baixo", "SS", "ok")],
        POSTAL_LOOKUPS_SCHEMA,
    )


def test_revenue_bridge_includes_brand_with_all_customers_churned(sold):
    rows_2023 = [("A", customer, "2023-05-01", 10) for customer in (1, 2, 3)]
    rows_2024 = [
        ("A", customer, "2024-05-01", amount)
        for customer, amount in ((1, 15), (2, 8), (4, 7))
    ]
    sales = sold(
        "brand_desc customer_id date_raw amount",
        *rows_2023,
        *rows_2024,
        ("B", 1, "2023-05-01", 40),
    )
    assert collect_sorted_rows(sales_reports.compute_revenue_bridge(sales)) == [
        ("A", 2023, 0, 30, 0, 0, 0, 30),
        ("A", 2024, 30, 7, 5, -2, -10, 30),
        ("B", 2023, 0, 40, 0, 0, 0, 40),
        ("B", 2024, 40, 0, 0, 0, -40, 0),
    ]


def test_returns_are_matched_to_latest_purchase(sold):
    rows = [
        ("2024-01-01", -1),
        ("2024-01-05", 10),
        ("2024-01-20", 5),
        ("2024-01-23", -4),
        ("2024-02-01", -11),
    ]
    matched = sales_reports.match_returns(sold("date_raw amount", *rows))
    actual = collect_sorted_rows(matched, "returned", "days_kept", "exceeds_purchases")
    assert actual == [(1, None, True), (4, 3, False), (11, 12, True)]


def test_date_repairs_suggest_matching_rule_for_malformed_dates(sold):
    march_5 = date(2024, 3, 5)
    expected = [
        (" 5/3/2024", "outer_space", march_5),
        ("2024-03-05 10:00", "time_suffix", march_5),
        ("2024-3-5", "unpadded", march_5),
        ("3/25/2024", "month_first", date(2024, 3, 25)),
        ("31/2/2024", None, None),
        ("45356", "serial_number", march_5),
        ("5/3/24", "short_year", march_5),
    ]
    sales = sold("date_raw", *expected, ["5/3/2024"], [None])
    assert (
        collect_sorted_rows(
            repairs.suggest_date_repairs(sales), "date_raw", "rule", "suggested_date"
        )
        == expected
    )


def test_postal_code_repairs_suggest_last_valid_code_as_of_sale_date(sold):
    rows = [
        ("2024-01-01", None),
        ("2024-01-02", NORTH),
        ("2024-01-03", "12"),
        ("2024-01-04", SOUTH),
    ]
    suggestions = repairs.suggest_postal_code_repairs(sold("date_raw zip_raw", *rows))
    assert collect_sorted_rows(suggestions, "suggested_code", "last_used") == [
        (None, None),
        (NORTH, date(2024, 1, 2)),
    ]


def test_repair_sales_imputes_most_frequent_value_and_lists_changed_columns(sold):
    sale_date = date(2024, 3, 5)
    valid_row = (7, "5/3/2024", 1, "Ébano", "can", "350")
    rows = [
        valid_row,
        valid_row,
        (7, "5/3/24", None, "N/A", "", "big"),
        (8, None, 2, "ÉBANO ", "keg", "9"),
    ]
    rows += [
        (8, "?", 2, None, "box", "10"),
        (8, "?", 2, "", None, None),
        (None, None, None, "N/A", "", None),
    ]
    columns = "customer_id material_id date_raw brand_id brand_desc material_type material_packaging"
    repaired = repair_sales(
        sold(columns, *((customer, *row) for customer, row in enumerate(rows)))
    )
    assert collect_sorted_rows(
        repaired, "customer_id", *REPAIRED_COLUMNS, "staged_brand_desc", "repairs"
    )[1:] == [
        (1, sale_date, 1, "Ébano", "can", 350, "Ébano", ""),
        (
            2,
            sale_date,
            1,
            "Ébano",
            "can",
            350,
            "N/A",
            "sale_date,brand_id,brand_desc,material_type,packaging",
        ),
        (3, None, 2, "Ébano", "keg", 9, "ÉBANO ", "brand_desc"),
        (4, None, 2, "Ébano", "box", 10, None, "brand_desc"),
        (5, None, 2, "Ébano", "box", 9, "", "brand_desc,material_type,packaging"),
        (6, None, None, "N/A", "", None, "N/A", ""),
    ]


def test_year_end_projection_uses_prior_year_seasonality(spark, sold):
    sales = sold(
        "date_raw amount",
        ("2023-03-01", 25),
        ("2023-12-30", 75),
        ("2024-03-01", 50),
        ("2024-12-25", 999),
    )
    projected = goals.project_year_end(
        sales, make_goals(spark, ("A", 250, 2024)), date(2024, 12, 21)
    )
    assert collect_sorted_rows(projected) == [("A", 2024, 250, 50, 200, 0.8, 20)]


def test_attainment_includes_goals_without_sales_and_sales_without_goals(spark, sold):
    brand_goals = make_goals(
        spark, ("A", 10, 2024), ("B", "10.0000000000000000001", 2024), ("D", 5, 2024)
    )
    attainment = goals.compute_brand_attainment(sold("brand_desc", *"ABC"), brand_goals)
    assert collect_sorted_rows(attainment, "brand_desc", "attainment", "status") == [
        ("A", 1, "met"),
        ("B", 1, "missed"),
        ("C", None, "no_goal"),
        ("D", 0, "no_sales"),
    ]


def test_dim_goal_preserves_nineteen_decimal_places(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, {"staged_goals": [("A", "0.0000001234567891234", "2024")]}
    )
    assert collect_sorted_rows(dim_goal(spark, input_dir))[0] == (
        "A",
        1.234567891234e-07,
        2024,
        0,
    )


def test_customer_goals_are_allocated_by_prior_year_sales(spark, sold):
    rows = [(1, "2023-05-01", 30), (2, "2023-05-01", 10), (3, "2023-05-01", -5)]
    rows += [(1, "2024-05-01", 75), (4, "2024-05-01", 9)]
    attainment = goals.compute_customer_attainment(
        sold("customer_id date_raw amount", *rows), make_goals(spark, ("A", 200, 2024))
    )
    assert collect_sorted_rows(
        attainment, "customer_id", "customer_goal", "attainment"
    ) == [(1, 150, 0.5), (2, 50, 0)]


def test_goal_pacing_accounts_for_leap_year(spark, sold):
    pacing = goals.compute_goal_pacing(
        sold("date_raw amount", ("2024-02-10", 30)), make_goals(spark, ("A", 366, 2024))
    )
    months = collect_sorted_rows(pacing, "month", "ytd_amount", "ytd_goal", "pace")
    assert len(months) == 12 and months[:2] == [
        (1, 0, approx(31), 0),
        (2, 30, approx(60), approx(0.5)),
    ]


def test_equal_three_way_allocation_leaves_one_cent_residual(spark, sold):
    brand_goals = make_goals(spark, ("A", 100, 2024), ("B", 7, 2024))
    residuals = goals.compute_allocation_residuals(
        allocate_from_sales(sold("customer_id", [1], [2], [3]), brand_goals),
        brand_goals,
    )
    assert collect_sorted_rows(
        residuals.selectExpr("brand_desc", "allocations", "double(residual)")
    ) == [("A", 3, 0.01), ("B", 0, 7)]


def test_brand_near_matches_ignore_case_and_spaces_but_not_accents(spark, sold):
    sales = sold("brand_desc", ["Ébano"], [" ÉBANO"], [" ÉBANO"], ["Ebano"])
    assert collect_sorted_rows(
        goals.find_brand_near_matches(sales, make_goals(spark, ("Ébano", 1, 2024)))
    ) == [(" ÉBANO", 2024, "Ébano", 2, 20)]


def test_state_goals_are_allocated_in_proportion_to_sales(spark, sold, addresses):
    sales = sold("zip_raw amount", (NORTH, 50), (SOUTH, 30), ("?", 20))
    allocation = allocate_to_states(
        sales, make_goals(spark, ("A", 10, 2024)), addresses
    )
    assert collect_sorted_rows(allocation, "state", "state_goal") == [
        ("N/A", 2),
        ("NN", 5),
        ("SS", 3),
    ]


def test_balanced_goals_preserve_brand_totals_and_customer_shares(spark, sold):
    sales = sold(
        "customer_id brand_desc amount", (1, "A", 10), (1, "B", 10), (2, "A", 20)
    )
    balanced = balance_goals(sales, make_goals(spark, ("A", 90, 2024), ("B", 10, 2024)))
    assert [
        row[2]
        for row in collect_sorted_rows(
            balanced, "customer_id", "brand_desc", "customer_goal"
        )
    ] == approx([40, 10, 50])


def test_trailing_windows_use_calendar_months(sold):
    rows = [
        ("2024-01-31", 10, True),
        ("2024-04-30", 20, False),
        ("2024-06-01", 60, True),
    ]
    sales = sold("date_raw amount b2b_status", *rows)
    flagged = collect_sorted_rows(
        flag_trailing_windows(sales), "amount", "in_3m", "in_6m"
    )
    assert flagged == [(10, False, True), (20, True, True), (60, True, True)]
    history = [row[2:] for row in collect_sorted_rows(trailing_by_month(sales))]
    assert history == [(10, 10, 1, 1), (20, 15, 0, 0.5), (40, 30, 0.5, 0.6667)]


def test_top_customers_and_abc_classes_rank_by_revenue(sold):
    sales = sold("customer_id amount", (4, 70), (2, 10), (3, 10), (1, 6), (5, 4))
    assert collect_sorted_rows(
        customers.get_top_customers(sales, 2), "place", "customer_id", "share"
    ) == [(1, 4, 0.7), (2, 2, 0.1)]
    classes = collect_sorted_rows(
        customers.assign_abc_classes(sales), "place", "customer_id", "abc_class"
    )
    assert classes == [(1, 4, "A"), (2, 2, "A"), (3, 3, "B"), (4, 1, "B"), (5, 5, "C")]


def test_movement_and_cohorts_track_new_retained_churned_and_reactivated_customers(
    sold,
):
    rows = [
        (1, "1/1/2021"),
        (2, "9/1/2021"),
        (1, "1/1/2022"),
        (2, "1/1/2024"),
        (3, "1/1/2024"),
    ]
    sales = sold("customer_id date_raw", *rows)
    assert collect_sorted_rows(customers.compute_yearly_movement(sales)) == [
        (2021, 2, 2, 0, 0, 0),
        (2022, 1, 0, 1, 0, 1),
        (2023, 0, 0, 0, 0, 1),
        (2024, 2, 1, 0, 1, 0),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(customers.compute_cohort_retention(sales))
    ] == [
        (0, 2, 2, 1, 20),
        (12, 1, 2, 0.5, 10),
        (36, 1, 2, 0.5, 10),
        (0, 1, 1, 1, 10),
    ]


def test_returning_to_previous_address_creates_new_version(sold, addresses):
    rows = [
        (f"2024-01-0{day}", code)
        for day, code in enumerate([NORTH, NORTH, SOUTH, "?", NORTH], start=1)
    ]
    history = customers.build_address_history(
        sold("date_raw zip_raw", *rows), addresses
    )
    periods = history.selectExpr("version", "city", "day(valid_from)", "day(valid_to)")
    assert collect_sorted_rows(periods) == [
        (1, "Alto", 1, 3),
        (2, "Baixo", 3, 5),
        (3, "Alto", 5, None),
    ]


def test_customers_cluster_by_shared_postal_code_excluding_placeholder(sold):
    rows = [
        (3, NORTH),
        (2, NORTH),
        (2, SOUTH),
        (5, SOUTH),
        (5, "00000000"),
        (1, "00000000"),
    ]
    sales = sold("customer_id zip_raw", *rows)
    assert collect_sorted_rows(customers.cluster_customers_by_address(sales)) == [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (5, 2, 3),
    ]


def test_geography_rollup_counts_distinct_customers_across_states(sold, addresses):
    rollup = sales_reports.rollup_by_geography(
        sold("customer_id zip_raw", (1, NORTH), (1, SOUTH), (2, SOUTH)), addresses
    )
    assert [row[1:] for row in collect_sorted_rows(rollup)] == [
        ("city", "NN", "Alto", 1, 1, 10),
        ("city", "SS", "Baixo", 2, 2, 20),
        ("state", "NN", None, 1, 1, 10),
        ("state", "SS", None, 2, 2, 20),
        ("total", None, None, 3, 2, 30),
    ]


def test_material_mix_distinguishes_null_flag_from_subtotal(sold):
    mix = collect_sorted_rows(
        sales_reports.material_mix(sold("b2b_status", [True], [None])),
        "rolled_up",
        "b2b_status",
        "amount",
    )
    assert len(mix) == 24 and mix[:3] == [(0, None, 10), (0, True, 10), (1, None, 20)]


def test_monthly_growth_compares_calendar_months_not_row_offsets(sold):
    rows = [
        (1, "2023-03-01", 10),
        (1, "2024-02-01", 20),
        (1, "2024-03-01", 30),
        (2, "2024-03-01", 90),
    ]
    growth = collect_sorted_rows(
        sales_reports.compute_monthly_growth(sold("brand_id date_raw amount", *rows))
    )
    assert [row[3:] for row in growth] == [
        (1, None, None),
        (1, None, None),
        (0.25, 0.5, 2),
        (0.75, None, None),
    ]


def test_daily_series_includes_days_without_sales(sold):
    series = sales_reports.build_daily_series(
        sold("date_raw amount", ("2024-06-14", 10), ("2024-06-17", 30)), window_days=2
    )
    assert [row[2:] for row in collect_sorted_rows(series)] == [
        (0, 1, 10, 10),
        (1, 0, 0, 5),
        (1, 0, 0, 0),
        (0, 1, 30, 15),
    ]


def test_brand_affinity_counts_baskets_and_excludes_returns(sold):
    rows = [
        (1, 1, 5),
        (1, 1, 5),
        (1, 2, 5),
        (2, 1, 5),
        (2, 2, -5),
        (3, 3, 5),
        (4, 3, 5),
    ]
    assert collect_sorted_rows(
        sales_reports.compute_brand_affinity(sold("customer_id brand_id amount", *rows))
    ) == [(1, 2, 1, 2, 1, 2)]


def test_quality_reports_find_invalid_and_duplicate_sales_and_profile_columns(spark):
    rows = [
        make_sale(),
        make_sale(),
        make_sale(loaded_at=datetime(2024, 7, 1)),
        make_sale(zip_raw="1", brand_desc=None, amount=None),
    ]
    staged = make_dataframe(spark, rows, STAGED_SALES_SCHEMA)
    assert collect_sorted_rows(quality.faulty_sales(staged), "reasons") == [
        ("zip,brand,amount",)
    ]
    assert collect_sorted_rows(
        quality.find_duplicate_sales(staged), "copies", "deliveries", "excess_amount"
    ) == [(3, 2, 20)]
    profile = quality.profile_columns(staged.select("amount", "zip_raw"))
    assert collect_sorted_rows(profile) == [
        ("amount", 4, 1, 1, 3, None),
        ("zip_raw", 4, 0, 2, 3, 9),
    ]


def test_quality_reports_find_id_conflicts_and_unmatched_sales(sold):
    sales = sold("zip_raw amount", (NORTH, 5), (SOUTH, 7), (SOUTH, 1))
    assert collect_sorted_rows(quality.find_id_conflicts(sales)) == [
        ("customer", 1, 2, 3, 13, 13)
    ]
    unmatched_counts = quality.count_unmatched_sales(
        sales, dict.fromkeys((CUSTOMER, BRAND), sold("zip_raw", [NORTH]))
    )
    assert collect_sorted_rows(unmatched_counts) == [
        ("brand", 3, 0, 0, 0),
        ("customer", 3, 2, 1, 8),
    ]


def test_arrival_lag_over_seven_days_counts_as_late(sold):
    sales = sold(
        "date_raw amount",
        ("2024-06-09", 1),
        ("2024-06-08", 2),
        ("2024-05-17", 4),
        ("2024-06-20", 8),
    )
    assert collect_sorted_rows(quality.compute_arrival_lag(sales)) == [
        (date(2024, 6, 1), 4, 2, 1, 6, 30, 2)
    ]


def test_wide_fact_export_is_idempotent_and_report_feed_totals_match(
    spark, layer, sold, addresses
):
    brand_goals = make_goals(spark, ("A", 100, 2024), ("Z", 5, 2024))
    sales = sold(
        "date_raw zip_raw amount",
        ("2024-06-15", NORTH, 4),
        ("2024-06-15", NORTH, 6),
        ("2025-10-01", None, 7),
    )
    mart = Mart(layer).build(
        denormalize_sales(sales, brand_goals, addresses),
        brand_goals,
        only=(*DIMENSIONS, "fact_sales"),
    )
    for _ in range(2):
        wide_fact = mart.export_wide_fact(layer.table("export"))
    assert collect_sorted_rows(
        wide_fact,
        "year_month",
        "quarter",
        "weekend",
        "zip_code",
        "city",
        "goal",
        "amount",
    ) == [
        ("2024-06", 2, 1, NORTH, "Alto", 100, 10),
        ("2025-10", 4, 0, None, "N/A", 0, 7),
    ]
    feed = collect_sorted_rows(refresh_report_feed(mart, Layer.scratch(spark)))
    assert (
        feed[0] == ("goal_attainment", 3, 17)
        and [row[1:] for row in feed[1:]] == [(2, 17)] * 4
    )
