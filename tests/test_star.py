"""Tests for dimensions, facts and allocations, with expected values calculated by hand or with exact fractions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallymart.operators.allocation import (
    allocate_from_sales,
    allocate_largest_remainder,
    allocate_with_cap,
)
from tallymart.operators.cleaning import denormalize_sales
from tallymart.operators.dimensions import BRAND, build_calendar_dimension
from tallymart.operators.goals import DuplicateGoalsError
from tallymart.operators.trailing import customer_trailing
from tallymart.plans.audit import reconcile
from tallymart.plans.clean import quarantine_invalid_goals
from tallymart.plans.mart import SALES_STAR_TABLES, Mart
from tallymart.runtime import materialize
from tallymart.schemas import (
    GOALS_SCHEMA,
    POSTAL_LOOKUPS_SCHEMA,
    cast_decimals_to_double,
    create_empty_df,
)
from tests.support.compare import round_half_up, collect_sorted_rows
from tests.support.inputs import make_dataframe, make_goals, make_sale, make_typed_sales


def make_purchases(spark, *rows):
    columns = ("customer_id", "date_raw", "amount", "b2b_status", "brand_desc")
    return make_typed_sales(
        spark, [make_sale(**dict(zip(columns, row))) for row in rows]
    )


def test_trailing_metrics_match_hand_calculated_values(spark):
    sales = make_purchases(
        spark,
        (1, "2024-06-15", 100, True),
        (1, "2024-06-01", 300, False),
        (1, "2024-04-01", 50, True),
        (1, "2024-03-20", 1000, False),
        (1, "2023-12-31", 9999, True),
        (2, "2022-05-31", -40, True),
        (2, "2022-03-01", 100, None),
        (2, "2022-02-28", 60, True),
        (2, None, 500, True),
        (3, None, 10, True),
        (4, "2024-01-01", None, True),
        (None, "2024-06-15", 10, True),
    )
    assert collect_sorted_rows(customer_trailing(sales)) == [
        (1, date(2024, 6, 15), 125.0, 416.67, 0.625, 0.4167),
        (2, date(2022, 5, 31), 30.0, 40.0, 0.0, 0.3333),
        (3, None, None, None, None, None),
        (4, date(2024, 1, 1), None, None, 0.0, 0.0),
    ]
    assert collect_sorted_rows(
        customer_trailing(sales, [1]).where("customer_id = 1")
    ) == [(1, date(2024, 6, 15), 200.0, 0.25)]


def test_trailing_metrics_match_exact_fractions_on_rounding_ties(spark):
    rng = random.Random(5)
    sales_by_customer_month = defaultdict(lambda: defaultdict(list))
    for _ in range(9000):
        amount, is_b2b = Fraction(rng.randint(-6, 16), 100), rng.random() < 0.5
        sales_by_customer_month[rng.randrange(900)][rng.randint(4, 6)].append(
            (amount, is_b2b)
        )
    sales_by_customer_month[900][6] = [
        (Fraction("9999999999999999.99"), True)
    ] * 150 + [(Fraction("0.01"), False)]
    rows = [
        (customer, f"1/{month}/2024", Decimal(int(amount * 100)).scaleb(-2), b2b_flag)
        for customer, monthly_sales in sales_by_customer_month.items()
        for month, sales in monthly_sales.items()
        for amount, b2b_flag in sales
    ]

    def compute_expected_metrics(monthly_sales):
        means = [mean(amount for amount, _ in sales) for sales in monthly_sales]
        totals = [
            (sum(a for a, b2b_flag in sales if b2b_flag), sum(a for a, _ in sales))
            for sales in monthly_sales
        ]
        shares = [b2b / total if total > 0 else Fraction(0) for b2b, total in totals]
        return float(round_half_up(mean(means), 2)), float(
            round_half_up(mean(shares), 4)
        )

    result = collect_sorted_rows(
        customer_trailing(make_purchases(spark, *rows)),
        "customer_id",
        "avg_amount_3m",
        "b2b_share_3m",
    )
    assert result == [
        (
            customer,
            *compute_expected_metrics(sales_by_customer_month[customer].values()),
        )
        for customer in sorted(sales_by_customer_month)
    ]


def test_allocation_matches_hand_calculated_values(spark):
    volumes = [
        ("A", 2024, 1, 300),
        ("A", 2024, 2, 100),
        ("A", 2025, 1, 50),
        ("Z", 2024, 1, 20),
        ("Z", 2024, 2, -20),
    ]
    volumes += [("B", 2024, customer, 10) for customer in (1, 2, 3)] + [
        ("C", 2024, 1, 70)
    ]
    rows = [
        (customer, f"{year}-05-01", amount, True, brand)
        for brand, year, customer, amount in volumes
    ]
    sales = make_purchases(spark, *rows)
    goals = make_goals(
        spark, ("A", 1000, 2024), ("A", 2000, 2025), ("B", 100, 2024), ("Z", 50, 2024)
    )
    allocation = cast_decimals_to_double(allocate_from_sales(sales, goals))
    assert collect_sorted_rows(
        allocation,
        "brand_desc",
        "year",
        "customer_id",
        "brand_volume",
        "share",
        "customer_goal",
    ) == [
        ("A", 2024, 1, 400, 0.75, 750),
        ("A", 2024, 2, 400, 0.25, 250),
        ("A", 2025, 1, 50, 1, 2000),
        *(("B", 2024, customer, 30, 0.333333, 33.33) for customer in (1, 2, 3)),
        ("Z", 2024, 1, 0, None, None),
        ("Z", 2024, 2, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("goal", "parts"),
    [
        ("100", ["33.34", "33.33", "33.33"]),
        ("0.015", ["0.01", "0.01", "0.00"]),
        (
            "999999999999999.98",
            ["333333333333333.33", "333333333333333.33", "333333333333333.32"],
        ),
    ],
)
def test_largest_remainder_breaks_ties_by_lowest_customer_id(spark, goal, parts):
    sales = make_purchases(
        spark,
        *((customer, "2024-05-01", "9999999999999999.99") for customer in (1, 2, 3)),
    )
    allocation = allocate_largest_remainder(sales, make_goals(spark, ("A", goal, 2024)))
    assert collect_sorted_rows(allocation, "customer_id", "customer_goal") == list(
        enumerate(map(Decimal, parts), start=1)
    )


def test_capped_allocation_redistributes_excess_until_convergence(spark):
    volumes = enumerate([900, 70, 15, 10, 5])
    sales = make_purchases(
        spark, *((customer, "2024-05-01", amount) for customer, amount in volumes)
    )
    allocation = allocate_with_cap(
        sales, make_goals(spark, ("A", 100, 2024)), cap_share=0.29
    )
    customer_goals = [
        goal
        for _, goal in collect_sorted_rows(allocation, "customer_id", "customer_goal")
    ]
    assert customer_goals == pytest.approx([29, 29, 21, 14, 7])


def test_id_with_multiple_dimension_members_does_not_fan_out_sales(spark, layer):
    sales = make_typed_sales(
        spark,
        [
            make_sale(),
            make_sale(amount=20, zip_raw="2", b2b_status=False),
            make_sale(date_raw=None),
        ],
    )
    mart = Mart(layer).build(sales, make_goals(spark), only=SALES_STAR_TABLES)
    assert collect_sorted_rows(mart.read("fact_sales"), "sk_goal", "amount") == [
        (-1, 10),
        (-1, 20),
    ]
    assert collect_sorted_rows(mart.read("dim_goal")) == [("N/A", 0, 0, -1, -1)]


def test_null_and_unknown_placeholder_map_to_same_dimension_member(spark):
    assert collect_sorted_rows(
        BRAND.build(
            make_typed_sales(
                spark, [make_sale(brand_desc=None), make_sale(brand_desc="N/A")]
            )
        )
    ) == [(1, "N/A", 0)]


def test_calendar_accepts_custom_range_and_extends_it_to_cover_sales(spark, layer):
    calendar = build_calendar_dimension(
        make_typed_sales(spark, []), date(2021, 1, 1), date(2021, 1, 3)
    )
    assert collect_sorted_rows(calendar)[::2] == [
        (date(2021, 1, 1), 2021, 1, 1, "January", "Friday", 6, 53, 1, 0, "2021-01"),
        (date(2021, 1, 3), 2021, 1, 3, "January", "Sunday", 1, 53, 1, 1, "2021-01"),
    ]
    out_of_range_sales = make_typed_sales(
        spark, [make_sale(date_raw="5/5/0001"), make_sale(date_raw="0003-01-02")]
    )
    stored_calendar = (
        layer.table("calendar")
        .overwrite(
            build_calendar_dimension(out_of_range_sales, date(2, 1, 1), date(2, 2, 2))
        )
        .read()
    )
    range_stats = stored_calendar.agg(
        F.count("*"), F.min("year_month"), F.max("year_month")
    )
    assert collect_sorted_rows(range_stats) == [(1095, "0001-01", "0003-12")]


def test_duplicate_goals_are_quarantined_or_raise_in_strict_mode(spark, layer):
    staged = make_dataframe(
        spark,
        [
            ("A", "1", "2024"),
            ("A", "1", " 2024"),
            ("B", "2", "2024"),
            ("B", "x", "2024"),
        ],
        GOALS_SCHEMA,
    )
    assert collect_sorted_rows(quarantine_invalid_goals(layer, staged)) == [
        ("B", 2024, 2, 2)
    ]
    rejected = collect_sorted_rows(
        layer.table("rejected_goals").read(), "brand_desc", "verdict"
    )
    assert rejected == [("A", "duplicate"), ("A", "duplicate"), ("B", "bad_goal")]
    with pytest.raises(
        DuplicateGoalsError, match="rejected_goals lists them all.*'A' in 2024"
    ):
        quarantine_invalid_goals(layer, staged, strict=True)


def test_reconciliation_reports_missing_revenue_and_orphaned_keys(spark, layer):
    sales = make_typed_sales(
        spark, [make_sale(), make_sale(customer_id=2), make_sale(date_raw="")]
    )
    goals = make_goals(spark, ("A", 5, 2024))
    flat_sales = denormalize_sales(
        sales, goals, create_empty_df(spark, POSTAL_LOOKUPS_SCHEMA)
    )
    mart = Mart(layer).build(flat_sales, goals)
    reconcile(sales, flat_sales, mart)
    assert collect_sorted_rows(mart.read("reconciliation_issues")) == []
    assert collect_sorted_rows(mart.read("customers_per_year")) == [(2024, 2)]

    mart.store(
        "fact_sales",
        materialize(mart.read("fact_sales").limit(1).withColumn("sk_brand", F.lit(99))),
    )
    reconcile(sales, flat_sales, mart)
    assert collect_sorted_rows(mart.read("reconciliation_issues")) == [
        (None, "fact_sales.sk_brand is not in dim_brand exactly once", 1),
        (2024, "allocated volume differs from fact amount with a goal", 10),
        (2024, "fact amount differs from dated flat amount", -10),
    ]
