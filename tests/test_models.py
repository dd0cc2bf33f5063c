"""Tests for the models and approximate aggregations. Predictions are evaluated on held-out data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymart.models.b2b import estimate_b2b
from tallymart.models.forecast import forecast_brands, forecast_market_totals
from tallymart.models.lapse import score_lapse_risk
from tallymart.models.recommendations import recommend_brands
from tallymart.models.segments import segment_customers
from tallymart.operators.cleaning import filter_dated_sales
from tallymart.operators.trailing import customer_trailing
from tallymart.queries import predictions
from tallymart.queries.inputs import InputReader
from tallymart.queries.inputs_sql import COMMON_CTES
from tallymart.queries.sales import (
    approx_active_customers,
    approx_amount_quantiles,
    approx_heavy_buyers,
)
from tallymart.queries.sales_sql import APPROX_HEAVY_BUYERS
from tests.support.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.support.inputs import make_sale, make_typed_sales


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return f"{data_root}/sf0.1"


def column(table, name: str) -> np.ndarray:
    return table[name].to_numpy()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    result = predictions.customer_segments(spark, data_dir).toArrow()
    expected_sql = "SELECT customer_id, avg_amount_6m, b2b_share_6m FROM customer_trailing WHERE avg_amount_6m > 0"
    assert_same_table(
        result.drop_columns("segment"), run_sql(COMMON_CTES + expected_sql, data_dir)
    )

    features = np.c_[
        np.log1p(column(result, "avg_amount_6m")),
        column(result, "b2b_share_6m").clip(0, 1),
    ]
    features, labels = (features - features.mean(0)) / features.std(0), column(
        result, "segment"
    )
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.27 * (features**2).sum()


def test_identical_customers_share_one_segment(spark):
    sales = make_typed_sales(
        spark, [make_sale(customer_id=customer) for customer in range(9)]
    )
    assert set(
        collect_sorted_rows(segment_customers(customer_trailing(sales)), "segment")
    ) == {(0,)}


def test_lapse_risk_meets_auc_threshold_and_beats_constant_baseline(spark, large):
    result = predictions.customer_lapse_risk(spark, large).toArrow()
    expected_sql = """
        SELECT customer_id, max(sale_date) FILTER (sale_date BETWEEN '2024-04-01' AND '2025-03-31') AS last_purchase,
            NOT bool_or(sale_date BETWEEN '2025-04-01' AND '2025-06-30') AS lapsed
        FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING last_purchase IS NOT NULL"""
    assert_same_table(
        result.drop_columns("risk"), run_sql(COMMON_CTES + expected_sql, large)
    )
    risk = column(result, "risk")
    lapsed = column(result, "lapsed")
    assert (risk[lapsed][:, None] > risk[~lapsed]).mean() >= 0.72
    assert ((risk - lapsed) ** 2).mean() < lapsed.var()


def test_lapse_risk_has_no_future_data_leakage(spark, data_root):
    sales = InputReader(spark, f"{data_root}/sf0.001").sales()
    cutoff = date(2025, 3, 31)
    with_future = dict(
        collect_sorted_rows(score_lapse_risk(sales, cutoff), "customer_id", "risk")
    )
    without_future = dict(
        collect_sorted_rows(
            score_lapse_risk(sales.where(F.col("sale_date") <= cutoff), cutoff),
            "customer_id",
            "risk",
        )
    )
    assert with_future == pytest.approx(without_future)


def test_b2b_estimates_beat_base_rate_on_held_out_sales(spark, large):
    result = predictions.b2b_flag_imputation(spark, large).toArrow()
    training_filter = "b2b_status IS NOT NULL AND loaded_at < '2025-01-01'"
    assert_same_table(
        result.drop_columns("p_b2b"),
        run_sql(f"FROM staged_sales WHERE NOT ({training_filter})", large),
    )
    metrics_sql = f"""
        SELECT avg(ln(if(b2b_status, p_b2b, 1 - p_b2b))) / avg(ln(if(b2b_status, rate, 1 - rate))) AS relative_loss
        FROM result, (SELECT avg(b2b_status::INT) AS rate FROM staged_sales WHERE {training_filter})
        WHERE b2b_status IS NOT NULL"""
    assert column(run_sql(metrics_sql, large, result=result), "relative_loss")[0] <= 0.8
    assert ((column(result, "p_b2b") > 0) & (column(result, "p_b2b") < 1)).all()


@pytest.mark.parametrize("flags", [[], [True, True], [True, False, False, None]])
def test_b2b_estimate_handles_small_training_sets_without_label_leakage(spark, flags):
    training_sales = make_typed_sales(
        spark, [make_sale(b2b_status=flag) for flag in flags]
    )
    null_features = {"customer_id": None, "material_type": None, "amount": None}
    sales = make_typed_sales(
        spark,
        [make_sale(b2b_status=flag, **null_features) for flag in (True, False, None)],
    )
    ((probability,),) = set(
        collect_sorted_rows(estimate_b2b(training_sales, sales), "p_b2b")
    )
    assert 0 < probability < 1


def test_forecast_beats_prior_year_monthly_average(spark, large):
    result = predictions.brand_sales_forecast(spark, large).toArrow()
    comparison_sql = """
        SELECT any_value(actual) AS actual,
            coalesce(sum(amount) FILTER (dated.month = result.month), 0)::DOUBLE AS sold,
            any_value(forecast) AS forecast, coalesce(sum(amount) FILTER (year = 2024), 0) / 12 AS twelfth
        FROM result JOIN dated USING (brand_id) GROUP BY brand_id, result.month"""
    actual, monthly_sales, forecast, baseline = map(
        np.array, run_sql(COMMON_CTES + comparison_sql, large, result=result).columns
    )
    assert set(result["month"].to_pylist()) == {
        date(2025, month, 1) for month in range(1, 7)
    }
    assert actual == pytest.approx(monthly_sales)
    assert np.abs(forecast - actual).sum() <= 0.9 * np.abs(baseline - actual).sum()


def test_forecast_is_finite_for_returns_only_history_and_ignores_future_sales(spark):
    future_sales = [
        make_sale(date_raw="2025-02-01", amount=7),
        make_sale(brand_id=2, date_raw="2025-02-01"),
    ]
    sales = make_typed_sales(spark, [make_sale(amount=-5), *future_sales])
    assert collect_sorted_rows(forecast_brands(sales, 2022, 2024, 2)) == [
        (1, date(2025, 1, 1), 0, 0),
        (1, date(2025, 2, 1), 7, 0),
    ]


@pytest.mark.parametrize("growth", [0.2, 1.1, 3.0])
def test_market_forecast_recovers_seasonality_and_trend(growth):
    months = np.arange(42)
    expected = 100 * growth ** (months / 12) * (2 + np.cos(months * np.pi / 6))
    assert forecast_market_totals(expected[:36], 6) == pytest.approx(expected)


def test_recommendations_exclude_purchased_brands_and_beat_popularity_baseline(
    spark, large
):
    purchases = filter_dated_sales(
        InputReader(spark, large).sales(), "customer_id", "brand_id"
    ).where("amount > 0 AND year < 2025")
    result = recommend_brands(purchases).toArrow()
    metrics_sql = """,
        purchases AS (FROM dated WHERE customer_id IS NOT NULL AND brand_id IS NOT NULL AND amount > 0),
        earlier AS (SELECT DISTINCT customer_id, brand_id FROM purchases WHERE year < 2025),
        later AS (FROM purchases WHERE sale_date BETWEEN '2025-01-01' AND '2025-06-30'),
        candidates AS (
            FROM (SELECT DISTINCT customer_id FROM earlier)
            JOIN (SELECT brand_id, count(*) AS buyers FROM earlier GROUP BY ALL) ON true
            ANTI JOIN earlier USING (customer_id, brand_id)),
        popular AS (
            SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, brand_id) AS place
            FROM candidates QUALIFY place <= 3)
        SELECT (SELECT count(*) FROM popular) AS due,
            (SELECT count(*) FROM popular SEMI JOIN result USING (customer_id, place)) AS places,
            (SELECT count(*) FROM candidates SEMI JOIN result USING (customer_id, brand_id)) AS new_brands,
            (SELECT count(DISTINCT customer_id) FROM result JOIN later USING (customer_id, brand_id)) AS hits,
            (SELECT count(DISTINCT customer_id) FROM popular JOIN later USING (customer_id, brand_id)) AS to_beat"""
    (metrics,) = run_sql(COMMON_CTES + metrics_sql, large, result=result).to_pylist()
    assert (
        result.num_rows == metrics["due"] == metrics["places"] == metrics["new_brands"]
    )
    assert metrics["hits"] > metrics["to_beat"]


def test_recommendations_are_limited_to_available_candidates(spark):
    interactions = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)]
    purchases = make_typed_sales(
        spark,
        [
            make_sale(customer_id=customer, brand_id=brand)
            for customer, brand in interactions
        ],
    )
    assert collect_sorted_rows(recommend_brands(purchases)) == [(2, 1, 3)]


def test_recommender_learns_preferences_in_large_catalogue(spark):
    """Each of 20 customer groups buys from a disjoint set of 250 of the 5,000 brands."""
    brand_expr = "customer_id % 20 * 250 + pmod(xxhash64(id), 250) AS brand_id"
    purchases = spark.range(60_000).selectExpr("id % 2000 AS customer_id", brand_expr)
    recommendation_counts = recommend_brands(purchases).selectExpr(
        "count(*)", "count_if(brand_id DIV 250 = customer_id % 20)"
    )
    assert tuple(recommendation_counts.first()) == (6000, 6000)


def test_lapse_risk_uses_full_purchase_history(spark):
    """Long-tenured customers are retained, but look like lapsed customers within a three-year lookback."""
    recent_dates = ["2023-12-20", "2024-03-20"]
    histories = [
        recent_dates,
        *[["2015-01-01", "2016-01-01", *recent_dates]] * 10,
        *[recent_dates[:1]] * 10,
    ]
    sales = make_typed_sales(
        spark,
        [
            make_sale(customer_id=n, date_raw=day)
            for n, days in enumerate(histories)
            for day in days
        ],
    )
    (_, new_customer_risk), (_, tenured_customer_risk), *_ = collect_sorted_rows(
        score_lapse_risk(sales, date(2024, 3, 31), 1), "customer_id", "risk"
    )
    assert new_customer_risk > tenured_customer_risk


def test_approx_customer_counts_are_within_tolerance_at_every_rollup_level(
    spark, large
):
    estimates = approx_active_customers(spark, large)
    expected_sql = """
        SELECT brand_id, year, number, count(DISTINCT customer_id)
        FROM (SELECT *, month(sale_date) AS number FROM dated WHERE customer_id IS NOT NULL AND brand_id IS NOT NULL)
        GROUP BY year, ROLLUP (brand_id, number) ORDER BY ALL NULLS FIRST"""
    exact_rows = [
        tuple(row.values())
        for row in run_sql(COMMON_CTES + expected_sql, large).to_pylist()
    ]
    approx_rows = collect_sorted_rows(
        estimates, "brand_id", "year", "month", "customers"
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(row[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for row, exact in zip(approx_rows, exact_rows)
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, large):
    result = approx_amount_quantiles(spark, large).toArrow()
    checks = " AND ".join(
        f"""bool_or(amount::DOUBLE = p{percentile})
        AND count(*) FILTER (amount::DOUBLE <= p{percentile}) >= count(*) * {percentile / 100 - 0.001} - 1
        AND count(*) FILTER (amount::DOUBLE < p{percentile}) <= count(*) * {percentile / 100 + 0.001}"""
        for percentile in (50, 90, 99)
    )
    validation_sql = f"""
        SELECT count(*) = any_value(sale_count) AND {checks} AS sound
        FROM dated LEFT JOIN result ON result.year = dated.year AND result.brand_id IS NOT DISTINCT FROM dated.brand_id
        WHERE amount IS NOT NULL GROUP BY dated.brand_id, dated.year"""
    assert (
        run_sql(COMMON_CTES + validation_sql, large, result=result)["sound"].to_pylist()
        == [True] * result.num_rows
    )


def test_finds_heavy_buyers_when_pair_cardinality_exceeds_sketch_capacity(spark, large):
    assert_same_table(
        approx_heavy_buyers(spark, large).toArrow(), run_sql(APPROX_HEAVY_BUYERS, large)
    )
