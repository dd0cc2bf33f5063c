"""Monthly sales forecasts by brand."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import month_number
from tallymart.reports.sales import aggregate_by_brand_month
from tallymart.runtime import materialize

_HALF_LIFE_MONTHS = 24


def forecast_brands(
    sales: DataFrame, first_year: int, last_year: int, months_ahead: int = 6
) -> DataFrame:
    """Train on the given years and return a ``forecast`` and the ``actual`` sales for the following months.

    Brand-level series are too noisy to estimate seasonality, so trend and seasonality are fitted on market totals.
    A brand's forecast is the market forecast times its exponentially weighted market share since its first sale.
    """
    train_months = 12 * (last_year - first_year + 1)
    step = F.col("step")
    amount = F.col("amount").cast("double")
    monthly = materialize(
        aggregate_by_brand_month(sales).withColumn(
            "step", month_number("month") - (first_year * 12 + 1)
        )
    )
    train_df = monthly.where(step.between(0, train_months - 1))

    market_totals = np.zeros(train_months)
    for index, total in train_df.groupBy("step").agg(F.sum("amount")).collect():
        market_totals[index] = total
    market_forecast = forecast_market_totals(market_totals, months_ahead)
    weights = 0.5 ** (np.arange(train_months)[::-1] / _HALF_LIFE_MONTHS)
    weighted_suffix_sums = np.cumsum((weights * market_forecast[:train_months])[::-1])[
        ::-1
    ]

    share = F.try_divide(
        F.sum(amount * F.lit(weights)[step]), F.lit(weighted_suffix_sums)[F.min(step)]
    )
    return (
        train_df.groupBy("brand_id")
        .agg(F.zeroifnull(share).alias("share"))
        .withColumn(
            "step",
            F.explode(
                F.sequence(F.lit(train_months), F.lit(train_months + months_ahead - 1))
            ),
        )
        .join(monthly, ["brand_id", "step"], "left")
        .select(
            "brand_id",
            F.add_months(
                F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), step
            ).alias("month"),
            F.zeroifnull(amount).alias("actual"),
            (F.col("share") * F.lit(market_forecast)[step]).alias("forecast"),
        )
    )


def forecast_market_totals(totals: np.ndarray, months_ahead: int) -> np.ndarray:
    """Fit an exponential trend with multiplicative yearly seasonality to whole years of monthly totals.

    Return the fitted values followed by ``months_ahead`` forecast values.
    """
    steps = np.arange(len(totals) + months_ahead)
    yearly_totals = totals.reshape(-1, 12).sum(axis=1)
    # Years with empty months, such as a business's first year, would bias the trend and seasonality.
    full_years = np.flatnonzero((totals.reshape(-1, 12) > 0).all(axis=1))
    growth = (
        np.exp(np.polyfit(full_years, np.log(yearly_totals[full_years]), 1)[0])
        if len(full_years) > 1
        else 1.0
    )
    trend = growth ** (steps / 12)
    detrended = (totals / trend[: len(totals)]).reshape(-1, 12)
    seasonality = (detrended[full_years] if len(full_years) else detrended).mean(axis=0)
    return trend * np.maximum(seasonality, 0)[steps % 12]
