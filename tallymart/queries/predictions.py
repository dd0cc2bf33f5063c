"""Models trained on the staged sales. Each holds out the latest period for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.models.b2b import estimate_b2b
from tallymart.models.forecast import forecast_brands
from tallymart.models.lapse import score_lapse_risk
from tallymart.models.recommendations import recommend_brands
from tallymart.models.segments import segment_customers
from tallymart.operators.cleaning import filter_dated_sales
from tallymart.operators.trailing import customer_trailing
from tallymart.queries.inputs import InputReader, loaded_before

FIRST_TRAINING_YEAR = 2022
LAST_TRAINING_YEAR = 2024
LAPSE_RISK_DAY = date(2025, 3, 31)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by six-month average sale amount and B2B share."""
    return segment_customers(customer_trailing(InputReader(spark, data_dir).sales()))


def customer_lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score churn risk (no purchase in the next quarter) as of 2025-03-31 for customers active in the past year."""
    return score_lapse_risk(InputReader(spark, data_dir).sales(), LAPSE_RISK_DAY)


def b2b_flag_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled sales loaded through 2024 and predict the B2B flag for all other sales."""
    staged = InputReader(spark, data_dir).read("staged_sales")
    is_training = loaded_before(f"{LAST_TRAINING_YEAR + 1}-01-01") & F.isnotnull(
        "b2b_status"
    )
    return estimate_b2b(staged.where(is_training), staged.where(~is_training))


def brand_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 2022 to 2024 and forecast each brand's sales for January to June 2025, as a basis for setting goals."""
    return forecast_brands(
        InputReader(spark, data_dir).sales(), FIRST_TRAINING_YEAR, LAST_TRAINING_YEAR
    )


def brand_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three brands that each customer has not bought, based on purchases through 2024."""
    sales = filter_dated_sales(
        InputReader(spark, data_dir).sales(), "customer_id", "brand_id"
    )
    return recommend_brands(
        sales.where((F.col("amount") > 0) & (F.col("year") <= LAST_TRAINING_YEAR))
    )
