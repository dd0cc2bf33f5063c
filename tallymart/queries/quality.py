"""Data quality checks for the staged sales and goals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.dimensions import BRAND, CUSTOMER, MATERIAL, Dimension
from tallymart.operators.goals import validate_goals
from tallymart.operators.repair import REPAIRED_COLUMNS, repair_sales
from tallymart.plans.clean import quarantine_invalid_goals
from tallymart.queries.inputs import InputReader
from tallymart.reports.goals import find_brand_near_matches
from tallymart.reports.quality import (
    profile_columns,
    profile_date_formats,
    faulty_sales,
    find_id_conflicts,
    compute_arrival_lag,
    find_duplicate_sales,
    count_unmatched_sales,
)
from tallymart.reports.repairs import suggest_date_repairs, suggest_postal_code_repairs
from tallymart.schemas import SALES_SCHEMA, cast_decimals_to_double
from tallymart.storage.tables import Layer


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format, parsed date and sale count for each distinct date string, including unparseable ones."""
    return profile_date_formats(InputReader(spark, data_dir).read("staged_sales"))


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy sales with missing or invalid values to a quarantine table, with reasons for the sender to review."""
    invalid_sales = faulty_sales(InputReader(spark, data_dir).read("staged_sales"))
    return (
        Layer.scratch(spark).table("sales_quarantine").overwrite(invalid_sales).read()
    )


def goal_validation(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate the staged goals and quarantine the rejected ones. With ``strict``, raise on duplicate goals."""
    staged = InputReader(spark, data_dir).read("staged_goals")
    quarantine_invalid_goals(Layer.scratch(spark), staged, strict=strict)
    return validate_goals(staged).drop("exact_goal")


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales column for nulls, distinct values, skew and maximum string length."""
    return profile_columns(
        InputReader(spark, data_dir).read("staged_sales").select(*SALES_SCHEMA)
    )


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate staged sales and the amount by which they overstate revenue."""
    duplicates = find_duplicate_sales(InputReader(spark, data_dir).read("staged_sales"))
    return duplicates.withColumn(
        "excess_amount", duplicates["excess_amount"].cast("double")
    )


def dimension_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with multiple dimension members and the revenue overstated by fan-out when joining on the id alone."""
    return cast_decimals_to_double(
        find_id_conflicts(InputReader(spark, data_dir).sales())
    )


def unknown_member_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before loading the new delivery, count its sales with no matching historical member, per dimension."""
    history, delivery = InputReader(spark, data_dir).history_and_delivery()
    # The postal lookup has not run yet, and the postal code alone uniquely identifies an address.
    dimensions = (CUSTOMER, Dimension("address", ("zip_code",)), BRAND, MATERIAL)
    return cast_decimals_to_double(
        count_unmatched_sales(delivery, dict.fromkeys(dimensions, history))
    )


def goal_name_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand names that fail to match a goal only because of case, surrounding spaces or Unicode normalization."""
    inputs = InputReader(spark, data_dir)
    return cast_decimals_to_double(
        find_brand_near_matches(inputs.sales(), inputs.goals())
    )


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales arrival lag per load month, to help size the lookback window for reloads."""
    return cast_decimals_to_double(
        compute_arrival_lag(InputReader(spark, data_dir).sales())
    )


def date_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a date for each unparseable date string and report the revenue excluded from the sales fact."""
    return cast_decimals_to_double(
        suggest_date_repairs(InputReader(spark, data_dir).read("staged_sales"))
    )


def postal_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For sales without a valid postal code, suggest the customer's latest valid code as of the sale date."""
    return cast_decimals_to_double(
        suggest_postal_code_repairs(InputReader(spark, data_dir).sales())
    )


def sales_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales with repaired dates, standardized brand names and imputed attributes alongside staged values."""
    table = (
        Layer.scratch(spark)
        .table("repaired_sales")
        .overwrite(repair_sales(InputReader(spark, data_dir).sales()))
    )
    return table.read().select(
        "customer_id", "date_raw", "material_id", "amount", *REPAIRED_COLUMNS, "repairs"
    )
