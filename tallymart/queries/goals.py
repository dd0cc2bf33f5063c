"""Allocation and attainment queries for yearly brand goals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.allocation import (
    allocate_from_sales,
    allocate_to_states,
    allocate_largest_remainder,
    allocate_with_cap,
    balance_goals,
)
from tallymart.queries.inputs import InputReader
from tallymart.reports.goals import (
    compute_brand_attainment,
    compute_customer_attainment,
    compute_goal_pacing,
    compute_allocation_residuals,
    project_year_end,
)
from tallymart.schemas import cast_decimals_to_double

PROJECTION_DAY = date(2025, 6, 30)


def brand_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's yearly sales with its goal, including sales without a goal and goals without sales."""
    inputs = InputReader(spark, data_dir)
    return cast_decimals_to_double(
        compute_brand_attainment(inputs.sales(), inputs.goals())
    )


def customer_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate brand goals to customers by prior-year sales share and compute each customer's attainment."""
    inputs = InputReader(spark, data_dir)
    return cast_decimals_to_double(
        compute_customer_attainment(inputs.sales(), inputs.goals())
    )


def goal_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's year-to-date sales with its linearly prorated goal, by month."""
    inputs = InputReader(spark, data_dir)
    return cast_decimals_to_double(compute_goal_pacing(inputs.sales(), inputs.goals()))


def goal_year_end_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each brand's year-end sales and goal attainment as of 2025-06-30, using prior-year seasonality."""
    inputs = InputReader(spark, data_dir)
    return cast_decimals_to_double(
        project_year_end(inputs.sales(), inputs.goals(), PROJECTION_DAY)
    )


def allocation_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each goal and the sum of its rounded customer allocations."""
    inputs = InputReader(spark, data_dir)
    return cast_decimals_to_double(
        compute_allocation_residuals(
            allocate_from_sales(inputs.sales(), inputs.goals()), inputs.goals()
        )
    )


def state_goal_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each goal to states in proportion to their sales."""
    inputs = InputReader(spark, data_dir)
    return cast_decimals_to_double(
        allocate_to_states(inputs.sales(), inputs.goals(), inputs.addresses())
    )


def goal_allocation_to_the_cent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each goal to customers in whole cents that sum to it exactly, using the largest remainder method."""
    inputs = InputReader(spark, data_dir)
    return allocate_largest_remainder(inputs.sales(), inputs.goals())


def capped_goal_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each goal by sales, capping each customer at 5% and redistributing the excess to the others."""
    inputs = InputReader(spark, data_dir)
    return allocate_with_cap(inputs.sales(), inputs.goals())


def goal_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each goal in full while approximately preserving each customer's overall share of yearly sales."""
    inputs = InputReader(spark, data_dir)
    return balance_goals(inputs.sales(), inputs.goals())
