"""Validate the manually maintained yearly brand goals, apply revisions and join goals to sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.text import parse_exact_number, parse_integer, parse_number
from tallymart.operators.joins import lookup

GOAL_KEY = ["brand_desc", "year"]
GOAL_AMOUNT_COLUMNS = ["goal", "exact_goal"]
"""The goal as a double for tables and reports, and as a decimal for comparison and allocation to the cent."""

USABLE, DUPLICATE = "usable", "duplicate"

_MAX_DUPLICATES_IN_ERROR = 100


class DuplicateGoalsError(ValueError):
    """Raised when a brand and year has multiple goals, which would duplicate that brand's sales in a join."""


def validate_goals(staged: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the ``GOAL_AMOUNT_COLUMNS``, ``year`` and a validation ``verdict`` to each staged goal.

    The verdict is the first match among ``no_brand``, ``bad_year``, ``bad_goal``, ``duplicate`` and ``usable``.
    All rows of a duplicated brand and year are flagged, since there is no way to tell which is correct. To validate
    several goal lists at once, pass the columns that identify each list as ``within``.
    """
    amount_columns = {
        "goal": parse_number(F.col("goal_raw")),
        "exact_goal": parse_exact_number(F.col("goal_raw")),
    }
    parsed = staged.withColumns(
        {**amount_columns, "year": parse_integer(F.col("year_raw"))}
    )
    goals_per_key = F.count("goal").over(Window.partitionBy(*within, *GOAL_KEY))
    verdict = (
        F.when(F.isnull("brand_desc"), "no_brand")
        .when(F.isnull("year"), "bad_year")
        .when(F.isnull("goal"), "bad_goal")
        .when(goals_per_key > 1, DUPLICATE)
        .otherwise(USABLE)
    )
    return parsed.withColumn("verdict", verdict)


def get_valid_goals(staged: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return valid goals as ``brand_desc``, ``year`` and the ``GOAL_AMOUNT_COLUMNS``, one row per brand and year."""
    return (
        validate_goals(staged, within)
        .where(F.col("verdict") == USABLE)
        .select(*within, *GOAL_KEY, *GOAL_AMOUNT_COLUMNS)
    )


def rejected_goals(staged: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the rows that ``get_valid_goals`` excludes, with the rejection reason in ``verdict``."""
    return validate_goals(staged, within).where(F.col("verdict") != USABLE)


def require_unique_goals(validated: DataFrame, table_name: str) -> None:
    """Raise ``DuplicateGoalsError`` if the validated goals, stored as ``table_name``, contain duplicates."""
    duplicate_keys = (
        validated.where(F.col("verdict") == DUPLICATE).select(*GOAL_KEY).distinct()
    )
    examples = duplicate_keys.orderBy(*GOAL_KEY).take(_MAX_DUPLICATES_IN_ERROR)
    if examples:
        details = ", ".join(f"{brand!r} in {year}" for brand, year in examples)
        raise DuplicateGoalsError(
            f"{duplicate_keys.count()} brand-years have more than one goal. {table_name} lists them all; the first are {details}"
        )


def reaches_goal(amount: Column) -> Column:
    """Test whether ``amount`` is at least ``exact_goal``. A direct comparison would round the goal's last decimals."""
    return amount >= F.ceil("exact_goal", 2)


def join_goals(sales: DataFrame, goals: DataFrame) -> DataFrame:
    """Left join ``goal`` to the sales on exact brand name and year. Unmatched sales get null."""
    return lookup(sales, goals.select(*GOAL_KEY, "goal"), GOAL_KEY)


def apply_goal_revisions(current: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply ``revisions`` in ``upload_id`` order and return the new state of the affected goals.

    ``current`` and the result hold each goal with its ``staged_goal``, ``last_upload_id`` and number of
    ``changes``. Uploads no newer than a goal's ``last_upload_id`` are skipped, so replays are idempotent.
    """
    amount = F.struct(*GOAL_AMOUNT_COLUMNS)
    existing = current.withColumn("standing_goal", amount).drop(*GOAL_AMOUNT_COLUMNS)
    is_newer = F.isnull("last_upload_id") | (
        F.col("upload_id") > F.col("last_upload_id")
    )
    prev_amount = F.coalesce(
        F.lag(amount).over(Window.partitionBy(*GOAL_KEY).orderBy("upload_id")),
        "standing_goal",
    )
    return (
        revisions.join(existing, GOAL_KEY, "left")
        .where(is_newer)
        .withColumn("is_change", ~prev_amount.eqNullSafe(amount))
        .groupBy(*GOAL_KEY)
        .agg(
            *(F.max_by(name, "upload_id").alias(name) for name in GOAL_AMOUNT_COLUMNS),
            F.max("staged_goal").alias("staged_goal"),
            F.max("upload_id").alias("last_upload_id"),
            (F.zeroifnull(F.max("changes")) + F.count_if("is_change")).alias("changes"),
        )
    )


def find_changed_goals(old_goals: DataFrame, new_goals: DataFrame) -> DataFrame:
    """Return brand-years whose goal was inserted, updated or deleted, with the new ``GOAL_AMOUNT_COLUMNS`` if any."""
    amount = F.struct(*GOAL_AMOUNT_COLUMNS)
    old_amounts = old_goals.select(*GOAL_KEY, amount.alias("old_goal"))
    joined = old_amounts.join(
        new_goals.select(*GOAL_KEY, *GOAL_AMOUNT_COLUMNS), GOAL_KEY, "full"
    )
    return joined.where(~F.col("old_goal").eqNullSafe(amount)).drop("old_goal")
