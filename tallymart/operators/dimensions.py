"""The six dimensions of the star schema."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import weekend_flag
from tallymart.functions.text import UNKNOWN
from tallymart.operators.goals import GOAL_KEY
from tallymart.operators.ranking import add_row_numbers

NO_GOAL_KEY = -1
NO_GOAL_YEAR = -1
CALENDAR_FIRST_DAY = date(2018, 1, 1)
CALENDAR_LAST_DAY = date(2030, 12, 31)


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are the distinct combinations of the given sales columns.

    Null is treated as a regular value, except in the ``filled`` columns, where it is first replaced with ``N/A``.
    """

    name: str
    columns: tuple[str, ...]
    filled: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"sk_{self.name}"

    def fill(self, sales: DataFrame) -> DataFrame:
        """Replace nulls in the ``filled`` columns with ``N/A`` so the sales match the dimension's members."""
        return sales.fillna(UNKNOWN, list(self.filled))

    def members(self, sales: DataFrame) -> DataFrame:
        """Return the distinct members that occur in the sales."""
        return self.fill(sales.select(*self.columns)).distinct()

    def build(self, sales: DataFrame) -> DataFrame:
        """Build the dimension with consecutive surrogate keys from 0, ordered by its columns with nulls first.

        Keys are deterministic regardless of the input's row order or partitioning.
        """
        return self.keyed(self.members(sales))

    def keyed(self, members: DataFrame) -> DataFrame:
        """Assign surrogate keys to distinct members, as ``build`` does."""
        return add_row_numbers(members, self.columns, self.key)

    def additions(
        self, sales: DataFrame, existing: DataFrame, matched: DataFrame | None = None
    ) -> DataFrame:
        """Return members of ``sales`` missing from the ``existing`` dimension, with keys continuing after its maximum.

        If given, ``matched`` holds the existing members that occur in the sales, and only those are compared.
        """
        next_key = existing.agg(F.zeroifnull(F.max(self.key) + 1)).first()[0]
        new_members = self.members(sales).subtract(
            (existing if matched is None else matched).select(*self.columns)
        )
        return add_row_numbers(new_members, self.columns, self.key, start=next_key)


CUSTOMER = Dimension("customer", ("customer_id", "zip_code"))
ADDRESS = Dimension(
    "address", ("zip_code", "city", "state"), filled=("zip_code", "city", "state")
)
BRAND = Dimension("brand", ("brand_id", "brand_desc"), filled=("brand_desc",))
MATERIAL = Dimension(
    "material",
    ("material_id", "b2b_status", "material_packaging", "material_type"),
    filled=("material_packaging", "material_type"),
)

FACT_DIMENSIONS = (CUSTOMER, BRAND, MATERIAL)
"""Sales-derived dimensions that the sales fact references by key. Addresses are joined through customers."""

MEMBER_COLUMNS = [name for dimension in FACT_DIMENSIONS for name in dimension.columns]


def exclude_sentinel_goal(goals: DataFrame) -> DataFrame:
    """Drop any goal with the same brand name and year as the sentinel member for sales without a goal."""
    return goals.where(
        (F.col("brand_desc") != UNKNOWN) | (F.col("year") != NO_GOAL_YEAR)
    )


def build_goal_dimension(goals: DataFrame) -> DataFrame:
    """Assign surrogate keys to the valid goals and add the sentinel member for sales without a goal."""
    sentinel = goals.sparkSession.range(1, numPartitions=1).select(
        F.lit(UNKNOWN).alias("brand_desc"),
        F.lit(0.0).alias("goal"),
        F.lit(0).alias("exact_goal"),
        F.lit(NO_GOAL_YEAR).alias("year"),
        F.lit(NO_GOAL_KEY).alias("sk_goal"),
    )
    return sentinel.unionByName(
        add_row_numbers(exclude_sentinel_goal(goals), GOAL_KEY, "sk_goal")
    )


def build_calendar_dimension(
    sales: DataFrame,
    first_day: date = CALENDAR_FIRST_DAY,
    last_day: date = CALENDAR_LAST_DAY,
) -> DataFrame:
    """Build a calendar with one row of reporting attributes per day from ``first_day`` to ``last_day``, inclusive.

    If any typed sales fall outside the range, it is extended to the start or end of their year, so that joining to
    the calendar drops no sales.
    """
    if first_day > last_day:
        raise ValueError(
            f"The calendar cannot start on {first_day} and end on {last_day}"
        )
    min_sale_date, max_sale_date = sales.agg(
        F.min("sale_date"), F.max("sale_date")
    ).first()
    if min_sale_date and min_sale_date < first_day:
        first_day = date(min_sale_date.year, 1, 1)
    if max_sale_date and max_sale_date > last_day:
        last_day = date(max_sale_date.year, 12, 31)

    epoch = date(1970, 1, 1)
    days = sales.sparkSession.range(
        (first_day - epoch).days, (last_day - epoch).days + 1
    )
    return days.select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("date")
    ).select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "EEEE").alias("week_day_name"),
        F.dayofweek("date").alias("day_of_week"),
        F.weekofyear("date").alias("week_of_year"),
        F.quarter("date").alias("quarter"),
        weekend_flag("date").alias("weekend"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
    )
