"""Build the sales fact table from typed sales and join it to its dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.text import fill_unknown
from tallymart.operators.cleaning import filter_dated_sales
from tallymart.operators.dimensions import (
    ADDRESS,
    BRAND,
    CUSTOMER,
    FACT_DIMENSIONS,
    MATERIAL,
    MEMBER_COLUMNS,
    NO_GOAL_KEY,
    Dimension,
)
from tallymart.operators.goals import GOAL_KEY
from tallymart.operators.joins import LookupTable, lookup, lookup_all, sum_by_member
from tallymart.runtime import materialize

FACT_GRAIN = ["sk_customer", "sk_brand", "date", "sk_material", "sk_goal"]


class DimensionSource(Protocol):
    """A provider of stored dimension tables, such as a ``Mart``."""

    def lookup(
        self, name: str, keys: Sequence[str], columns: Sequence[str | Column]
    ) -> LookupTable:
        """Return the named dimension table for looking up ``columns`` by ``keys``."""


def build_sales_fact(
    sales: DataFrame, source: DimensionSource, measures: Sequence[Column] = ()
) -> DataFrame:
    """Sum the dated sales by date and by customer, brand, material and goal key.

    Each dimension uses a null-safe join on all of its columns. Joining on the id alone would fan out and inflate the
    revenue of ids with multiple members. Additional ``measures``, given as named sales columns, are also summed. The
    dimensions must contain every member that occurs in the sales.
    """
    tables = [source.lookup("dim_goal", GOAL_KEY, ["sk_goal"])]
    tables += [
        source.lookup(dim.table, dim.columns, [dim.key]) for dim in (BRAND, MATERIAL)
    ]
    customers = source.lookup(CUSTOMER.table, CUSTOMER.columns, [CUSTOMER.key])
    dated_sales = filter_dated_sales(sales).select(
        *MEMBER_COLUMNS, F.col("sale_date").alias("date"), "year", "amount", *measures
    )
    sum_columns = dated_sales.columns[dated_sales.columns.index("amount") :]

    # Join customers last: that join shuffles at scale, and by then surrogate keys replace the other string columns.
    def add_other_keys(df: DataFrame) -> DataFrame:
        return lookup_all(MATERIAL.fill(BRAND.fill(df)), tables, null_safe=True).fillna(
            {"sk_goal": NO_GOAL_KEY}
        )

    other_keys = [name for name in FACT_GRAIN if name != CUSTOMER.key]
    return sum_by_member(
        dated_sales, customers, add_other_keys, other_keys, sum_columns
    ).select(*FACT_GRAIN, *sum_columns)


def join_dimensions(
    fact: DataFrame, source: DimensionSource, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Join the attributes of the given dimensions to a fact table by surrogate key."""
    return lookup_all(
        fact, [_members(source, dimension) for dimension in dimensions], hashed=True
    )


def enrich_sales_fact(fact: DataFrame, source: DimensionSource) -> DataFrame:
    """Add the customer, brand and material attributes, ``goal_year`` and ``goal`` to the sales fact."""
    goals = source.lookup(
        "dim_goal", ["sk_goal"], [F.col("year").alias("goal_year"), "goal"]
    )
    return lookup_all(
        fact,
        [*(_members(source, dimension) for dimension in FACT_DIMENSIONS), goals],
        hashed=True,
    )


def denormalize_sales_fact(fact: DataFrame, source: DimensionSource) -> DataFrame:
    """Replace the sales fact's keys with the attributes of all six dimensions, keeping one row per fact row."""
    # Addresses are joined to the customers, not to the fact, so the fact is shuffled at most once.
    addresses = source.lookup(ADDRESS.table, ["zip_code"], ["city", "state"])
    customers = _members(source, CUSTOMER).table.withColumn(
        "address_code", fill_unknown("zip_code")
    )
    address_lookup = addresses.table.withColumnRenamed("zip_code", "address_code")
    enriched_customers = materialize(
        lookup(customers, address_lookup, ["address_code"], small=addresses.small).drop(
            "address_code"
        )
    )

    calendar_columns = ["year", "quarter", "year_month", "weekend"]
    tables = [
        LookupTable(enriched_customers, [CUSTOMER.key]),
        _members(source, BRAND),
        _members(source, MATERIAL),
        source.lookup("dim_goal", ["sk_goal"], ["goal"]),
        source.lookup("dim_calendar", ["date"], calendar_columns),
    ]
    columns = [
        "date",
        *MEMBER_COLUMNS,
        "city",
        "state",
        *calendar_columns,
        "goal",
        "amount",
    ]
    return lookup_all(fact.select(*FACT_GRAIN, "amount"), tables, hashed=True).select(
        *columns
    )


def count_customers_by_year(
    df: DataFrame, date_column: str, customer_keys: Sequence[str]
) -> DataFrame:
    """Count distinct combinations of ``customer_keys`` per year, latest year first. Null counts as a value."""
    active_customers = df.select(
        F.year(date_column).alias("year"), *customer_keys
    ).distinct()
    return (
        active_customers.groupBy("year")
        .agg(F.count("*").alias("customers"))
        .orderBy(F.desc("year"))
    )


def _members(source: DimensionSource, dimension: Dimension) -> LookupTable:
    return source.lookup(dimension.table, [dimension.key], dimension.columns)
