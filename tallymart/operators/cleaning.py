"""Parse staged sales and denormalize them into the flat table.

Most operators and reports take "typed sales": the output of ``parse_sales`` or rows of the flat table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import parse_date
from tallymart.functions.text import digits_only, parse_integer
from tallymart.operators.goals import join_goals
from tallymart.operators.postal import enrich_with_addresses
from tallymart.schemas import SALES_FLAT_SCHEMA, quoted


def parse_sales(staged: DataFrame) -> DataFrame:
    """Add ``sale_date``, ``year``, ``packaging`` and ``zip_code``. Invalid values become null; no rows are dropped."""
    parsed_columns = {
        "sale_date": parse_date(F.col("date_raw")),
        "packaging": parse_integer(F.col("material_packaging")),
        "zip_code": digits_only("zip_raw"),
    }
    return staged.withColumns(parsed_columns).withColumn("year", F.year("sale_date"))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return (
        df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
        if columns
        else df
    )


def prevent_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Prevent downstream filters from recomputing an expensive derived column. The data is unchanged.

    Spark pushes a filter below a projection by inlining the column's expression, but not through a generator.
    """
    return df.withColumn(column, F.explode(F.array(column)))


def filter_dated_sales(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Keep typed sales where ``sale_date`` and all ``required_columns`` are non-null."""
    parsed = prevent_filter_pushdown(
        filter_not_null(sales, *required_columns), "sale_date"
    )
    return filter_not_null(parsed, "sale_date").withColumn("year", F.year("sale_date"))


def denormalize_sales(
    sales: DataFrame, goals: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Enrich each typed sale with its brand's yearly goal, city and state, without dropping or duplicating rows.

    Columns outside the flat table schema, such as a load timestamp, are kept at the end.
    """
    enriched = join_goals(enrich_with_addresses(sales, addresses, pack=True), goals)
    return enriched.select(
        *SALES_FLAT_SCHEMA,
        *(name for name in sales.columns if name not in SALES_FLAT_SCHEMA),
    )
