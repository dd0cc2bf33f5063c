"""Reports on data quality issues in staged sales and their revenue impact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import date_shape, parse_date
from tallymart.functions.numbers import sum_or_zero
from tallymart.functions.text import is_postal_code
from tallymart.operators.cleaning import (
    prevent_filter_pushdown,
    filter_dated_sales,
    filter_not_null,
    parse_sales,
)
from tallymart.operators.dimensions import FACT_DIMENSIONS, Dimension
from tallymart.operators.joins import lookup
from tallymart.runtime import materialize
from tallymart.schemas import SALES_SCHEMA


def profile_date_formats(staged: DataFrame) -> DataFrame:
    """Return each distinct raw date string with its format, parsed date and sale count."""
    date_raw = F.col("date_raw")
    counts = staged.groupBy("date_raw").agg(F.count("*").alias("sale_count"))
    return counts.select(
        "date_raw",
        date_shape(date_raw).alias("shape"),
        parse_date(date_raw).alias("sale_date"),
        "sale_count",
    )


def faulty_sales(staged: DataFrame) -> DataFrame:
    """Return sales with missing or invalid values, unchanged, with the failed checks as comma-separated ``reasons``."""
    failure_conditions = {
        "customer": F.isnull("customer_id"),
        "zip": ~is_postal_code("zip_code").eqNullSafe(True),
        "date": F.isnull("sale_date"),
        "material": F.isnull("material_id"),
        "packaging": F.isnull("packaging"),
        "b2b": F.isnull("b2b_status"),
        "brand": F.isnull("brand_id") | F.isnull("brand_desc"),
        "amount": F.isnull("amount"),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
    )
    checked = parse_sales(staged).select(*staged.columns, reasons.alias("reasons"))
    return prevent_filter_pushdown(checked, "reasons").where(F.col("reasons") != "")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, top value frequency and maximum string length."""

    def profile_column(name: str, dtype: str) -> DataFrame:
        value, frequency = F.col("value"), F.col("count")
        max_length = (
            F.max(F.length(value)) if dtype == "string" else F.lit(None).cast("int")
        )
        return (
            df.groupBy(F.col(name).alias("value"))
            .count()
            .agg(
                F.lit(name).alias("column_name"),
                sum_or_zero(frequency).alias("row_count"),
                sum_or_zero(F.when(value.isNull(), frequency)).alias("null_count"),
                F.count(value).alias("distinct_count"),
                F.zeroifnull(F.max(F.when(value.isNotNull(), frequency))).alias(
                    "top_count"
                ),
                max_length.alias("max_length"),
            )
        )

    # Each union branch scans a single column, so the table is read once overall and values keep their types.
    return reduce(
        DataFrame.unionByName,
        (profile_column(name, dtype) for name, dtype in df.dtypes),
    )


def find_duplicate_sales(staged: DataFrame) -> DataFrame:
    """Return each sale that was staged more than once, with its copy count, delivery count and excess revenue.

    Duplicates are rare, so rows are first counted by an 8-byte hash. Only rows that share a hash are compared in full.
    """
    hashed = staged.withColumn("fingerprint", F.xxhash64(*SALES_SCHEMA))
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint").count().where(F.col("count") > 1).drop("count")
    )
    return (
        lookup(hashed, duplicate_hashes, ["fingerprint"], "left_semi")
        .groupBy(*SALES_SCHEMA)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("loaded_at").alias("deliveries"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
        .withColumn("excess_amount", F.col("amount") * (F.col("copies") - 1))
    )


def find_id_conflicts(sales: DataFrame) -> DataFrame:
    """Find ids with multiple dimension members, and the revenue overstated by fan-out when joining on the id alone."""

    def count_members_per_id(dimension: Dimension) -> DataFrame:
        natural_id = dimension.columns[0]
        return (
            dimension.fill(filter_not_null(sales, natural_id))
            .groupBy(*dimension.columns)
            .agg(F.count("*").alias("sale_count"), F.sum("amount").alias("amount"))
            .groupBy(
                F.lit(dimension.name).alias("dimension"), F.col(natural_id).alias("id")
            )
            .agg(
                F.count("*").alias("members"),
                *(F.sum(name).alias(name) for name in ("sale_count", "amount")),
            )
        )

    member_counts = reduce(
        DataFrame.unionByName, map(count_members_per_id, FACT_DIMENSIONS)
    )
    return member_counts.where(F.col("members") > 1).withColumn(
        "overstated", F.col("amount") * (F.col("members") - 1)
    )


def count_unmatched_sales(
    delivery: DataFrame, existing_members: dict[Dimension, DataFrame]
) -> DataFrame:
    """Per dimension, return the count and revenue of a delivery's sales with no match in ``existing_members``."""

    def count_orphans(dimension: Dimension, members: DataFrame) -> DataFrame:
        incoming = dimension.fill(delivery).select(
            *dimension.columns, "amount", F.lit(False).alias("stands")
        )
        existing = dimension.fill(members).select(
            *dimension.columns, F.lit(True).alias("stands")
        )
        is_orphan = ~F.col("stands")
        return (
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy(*dimension.columns)
            .agg(
                F.max("stands").alias("stands"),
                F.count_if(is_orphan).alias("sales"),
                F.sum("amount").alias("amount"),
            )
            .agg(
                F.lit(dimension.name).alias("dimension"),
                sum_or_zero("sales").alias("sale_count"),
                sum_or_zero(F.when(is_orphan, F.col("sales"))).alias("orphan_sales"),
                F.count_if(is_orphan).alias("new_members"),
                sum_or_zero(F.when(is_orphan, F.col("amount"))).alias("orphan_amount"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (
            count_orphans(dimension, members)
            for dimension, members in existing_members.items()
        ),
    )


def compute_arrival_lag(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize dated sales per load month: late-arriving and future-dated counts, the exact 99th percentile lag
    in days, and the number of sale months a reload would affect.

    The percentile is computed from a lag histogram, whose size is bounded by the date range.
    """
    lag, sale_count = F.col("lag"), F.col("sales")
    histogram = (
        filter_dated_sales(sales)
        .groupBy(F.to_date("loaded_at").alias("load_day"), "sale_date")
        .agg(F.count("*").alias("sales"), F.sum("amount").alias("amount"))
        .withColumns(
            {
                "load_month": F.trunc("load_day", "month"),
                "lag": F.datediff("load_day", "sale_date"),
            }
        )
    )
    month_window = Window.partitionBy("load_month")
    reaches_p99 = (
        F.sum(sale_count).over(month_window.orderBy(lag)) * 100
        >= F.sum(sale_count).over(month_window) * 99
    )

    def sum_if_late(value: Column) -> Column:
        return sum_or_zero(F.when(lag > late_after_days, value))

    return (
        histogram.withColumn("covers", reaches_p99)
        .groupBy("load_month")
        .agg(
            F.sum(sale_count).alias("sale_count"),
            sum_if_late(sale_count).alias("late_count"),
            sum_or_zero(F.when(lag < 0, sale_count)).alias("future_count"),
            sum_if_late(F.col("amount")).alias("late_amount"),
            F.min(F.when(F.col("covers"), lag)).alias("p99_lag"),
            F.count_distinct(F.trunc("sale_date", "month")).alias("months_touched"),
        )
    )
