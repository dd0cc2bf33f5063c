"""Scalable row numbering and running totals for groups of any size.

A window function shuffles an entire group to a single task. These operators range-partition the rows across all
tasks instead. Each partition is numbered independently, then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.joins import lookup
from tallymart.runtime import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add a bigint column of consecutive row numbers in the given order, beginning at ``start``."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.count("*"), F.min("_position")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_number = start
    for partition_id, row_count, first_position in sorted(partition_stats):
        offsets[partition_id] = next_number - first_position
        next_number += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return sorted_df.select(
        *df.columns, (F.col("_position") + offset).alias(output_col)
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add the 1-based rank within each group (``place``) and the ``running_total`` and ``group_total`` of ``value_col``.

    The ordering must have no ties, and ``value_col`` must not contain nulls.
    """
    sorted_df = _materialize_sorted_partitions(df, [*group_cols, *order_by])
    partition_cols = [*group_cols, "_slice"]
    partition_stats = sorted_df.groupBy(*partition_cols).agg(
        F.count("*").alias("_size"),
        F.min("_position").alias("_first"),
        F.sum(value_col).alias("_sum"),
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offsets = partition_stats.select(
        *partition_cols,
        (
            F.sum("_size").over(cumulative_window)
            - F.col("_size")
            - F.col("_first")
            + 1
        ).alias("_shift"),
        (F.sum("_sum").over(cumulative_window) - F.col("_sum")).alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy(*group_cols)).alias("group_total"),
    )
    partition_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup(
        sorted_df, materialize(offsets), partition_cols, null_safe=True
    ).select(
        *df.columns,
        (F.col("_position") + F.col("_shift")).alias("place"),
        (F.col("_sum_before") + F.sum(value_col).over(partition_window)).alias(
            "running_total"
        ),
        "group_total",
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Spark applies the limit in every task before the shuffle, so no task ever holds an entire group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize the rows, since range partition bounds are sampled and would change on recomputation."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))
