"""Find frequent keys (heavy hitters) without computing an exact count for every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_TASKS = 256
_COUNTERS_PER_CANDIDATE = 4


def find_frequent_values(df: DataFrame, expr: str, one_in: int) -> list[int]:
    """Return up to ``2 * one_in`` values of a bigint SQL expression, including all with frequency >= ``1 / one_in``.

    Each task builds a top-k sketch in one pass. The sketches are merged in two levels, because a large table produces
    too many for a single task. The estimation error is less than half the frequency threshold.
    """
    max_candidates = F.lit(2 * one_in)
    num_counters = F.lit(2 * one_in * _COUNTERS_PER_CANDIDATE)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", num_counters)
    frequent_items = (
        df.select(
            F.expr(expr).alias("value"),
            (F.spark_partition_id() % _MERGE_TASKS).alias("merge_task"),
        )
        .groupBy("merge_task")
        .agg(
            F.call_function("approx_top_k_accumulate", "value", num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.call_function(
                "approx_top_k_estimate", merged_sketch, max_candidates
            ).alias("top"),
            F.sum("rows").alias("rows"),
        )
        .select("rows", F.inline("top"))
        .where(F.col("count") * max_candidates >= F.col("rows"))
        .select("item")
    )
    return [item for (item,) in frequent_items.collect()]


def is_frequent_value(expr: str, values: Sequence[int]) -> Column:
    """Build a predicate testing whether the SQL ``expr`` is in ``values``, its result from ``find_frequent_values``."""
    return (
        F.expr(f"{expr} IN ({', '.join(f'{item}L' for item in values)})")
        if values
        else F.lit(False)
    )
