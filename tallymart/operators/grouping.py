"""Group by high-cardinality keys that are nearly unique per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_by_key_and_partition(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> GroupedData:
    """Group by key and source partition across ``num_partitions``. The caller must merge the partial aggregates.

    A plain ``groupBy`` computes partial aggregates in the scan task, whose memory use then grows with the input files.
    This shuffles the rows first instead. A hot key is still split by its source partitions.
    """
    group_keys = [*keys, "_source"]
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
    )
