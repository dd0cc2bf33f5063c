"""Count item co-occurrences without exploding each basket into one row per item pair."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_MATRIX_WIDTH = 1024


def count_distinct_baskets(
    df: DataFrame, basket_keys: Sequence[str], item_column: str
) -> DataFrame:
    """Return each distinct set of ``items`` and the number of ``baskets`` with exactly those items.

    Items are deduplicated per basket, so the catalogue size bounds each set regardless of the basket's row count.
    """
    itemsets = df.groupBy(*basket_keys).agg(
        F.sort_array(F.collect_set(item_column)).alias("items")
    )
    return itemsets.groupBy("items").agg(F.count("*").alias("baskets"))


def count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain both ``item_a`` and ``item_b``.

    Takes the output of ``count_distinct_baskets`` with bigint items. Pairs satisfy ``item_a <= item_b``; where they are
    equal, the row counts that item's baskets. Each task multiplies its basket-by-item matrices by their transposes,
    and only these partial counts are shuffled and summed.
    """
    partial_counts = baskets.select("items", "baskets").mapInArrow(
        _count_item_pairs, "item_a bigint, item_b bigint, baskets bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )


def _count_item_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, item_indices = np.unique(
            batch["items"].flatten().to_numpy(), return_inverse=True
        )
        if len(items) > _MAX_MATRIX_WIDTH and len(batch) > 1:
            yield from _count_item_pairs(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
            continue
        incidence_matrix = np.zeros((len(batch), len(items)))
        incidence_matrix[
            np.repeat(np.arange(len(batch)), batch["items"].value_lengths().to_numpy()),
            item_indices,
        ] = 1
        pair_counts = np.triu(
            (incidence_matrix.T * batch["baskets"].to_numpy()) @ incidence_matrix
        )
        a, b = np.nonzero(pair_counts)
        yield pa.record_batch(
            {
                "item_a": items[a],
                "item_b": items[b],
                "baskets": pair_counts[a, b].astype(np.int64),
            }
        )
