"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts form a group. Its load is a vector of the three metrics, each as a fraction of one shard's capacity.
Groups are assigned largest first, each to the shard whose residual capacity has the highest dot product with its load
(Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011).

The heuristic is sequential, so it runs on bounded-size partitions called lanes. The few heavy groups are packed first.
The rest are bucketed into lanes by size, and the lanes fill their shares of the remaining capacity in parallel. Each
lane misses its targets by about one of its own groups, so the error does not grow with the number of lanes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.documents import text_digest, sanitize_text
from tallymart.operators.joins import broadcast_if_small, lookup
from tallymart.operators.ranking import rank_within_groups
from tallymart.runtime import materialize

LOAD_COLUMNS = ("size", "tokens", "rows")

_GROUP_KEY = ["digest", "piece"]
_HEAVY_LOAD_THRESHOLD = 1 / 64
_LANE_GROUPS_PER_SHARD = 256

# Bytes get the highest weight because the last groups packed are short texts, which balance rows but hardly bytes.
_LOAD_WEIGHTS = np.array([4.0, 2.0, 1.0])

# Passes after the first remove and reassign each group with the same heuristic, given all other assignments.
_NUM_PASSES = 3


def assign_shards(
    docs: DataFrame, num_shards: int, token_count: Column | None = None
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it, ordered by ``doc_id``.

    Also returns ``doc_id``, ``digest``, ``size`` (the text's UTF-8 byte length plus 1), ``tokens`` and ``text_crc32``.
    Identical texts share a shard, with null treated as empty. A group is split, by ``doc_id``, only if it exceeds the
    capacity of a whole shard. Duplicate rows each get a slot, and null ids sort first. Ties go to the lowest shard,
    and the result is deterministic regardless of input partitioning.

    Args:
        token_count: number of tokens per row, with null treated as 0. Defaults to the whitespace-delimited word count.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    token_count = (
        F.regexp_count(sanitize_text(), F.lit(r"\S+"))
        if token_count is None
        else F.coalesce(token_count, F.lit(0))
    )
    doc_stats = materialize(
        docs.select(
            "doc_id",
            text_digest(),
            (F.octet_length(sanitize_text()).cast("long") + 1).alias("size"),
            token_count.cast("long").alias("tokens"),
            F.lit(1).alias("rows"),
            F.crc32(sanitize_text()).alias("text_crc32"),
        )
    )
    totals = doc_stats.agg(*map(F.sum, LOAD_COLUMNS)).first()
    load_exprs = [
        (F.sum(name) * num_shards / (total or 1)).alias(name)
        for name, total in zip(LOAD_COLUMNS, totals)
    ]
    max_load = F.greatest(*LOAD_COLUMNS)

    # Each metric sums to ``num_shards``, which bounds the number of both oversized and heavy groups.
    oversized = doc_stats.groupBy("digest").agg(*load_exprs).where(max_load > 1)
    oversized = materialize(
        oversized.select(
            "digest", F.lit(round(num_shards / _HEAVY_LOAD_THRESHOLD)).alias("pieces")
        )
    )
    doc_stats = lookup(doc_stats, oversized, ["digest"], small=True)
    doc_stats = doc_stats.withColumn(
        "piece", F.pmod(F.hash("doc_id"), F.coalesce("pieces", F.lit(1)))
    )
    groups = materialize(doc_stats.groupBy(*_GROUP_KEY).agg(*load_exprs))

    capacities = np.ones((num_shards, len(LOAD_COLUMNS)))
    heavy_groups = materialize(
        _pack_lanes(
            groups.where(max_load >= _HEAVY_LOAD_THRESHOLD).withColumn(
                "lane", F.lit(0)
            ),
            capacities,
        )
    )
    for shard, *load in (
        heavy_groups.groupBy("shard")
        .agg(*(F.round(F.sum(name), 9) for name in LOAD_COLUMNS))
        .collect()
    ):
        capacities[shard] = np.maximum(1 - np.array(load), 1e-9)
    light_groups = _pack_lanes(
        _assign_lanes(groups.where(max_load < _HEAVY_LOAD_THRESHOLD), num_shards),
        capacities,
    )

    assigned = lookup(
        doc_stats,
        materialize(
            heavy_groups.unionByName(light_groups).select(*_GROUP_KEY, "shard")
        ),
        _GROUP_KEY,
    )
    columns = ["doc_id", "digest", "size", "tokens", "text_crc32", "shard"]
    ranked = rank_within_groups(
        assigned.select(*columns), ["shard"], ["doc_id", "digest"], "size"
    )
    return ranked.select(*columns, (F.col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` as Parquet to a new directory, partitioned by shard, sorted by slot."""
    join_keys = ["doc_id", "digest"]
    texts = (
        docs.select("doc_id", text_digest(), "text")
        .dropDuplicates(join_keys)
        .alias("texts")
    )
    slots = broadcast_if_small(assignment.select(*join_keys, "shard", "slot")).alias(
        "slots"
    )
    joined = texts.join(
        slots,
        [F.col(f"texts.{key}").eqNullSafe(F.col(f"slots.{key}")) for key in join_keys],
    )
    joined.select("texts.doc_id", "shard", "slot", "text").orderBy(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def pack_bins(loads: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Pack the load vectors in input order using the dot product heuristic, and return the bin index of each."""
    residual = capacities.astype(float)
    bins = np.zeros(len(loads), np.int32)
    for pass_index in range(_NUM_PASSES):
        for item, load in enumerate(loads):
            if pass_index:
                residual[bins[item]] += load
            bins[item] = best_bin = residual.dot(load).argmax()
            residual[best_bin] -= load
    return bins


def _assign_lanes(groups: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``lane`` column. Each lane has a bounded number of groups, whose loads are within a factor of two."""
    groups = groups.withColumn("size_class", F.floor(F.log2(F.greatest(*LOAD_COLUMNS))))
    lane, lane_offset = F.lit(0), 0
    for size_class, count in sorted(groups.groupBy("size_class").count().collect()):
        num_lanes = math.ceil(count / (_LANE_GROUPS_PER_SHARD * num_shards))
        hashed_lane = lane_offset + F.pmod(F.xxhash64(*_GROUP_KEY), F.lit(num_lanes))
        lane = F.when(F.col("size_class") == size_class, hashed_lane).otherwise(lane)
        lane_offset += num_lanes
    return groups.withColumn("lane", lane)


def _pack_lanes(groups: DataFrame, capacities: np.ndarray) -> DataFrame:
    """Assign each group a ``shard``, distributing each lane's load in proportion to the remaining ``capacities``."""
    capacity_shares = capacities / capacities.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.select([*_GROUP_KEY, *LOAD_COLUMNS]).sort_by(
            [(name, "ascending") for name in _GROUP_KEY]
        )
        loads = (
            np.column_stack([lane[name].to_numpy() for name in LOAD_COLUMNS])
            * _LOAD_WEIGHTS
        )
        order = np.argsort(-loads.sum(axis=1), kind="stable")
        return lane.take(order).append_column(
            "shard", [pack_bins(loads[order], capacity_shares * loads.sum(axis=0))]
        )

    schema = (
        "digest binary, piece int, size double, tokens double, rows double, shard int"
    )
    return groups.groupBy("lane").applyInArrow(pack_lane, schema)
