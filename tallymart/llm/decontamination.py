"""Detect benchmark contamination in documents using SimHash over sliding windows.

For each benchmark item length, a window slides over the text one word at a time. Its fingerprint is looked up in a
multi-index of item fingerprints, and each candidate within the Hamming radius is verified by exact comparison. Only
benchmark shingles contribute to a fingerprint, so the text surrounding a partial quote cannot mask it. Windows with
too little benchmark shingle weight to pass verification are pruned before fingerprinting, without affecting results.

Documents are never shuffled. The benchmark is sent to tasks in size-limited blocks, with one scan per block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tallymart.llm.documents import (
    limit_arrow_batch_size,
    text_digest,
    slice_text_batches,
    sanitize_text,
    anti_join_docs,
)
from tallymart.llm.ragged import Ragged, find_sorted, prefix_sums
from tallymart.llm.simhash import HammingIndex, compute_window_fingerprints
from tallymart.llm.words import CharacterBatch, RangeHasher, shingle_starts
from tallymart.operators.joins import lookup
from tallymart.operators.ranking import rank_within_groups
from tallymart.runtime import materialize

_PREFILTER_BITS = 22
_WINDOW_BATCH_SIZE = 1 << 18
_INDEX_BYTES_PER_TEXT_BYTE = 12
_MATCH_DTYPE = np.dtype(
    [
        ("row", int),
        ("item", int),
        ("first_word", int),
        ("distance", int),
        ("similarity", float),
    ]
)
_MATCH_DDL = "first_word bigint, distance bigint, similarity double"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and index settings for contamination detection.

    A window matches an item if it contains at least the fraction ``similarity`` of the item's total shingle weight,
    regardless of its other content. Shingles are ``words`` words long and weighted by letter count, which downweights
    runs of short common words. Case and punctuation are ignored. With the default Hamming ``radius`` (out of 64 bits),
    recall is over 99% for windows at the threshold, even if the remaining words come from another item, and 100% for
    exact matches. ``index_bytes`` limits the size of each benchmark block.
    """

    similarity: float = 0.8
    words: int = 5
    radius: int = 23
    hamming_blocks: int = 6
    index_bytes: int = 128 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document row and matching item in ``benchmark`` (``item_id``, ``text``).

    Output columns are ``doc_id``, ``digest``, ``item_id``, and the best window's ``first_word``, Hamming ``distance``
    and ``similarity``. Ties go to the earliest window. A document shorter than an item is treated as one window. Items
    shorter than a shingle must match word for word. Null and empty texts on either side never match.
    """
    texts_df = docs.select("doc_id", text_digest(), sanitize_text())
    bytes_per_item = HammingIndex.bytes_per_fingerprint(
        config.radius, config.hamming_blocks
    )
    estimated_bytes = (
        F.octet_length(sanitize_text()).cast("long") * _INDEX_BYTES_PER_TEXT_BYTE
        + bytes_per_item
    )
    items_df = benchmark.select(
        "item_id",
        sanitize_text(),
        estimated_bytes.alias("cost"),
        F.lit(0).alias("suite"),
    )
    block = (
        ((F.col("running_total") - F.col("cost")) / config.index_bytes)
        .cast("long")
        .alias("block")
    )
    items_df = materialize(
        rank_within_groups(items_df, ["suite"], ["item_id", "text"], "cost").select(
            "item_id", "text", block
        )
    )
    blocks = range((items_df.agg(F.max("block")).first()[0] or 0) + 1)
    match_dfs = [
        materialize(
            _scan_for_matches(
                texts_df, items_df.where(F.col("block") == block).toArrow(), config
            )
        )
        for block in blocks
    ]
    return reduce(DataFrame.union, match_dfs)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matching ``item_ids`` and maximum ``similarity``."""
    join_keys = ["doc_id", "digest"]
    agg_exprs = [
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    ]
    matches_df = materialize(
        find_contamination(docs, benchmark, config).groupBy(*join_keys).agg(*agg_exprs)
    )
    return lookup(
        docs.select("doc_id", text_digest()), matches_df, join_keys, null_safe=True
    ).select(
        "doc_id",
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``. An empty benchmark keeps all rows."""
    return anti_join_docs(docs, find_contamination(docs, benchmark, config))


def _scan_for_matches(
    texts_df: DataFrame, items: pa.Table, config: DecontaminationConfig
) -> DataFrame:
    item_ids = items["item_id"].combine_chunks()
    item_words = _WordBatch(items["text"])
    widths = np.minimum(item_words.hashes.lengths, config.words)
    indexes = [
        _BenchmarkIndex(item_words, np.flatnonzero(widths == width), width, config)
        for width in set(widths.tolist()) - {0}
    ]
    key_schema = StructType([texts_df.schema["doc_id"], texts_df.schema["digest"]]).add(
        "item_id", from_arrow_type(item_ids.type)
    )
    schema = StructType([*key_schema, *StructType.fromDDL(_MATCH_DDL)])

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = _WordBatch(batch["text"])
            matches = np.array(
                [match for index in indexes for match in index.best_windows(words)],
                _MATCH_DTYPE,
            )
            doc_columns = batch.drop_columns("text").take(matches["row"]).columns
            match_columns = [
                item_ids.take(matches["item"]),
                *(matches[name] for name in _MATCH_DTYPE.names[2:]),
            ]
            yield pa.record_batch([*doc_columns, *match_columns], names=schema.names)

    return limit_arrow_batch_size(texts_df).mapInArrow(match_batches, schema)


class _WordBatch:
    """Word hashes and lengths for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        characters = CharacterBatch.folded(texts)
        starts, ends = characters.word_bounds()
        self.hashes = characters.by_text(starts, characters.hashes(starts, ends))
        self._letters = prefix_sums(ends - starts)

    def shingles(self, width: int) -> tuple[Ragged, Ragged]:
        """Return the shingle hashes and weights for each text."""
        starts = shingle_starts(self.hashes, width)
        hashes = RangeHasher(self.hashes.values)(starts.values, starts.values + width)
        weights = self._letters[starts.values + width] - self._letters[starts.values]
        return Ragged(hashes, starts.offsets), Ragged(weights, starts.offsets)


class _BenchmarkIndex:
    """SimHash index of the benchmark items that share a shingle width."""

    def __init__(
        self,
        words: _WordBatch,
        item_indices: np.ndarray,
        width: int,
        config: DecontaminationConfig,
    ) -> None:
        self._items = item_indices
        self._width = width
        self._similarity = config.similarity
        self._hashes, self._weights = (
            column.take(item_indices) for column in words.shingles(width)
        )
        bounds = self._hashes.offsets
        fingerprints = compute_window_fingerprints(
            self._hashes.values, self._weights.values, bounds[:-1], bounds[1:]
        )
        self._fingerprints = HammingIndex(
            fingerprints, self._hashes.lengths, config.radius, config.hamming_blocks
        )
        self._sizes, size_indices = np.unique(self._hashes.lengths, return_inverse=True)
        self._lightest = np.full(len(self._sizes), np.inf)
        np.minimum.at(self._lightest, size_indices, self._weights.sums())
        self._known = np.unique(self._hashes.values)
        self._may_be_known = np.zeros(1 << _PREFILTER_BITS, bool)
        self._may_be_known[self._known >> 64 - _PREFILTER_BITS] = True

    def best_windows(
        self, words: _WordBatch
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield the most similar window for each matching (text, item) pair, in ``_MATCH_DTYPE`` field order."""
        hashes, weights = words.shingles(self._width)
        in_benchmark = self._may_be_known[hashes.values >> 64 - _PREFILTER_BITS]
        in_benchmark[in_benchmark] = (
            find_sorted(self._known, hashes.values[in_benchmark]) >= 0
        )
        hit_weights = weights.values * in_benchmark
        for rows, starts, ends, sizes in self._windows(hashes, hit_weights):
            mask = _build_coverage_mask(starts, ends, len(hashes.values))
            offsets = prefix_sums(mask)
            fingerprints = compute_window_fingerprints(
                hashes.values[mask], hit_weights[mask], offsets[starts], offsets[ends]
            )
            candidates = defaultdict(list)
            for window, item, distance in sorted(
                self._fingerprints.search(fingerprints, sizes)
            ):
                candidates[rows[window], item].append((window, distance))

            for (row, item), candidate_windows in candidates.items():
                windows, distances = map(list, zip(*candidate_windows))
                rel_starts = starts[windows] - hashes.offsets[row]
                rel_ends = ends[windows] - hashes.offsets[row]
                item_weights = _sum_weights_by_hash(
                    self._hashes[item], self._weights[item]
                )
                scores = list(
                    _compute_containment_scores(
                        hashes[row],
                        weights[row],
                        zip(rel_starts, rel_ends),
                        item_weights,
                    )
                )
                if scores[best := np.argmax(scores)] >= self._similarity:
                    yield row, self._items[item], rel_starts[best], distances[
                        best
                    ], scores[best]

    def _windows(self, hashes: Ragged, hit_weights: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (row, start, end, item size) for windows with enough benchmark shingle weight, in batches of sizes."""
        hits = np.flatnonzero(hit_weights)
        starts = np.flatnonzero(
            _build_coverage_mask(
                np.maximum(hits + 1 - self._sizes[-1], 0), hits + 1, len(hit_weights)
            )
        )
        rows = np.searchsorted(hashes.offsets, starts, side="right") - 1
        is_text_start = starts == hashes.offsets[rows]
        text_ends = hashes.offsets[rows + 1]
        cumulative_weights = prefix_sums(hit_weights)
        buffer = []
        for size, min_weight in zip(self._sizes, self._lightest):
            ends = np.minimum(starts + size, text_ends)
            is_candidate = (
                cumulative_weights[ends] - cumulative_weights[starts]
            ) / min_weight >= self._similarity
            selected = np.flatnonzero(
                (is_text_start | (ends - starts == size)) & is_candidate
            )
            buffer.append(
                np.array(
                    [
                        rows[selected],
                        starts[selected],
                        ends[selected],
                        np.full(len(selected), size),
                    ]
                )
            )
            if (
                size == self._sizes[-1]
                or sum(chunk.shape[1] for chunk in buffer) > _WINDOW_BATCH_SIZE
            ):
                windows, buffer = np.concatenate(buffer, axis=1), []
                yield windows[:, np.argsort(windows[1], kind="stable")]


def _build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _sum_weights_by_hash(hashes: np.ndarray, weights: np.ndarray) -> Counter[int]:
    totals: Counter[int] = Counter()
    for shingle, weight in zip(hashes.tolist(), weights.tolist()):
        totals[shingle] += weight
    return totals


def _compute_containment_scores(
    hashes: np.ndarray,
    weights: np.ndarray,
    windows: Iterable[tuple[int, int]],
    item_weights: Counter[int],
) -> Iterator[float]:
    """Yield the exact fraction of ``item_weights`` in each window. Updates are incremental, so windows must ascend."""
    window_weights: Counter[int] = Counter()
    overlap = 0
    total = item_weights.total()
    prev_start = 0
    prev_end = 0
    for start, end in windows:
        for sign, span in (
            (-1, slice(prev_start, min(start, prev_end))),
            (1, slice(max(start, prev_end), end)),
        ):
            for shingle, weight in zip(hashes[span].tolist(), weights[span].tolist()):
                overlap -= min(window_weights[shingle], item_weights[shingle])
                window_weights[shingle] += sign * weight
                overlap += min(window_weights[shingle], item_weights[shingle])
        prev_start, prev_end = start, end
        yield overlap / total
