"""Naive Bayes model over hashed letter trigrams for computing per-language text likelihoods."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.documents import (
    limit_arrow_batch_size,
    slice_text_batches,
    sanitize_text,
)
from tallymart.llm.ragged import Ragged
from tallymart.llm.words import LOWER, CharacterBatch
from tallymart.runtime import materialize

UNDETERMINED = "und"

# Cap the number of distinct labels, since the model has one row per language and is sent to every task.
MAX_LANGUAGES = 500

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS

# Fraction of each language's trigrams modeled as uniform noise, to account for names, quotations and typos.
_NOISE = 0.05


def parse_language_code(tag: Column) -> Column:
    """Extract the lowercase primary language from a tag such as ``pt-BR``, or null if missing or undetermined."""
    code = F.regexp_extract(
        F.lower(tag.cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )
    return F.when(~code.isin("", UNDETERMINED), code)


def collect_languages(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``language`` values. Raise ``ValueError`` if there are more than ``MAX_LANGUAGES``."""
    rows = df.select("language").dropna().distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The labels name more than {MAX_LANGUAGES} languages; they are probably not language tags."
        )
    return sorted(language for (language,) in rows)


@dataclass(frozen=True)
class TrigramModel:
    """Per-language trigram log odds relative to a uniform baseline. The first language, ``und``, is the baseline."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    @classmethod
    def train(cls, labeled_df: DataFrame) -> TrigramModel:
        """Fit the model on trigram counts from the full ``text`` of every row with a language tag in ``lang``."""
        texts_df = labeled_df.select(
            parse_language_code(F.col("lang")).alias("language"), sanitize_text()
        ).dropna()
        partial_counts_df = limit_arrow_batch_size(texts_df).mapInArrow(
            _count_trigrams, "language string, bucket bigint, count bigint"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("language", "bucket").agg(
                F.sum("count").alias("count")
            )
        )
        languages = (UNDETERMINED, *collect_languages(counts_df))
        log_odds = np.zeros((len(languages), _BUCKETS), np.float32)
        for language, group in counts_df.toArrow().to_pandas().groupby("language"):
            frequencies = (
                np.bincount(group["bucket"], group["count"], _BUCKETS)
                / group["count"].sum()
            )
            log_odds[languages.index(language)] = np.log(
                (1 - _NOISE) * frequencies * _BUCKETS + _NOISE
            )
        return cls(languages, log_odds)

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's letter count and per-language log odds, with the odds divided by 3 for trigram overlap."""
        trigrams = _hash_trigrams(texts)
        sums = [
            Ragged(row.take(trigrams.values), trigrams.offsets).sums(np.float64)
            for row in self.log_odds[1:]
        ]
        return trigrams.lengths, np.column_stack([np.zeros(len(texts)), *sums]) / 3


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Hash the trigram centered on each letter to a bucket. All non-letters are treated as the same character."""
    characters = CharacterBatch.folded(texts)
    is_letter = characters.classes >= LOWER
    code_points = characters.points * is_letter
    hashes = (code_points[:-2] * np.uint32(0x85EBCA6B) + code_points[1:-1]) * np.uint32(
        0xC2B2AE35
    ) + code_points[2:]
    buckets = (hashes * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(np.uint16)
    letter_buckets = Ragged(
        buckets, np.minimum(characters.text_starts - 1, len(buckets))
    ).where(is_letter[1:-1])
    return Ragged(letter_buckets.values.astype(np.intp), letter_buckets.offsets)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in slice_text_batches(batches):
        for language, buckets in zip(
            batch["language"].to_pylist(), _hash_trigrams(batch["text"])
        ):
            np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": bucket_counts[nonzero],
            }
        )
