"""Toxicity scoring trained on confirmed toxic examples and unlabelled texts.

The terms of a text are its words and their prefixes, which act as stems so that inflections share evidence. Spark counts
terms in a bounded sample of distinct texts and selects those significantly overrepresented in confirmed texts. Their
weights are then fitted by positive-unlabelled (PU) learning. Scoring takes a single pass and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.documents import (
    map_texts,
    semi_join_docs,
    text_digest,
    sanitize_text,
)
from tallymart.llm.positive_unlabelled import fit_non_negative_pu, sigmoid
from tallymart.llm.ragged import Ragged, find_sorted
from tallymart.llm.words import CharacterBatch, combine_hashes
from tallymart.runtime import materialize

_STEM_LENGTH = 5
_PREFILTER_BITS = 18
_MIN_UNCERTAINTY = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, feature selection threshold and regularization strength.

    A term is selected if its log-likelihood ratio against chance is at least ``min_evidence``. Terms with weaker
    evidence get a larger fraction of ``penalty``. Training holds one value in memory per selected term in each of at
    most ``max_confirmed + max_unlabelled`` texts.
    """

    max_confirmed: int = 10_000
    max_unlabelled: int = 20_000
    min_evidence: float = 4.0
    penalty: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over binary term-presence features. ``terms`` holds the term hashes in ascending order."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        confirmed: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on ``confirmed`` toxic documents and ``unlabelled`` ones, of which a fraction ``prior`` is toxic.

        ``unlabelled`` should be the unfiltered corpus, including the confirmed documents. Features come only from the
        text, and texts are deduplicated, so ``prior`` is a fraction of the distinct texts. If either table is empty or
        no term is selected, every text scores approximately ``prior``.
        """
        if not 0 < prior < 1:
            raise ValueError("The prior must lie between 0 and 1.")
        sample = materialize(
            _sample_texts(confirmed, config.max_confirmed, True).union(
                _sample_texts(unlabelled, config.max_unlabelled, False)
            )
        )
        informative_terms = _select_informative_terms(sample, config).sort_by("term")
        terms = informative_terms["term"].to_numpy()
        rows = map_texts(
            sample,
            lambda batch: [_find_known_terms(batch["text"], terms).to_lists()],
            "has array<int>",
        )
        rows = rows.withColumn("order", F.xxhash64("has")).toArrow().sort_by("order")
        features = Ragged.of_lists(rows["has"].combine_chunks())
        is_confirmed = rows["confirmed"].to_numpy()
        x_positive = features.take(np.flatnonzero(is_confirmed))
        x_unlabelled = features.take(np.flatnonzero(~is_confirmed))
        if not len(x_positive) or not len(x_unlabelled):
            return cls(terms[:0], np.zeros(0), math.log(prior / (1 - prior)))
        uncertainty = (
            np.exp(config.min_evidence - informative_terms["evidence"].to_numpy())
            + _MIN_UNCERTAINTY
        )
        penalties = config.penalty * uncertainty * prior / len(x_positive)
        return cls(
            terms, *fit_non_negative_pu(x_positive, x_unlabelled, prior, penalties)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for every row, including duplicates.

        Null and empty texts get the lowest score.
        """

        def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            features = _find_known_terms(batch["text"], self.terms)
            return [
                sigmoid(
                    Ragged(self.weights[features.values], features.offsets).sums(
                        np.float64
                    )
                    + self.bias
                )
            ]

        return map_texts(
            docs.select("doc_id", sanitize_text()), score_batch, "score double"
        )


def _sample_texts(docs: DataFrame, size: int, is_confirmed: bool) -> DataFrame:
    """Sample up to ``size`` distinct texts by hash, prefiltering so that only about ``2 * size`` keys are sorted."""
    digests = materialize(
        docs.select("doc_id", text_digest())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    hash_fraction = F.shiftrightunsigned(F.xxhash64("digest"), 1) / 2.0**63
    sampled_keys = (
        digests.where(hash_fraction * digests.count() <= 2 * size)
        .orderBy(hash_fraction)
        .limit(size)
    )
    sampled_docs = semi_join_docs(
        docs.select("doc_id", sanitize_text()), materialize(sampled_keys)
    ).distinct()
    return sampled_docs.select(F.lit(is_confirmed).alias("confirmed"), "text")


def _select_informative_terms(sample: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return the terms overrepresented in confirmed texts whose ``evidence`` is at least ``config.min_evidence``."""
    terms = map_texts(
        sample,
        lambda batch: [_deduplicate_terms(_extract_terms(batch["text"])).to_lists()],
        "terms array<bigint>",
    )
    counts = (
        terms.select("confirmed", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count_if("confirmed").alias("hits"), F.count("*").alias("texts"))
    )
    counts = materialize(counts)
    base_rate = (
        counts.agg(F.try_divide(F.sum("hits"), F.sum("texts"))).first()[0] or 0.0
    )

    def llr_component(count: Column, expected_rate: float) -> Column:
        return F.coalesce(
            count * F.log(F.try_divide(count, F.col("texts") * expected_rate)),
            F.lit(0.0),
        )

    llr = llr_component(F.col("hits"), base_rate) + llr_component(
        F.col("texts") - F.col("hits"), 1 - base_rate
    )
    candidates = counts.where(F.col("hits") > base_rate * F.col("texts")).select(
        "term", llr.alias("evidence")
    )
    return candidates.where(F.col("evidence") >= config.min_evidence).toArrow()


def _extract_terms(texts: pa.Array) -> Ragged:
    characters = CharacterBatch.folded(texts)
    starts, ends = characters.word_bounds()
    term_hashes = [
        characters.hashes(starts, ends),
        characters.hashes(starts, np.minimum(ends, starts + _STEM_LENGTH)),
    ]
    return characters.by_text(
        np.repeat(starts, 2), np.column_stack(term_hashes).ravel().view(np.int64)
    )


def _deduplicate_terms(terms: Ragged) -> Ragged:
    is_first = np.zeros(len(terms.values), bool)
    is_first[
        np.unique(combine_hashes(terms.owners(), terms.values), return_index=True)[1]
    ] = True
    return terms.where(is_first)


def _find_known_terms(texts: pa.Array, vocabulary: np.ndarray) -> Ragged:
    """Return the distinct ``vocabulary`` indices of each text's terms.

    A prefilter on the low hash bits avoids the binary search for most terms.
    """
    bit_mask = (1 << _PREFILTER_BITS) - 1
    prefilter = np.zeros(bit_mask + 1, bool)
    prefilter[vocabulary & bit_mask] = True
    terms = _extract_terms(texts)
    terms = terms.where(prefilter[terms.values & bit_mask])
    indices = find_sorted(vocabulary, terms.values).astype(np.int32)
    return _deduplicate_terms(Ragged(indices, terms.offsets).where(indices >= 0))
