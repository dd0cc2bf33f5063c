"""Quality filters based on length, repetition and divergence from a per-language reference profile.

Each text has two histograms: character classes, and word counts over the language's most frequent words. Both are
compared with the language's reference profile by Jensen-Shannon distance. The first detects symbol noise and all-caps
text; the second detects word lists and menus, which lack function words. Short texts have higher sampling error, so
the thresholds are relaxed as length decreases and are not applied below a minimum length.

Fitting shuffles only counts pre-aggregated within each task. Evaluation is a single pass with no shuffle.
"""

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
    map_texts,
    slice_text_batches,
    sanitize_text,
)
from tallymart.llm.language_text import (
    UNDETERMINED,
    parse_language_code,
    collect_languages,
)
from tallymart.llm.ragged import Ragged, find_sorted
from tallymart.llm.words import (
    NUM_CHARACTER_CLASSES,
    CharacterBatch,
    RangeHasher,
    combine_hashes,
    hash_words,
    runs,
    shingle_starts,
)
from tallymart.operators.ranking import top_n_per_group
from tallymart.runtime import materialize

_WHITE_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 5
_MAX_BUFFERED_KEYS = 1 << 22
_SHARE_STEPS = 1000
_SHARE_BINS = NUM_CHARACTER_CLASSES * (_SHARE_STEPS + 1)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_DISTANCE_DDL = "n_chars bigint, char_distance double, n_terms bigint, word_distance double, reference string"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text needs ``min_words`` words, with at most ``max_repeat_percent`` in repeated 5-grams.

    The distance thresholds are relaxed by ``chance_allowance`` times the expected sampling error. They apply only to
    texts with at least ``min_chars_to_compare`` characters and ``min_words_to_compare`` words, respectively.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.18
    max_word_distance: float = 0.25
    chance_allowance: float = 2.0
    min_chars_to_compare: int = 50
    min_words_to_compare: int = 30


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's character class distribution and top ``words`` counts, with a final bin for all other words."""

    class_shares: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray


def fit_reference_profiles(
    docs: DataFrame, num_top_words: int = 32
) -> dict[str, ReferenceProfile]:
    """Fit a reference profile per ``lang`` on the full text of every document. Unlabelled texts go under ``und``.

    Each character class uses its median share across texts, which is robust to outliers. Ties at the top-word cutoff
    are broken by hash. Duplicate rows are all counted; null and empty texts are ignored.
    """
    language_col = F.coalesce(
        parse_language_code(F.col("lang")), F.lit(UNDETERMINED)
    ).alias("language")
    partial_counts = (
        limit_arrow_batch_size(docs)
        .select(language_col, sanitize_text())
        .mapInArrow(
            _count_slices, "language string, is_word boolean, key bigint, count bigint"
        )
    )
    counts = materialize(
        partial_counts.groupBy("language", "is_word", "key").agg(
            F.sum("count").alias("count")
        )
    )
    collect_languages(counts)
    words = counts.where("is_word")
    top_words = top_n_per_group(
        words, ["language"], [F.desc("count"), "key"], num_top_words
    ).drop("place")
    counts_pdf = (
        top_words.union(counts.where(~F.col("is_word")))
        .toArrow()
        .sort_by("key")
        .to_pandas()
    )
    references = {}
    for language, total_words in sorted(
        words.groupBy("language").agg(F.sum("count")).collect()
    ):
        language_pdf = counts_pdf[counts_pdf["language"] == language]
        class_pdf = language_pdf[~language_pdf["is_word"]]
        word_pdf = language_pdf[language_pdf["is_word"]]
        cum_counts = (
            np.bincount(class_pdf["key"], class_pdf["count"], _SHARE_BINS)
            .reshape(NUM_CHARACTER_CLASSES, -1)
            .cumsum(axis=1)
        )
        medians = (2 * cum_counts >= cum_counts[:, -1:]).argmax(axis=1) + 0.5
        word_counts = np.append(
            word_pdf["count"], total_words - word_pdf["count"].sum()
        )
        references[language] = ReferenceProfile(
            medians / medians.sum(), word_pdf["key"].to_numpy(), word_counts
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: dict[str, ReferenceProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, count metrics, ``base_failed``, ``kept`` and distances from a ``reference`` for each row.

    Duplicate rows are preserved. Words are split on ASCII whitespace. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in repeated 5-grams. ``base_failed`` flags texts with too few words (including null
    and empty texts) or too many repeated words. If ``lang`` is null or has no reference, the nearest reference is
    used, with ties going to the first. If there are no references, the distances are null and only count rules apply.
    """
    metrics_schema = ", ".join(
        [*(f"{name} bigint" for name in _COUNT_COLUMNS), _DISTANCE_DDL]
    )
    texts = docs.select(
        "doc_id", parse_language_code(F.col("lang")).alias("language"), sanitize_text()
    )
    metrics = map_texts(
        texts, lambda batch: _compute_quality_metrics(batch, references), metrics_schema
    )

    def exceeds_threshold(
        distance_col: str,
        threshold: float,
        length_col: str,
        min_length: int,
        num_bins: int,
    ) -> Column:
        """Flag outliers, allowing for a squared distance of about (num_bins - 1) / (8 n ln 2) from sampling n items."""
        tolerance = F.try_divide(
            F.lit(rules.chance_allowance * (num_bins - 1) / (8 * np.log(2))),
            F.col(length_col),
        )
        return F.coalesce(
            (F.col(length_col) >= min_length)
            & (F.col(distance_col) ** 2 > threshold**2 + tolerance),
            F.lit(False),
        )

    num_word_bins = max(
        (len(reference.word_counts) for reference in references.values()), default=1
    )
    is_char_outlier = exceeds_threshold(
        "char_distance",
        rules.max_char_distance,
        "n_chars",
        rules.min_chars_to_compare,
        NUM_CHARACTER_CLASSES,
    )
    is_word_outlier = exceeds_threshold(
        "word_distance",
        rules.max_word_distance,
        "n_terms",
        rules.min_words_to_compare,
        num_word_bins,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return metrics.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~(base_failed | is_char_outlier | is_word_outlier)).alias("kept"),
        "reference",
        "char_distance",
        "word_distance",
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance (0 to 1) from the reference counts. All-zero rows return 1."""
    totals = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(totals, 1)
    q = reference / reference.sum()

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.where(totals[:, 0] > 0, np.sqrt(divergence.clip(0, 1)), 1.0)


def _compute_quality_metrics(
    batch: pa.RecordBatch, references: dict[str, ReferenceProfile]
) -> list[np.ndarray | pa.Array]:
    texts = batch["text"].to_pylist()
    characters = CharacterBatch(texts)
    class_counts = _class_histograms(characters)
    terms = hash_words(batch["text"])
    labels = np.array(
        [
            language if language in references else ""
            for language in batch["language"].to_pylist()
        ]
    )
    min_distances = np.full((2, len(texts)), np.inf)
    nearest_languages = np.full(len(texts), None)
    for language, reference in references.items():
        rows = np.flatnonzero((labels == language) | (labels == ""))
        word_counts = _word_histograms(terms.take(rows), reference.words)
        distances = np.array(
            [
                jensen_shannon_distance(class_counts[rows], reference.class_shares),
                jensen_shannon_distance(word_counts, reference.word_counts),
            ]
        )
        is_closer = distances.sum(axis=0) < min_distances[:, rows].sum(axis=0)
        min_distances[:, rows[is_closer]], nearest_languages[rows[is_closer]] = (
            distances[:, is_closer],
            language,
        )
    char_distances, word_distances = (
        pa.array(row, mask=np.isinf(row)) for row in min_distances
    )
    distance_columns = [
        class_counts.sum(axis=1),
        char_distances,
        terms.lengths,
        word_distances,
        pa.array(nearest_languages, pa.string()),
    ]
    return [*_compute_base_counts(texts, characters), *distance_columns]


def _compute_base_counts(
    texts: list[str], characters: CharacterBatch
) -> list[np.ndarray]:
    def is_in_charset(charset: str) -> np.ndarray:
        return np.isin(np.arange(129), list(charset.encode())).take(
            characters.points, mode="clip"
        )

    in_word = ~is_in_charset(_WHITE_SPACE)
    starts, ends = runs(in_word, in_word)
    words = characters.by_text(starts, characters.hashes(starts, ends))
    symbol_positions = np.flatnonzero(is_in_charset(_SYMBOLS))
    return [
        words.lengths,
        Ragged(ends - starts, words.offsets).sums(),
        characters.by_text(symbol_positions, symbol_positions).lengths,
        np.array([_count_duplicate_lines(text) for text in texts]),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    starts = shingle_starts(words, _REPEAT_WINDOW)
    shingle_hashes = combine_hashes(
        starts.owners(),
        RangeHasher(words.values)(starts.values, starts.values + _REPEAT_WINDOW),
    )
    order = np.argsort(shingle_hashes)
    dup_indices = np.flatnonzero(np.diff(shingle_hashes[order]) == 0)
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[
        starts.values[order[np.append(dup_indices, dup_indices + 1)]][:, None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return Ragged(is_repeated, words.offsets).sums()


def _histograms(bins: Ragged, num_bins: int) -> np.ndarray:
    return np.bincount(
        bins.owners() * num_bins + bins.values, minlength=len(bins) * num_bins
    ).reshape(len(bins), num_bins)


def _class_histograms(characters: CharacterBatch) -> np.ndarray:
    """Count each text's characters by class, excluding the newline separator that follows it in ``characters``."""
    histograms = _histograms(
        Ragged(characters.classes[1:], characters.text_starts - 1),
        NUM_CHARACTER_CLASSES,
    )
    histograms[:, characters.classes[-1]] -= 1
    return histograms


def _bin_class_shares(histograms: np.ndarray) -> np.ndarray:
    """Return a bin index per non-empty text and character class, encoding the class and its quantized share."""
    non_empty = histograms[histograms.any(axis=1)]
    quantized_shares = non_empty * _SHARE_STEPS // non_empty.sum(axis=1, keepdims=True)
    return (
        np.arange(NUM_CHARACTER_CLASSES) * (_SHARE_STEPS + 1) + quantized_shares
    ).ravel()


def _word_histograms(words: Ragged, top_words: np.ndarray) -> np.ndarray:
    indices = find_sorted(top_words, words.values.view(np.int64))
    return _histograms(
        Ragged(np.where(indices >= 0, indices, len(top_words)), words.offsets),
        len(top_words) + 1,
    )


def _count_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word and ``_bin_class_shares`` counts per language, flushing whenever the buffer is full."""
    buffers: dict[tuple[str, bool], list[np.ndarray]] = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            (language, is_word), chunks = buffers.popitem()
            keys, counts = np.unique(np.concatenate(chunks), return_counts=True)
            group_columns = {
                "language": pa.repeat(language, len(keys)),
                "is_word": pa.repeat(is_word, len(keys)),
            }
            yield pa.record_batch({**group_columns, "key": keys, "count": counts})

    num_buffered = 0
    for batch in slice_text_batches(batches):
        class_counts = _class_histograms(CharacterBatch(batch["text"].to_pylist()))
        words = hash_words(batch["text"])
        languages = batch["language"].dictionary_encode()
        for language_index, language in enumerate(languages.dictionary.to_pylist()):
            rows = np.flatnonzero(languages.indices.to_numpy() == language_index)
            buffers[language, False].append(_bin_class_shares(class_counts[rows]))
            buffers[language, True].append(words.take(rows).values.view(np.int64))
        num_buffered += len(words.values) + class_counts.size
        if num_buffered > _MAX_BUFFERED_KEYS:
            yield from flush()
            num_buffered = 0
    yield from flush()
