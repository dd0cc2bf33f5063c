"""Test quality count metrics against brute force, and divergence checks on clean and corrupted texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallymart.llm.quality import (
    fit_reference_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from tallymart.llm.queries import quality_rules
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support.compare import collect_sorted_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_metrics(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_dup_lines = sum(
        bool(re.search(word_pattern, line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force_on_edge_case_and_repetitive_rows(spark, tmp_path):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices(["a ", "a ", "A ", "#\n", "\n", "\r", "é "], k=length))
        for length in range(90)
    ]
    rows = [*edge_case_rows(), *enumerate(noise, start=30)]
    result = quality_rules(spark, write_documents(documents(spark, rows), tmp_path))
    assert collect_sorted_rows(result, "doc_id", *METRIC_COLUMNS) == sort_rows(
        [(doc_id, *brute_force_metrics(text or "")) for doc_id, text in rows]
    )


def test_jensen_shannon_distance_of_known_histograms():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [0, 1, 1], [0, 0, 0]]), np.array([7, 7, 0])
    )
    assert distances == pytest.approx([0, 1, 0.5**0.5, 1])


def test_divergence_checks_reject_corrupted_texts_unless_too_short(spark):
    clean_rows = [
        (seed, generate_text(seed, 200, language), language)
        for seed in range(30)
        for language in ("en", "de")
    ]
    text = generate_text(99, 400)
    # Each corrupted text has a single deliberate defect.
    expected = {
        (text, "en"): (True, "en"),
        (text, None): (True, "en"),
        (generate_text(98, 400, "de"), "xx"): (True, "de"),
        (text, "de"): (False, "de"),
        (text.upper(), "en"): (False, "en"),
        (text.replace(" ", " | "), "en"): (False, "en"),
        (" ".join(word for word in text.split() if len(word) > 4), "en"): (False, "en"),
        ("A B C D E F G H I J K", "en"): (True, "en"),
    }
    docs = documents(spark, [(doc_id, *case) for doc_id, case in enumerate(expected)])
    quality_df = evaluate_quality(
        docs, fit_reference_profiles(documents(spark, clean_rows))
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(quality_df, "doc_id", "kept", "reference")
    ] == list(expected.values())


def test_divergence_checks_agree_with_sample_labels(spark, sample):
    labels = dict(read_sample_rows(sample, "labels", "doc_id", "quality"))
    results = collect_sorted_rows(
        quality_rules(spark, sample).where("NOT base_failed"), "doc_id", "kept"
    )
    kept_by_label = {
        label: [kept for doc_id, kept in results if labels.get(doc_id) == label]
        for label in (0, 1)
    }
    assert np.mean(kept_by_label[1]) > 0.98 and np.mean(kept_by_label[0]) < 0.2


def test_empty_input_yields_no_profiles_and_falls_back_to_count_rules(spark):
    assert (
        fit_reference_profiles(documents(spark, [])) == {}
        and evaluate_quality(documents(spark, []), {}).collect() == []
    )
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, [(1, generate_text(1))]), {}),
        "kept",
        "char_distance",
    ) == [(True, None)]
