"""Test Order MinHash, banded alignment and near-duplicate clustering against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallymart.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tallymart.llm.order_minhash import (
    meets_alignment_threshold,
    label_occurrences,
    count_banded_matches,
    sketch,
)
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    replace_words,
    sort_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_rows


def longest_common_length(first, second) -> int:
    row = np.zeros(len(second) + 1, int)
    second = np.array(second)
    for symbol in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (second == symbol))
        )
    return row[-1]


def brute_force_classes(texts: list[str]) -> list[int]:
    words = [re.findall(r"\w+", text.casefold()) for text in texts]
    kmers = [
        [hash(tuple(text[start : start + 5])) for start in range(max(len(text) - 4, 1))]
        for text in words
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        scaled_threshold = 4 * max(len(kmers[i]), len(kmers[j]))
        if (
            cluster_ids[i] != cluster_ids[j]
            and 5 * sum(map({*kmers[j]}.__contains__, kmers[i])) >= scaled_threshold
        ):
            if 5 * longest_common_length(kmers[i], kmers[j]) >= scaled_threshold:
                low, high = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids = [
                    low if cluster_id == high else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


@pytest.mark.parametrize("seed", range(40))
def test_banded_alignment_agrees_with_full_lcs(seed):
    rng = np.random.default_rng(seed)
    first = rng.integers(
        rng.choice([3, 50, 10**9]), size=rng.integers(1, 2500), dtype=np.uint64
    )
    second = np.roll(first, rng.integers(len(first) // 5 + 1))[
        rng.random(len(first)) > rng.random() / 5
    ]
    second = np.insert(
        second, rng.integers(len(second) + 1, size=rng.integers(1, 40)), 1
    )
    lcs_length = longest_common_length(first, second)
    max_length = max(len(first), len(second))
    assert meets_alignment_threshold(first, second, lcs_length / max_length)
    assert not meets_alignment_threshold(first, second, (lcs_length + 1) / max_length)
    assert (
        count_banded_matches(
            *sorted((first.tolist(), second.tolist()), key=len), slack=0
        )
        <= lcs_length
    )


def test_repeated_kmers_get_distinct_occurrence_labels():
    labelled = label_occurrences(np.array([7, 8, 7, 7], np.uint64))
    assert len({*labelled}) == 4 and {
        *label_occurrences(np.array([7, 7], np.uint64))
    } < {*labelled}


def test_sketches_are_sensitive_to_passage_order():
    passages = [generate_text(seed, 200) for seed in range(8)]
    texts = [
        " ".join(passages),
        replace_words(" ".join(passages), range(0, 1600, 200)),
        " ".join(passages[::-1]),
        "",
    ]
    original, near_duplicate, reordered, empty = sketch(
        NearDuplicateConfig().kmers(pa.array(texts)), bands=200, picks=3
    )
    assert (
        (original == near_duplicate).mean() > 0.7
        and (original == reordered).mean() < 0.1
        and not len(empty)
    )


def test_clusters_match_all_pairs_alignment(spark):
    rng = random.Random(0)
    base = generate_text(0, 104)
    boilerplate = generate_text(1, 70)
    variants = [
        replace_words(base, rng.sample(range(104), rng.randint(1, 9)))
        for _ in range(90)
    ]
    transitive_chain = [
        replace_words(generate_text(2, 104), range(5, 5 + 18 * step, 6))
        for step in range(6)
    ]
    outliers = [
        replace_words(base, [10, 20, 30, 40, 50, 60, position], "y")
        for position in (70, 80)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(seed, 40)}" for seed in range(10, 40)
    ]
    texts = [
        *variants,
        *transitive_chain,
        *outliers,
        *boilerplate_texts,
        base.upper(),
        *[generate_text(3)] * 60,
        "two words",
        "Two, words!",
        generate_text(4),
    ]
    rng.shuffle(texts)
    expected = brute_force_classes(texts)
    clusters_df = find_duplicate_clusters(documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(clusters_df.drop("digest")) == [
        (doc_id, cluster_id, expected.count(cluster_id), doc_id != cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_deduplicates_edge_case_rows_and_preserves_schema(cluster_like):
    rows = edge_case_rows()
    long_near_duplicate = (
        30,
        replace_words(
            max((text or "" for _, text in rows), key=len), range(0, 100_000, 500)
        ),
    )
    docs = documents(cluster_like, [*rows, long_near_duplicate, (31, generate_text(4))])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [*({*rows} - {(1, ""), (None, generate_text(4))}), (31, generate_text(4))]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
