"""Test SimHash window fingerprints, the Hamming index and contamination detection against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tallymart.llm.decontamination import (
    DecontaminationConfig,
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tallymart.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    replace_words,
    sort_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_rows


def items(spark, texts):
    return documents(spark, list(enumerate(texts))).withColumnRenamed(
        "doc_id", "item_id"
    )


def max_window_similarity(text: str, item: str, ngram_size: int) -> float:
    def compute_ngram_weights(words):
        weights = Counter()
        for start in range(len(words) - ngram_size + 1):
            weights[tuple(words[start : start + ngram_size])] += sum(
                map(len, words[start : start + ngram_size])
            )
        return weights

    doc_words = re.findall(r"\w+", text.casefold())
    item_words = re.findall(r"\w+", item.casefold())
    windows = (
        compute_ngram_weights(doc_words[start : start + len(item_words)])
        for start in range(max(len(doc_words) - len(item_words), 0) + 1)
    )
    target = compute_ngram_weights(item_words)
    return max((window & target).total() / target.total() for window in windows)


@pytest.mark.parametrize(("radius", "blocks"), [(0, 4), (3, 4), (7, 4), (17, 6)])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=50, dtype=np.uint64)
    groups = np.arange(50) % 2
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + i % 3])
        for i in range(1000)
    ]
    queries = np.tile(indexed, 20) ^ np.array(flip_masks, np.uint64)
    query_groups = rng.integers(2, size=1000)
    distances = np.bitwise_count(queries[:, None] ^ indexed)
    expected_pairs = np.argwhere(
        (distances <= radius) & (query_groups[:, None] == groups)
    )
    matches = HammingIndex(indexed, groups, radius, blocks).search(
        queries, query_groups
    )
    assert matches and matches == {(i, j, distances[i, j]) for i, j in expected_pairs}


def test_window_fingerprint_bits_match_weighted_majority():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=40_000, dtype=np.uint64)
    weights = rng.integers(1, 30, 40_000)
    starts = np.sort(rng.integers(39_900, size=30))
    ends = starts + rng.integers(1, 100, 30)
    for start, end, fingerprint in zip(
        starts, ends, compute_window_fingerprints(hashes, weights, starts, ends)
    ):
        window_hashes, window_weights = hashes[start:end], weights[start:end]
        majorities = [
            2 * window_weights[window_hashes >> bit & 1 == 1].sum()
            > window_weights.sum()
            for bit in range(64)
        ]
        assert fingerprint == sum(
            1 << bit for bit, is_set in enumerate(majorities) if is_set
        )


@pytest.mark.parametrize(
    "search",
    [
        DecontaminationConfig(),
        DecontaminationConfig(0.6, words=3, radius=29, index_bytes=30_000),
    ],
)
def test_contamination_matches_brute_force_window_search(spark, search):
    benchmark_texts = [
        generate_text(seed, word_count)
        for seed, word_count in enumerate([14, 40, 60, 60])
    ]
    passages = [
        benchmark_texts[0].upper(),
        benchmark_texts[1].replace(" ", " | "),
        benchmark_texts[1][:60],
        f"{benchmark_texts[2]}\n{benchmark_texts[3]}",
    ]
    passages += [
        replace_words(benchmark_texts[2], positions)
        for positions in ([0], [30], [10, 30, 50], range(0, 60, 4))
    ]
    texts = [
        f"{generate_text(10 + seed, 30)} {passage} {generate_text(30 + seed, 9)}"
        for seed, passage in enumerate(passages)
    ]
    texts += [
        benchmark_texts[3][:-25],
        benchmark_texts[0][:40],
        benchmark_texts[0][40:],
        generate_text(99),
    ]
    expected = [
        (doc_id, item_id, pytest.approx(similarity))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark_texts)
        if (similarity := max_window_similarity(text, item, search.words))
        >= search.similarity
    ]
    matches_df = find_contamination(
        documents(spark, list(enumerate(texts)), 1),
        items(spark, benchmark_texts),
        search,
    )
    assert (
        len(expected) >= 7
        and collect_sorted_rows(matches_df, "doc_id", "item_id", "similarity")
        == expected
    )


def test_detects_long_partial_quote_regardless_of_context(spark):
    benchmark_texts = [generate_text(seed, 80) for seed in range(10)]
    quotes = [
        (item_id, " ".join(benchmark_texts[item_id].split()[start : start + 68]))
        for item_id in range(10)
        for start in (0, 6, 12)
    ]
    other_item = generate_text(50, 80)
    # The very long words are synthetic noise.
    contexts = [
        "",
        generate_text(51, 30),
        " ".join(["q" * 200] * 20),
        " ".join(other_item.split()[:30]),
    ]
    cases = [
        (item_id, f"{context} {quote} {context}")
        for item_id, quote in quotes
        for context in contexts
    ]
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    *(text for _, text in cases),
                    " ".join(benchmark_texts[0].split()[:40]),
                ]
            )
        ),
    )
    benchmark = items(spark, [*benchmark_texts, other_item])
    assert collect_sorted_rows(
        find_contamination(docs, benchmark), "doc_id", "item_id", "similarity"
    ) == [
        (
            doc_id,
            item_id,
            pytest.approx(max_window_similarity(text, benchmark_texts[item_id], 5)),
        )
        for doc_id, (item_id, text) in enumerate(cases)
    ]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark), "doc_id") == [
        (len(cases),)
    ]


def test_report_handles_edge_case_documents_and_benchmark_items(cluster_like):
    rows = edge_case_rows()
    end_of_long_text = " ".join(rows[8][1].split()[-20:])
    long_item = " ".join(rows[8][1].split()[30_000:60_000])
    benchmark = items(
        cluster_like,
        [
            None,
            "",
            "?",
            end_of_long_text,
            generate_text(1),
            generate_text(1),
            generate_text(3),
            "日本語",
            long_item,
        ],
    )
    report = collect_sorted_rows(
        contamination_report(documents(cluster_like, rows), benchmark)
    )
    assert len(report) == len(rows)
    assert [
        (doc_id, item_ids)
        for doc_id, contaminated, item_ids, _ in report
        if contaminated
    ] == [
        (5, [7]),
        (8, [3, 8]),
        (20, [4, 5]),
        (20, [4, 5]),
        (21, [6]),
    ]


def test_drops_only_contaminated_rows_when_doc_ids_are_duplicated(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1)),
            (1, generate_text(2)),
            (None, generate_text(1)),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs, items(spark, [generate_text(1)]))
    assert clean_df.dtypes == docs.dtypes and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows([(1, generate_text(2)), (None, None)])


def test_reports_first_match_on_tie(spark):
    docs = documents(
        spark, [(1, f"one two {generate_text(1)} three {generate_text(1)}")]
    )
    assert collect_sorted_rows(
        find_contamination(docs, items(spark, [generate_text(1)])),
        "first_word",
        "distance",
        "similarity",
    ) == [(2, 0, 1)]


def test_supports_string_item_ids(spark):
    benchmark = items(spark, [generate_text(1), generate_text(2)]).selectExpr(
        "concat('quiz/', item_id) AS item_id", "text"
    )
    report = contamination_report(
        documents(spark, [(1, generate_text(2)), (2, generate_text(3))]), benchmark
    )
    assert collect_sorted_rows(report, "doc_id", "item_ids") == [
        (1, ["quiz/1"]),
        (2, []),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1))]), items(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), items(spark, [generate_text(1)])
        ).count()
        == 0
    )
