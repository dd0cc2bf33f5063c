"""Test PII patterns and semi-CRF inference against brute force, and the tagger on held-out sentences.

All addresses, numbers, names and credentials in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm.pii import PiiTagger, find_pii, redact_pii
from tallymart.llm.pii_examples import generate_synthetic_examples
from tallymart.llm.pii_patterns import find_pattern_spans
from tallymart.llm.queries import pii_spans
from tallymart.llm.semi_crf import Batch, Segments, SemiCrf
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    write_documents,
)
from tests.support.compare import collect_sorted_rows

FRAGMENTS = [
    *"a1.@+-_( ٣",
    "25",
    "256",
    "007",
    "1.2.3",
    "b@c.d",
    "4111 1111 ",
    "1111 1111",
    "+49 30 ",
    "1234567",
]
REDACTIONS = {
    "Write to ann.b@mail.example.com, or call (555) 010-4477.": "Write to [EMAIL], or call [PHONE].",
    "Dr. Mira Quell lives at 12 Alder Road and pays with 4111-1111-1111-1111": (
        "Dr. [NAME] lives at [ADDRESS] and pays with [CARD]"
    ),
    '\U0001f37a token = "0f3a9c1e5b7d2468ace013579bdf2468" from 192.0.2.7': '\U0001f37a token = "[SECRET]" from [IP]',
    "Version 2.14.1 costs $1,250.00 since 2021-03-24, see page 311": None,
}


@pytest.fixture(scope="module")
def tagger() -> PiiTagger:
    return PiiTagger.train()


def find_regex_matches(text: str) -> list[tuple]:
    def extract_digits(candidate):
        return [int(character) for character in candidate if character in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(extract_digits(candidate)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (*match.span(), kind) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_regex_matches(text)


def test_scans_very_long_words_and_numbers_in_linear_time():
    assert find_pattern_spans("a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1") == []


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_exhaustive_enumeration(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(6)
        for end in range(start + 1, min(start + 4, 7))
        if rng.random() < 0.7
    ]
    crf = SemiCrf(rng.normal(-0.5, 2, (len(spans), 2)), rng.normal(0, 1.5, (2, 2)))
    segments = Segments(*np.array(spans).T, np.arange(len(spans))[:, None])

    def enumerate_segmentations(min_start):
        yield []
        for start, end in spans:
            if start >= min_start:
                yield from (
                    [(start, end, label), *rest]
                    for label in (0, 1)
                    for rest in enumerate_segmentations(end)
                )

    marginals = np.zeros((len(spans), 2))
    transitions = np.zeros((2, 2))
    path_weights = {}
    for path in enumerate_segmentations(0):
        segment_indices = [
            (spans.index((start, end)), label) for start, end, label in path
        ]
        transition_indices = [
            (left[2], right[2]) for left, right in pairwise(path) if left[1] == right[0]
        ]
        weight = np.exp(
            sum(crf.weights[index] for index in segment_indices)
            + sum(crf.transitions[index] for index in transition_indices)
        )
        path_weights[tuple(path)] = weight
        for table, indices in (
            (marginals, segment_indices),
            (transitions, transition_indices),
        ):
            for index in indices:
                table[index] += weight
    assert tuple(crf.decode([segments])) == max(path_weights, key=path_weights.get)
    expectations = crf.expectations(
        Batch(segments, np.zeros(len(spans), int), np.full(len(spans), -1))
    )
    for actual, unnormalized in zip(expectations, (marginals, transitions)):
        np.testing.assert_allclose(actual, unnormalized / sum(path_weights.values()))


def test_tagger_predicts_exact_spans_on_held_out_sentences(tagger):
    texts, expected = zip(*generate_synthetic_examples(500, seed=1))
    assert (
        np.mean(
            [
                predicted == spans
                for predicted, spans in zip(tagger.tag(texts), expected)
            ]
        )
        > 0.97
    )


def test_redaction_replaces_only_pii(spark, tagger):
    docs = documents(spark, [*edge_case_rows(), *enumerate(REDACTIONS, start=30)])
    redacted = [
        (doc_id, after or before)
        for doc_id, (before, after) in enumerate(REDACTIONS.items(), start=30)
    ]
    result = redact_pii(docs, tagger)
    assert result.dtypes == docs.dtypes and collect_sorted_rows(
        result, "doc_id", "text"
    ) == sort_rows([*edge_case_rows(), *redacted])


def test_report_keeps_overlapping_pattern_spans_and_scans_full_text(
    spark, tagger, tmp_path, monkeypatch
):
    def hash_spans(serialized_spans):
        return hashlib.sha256(serialized_spans.encode()).hexdigest()

    monkeypatch.setattr(PiiTagger, "train", lambda: tagger)
    long_text = generate_text(0, 120_000) + " SSN "
    overlapping = (2, "é 1.2.3.4@example.com")
    rows = [(None, None), (1, long_text + "000-12-3456"), overlapping, overlapping]
    assert collect_sorted_rows(
        pii_spans(spark, write_documents(documents(spark, rows), tmp_path))
    ) == [
        (None, 0, 0, 0, 0, hash_spans(""), ""),
        (
            1,
            0,
            0,
            0,
            0,
            hash_spans(""),
            f"national_id:{len(long_text)}:{len(long_text) + 11}",
        ),
        *[(2, 1, 1, 0, 0, hash_spans("email:2:21,ip:2:9"), "email:2:21,ip:2:9")] * 2,
    ]


def test_empty_input_returns_no_rows(spark, tagger):
    assert (
        find_pii(documents(spark, []), tagger).collect()
        == redact_pii(documents(spark, []), tagger).collect()
        == []
    )
