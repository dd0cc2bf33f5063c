"""Test license scanning against hand-labelled notices and brute-force rule matching and overlap resolution."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tallymart.llm.license_rules import RULES
from tallymart.llm.licenses import scan_licenses
from tallymart.llm.queries import license_scan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, write_documents
from tests.support.compare import collect_sorted_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "licensed under the GNU General Public License, version 3": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1 or the Apache License": [
        "apache",
        "lgpl-2.1",
    ],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "This is not licensed under the MIT License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Licensed under the Frobnicator terms": ["unknown-license"],
    "Permit licenses and submit license forms, then cc by e-mail": [],
    "Tous droits réservés": ["all-rights-reserved"],
}


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text that matches a rule's pattern."""
    pattern = (
        pattern.replace(r"\w+", "word")
        .replace("[0-9]+", "7")
        .replace("[abc]?", "c")
        .replace("[sz]", "z")
    )
    pattern = re.sub(r"\[cs]", lambda _: rng.choice("cs"), pattern.replace("(?:", "("))
    pattern = re.sub(
        r"([^)])\?",
        lambda optional: rng.choice(["", optional[1]]),
        re.sub(r"{\d+,\d+}", "", pattern),
    )
    innermost = re.compile(r"\(([^()]*)\)(\??)")
    while "(" in pattern:
        pattern = innermost.sub(
            lambda group: rng.choice(group[1].split("|") + [""] * len(group[2])),
            pattern,
        )
    return rng.choice(pattern.split("|"))


def brute_force_matches(text: str | None) -> list[tuple]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    normalized = (
        " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)) + " "
    )
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            " (?:" + rule.pattern.replace(r"\w", "[^ ]") + ")(?= )", normalized
        )
    ]

    def suppresses(other, candidate):
        priority_diff = RULES[other[2]].priority - RULES[candidate[2]].priority
        if priority_diff:
            return (
                priority_diff > 0
                and other[0] < candidate[1]
                and candidate[0] < other[1]
            )
        return (
            other[2] < candidate[2]
            if other[:2] == candidate[:2]
            else other[0] <= candidate[0] and candidate[1] <= other[1]
        )

    return [
        (*candidate, any(suppresses(other, candidate) for other in matches))
        for candidate in sorted(matches)
    ]


def test_every_rule_match_contains_a_rule_keyword():
    rng = random.Random(0)
    assert len(RULES) > 200
    for rule in RULES:
        for example in {generate_matching_text(rule.pattern, rng) for _ in range(100)}:
            assert re.fullmatch(rule.pattern, example) and {*example.split()} & {
                *rule.keywords.split()
            }, example


def test_most_specific_match_takes_precedence(spark):
    scan = scan_licenses(documents(spark, list(enumerate(NOTICES))))
    assert [
        labels for _, labels in collect_sorted_rows(scan, "doc_id", "labels")
    ] == list(NOTICES.values())


def test_keyword_prefilter_and_bounded_overlap_resolution_match_brute_force(spark):
    rng = random.Random(1)
    phrases = [
        generate_matching_text(rule.pattern, rng)
        for rule in rng.sample(RULES * 2, 2 * len(RULES))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(", ".join(phrases[start::20]).title() for start in range(20)),
    ]
    scan = collect_sorted_rows(
        scan_licenses(documents(spark, list(enumerate(texts)))), "doc_id", "detections"
    )
    for (_, detections), text in zip(scan, texts, strict=True):
        assert [
            (match.start, match.end, match.rule, match.suppressed)
            for match in detections
        ] == brute_force_matches(text)


def test_counts_base_phrases_in_null_duplicate_and_very_long_rows(spark, tmp_path):
    negated_row = (2, "x: not licensed under the MIT_license, CC\nBY-SA; émit license")
    rows = [(None, None), (1, "mit license " * 20_000), negated_row, negated_row]
    assert collect_sorted_rows(
        license_scan(spark, write_documents(documents(spark, rows), tmp_path))
    ) == [
        (None, 0, 0, None, None, "", "", 0.0, ""),
        (1, 40_000, 20_000, 0, 39_998, "mit", "mit", 0.7, "mit"),
        *[(2, 12, 2, 5, 7, "cc-by,mit", "cc-by,cc-by-sa,mit", 0.85, "cc-by-sa")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize("unwanted", ["Python", "Arrow", "Exchange"])
def test_scan_plan_has_no_python_udfs_or_shuffles(spark, unwanted):
    scan = scan_licenses(
        spark.range(1).select(
            F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
        )
    )
    assert unwanted not in scan._jdf.queryExecution().executedPlan().toString()
