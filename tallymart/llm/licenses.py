"""Rule-based license detection in a single projection of built-in Spark functions.

Rules are prefiltered by keyword, so only those with a keyword in the text are evaluated. They run on a copy of the
text with each word prefixed by its index, as in ``<0>mit<1>license<2>``, so that each match includes its word
offsets. Overlapping matches are then resolved by priority, containment and rule order. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.documents import sanitize_text
from tallymart.llm.license_rules import CONFIDENCE, RULES, Rule

# After lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_INDEX_PATTERN = "(?:<[0-9]+>)"
_RULE_TYPE = "struct<rule:int, priority:int, label:string, confidence:double, keywords:array<string>, regex:string>"

# The only non-ASCII character that lowercases to an ASCII letter.
_KELVIN_SIGN = "\u212a"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect license statements, returning ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` per row.

    Each detection has ``start`` and exclusive ``end`` word offsets, a ``rule`` index into ``rules``, that rule's
    ``priority``, ``label`` and ``confidence``, and a ``suppressed`` flag. It is suppressed by any higher-priority
    detection that overlaps it, or by an equal-priority detection that contains it. Ties on both priority and span go
    to the earlier rule. ``labels`` holds the sorted distinct labels of the unsuppressed detections, and ``score`` is
    their highest confidence, from 0 to 1.

    A null or empty text has no words, no detections and score 0. Input rows are not deduplicated.
    """
    lowercase_text = F.lower(
        F.replace(sanitize_text(), F.lit(_KELVIN_SIGN), F.lit("\ufffd"))
    )
    words_df = docs.select(
        "doc_id",
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    detections_df = words_df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _evaluate_once(
            F.sort_array(_find_rule_matches(F.col("words"), rules)), _resolve_overlaps
        ).alias("detections"),
    )
    unsuppressed = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    return detections_df.select(
        "*",
        F.sort_array(F.array_distinct(unsuppressed.label)).alias("labels"),
        F.coalesce(F.array_max(unsuppressed.confidence), F.lit(0.0)).alias("score"),
    )


def _find_rule_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules that have a keyword in ``words``."""
    rule_records = [
        {
            "rule": index,
            "priority": rule.priority,
            "label": rule.label,
            "confidence": CONFIDENCE[rule.priority],
            "keywords": rule.keywords.split(),
            "regex": _to_indexed_pattern(rule.pattern),
        }
        for index, rule in enumerate(rules)
    ]
    all_rules = F.from_json(F.lit(json.dumps(rule_records)), f"array<{_RULE_TYPE}>")
    all_keywords = F.array_distinct(
        F.split(F.lit(" ".join(rule.keywords for rule in rules)), " ")
    )
    indexed_text = F.array_join(
        F.transform(F.array_append(words, ""), _prefix_word_index), ""
    )

    def apply_candidate_rules(keywords: Column) -> Column:
        candidate_rules = F.filter(
            all_rules, lambda rule: F.arrays_overlap(rule.keywords, keywords)
        )
        matches = _evaluate_once(
            indexed_text,
            lambda text: F.flatten(
                F.transform(candidate_rules, lambda rule: _apply_rule(rule, text))
            ),
        )
        return F.when(F.size(keywords) > 0, matches).otherwise(F.array())

    return _evaluate_once(F.array_intersect(words, all_keywords), apply_candidate_rules)


def _prefix_word_index(word: Column, number: Column) -> Column:
    return F.concat(F.lit("<"), number.cast("string"), F.lit(">"), word)


def _to_indexed_pattern(pattern: str) -> str:
    body = pattern.replace(" ", _WORD_INDEX_PATTERN).replace(r"\w", "[^<]")
    return f"<[0-9]+>(?:{body})(?=<)"


def _apply_rule(rule: Column, indexed_text: Column) -> Column:
    def build_detection(match: Column) -> Column:
        return F.struct(
            F.regexp_extract(match, "^<([0-9]+)", 1).cast("long").alias("start"),
            (F.regexp_extract(match, "(?s).*<([0-9]+)", 1).cast("long") + 1).alias(
                "end"
            ),
            *(
                rule[name].alias(name)
                for name in ("rule", "priority", "label", "confidence")
            ),
        )

    return F.transform(
        F.regexp_extract_all(indexed_text, rule.regex, 0), build_detection
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Add a ``suppressed`` flag to each detection. ``detections`` must be sorted by start offset.

    Overlapping detections start less than the maximum span length apart, and each rule starts at most one match per
    word. This bounds the search window in the array, so texts with many detections are still resolved in linear time.
    """
    max_length = F.array_max(
        F.transform(detections, lambda detection: detection.end - detection.start)
    )

    def flag_suppressed(radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                detections, F.greatest(index + 1 - radius, F.lit(1)), 2 * radius + 1
            )
            return detection.withField(
                "suppressed",
                F.exists(neighbors, lambda other: _suppresses(other, detection)),
            )

        return F.transform(detections, flag_detection)

    return _evaluate_once(
        (max_length * F.size(F.array_distinct(detections.rule))).cast("int"),
        flag_suppressed,
    )


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other.start < detection.end) & (detection.start < other.end)
    contains = (other.start <= detection.start) & (detection.end <= other.end)
    takes_precedence = (other.end - other.start > detection.end - detection.start) | (
        other.rule < detection.rule
    )
    return F.when(
        other.priority == detection.priority, contains & takes_precedence
    ).otherwise(overlaps & (other.priority > detection.priority))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``. Inside an array function, Spark would recompute it per element."""
    return F.transform(F.array(expr), lambda value: func(value))[0]
