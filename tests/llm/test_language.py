"""Test language identification accuracy on held-out data and the contribution of each signal."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymart.llm.language import (
    LanguageIdConfig,
    identify_languages,
    identify_page_languages,
    filter_by_language,
)
from tallymart.llm.language_text import TrigramModel
from tallymart.llm.queries import read_table
from tests.llm.corpus import edge_case_rows, documents, generate_text
from tests.support.compare import collect_sorted_rows

# Every text is equally likely in both languages, so predictions depend only on the other signals.
UNDETERMINED_MODEL = TrigramModel(
    ("und", "de", "fr"),
    np.array([0, 90, 90], np.float32)[:, None].repeat(1 << 16, axis=1),
)


def test_identifies_language_of_held_out_documents(spark, sample):
    docs = read_table(spark, sample, "documents")
    held_out = F.col("doc_id") % 3 == 0
    predictions_df = identify_languages(
        docs.where(held_out),
        TrigramModel.train(docs.where(~held_out)),
        host=F.col("source"),
    )
    accuracy = (
        predictions_df.join(docs, "doc_id")
        .agg(F.avg(F.expr("int(kept AND language = lang)")))
        .first()[0]
    )
    assert accuracy > 0.99


def test_markup_tld_host_and_domain_each_resolve_ambiguous_text(spark):
    pages = [
        (f"http://shop.example.com/{i}", '<html lang="de-AT">text') for i in range(20)
    ]
    pages += [(f"http://example.org/{i}", "<html lang=FR>text") for i in range(40)]
    expected_languages = {
        ("https://SHOP.example.com:8/x", "text"): "de",
        ("http://new.example.com", "text"): "de",
        ("http://example.net", "text"): "fr",
        ("http://example.de", "text"): "de",
        (
            "http://example.info",
            '<meta content="de" http-equiv="Content-Language">text',
        ): "de",
        (None, "text"): "fr",
        (
            "http://example.org/empty",
            "<html lang=fr><script>text</script><nav>text</nav>",
        ): "und",
        (None, None): "und",
    }
    rows = [
        (page_id, html, None, url)
        for page_id, (url, html) in enumerate([*expected_languages, *pages])
    ]
    pages_df = documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    predictions = collect_sorted_rows(
        identify_page_languages(pages_df, UNDETERMINED_MODEL),
        "page_id",
        "language",
        "confidence",
    )[: len(expected_languages)]
    assert [language for _, language, _ in predictions] == list(
        expected_languages.values()
    )
    assert predictions[0][2] > predictions[1][2]


def test_prior_uses_leave_one_out_hierarchical_smoothing(spark):
    docs = documents(
        spark,
        [
            (0, "x", None, "a.one.org"),
            (1, "x", "de", "a.one.org"),
            (2, "x", "fr", "b.one.org"),
        ],
    )
    predictions_df = identify_languages(
        docs,
        UNDETERMINED_MODEL,
        LanguageIdConfig(smoothing=3.0),
        F.col("source"),
        F.col("lang"),
    )
    declared_language_vote = 18 / 19
    corpus_prior = (1 + 3 / 3) / (2 + 3)
    domain_prior = (1 + 3 * corpus_prior) / (2 + 3)
    expected = (declared_language_vote + 3 * domain_prior) / (1 + 6 * domain_prior)
    assert collect_sorted_rows(
        predictions_df, "doc_id", "language", "confidence", "kept"
    )[0] == (0, "de", pytest.approx(expected), False)


def test_filter_keeps_only_edge_case_rows_in_target_language(cluster_like):
    labelled = [
        (seed, generate_text(seed, 300, language), language)
        for seed in range(50, 60)
        for language in ("en", "de")
    ]
    model = TrigramModel.train(
        documents(cluster_like, [*labelled, (1, None, "fr"), (2, "text", "???")])
    )
    docs = documents(
        cluster_like,
        [
            *edge_case_rows(),
            (30, generate_text(5, 50, "de")),
            (31, "просто русский текст " * 9),
        ],
    )
    filtered_df = filter_by_language(
        docs, model, LanguageIdConfig(wanted=["en"]), F.col("source")
    )
    assert model.languages == ("und", "de", "en") and filtered_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        8,
        20,
        20,
        21,
        21,
    ]


def test_tie_predicts_first_language_and_rejects_document(spark):
    predictions_df = identify_languages(
        documents(spark, [(1, "x")]), UNDETERMINED_MODEL
    )
    assert collect_sorted_rows(predictions_df, "language", "confidence", "kept") == [
        ("de", 0.5, False)
    ]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = TrigramModel.train(documents(spark, []))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), model), "language", "kept"
    ) == [("und", False)]
