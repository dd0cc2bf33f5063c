"""End-to-end tests of the corpus pipeline, from input documents to decoded token IDs. All PII is synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    generate_text,
    write_documents,
)
from tests.support.compare import collect_sorted_rows


def write_data_folder(spark, folder, rows, benchmark_texts):
    benchmark = documents(spark, list(enumerate(benchmark_texts))).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark.write.parquet(str(folder / "benchmark.parquet"))
    return write_documents(
        documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars"),
        folder,
    )


def test_applies_every_stage_and_preserves_clean_documents(
    spark, byte_level, tmp_path, monkeypatch
):
    clean_rows = [
        (seed, generate_text(seed, 150, language), language, "web")
        for seed, language in enumerate(["en", "fr"] * 8)
    ]
    clean_rows += [
        (None, generate_text(50), None, None),
        (17, generate_text(51, 120_000), "en", None),
    ]
    dirty_rows = [
        (20, None, "en", "web"),
        (21, "просто русский текст без метки", None, "web"),
        clean_rows[0],
        (22, *clean_rows[1][1:]),
        (23, replace_words(clean_rows[2][1], [70]), "en", "web"),
        (
            24,
            f"{generate_text(60)} {generate_text(61, 30)} {generate_text(62)}",
            "en",
            "web",
        ),
        (25, f"{generate_text(63)} kim@example.org", "en", "web"),
    ]
    folder = write_data_folder(
        spark, tmp_path, clean_rows + dirty_rows, [generate_text(61, 30)]
    )
    stage_inputs = []

    def spy_on_stage(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(
            (docs.count(), docs.dtypes)
        ) or stage(spark, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "token_ids"
    )
    expected = [*(row[:2] for row in clean_rows), (25, f"{generate_text(63)} [EMAIL]")]
    assert [(doc_id, byte_level.decode(ids)) for doc_id, ids in encoded] == sort_rows(
        expected
    )
    assert stage_inputs == [
        (count, stage_inputs[0][1]) for count in (25, 23, 20, 19, 19)
    ]


def test_language_filter_drops_only_texts_without_letters_when_corpus_is_untagged(
    spark, tmp_path
):
    docs = documents(
        spark,
        [
            (1, generate_text(1)),
            (1, generate_text(1)),
            (2, "日本語"),
            (3, None),
            (4, ""),
            (5, "12 ?"),
        ],
    )
    filtered_df = corpus_pipeline.filter_languages(spark, docs, str(tmp_path))
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(1,), (1,), (2,)]


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )
