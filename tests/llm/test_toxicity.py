"""Test that positive-unlabelled learning detects unlabelled toxic texts. The insults are made-up words."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymart.llm.positive_unlabelled import fit_non_negative_pu, sigmoid
from tallymart.llm.queries import read_table, toxicity_scores
from tallymart.llm.ragged import Ragged
from tallymart.llm.toxicity import ToxicityModel, TrainingConfig
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support.compare import collect_sorted_rows


def make_feature_rows(*features: list[int]) -> Ragged:
    return Ragged.of_lengths(np.array(sum(features, []), int), list(map(len, features)))


def test_learns_positive_feature_when_most_of_its_rows_are_unlabelled():
    positives = make_feature_rows(*[[0, 1], [0]] * 5)
    unlabelled = make_feature_rows(*[[0, 1], [0]] * 150, *[[1], []] * 350)
    weights, bias = fit_non_negative_pu(
        positives, unlabelled, prior=0.3, penalties=np.full(2, 1e-4)
    )
    assert sigmoid(weights[0] + bias) > 0.9 and sigmoid(weights[1] + bias) < 0.1


def test_negative_class_risk_is_clamped_at_zero_when_positives_can_be_memorized():
    positives = make_feature_rows(*([row] for row in range(10)))
    unlabelled = make_feature_rows(*[[]] * 100)
    weights, bias = fit_non_negative_pu(
        positives, unlabelled, prior=0.3, penalties=np.zeros(10)
    )
    assert sigmoid(bias) - 0.3 * sigmoid(weights + bias).mean() > -0.01


def test_model_trained_on_capped_sample_scores_edge_case_rows(cluster_like):
    toxic = [
        (seed, f"{generate_text(seed, 30)} {['grobnik', 'Snarfwit!'][seed % 2]}")
        for seed in range(100, 200)
    ]
    corpus = [
        *toxic,
        *((seed, generate_text(seed, 30)) for seed in range(200, 500)),
        *edge_case_rows(100),
    ]
    positives_df = documents(cluster_like, toxic[:60])
    unlabelled_df = documents(cluster_like, corpus)
    model = ToxicityModel.train(
        positives_df,
        unlabelled_df,
        0.25,
        TrainingConfig(max_confirmed=40, max_unlabelled=300),
    )
    toxic_suffix_row = (99, generate_text(0, 120_000) + " grobniks grobnik")
    scores = collect_sorted_rows(
        model.score(
            documents(cluster_like, [*edge_case_rows(), toxic_suffix_row, *toxic[60:]])
        )
    )
    assert len(scores) == len(edge_case_rows()) + 41
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [
        99,
        *range(160, 200),
    ]


def test_retains_weak_term_among_thousands_of_stronger_terms(spark):
    strong_terms_text = " ".join(f"z{i:04}" for i in range(2_500))
    toxic = [
        (
            seed,
            f"{generate_text(seed, 10)} {strong_terms_text if seed < 30 else 'grobnik'}",
        )
        for seed in range(50)
    ]
    corpus = [*toxic, *((seed, generate_text(seed)) for seed in range(50, 3_000))]
    model = ToxicityModel.train(
        documents(spark, toxic), documents(spark, corpus), len(toxic) / len(corpus)
    )
    unseen_df = documents(
        spark,
        [
            (1, f"{generate_text(3_001, 10)} grobnik"),
            (2, strong_terms_text),
            (3, generate_text(3_003)),
        ],
    )
    assert [
        doc_id
        for doc_id, score in collect_sorted_rows(model.score(unseen_df))
        if score >= 0.5
    ] == [1, 2]
    assert len(model.terms) > 2_500


def test_labelled_duplicates_do_not_change_scores(spark, tmp_path):
    def compute_scores(rows, folder):
        labels = spark.createDataFrame(
            [(row[0], int("grobnik" in row[1])) for row in rows],
            "doc_id long, toxic int",
        )
        labels.write.parquet(str(folder / "labels.parquet"))
        return dict(
            collect_sorted_rows(
                toxicity_scores(spark, write_documents(documents(spark, rows), folder)),
                "doc_id",
                "score",
            )
        )

    corpus = [
        (seed, generate_text(seed, 30) + " grobnik" * (seed < 40))
        for seed in range(300)
    ]
    duplicates = [(doc_id, corpus[1][1]) for doc_id in range(300, 600)]
    baseline = compute_scores(corpus, tmp_path / "plain")
    with_duplicates = compute_scores([*corpus, *duplicates], tmp_path / "copied")
    assert with_duplicates == pytest.approx(
        baseline | {doc_id: baseline[1] for doc_id, _ in duplicates}
    )


def test_model_trained_on_empty_input_predicts_prior(spark):
    empty_df = documents(spark, [])
    model = ToxicityModel.train(empty_df, empty_df, 0.2)
    assert collect_sorted_rows(model.score(documents(spark, [(1, "text")]))) == [
        (1, pytest.approx(0.2))
    ]
    assert model.score(empty_df).collect() == []


def test_predicts_true_held_out_labels_when_flipped_in_input(
    spark, data_root, tmp_path
):
    folder = f"{data_root}/sf0.1"
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped = F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_table(spark, folder, "labels").withColumn("toxic", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = collect_sorted_rows(
        toxicity_scores(
            spark, write_documents(read_table(spark, folder, "documents"), tmp_path)
        )
    )
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, _, _ in result
    )
    labels = dict(read_sample_rows(folder, "labels", "doc_id", "toxic"))
    flagged_by_label = {
        label: [row[3] for row in result if row[1] and labels.get(row[0]) == label]
        for label in (0, 1)
    }
    assert np.mean(flagged_by_label[1]) > 0.8 and np.mean(flagged_by_label[0]) < 0.02
