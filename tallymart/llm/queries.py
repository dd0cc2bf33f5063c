"""Ready-to-run corpus jobs. Each applies one operator to full tables and returns per-document results.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html) as ``<name>.parquet``. ``TOKENIZER_DIR`` points to the vocabulary directory.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import bpe
from tallymart.llm.decontamination import contamination_report
from tallymart.llm.documents import text_digest
from tallymart.llm.language import identify_languages, identify_page_languages
from tallymart.llm.language_text import TrigramModel
from tallymart.llm.license_rules import RULES
from tallymart.llm.licenses import scan_licenses
from tallymart.llm.near_duplicates import find_duplicate_clusters
from tallymart.llm.pii import PATTERN_KINDS, PiiTagger, find_pii
from tallymart.llm.quality import fit_reference_profiles, evaluate_quality
from tallymart.llm.ragged import Ragged
from tallymart.llm.sharding import assign_shards
from tallymart.llm.token_store import TokenStore
from tallymart.llm.toxicity import ToxicityModel
from tallymart.operators.joins import broadcast_if_small
from tallymart.runtime import make_scratch_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SHARDS = 8
FOLDS = 5

# The license report counts and labels every occurrence of these phrases, even if another rule overrides the match.
BASE_LICENSE_PHRASES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def orc_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as ORC token files, and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, make_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(WORD_LEVEL_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    return store.read().mapInArrow(
        _compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and first and last positions of base phrase matches."""
    scan = scan_licenses(read_table(spark, data_dir, "documents"))
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(RULES)
        if rule.pattern in BASE_LICENSE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection.rule.isin(base_rule_ids)
    )
    return scan.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections.start).alias("first_word"),
        F.array_max(base_detections.start).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_detections.label)), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union(base_detections.label, scan.labels)), ","
        ).alias("labels"),
        "score",
        F.array_join(scan.labels, ",").alias("resolved_labels"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return bpe.encode(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        packed=True,
        round_trip=True,
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the confirmed toxic documents outside the held-out fold, then score every document.

    All other documents in the training folds are treated as unlabelled. Their labels are used only to estimate the
    class prior, which counts each distinct text once to match the deduplicated training sample.
    """
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    binary_labels = broadcast_if_small(
        train_labels.select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"))
    )
    labelled_docs = documents.select("doc_id", text_digest()).join(
        binary_labels, "doc_id"
    )
    labels_by_digest = labelled_docs.groupBy("digest").agg(
        F.avg("toxic").alias("toxic")
    )
    num_toxic, num_labelled = labels_by_digest.agg(
        F.zeroifnull(F.sum("toxic")), F.count("toxic")
    ).first()
    positives = documents.join(
        broadcast_if_small(train_labels.where("toxic = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    model = ToxicityModel.train(
        positives,
        documents.where(~is_held_out),
        prior=(num_toxic + 0.1) / (num_labelled + 1),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it matches."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on the document labels. Extra signals are markup and URL for pages, source for documents.
    """
    documents = read_table(spark, data_dir, "documents")
    model = TrigramModel.train(documents)
    doc_predictions = identify_languages(documents, model, host=F.col("source"))
    page_predictions = identify_page_languages(
        read_table(spark, data_dir, "pages"), model
    )
    predictions = doc_predictions.unionByName(
        page_predictions, allowMissingColumns=True
    )
    return predictions.select(
        "doc_id", "page_id", "language", "confidence", "text_language", "kept"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_pii(read_table(spark, data_dir, "documents"), PiiTagger.train()).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by the cluster's first document."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the count rules and per-language reference profiles fitted on the full corpus."""
    documents = read_table(spark, data_dir, "documents")
    return evaluate_quality(documents, fit_reference_profiles(documents))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    The strategy (``law``) is ``bytes``: shards are balanced by size, and changing the shard count reassigns documents.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def _compute_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``token_ids`` with the CRC-32 of the ids encoded as little-endian 32-bit integers."""
    for batch in batches:
        checksums = [
            zlib.crc32(ids.astype("<i4", copy=False))
            for ids in Ragged.of_lists(batch["token_ids"])
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
