"""Convert raw documents to training token ids: filter by language, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the full output of the previous stage. Results are checkpointed as Parquet in shared storage, so
losing an executor only requires recomputing part of one stage. Stages preserve extra columns of ``documents``
regardless of their names, never truncate texts, and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import bpe
from tallymart.llm.decontamination import drop_contaminated
from tallymart.llm.language import filter_by_language
from tallymart.llm.language_text import UNDETERMINED, TrigramModel
from tallymart.llm.near_duplicates import drop_near_duplicates
from tallymart.llm.pii import PiiTagger, redact_pii
from tallymart.llm.queries import BYTE_LEVEL_TOKENIZER, read_table, tokenizer_path
from tallymart.runtime import make_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus languages, including null and empty texts.

    The model is trained on the labels in ``lang``. If there are no labels, every document containing a letter is
    kept. Duplicate rows get the same result, and documents tied between two languages are dropped.
    """
    model = TrigramModel.train(docs)
    if model.languages == (UNDETERMINED,):
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model, host=F.col("source"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Identical rows collapse to one, null ids sort last, and null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and adjust ``n_chars`` by the change in text length. No rows are dropped."""
    text_length = F.zeroifnull(F.length("text"))
    redacted_df = redact_pii(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), PiiTagger.train()
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and the SHA-256 digest of the decoded text.

    Produces one output row per input row. Null text is treated as empty.
    """
    vocabulary = bpe.Vocabulary.load(tokenizer_path(BYTE_LEVEL_TOKENIZER))
    encoded_df = bpe.encode(docs, vocabulary, round_trip=True)
    return encoded_df.select(
        "doc_id",
        "token_ids",
        "n_tokens",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir``, and return the last one's stored result."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
