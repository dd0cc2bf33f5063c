"""ORC storage for a tokenized corpus, supporting parallel scans and point lookups.

``tokens/`` holds one row per document, sorted by ``doc_id`` within and across files. ORC stores the token ids as
run-length encoded integers, in stripes that tasks read independently. Each stripe has a row index with ``doc_id``
min/max statistics and a Bloom filter per row group, so lookups skip irrelevant files, stripes and row groups.
``parts/`` has one row per file, with that file's global token offset. It is written last.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.llm.documents import (
    limit_arrow_batch_size,
    slice_text_batches,
    sanitize_text,
)
from tallymart.llm.ragged import Ragged
from tallymart.llm.tokenizing import TextEncoder
from tallymart.operators.joins import lookup

_STORAGE_COLUMN_TYPES = {
    "doc_id": "bigint",
    "part": "int",
    "offset": "bigint",
    "n_tokens": "bigint",
    "token_ids": "array<int>",
}
_STORAGE_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in _STORAGE_COLUMN_TYPES.items()
)


@dataclass(frozen=True)
class TokenFileLayout:
    """ORC file sizing and index settings. A corpus is split into at least as many files as the cluster has cores."""

    text_bytes_per_file: int = 256 << 20
    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def orc_options(self) -> dict[str, str | float]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 100,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes token files in a directory that must be accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> None:
        """Tokenize every text, append ``eos_id``, and write the files. The directory must not already contain a store.

        A null or empty text is stored as just ``eos_id``. Null document ids sort first, rows with the same id are
        ordered by text length and then by text, and duplicate rows are preserved. Empty input produces an empty store.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        texts = limit_arrow_batch_size(docs).select(
            F.col("doc_id").cast("long"), "text"
        )
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_files = max(
            math.ceil(text_bytes / layout.text_bytes_per_file),
            self.spark.sparkContext.defaultParallelism,
        )

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = TextEncoder(tokenizer_json)
            token_offset = 0
            for batch in slice_text_batches(batches):
                ids = encoder.encode(batch["text"])
                ids = Ragged.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
                )
                partition_ids = np.full(
                    len(ids), TaskContext.get().partitionId(), np.int32
                )
                columns = [
                    batch["doc_id"],
                    partition_ids,
                    token_offset + ids.offsets[:-1],
                    ids.lengths,
                    ids.to_lists(),
                ]
                yield pa.record_batch(columns, names=list(_STORAGE_COLUMN_TYPES))
                token_offset += len(ids.values)

        # Sort before encoding: range partitioning samples its input, so everything upstream is evaluated twice.
        sort_keys = ["doc_id", F.octet_length("text")]
        sorted_texts = texts.repartitionByRange(
            num_files, *sort_keys
        ).sortWithinPartitions(*sort_keys, "text")
        encoded = sorted_texts.select("doc_id", sanitize_text()).mapInArrow(
            encode_partition, _STORAGE_DDL
        )
        encoded.write.options(**layout.orc_options()).orc(f"{self.folder}/tokens")

        partition_stats = (
            self._stored()
            .groupBy("part")
            .agg(F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        )
        partition_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col(
            "n_tokens"
        )
        partition_stats.withColumn("part_start", partition_offset).write.parquet(
            f"{self.folder}/parts"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to the ORC indexes.
        """
        partition_offsets = self.spark.read.parquet(f"{self.folder}/parts").select(
            "part", "part_start"
        )
        start = (F.col("part_start") + F.col("offset")).alias("start")
        return lookup(self._stored(), partition_offsets, ["part"]).select(
            "doc_id", start, "n_tokens", "token_ids"
        )

    def fetch(self, doc_ids: Sequence[int]) -> DataFrame:
        """Return the ``read`` rows for a small set of documents, using Bloom filters to skip row groups."""
        return self.read().where(F.col("doc_id").isin(list(doc_ids)))

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_STORAGE_DDL).orc(f"{self.folder}/tokens")
