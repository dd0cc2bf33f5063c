"""Shared helpers for document DataFrames: text sanitization, batched NumPy processing and row filtering."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.operators.joins import broadcast_if_small

# Target bytes of text per slice; a single long text can exceed it. Working arrays use tens of times more memory.
SLICE_BYTES = 1 << 19

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def sanitize_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_digest() -> Column:
    """Return the 16-byte MD5 digest of the text, used with ``doc_id`` to distinguish rows that share an id."""
    return F.unhex(F.md5(sanitize_text())).alias("digest")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes unless already configured, and return ``df`` unchanged.

    Spark's default suits narrow rows. Both the JVM and Python hold several off-heap copies of each batch.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        conf.set(_ARROW_BATCH_BYTES_SETTING, str(_ARROW_BATCH_BYTES))
    return df


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at row boundaries into slices with about ``slice_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[Any]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text``, which must not be null, with the ``output_ddl`` columns that ``func`` computes per slice."""
    schema = StructType(
        [
            *(field for field in df.schema if field.name != "text"),
            *StructType.fromDDL(output_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *func(batch)], schema=arrow_schema
            )

    return limit_arrow_batch_size(df).mapInArrow(map_batches, schema)


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys_df`` on ``doc_id`` and text ``digest``. ``keys_df`` should be materialized."""
    return _join_on_id_and_digest(docs, keys_df, "left_anti")


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that match ``keys_df``, the complement of ``anti_join_docs``."""
    return _join_on_id_and_digest(docs, keys_df, "left_semi")


def _join_on_id_and_digest(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` and text digest, broadcasting ``keys_df`` if its measured size is small.

    Broadcasting avoids shuffling the texts. Otherwise, ``doc_id`` in the join key prevents skew from identical texts.
    """
    right_df = broadcast_if_small(keys_df.select("doc_id", "digest")).alias("listed")
    join_condition = F.col("docs.doc_id").eqNullSafe(F.col("listed.doc_id")) & (
        text_digest() == F.col("listed.digest")
    )
    return docs.alias("docs").join(right_df, join_condition, how)
