"""Test token files for lossless round trips, row ordering and index-based data skipping."""

from __future__ import annotations

import struct
import zlib
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymart.llm import piece_memo, tokenizing
from tallymart.llm.piece_memo import PieceMemo
from tallymart.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    orc_token_files,
    tokenizer_path,
)
from tallymart.llm.ragged import Ragged
from tallymart.llm.token_store import TokenFileLayout, TokenStore
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    write_documents,
)
from tests.support.compare import collect_sorted_rows

FRAGMENTS = [*" \n\t\v'.sΣİ1é́ \x1c", *"J\u030c,!<>", "the", "Y" * 23, "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=[WORD_LEVEL_TOKENIZER, BYTE_LEVEL_TOKENIZER])
def encoders(request) -> tuple[tokenizing.TextEncoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return tokenizing.TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_memoized_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids = encoder.encode(pa.array(["sliced off", *texts])[1:])
    assert [row.tolist() for row in ids] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_latin_1_characters_match_reference_tokenizer_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "PieceMemo", partial(PieceMemo, max_entries=1))
    tokenizer_json = Path(tokenizer_path(WORD_LEVEL_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    text = " ".join(
        f"A{character} {character}s. é{character}{character}"
        for character in map(chr, range(256))
    )
    (ids,) = tokenizing.TextEncoder(tokenizer_json).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("slot_bits", [2, 8, 13])
def test_cache_handles_collisions_and_encodes_cached_pieces_once(
    monkeypatch, slot_bits
):
    def encode_pieces(pieces):
        cache_misses.extend(pieces)
        return Ragged.of_bytes(pa.array(pieces, pa.binary()))

    monkeypatch.setattr(piece_memo, "_SLOT_BITS", slot_bits)
    cache = PieceMemo()
    cache_misses = []
    rng = np.random.default_rng(slot_bits)
    text = bytes(rng.choice(list(b"\0\0\0a"), 130).tolist())
    for _ in range(6):
        starts = rng.integers(100, size=900)
        ends = starts + rng.integers(30, size=900)
        actual = [
            bytes(ids.tolist()) for ids in cache.ids(text, starts, ends, encode_pieces)
        ]
        assert actual == [text[start:end] for start, end in zip(starts, ends)]
    short_pieces = [piece for piece in cache_misses if len(piece) <= 24]
    assert (len(short_pieces) == len({*short_pieces})) == (slot_bits == 13)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    def sort_key(row):
        return row[0] is not None, row[0], len((row[1] or "").encode()), row[1]

    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_LEVEL_TOKENIZER))
    rows = sorted(edge_case_rows(), key=sort_key)
    encoded = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert collect_sorted_rows(
        orc_token_files(spark, write_documents(documents(spark, rows[::-1]), tmp_path))
    ) == sort_rows(expected)


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        orc_token_files(
            spark, write_documents(documents(spark, []), tmp_path)
        ).collect()
        == []
    )


def test_stripes_are_read_in_parallel_and_lookups_skip_rows(spark, tmp_path):
    session = spark.newSession()
    doc_count = 3000 * spark.sparkContext.defaultParallelism
    text = F.concat_ws(" ", F.shuffle(F.split(F.lit(generate_text(0, 12)), " ")))
    store = TokenStore(session, str(tmp_path))
    docs = session.range(0, 2 * doc_count, 2).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    store.write(
        docs,
        tokenizer_path(WORD_LEVEL_TOKENIZER),
        1,
        TokenFileLayout(stripe_bytes=1 << 16, bloom_false_positives=1e-4),
    )

    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(0, 2 * doc_count, 2))
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    assert store.read().select(F.spark_partition_id()).distinct().count() > len(files)

    def count_matched_and_scanned_rows(doc_id):
        matched_df = store.fetch([doc_id]).select("doc_id", "start")
        rows = matched_df.collect()
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(rows), scan.metrics().apply("numOutputRows").value()

    session.conf.set("spark.sql.adaptive.enabled", "false")
    matched_count, scanned_count = count_matched_and_scanned_rows(500)
    assert matched_count == 1 and scanned_count <= 1000
    # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(501) == (0, 0)
