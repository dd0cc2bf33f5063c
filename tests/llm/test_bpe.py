"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import bpe
from tallymart.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    bpe_round_trip,
    tokenizer_path,
)
from tests.llm.corpus import edge_case_rows, documents, sort_rows, write_documents
from tests.support.compare import collect_sorted_rows

FRAGMENTS = [*" \n\t'.stdm1é ", "re", "ve", "ll", "  ", "aa", "<|endoftext|>", "<|"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load(tokenizer_path(BYTE_LEVEL_TOKENIZER))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=6))
def test_encode_matches_reference_and_round_trips(vocabulary, byte_level, texts):
    ids = vocabulary.encode(pa.array(["sliced off", *texts])[1:])
    assert [row.tolist() for row in ids] == [
        byte_level.encode(text).ids for text in texts
    ]
    assert vocabulary.decode(ids) == texts


def test_edge_case_digests_match_reference(spark, byte_level, tmp_path):
    def compute_digests(text):
        ids = byte_level.encode(text or "").ids
        decoded = byte_level.decode(ids, skip_special_tokens=False).encode()
        return len(ids), *(
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), decoded)
        )

    result = bpe_round_trip(
        spark, write_documents(documents(spark, edge_case_rows()), tmp_path)
    )
    assert collect_sorted_rows(result) == sort_rows(
        [(doc_id, *compute_digests(text)) for doc_id, text in edge_case_rows()]
    )


def test_decode_handles_truncated_invalid_and_null_ids(spark, vocabulary, byte_level):
    truncated_ids = byte_level.encode("a\U0001f37a").ids[:-1]
    rows = [(1, truncated_ids), (2, None), (3, [64, None, -1, 10**6, 65])]
    texts = bpe.decode(
        spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>").coalesce(1),
        vocabulary,
    )
    assert collect_sorted_rows(texts) == [
        (1, byte_level.decode(truncated_ids)),
        (2, ""),
        (3, "ab"),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        bpe.Vocabulary.load(tokenizer_path(WORD_LEVEL_TOKENIZER))
