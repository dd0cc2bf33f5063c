"""Test dot-product bin packing, shard balance under skew, slot assignment and shard output files."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tallymart.llm.queries import balanced_shards
from tallymart.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.corpus import edge_case_rows, documents, sort_rows, write_documents
from tests.support.compare import collect_sorted_rows


def test_complementary_loads_share_a_bin():
    loads = np.array([[0.9, 0.1], [0.8, 0.2], [0.1, 0.9], [0.2, 0.8]])
    assert pack_bins(loads, np.ones((2, 2))).tolist() == [0, 1, 0, 1]


def test_balances_size_tokens_and_row_count_under_skew(spark, cluster_like):
    rng = random.Random(0)
    texts = [
        f"{n} " + rng.choice(["a ", "wordier "]) * int(rng.lognormvariate(4, 1))
        for n in range(3000)
    ]
    rows = list(enumerate([*texts, *texts[:300], *[texts[0]] * 100, *["hot"] * 1700]))
    assignments = collect_sorted_rows(
        assign_shards(documents(spark, rows), 4),
        "doc_id",
        "shard",
        "slot",
        "size",
        "tokens",
    )
    _, shards, slots, sizes, tokens = np.array(assignments).T
    for weights in (sizes, tokens, None):
        loads = np.bincount(shards, weights)
        assert len(loads) == 4 and loads.max() / loads.min() < 1.03
    assert all(
        slots[shards == shard].tolist() == list(range((shards == shard).sum()))
        for shard in range(4)
    )
    assert len(
        {(text, shard) for (_, text), shard in zip(rows, shards) if text != "hot"}
    ) == len(texts)

    rerun_df = assign_shards(documents(cluster_like, rows[::-1], partitions=5), 4)
    assert (
        collect_sorted_rows(rerun_df, "doc_id", "shard", "slot", "size", "tokens")
        == assignments
    )


def test_assigns_unique_contiguous_slots_to_edge_case_rows(spark, tmp_path):
    result = collect_sorted_rows(
        balanced_shards(
            spark, write_documents(documents(spark, edge_case_rows()), tmp_path)
        )
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes") for doc_id, data in encoded
    ]
    assert [row[:4] for row in result] == sort_rows(expected)
    shard_slots = {row[4:6] for row in result}
    assert len(shard_slots) == len(result) and all(
        slot == 0 or (shard, slot - 1) in shard_slots for shard, slot in shard_slots
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    rows = [(None, "a"), (1, None), (2, "b c"), (2, "b c"), (2, "d"), (3, "e")]
    docs = documents(spark, rows)
    write_shards(docs, assign_shards(docs, 2), str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == sort_rows(rows)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)
