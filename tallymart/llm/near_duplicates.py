"""Near-duplicate detection using Order MinHash, with candidate pairs verified by banded alignment.

Exact duplicates are first collapsed into one node. Nodes that share an LSH bucket are candidates, but a bucket is never
expanded into all of its pairs or collected in a single task:

1. Each bucket member is aligned with the bucket's most representative member. This puts most of any group of near
   duplicates into one cluster, in time linear in the group's size.
2. Members that remain in different clusters may still be similar. Two similar texts must share one of their rarest
   k-mers (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), so exactly those pairs are also aligned. Texts
   that share only boilerplate have too many unique k-mers to pass the filter and are never paired.

The clusters therefore match those from an all-pairs alignment within every bucket, with no cap on bucket size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.documents import (
    map_texts,
    semi_join_docs,
    text_digest,
    slice_text_batches,
    sanitize_text,
    anti_join_docs,
)
from tallymart.llm.order_minhash import (
    ROUNDING_EPSILON,
    meets_alignment_threshold,
    label_occurrences,
    sketch,
)
from tallymart.llm.ragged import Ragged
from tallymart.llm.words import hash_words, shingles
from tallymart.operators.components import connected_components
from tallymart.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    lookup,
    lookup_all,
)
from tallymart.runtime import materialize

# Nodes that share a k-mer are split into chunks of roughly this size before the self-join.
_NODES_PER_CHUNK = 1000


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if an alignment matches at least a ``similarity`` fraction of the longer text's k-mers
    in order. A k-mer is ``words`` consecutive words, ignoring case and punctuation. With the default ``bands`` and
    ``picks``, two texts right at the threshold share a bucket 99.98% of the time.
    """

    similarity: float = 0.8
    words: int = 5
    bands: int = 24
    picks: int = 3

    def kmers(self, texts: pa.Array) -> Ragged:
        return shingles(hash_words(texts), self.words)


def find_duplicate_clusters(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``class_id``, ``class_size`` and ``is_duplicate`` for each input row.

    A cluster contains rows that are exact duplicates or transitively linked as near duplicates. ``class_id`` is its
    smallest ``doc_id`` (nulls last). Every other document is flagged as a duplicate; repeated rows get the same flag.
    A text shorter than one k-mer is treated as a single k-mer. Null texts and texts without words only match exactly.
    """
    sketches = materialize(
        map_texts(
            docs.select("doc_id", text_digest(), sanitize_text()),
            lambda batch: [
                sketch(
                    config.kmers(batch["text"]), config.bands, config.picks
                ).to_lists()
            ],
            "buckets array<bigint>",
        )
    )
    agg_exprs = [
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    ]
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(*agg_exprs)
        .withColumn("node", F.monotonically_increasing_id())
    )

    labelled = lookup(
        nodes.drop("buckets"), _find_duplicate_components(docs, nodes, config), ["node"]
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))
    clusters = labelled.groupBy("component").agg(
        first_doc["doc_id"].alias("class_id"),
        first_doc["digest"].alias("first_digest"),
        F.sum("copies").alias("class_size"),
    )
    cluster_members = lookup(
        labelled.select("digest", "component"),
        materialize(clusters.where("class_size > 1")),
        ["component"],
        "inner",
    )
    joined = lookup(
        sketches.select("doc_id", "digest"), materialize(cluster_members), ["digest"]
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("class_id")) & (
        F.col("digest") == F.col("first_digest")
    )
    return joined.select(
        "doc_id",
        "digest",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("class_size").isNotNull() & ~is_first).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the first document in each cluster from ``find_duplicate_clusters``."""
    clustered = materialize(
        find_duplicate_clusters(docs, config).where("class_size > 1")
    )
    repeated_keys = (
        clustered.where(~F.col("is_duplicate"))
        .groupBy("doc_id", "digest")
        .count()
        .where("count > 1")
    )
    canonical_docs = anti_join_docs(docs, clustered.where("is_duplicate"))
    if repeated_keys.isEmpty():
        return canonical_docs
    deduplicated = (
        semi_join_docs(docs, repeated_keys)
        .groupBy("doc_id", text_digest())
        .agg(F.first(F.struct("*")).alias("row"))
    )
    return anti_join_docs(canonical_docs, repeated_keys).union(
        deduplicated.select("row.*")
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a near duplicate."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = materialize(
        members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    members = materialize(lookup(members, buckets, ["bucket"], "inner"))
    texts = _get_candidate_texts(docs, nodes, members)

    profiles = _build_kmer_profiles(
        texts.where("crowded").select("node", "text"), config
    )
    scored_members = lookup(
        members.where("size > 2"),
        profiles.select("node", "typicality"),
        ["node"],
        "inner",
    )
    representatives = materialize(
        scored_members.groupBy("bucket").agg(
            F.max(F.struct("typicality", "node"))["node"].alias("a")
        )
    )
    representative_pairs = lookup(
        scored_members.select("bucket", F.col("node").alias("b")),
        representatives,
        ["bucket"],
        "inner",
    ).where("a != b")
    direct_pairs = (
        members.where("size = 2")
        .groupBy("bucket")
        .agg(F.min("node").alias("a"), F.max("node").alias("b"))
    )
    edges = _verify_pairs(
        representative_pairs.select("a", "b").union(direct_pairs.select("a", "b")),
        texts,
        config,
    )
    clusters = materialize(connected_components(edges))

    cross_cluster_edges = _verify_pairs(
        _find_cross_cluster_pairs(profiles, clusters), texts, config
    )
    return (
        clusters
        if cross_cluster_edges.isEmpty()
        else _merge_clusters(clusters, cross_cluster_edges)
    )


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each candidate ``node`` and its ``text``, flagged ``crowded`` if in a bucket of more than two nodes."""
    candidates = members.groupBy("node").agg((F.max("size") > 2).alias("crowded"))
    candidate_nodes = materialize(nodes.drop("buckets").join(candidates, "node"))
    texts = docs.select("doc_id", text_digest(), sanitize_text())
    matched = join_null_safe(
        texts, broadcast_if_small(candidate_nodes), ["doc_id", "digest"], "inner"
    )
    matched = materialize(matched.select("node", "crowded", "copies", "text"))
    return matched.where("copies = 1").union(
        materialize(matched.where("copies > 1").dropDuplicates(["node"]))
    )


def _build_kmer_profiles(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Profile each ``node`` that shares enough k-mers with other nodes to possibly have a near duplicate.

    ``typicality`` is the mean document frequency of its k-mers, counting unshared ones as zero. ``rare`` lists its
    rarest shared k-mers, and is long enough that the lists of any two near duplicates must overlap (prefix filter).
    """

    def label_kmers(batch: pa.RecordBatch) -> list[pa.Array]:
        kmers = config.kmers(batch["text"])
        labelled = np.concatenate(
            [label_occurrences(text_kmers) for text_kmers in kmers]
        )
        return [Ragged(labelled.view(np.int64), kmers.offsets).to_lists()]

    kmers = map_texts(texts, label_kmers, "kmers array<bigint>").select(
        "node", F.size("kmers").alias("length"), F.explode("kmers").alias("kmer")
    )
    shared_kmers = materialize(
        kmers.groupBy("kmer").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    min_matches = F.ceil(F.col("length") * config.similarity - ROUNDING_EPSILON)
    kmers_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "kmer")))[
        "kmer"
    ]
    return materialize(
        lookup(kmers, shared_kmers, ["kmer"], "inner")
        .groupBy("node", "length")
        .agg(
            (F.sum("holders") / F.col("length")).alias("typicality"),
            kmers_by_frequency.alias("shared"),
        )
        .where(F.size("shared") >= min_matches)
        .select(
            "node",
            "typicality",
            F.slice(
                "shared", 1, (F.size("shared") - min_matches + 1).cast("int")
            ).alias("rare"),
        )
    )


def _find_cross_cluster_pairs(profiles: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return node pairs ``a``, ``b`` from different clusters that share a rare k-mer.

    One side of the self-join excludes each k-mer's largest cluster, so that cluster is never joined with itself.
    """
    node_kmers = lookup(profiles, clusters, ["node"]).select(
        "node",
        F.coalesce("component", "node").alias("component"),
        F.explode("rare").alias("kmer"),
    )
    kmer_stats = (
        node_kmers.groupBy("kmer", "component")
        .count()
        .groupBy("kmer")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.ceil(F.sum("count") / _NODES_PER_CHUNK).alias("parts"),
            F.count("*").alias("classes"),
        )
    )
    node_kmers = materialize(
        lookup(
            node_kmers,
            materialize(kmer_stats.where("classes > 1").drop("classes")),
            ["kmer"],
            "inner",
        )
    )
    salted = node_kmers.select(
        "kmer",
        F.pmod(F.xxhash64("node"), "parts").alias("part"),
        F.col("node").alias("a"),
        F.col("component").alias("partner_component"),
    )
    replicated = node_kmers.where("component != largest").withColumn(
        "part", F.explode(F.expr("sequence(0, parts - 1)"))
    )
    pair_order_filter = "partner_component = largest OR partner_component < component"
    return (
        replicated.join(salted, ["kmer", "part"])
        .where(pair_order_filter)
        .select("a", F.col("node").alias("b"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the distinct node pairs ``a``, ``b`` whose texts align. ``a`` is the more skewed key and is joined last."""

    def filter_aligned_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            encoded = pa.concat_arrays(
                [batch["text"], batch["other"]]
            ).dictionary_encode()
            kmers, pair_indices = config.kmers(
                encoded.dictionary
            ), encoded.indices.to_numpy().reshape(2, -1)
            is_aligned = [
                meets_alignment_threshold(kmers[left], kmers[right], config.similarity)
                for left, right in pair_indices.T
            ]
            yield batch.select(["a", "b"]).filter(is_aligned)

    joined = pairs = materialize(pairs.distinct())
    for side in ("b", "a"):
        join_keys = broadcast_if_small(pairs.select(side).distinct())
        side_texts = (
            texts.select("node", "text")
            .toDF(side, f"text_{side}")
            .join(join_keys, side, "left_semi")
        )
        joined = lookup(joined, side_texts, [side], "inner", small=False)
    a_is_longer = F.octet_length("text_a") > F.octet_length("text_b")
    longer_first = joined.select(
        "a",
        "b",
        F.when(a_is_longer, F.col("text_a")).otherwise(F.col("text_b")).alias("text"),
        F.when(a_is_longer, F.col("text_b")).otherwise(F.col("text_a")).alias("other"),
    )
    return materialize(
        longer_first.mapInArrow(filter_aligned_pairs, "a bigint, b bigint")
    )


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge clusters connected by ``edges``. A component id is one of its node ids, so it can be used as a node."""
    labelled_edges = lookup_all(
        edges, [(clusters.toDF(side, f"class_{side}"), [side]) for side in ("a", "b")]
    )
    cluster_edges = labelled_edges.select(
        *(F.coalesce(f"class_{side}", side).alias(side) for side in ("a", "b"))
    )
    merged = materialize(connected_components(cluster_edges))
    relabelled = lookup(clusters, merged.toDF("component", "merged"), ["component"])
    new_nodes = lookup(merged, clusters.select("node"), ["node"], "left_anti")
    return materialize(
        new_nodes.union(relabelled.select("node", F.coalesce("merged", "component")))
    )
