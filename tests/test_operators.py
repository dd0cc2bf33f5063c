"""Tests for the generic operators against brute-force implementations and under heavy data skew."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymart.operators import components
from tallymart.operators.components import connected_components
from tallymart.operators.cooccurrence import count_cooccurrences, count_distinct_baskets
from tallymart.operators.frequent import find_frequent_values
from tallymart.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup,
    lookup_all,
)
from tallymart.operators.ranking import add_row_numbers, rank_within_groups
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("small", [True, False])
@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(cluster_like, how, null_safe, small):
    df = cluster_like.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    )
    lookup_df = cluster_like.range(30).selectExpr(
        "nullif(int(id), 0) AS key", "id * 2 AS value"
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    expected = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert collect_sorted_rows(
        lookup(df, lookup_df, ["key"], how, null_safe=null_safe, small=small)
    ) == collect_sorted_rows(expected)


def test_lookup_all_joins_small_and_large_tables(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    df = session.range(200).selectExpr("if(id < 99, 0, id) AS many", "id % 3 AS few")
    large_df = session.range(150).selectExpr("id AS many", "-id AS x")
    small_df = session.sql("SELECT 1L AS few, 'one' AS y")
    expected = df.join(large_df, "many", "left").join(small_df, "few", "left")
    assert collect_sorted_rows(
        lookup_all(df, [(small_df, ["few"]), (large_df, ["many"])]), *expected.columns
    ) == collect_sorted_rows(expected)


def test_lookup_distributes_skewed_key_across_partitions(cluster_like):
    session = cluster_like.newSession()
    for key, value in {
        "shuffle.partitions": 16,
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    df = session.range(0, 32_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined = lookup(
        df,
        session.range(32_000).selectExpr("id AS key", "id AS value"),
        ["key"],
        small=False,
    )
    partition_sizes = Counter(
        collect_sorted_rows(joined.select(F.spark_partition_id()))
    ).values()
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 5


@pytest.mark.parametrize("frequent", ["id % 100 = 0", "id < 3000", "id >= 297000"])
def test_finds_value_at_frequency_threshold_regardless_of_row_distribution(
    spark, frequent
):
    df = spark.range(0, 300_000, numPartitions=5)
    for other_values_expr in ("id", "id % 150", "id % 1500"):
        candidates = find_frequent_values(
            df, f"if({frequent}, -1, {other_values_expr})", one_in=100
        )
        assert -1 in candidates and len(candidates) <= 200


def test_broadcast_check_accounts_for_string_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    assert fits_broadcast(session.range(10).withColumn("name", F.lit("short")))
    assert not fits_broadcast(session.range(10).withColumn("name", F.lit("long" * 500)))
    assert not fits_broadcast(session.range(1000))


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    cluster_like, partitions
):
    df = (
        cluster_like.range(500)
        .selectExpr("nullif(id * 37 % 500, 0) AS key")
        .repartition(partitions)
    )
    assert collect_sorted_rows(add_row_numbers(df, ["key"], "number", start=10)) == [
        (key or None, key + 10) for key in range(500)
    ]


def test_ranks_and_running_totals_match_window_functions(cluster_like):
    df = cluster_like.range(900).selectExpr(
        "id", "if(id % 3 > 0, 5, nullif(id % 11, 0)) AS team", "id % 17 AS value"
    )
    team_window = Window.partitionBy("team")
    rank_window = team_window.orderBy(F.desc("value"), "id")
    expected = df.select(
        "*",
        F.row_number().over(rank_window),
        F.sum("value").over(rank_window),
        F.sum("value").over(team_window),
    )
    assert collect_sorted_rows(
        rank_within_groups(df, ["team"], [F.desc("value"), "id"], "value")
    ) == collect_sorted_rows(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    star = [(1000, leaf) for leaf in range(1001, 1400)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    edges = [*pairwise(range(10_000, 60_000)), *star, *cycle]
    labels = connected_components(
        spark.createDataFrame([*edges, (5000, 5000)], "a bigint, b bigint")
    )
    groups = labels.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(groups, "nodes") == [
        ([-3, -2, -1],),
        (list(range(1000, 1400)),),
        (list(range(10_000, 60_000)),),
    ]


@pytest.mark.parametrize("catalogue", [6, 5000])
def test_cooccurrence_matches_brute_force_pair_counts(spark, catalogue):
    rng = random.Random(catalogue)
    baskets = [rng.choices(range(catalogue), k=rng.randint(1, 9)) for _ in range(700)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = spark.createDataFrame(rows, "basket int, item bigint")
    pair_counts = Counter(
        pair
        for items in baskets
        for pair in combinations_with_replacement(sorted(set(items)), 2)
    )
    result = count_cooccurrences(count_distinct_baskets(df, ["basket"], "item"))
    assert collect_sorted_rows(result) == sorted(
        (*pair, count) for pair, count in pair_counts.items()
    )


def test_star_graphs_contract_in_one_iteration(spark):
    star_edges = spark.range(3, 6000).selectExpr("id % 3 AS a", "id AS b")
    with mock.patch.object(
        components, "materialize_step", wraps=components.materialize_step
    ) as materialize_spy:
        labels = dict(connected_components(star_edges).collect())
    assert materialize_spy.call_count == 2
    assert (
        labels == {node: labels[node % 3] for node in range(6000)}
        and len({*labels.values()}) == 3
    )
