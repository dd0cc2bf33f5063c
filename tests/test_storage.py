"""Tests for catalog tables and idempotent writes."""

from __future__ import annotations

from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymart.runtime import get_shared_dir
from tallymart.schemas import create_empty_df
from tallymart.storage.files import Journal
from tallymart.storage.keyed import KeyedTable
from tallymart.storage.merging import MergeTable
from tallymart.storage.tables import Layer, SchemaChangeError, Table
from tests.support.compare import data_files, collect_sorted_rows
from tests.support.stops import StagedCrash, run_with_injected_failures

COUNTS_SCHEMA = {"key": "string", "count": "bigint", "part": "int"}


def make_counts_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, count bigint, part int")


def add_up(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("key", "part")
        .agg(F.sum("count").alias("count"))
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_overwrite_changes_schema_only_with_replace_schema(spark, layer, table_format):
    table = Layer(spark, layer.database, layer.location, table_format).table("t")
    table.overwrite(spark.sql("SELECT 1 AS a, 'x' AS `é b`"))
    table.overwrite(spark.sql("SELECT 'y' AS `é b`, 2 AS a"))
    for incompatible_query in ("SELECT 1L AS a, 'x' AS `é b`", "SELECT 1 AS a"):
        with pytest.raises(SchemaChangeError):
            table.overwrite(spark.sql(incompatible_query))
    assert collect_sorted_rows(spark.table(table.full_name)) == [(2, "y")]
    replaced = table.overwrite(spark.sql("SELECT 'z' AS a"), replace_schema=True).read()
    assert (replaced.dtypes, collect_sorted_rows(replaced)) == (
        [("a", "string")],
        [("z",)],
    )


def test_create_is_idempotent_and_append_casts_columns_by_name(spark, layer):
    table = layer.table("t")
    assert (
        collect_sorted_rows(table.create({"day": "date", "amount": "double"}).read())
        == []
    )
    for _ in range(2):
        table.create({"day": "date", "amount": "double"}).append(
            spark.sql("SELECT 1.5 AS amount, '2024-01-02' AS day")
        )
    assert collect_sorted_rows(table.read()) == [(date(2024, 1, 2), 1.5)] * 2


def test_reading_missing_table_raises_lookup_error(layer):
    with pytest.raises(LookupError, match="has not been built"):
        layer.table("t").read()


def test_overwrite_rejects_non_table_directory(spark, layer, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "letter.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Layer(spark, layer.database, str(tmp_path)).table("t").overwrite(spark.range(1))
    assert (tmp_path / "t" / "letter.txt").exists()


def test_tables_missing_from_catalog_are_discovered_from_storage(spark, layer):
    schema = {"key": "string", "delivery": "string"}
    layer.table("t").create(schema, ["delivery"]).append(
        spark.sql("SELECT 'a' AS key, '007' AS delivery")
    )
    layer.table("empty").overwrite(spark.range(0))
    reopened_layer = Layer(spark, f"{layer.database}_later", layer.location)
    assert reopened_layer.table("empty").read().dtypes == [("id", "bigint")]
    table = (
        reopened_layer.table("t")
        .create(schema, ["delivery"])
        .append(spark.sql("SELECT 'b' AS key, 'next' AS delivery"))
    )
    assert collect_sorted_rows(table.read()) == [("a", "007"), ("b", "next")]


def test_update_skips_null_conditions_and_reads_pre_update_values(spark, layer):
    df = spark.createDataFrame(
        [(True, 1, 2), (False, 3, 4), (None, 5, 6)], "chosen boolean, a int, b int"
    )
    table = MergeTable(layer.table("t").overwrite(df))
    table.update(
        F.col("chosen"),
        {"a": F.col("b"), "b": F.col("a").cast("string"), "chosen": F.lit(False)},
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 5, 6),
        (False, 2, 1),
        (False, 3, 4),
    ]
    with pytest.raises(ValueError, match="no column c"):
        table.update(F.lit(True), {"c": F.lit(1)})


def test_update_moves_rows_between_partitions_without_rewriting_others(spark, layer):
    df = make_counts_df(spark, ("a", 1, None), ("a", 1, 1), ("b", 1, 2), ("c", 1, 3))
    table = layer.table("t").create(COUNTS_SCHEMA, ["part"]).append(df)
    unaffected_files = data_files(f"{table.location}/part=3")
    MergeTable(table).update(F.col("key") == "a", {"part": F.lit(2)})
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 2),
        ("a", 1, 2),
        ("b", 1, 2),
        ("c", 1, 3),
    ]
    assert data_files(f"{table.location}/part=3") == unaffected_files


def test_replace_groups_can_empty_a_partition(spark, layer):
    table = (
        layer.table("t")
        .create(COUNTS_SCHEMA, ["part"])
        .append(make_counts_df(spark, ("a", 1, 1), ("b", 1, 2), ("c", 1, 2)))
    )
    MergeTable(table).replace_groups(
        make_counts_df(spark, ("a", 0, 1), ("b", 0, 2)).drop("count"),
        make_counts_df(spark, ("b", 9, 2)),
    )
    assert collect_sorted_rows(table.read()) == [("b", 9, 2), ("c", 1, 2)]


def test_upsert_matches_null_keys(spark, layer):
    table = MergeTable(layer.table("t").create(COUNTS_SCHEMA, ["part"]))
    table.upsert(make_counts_df(spark, (None, 1, None), ("a", 1, None)), ["key"])
    table.upsert(make_counts_df(spark, (None, 2, None)), ["key"])
    assert collect_sorted_rows(table.read()) == [(None, 2, None), ("a", 1, None)]


def test_merge_applies_each_change_exactly_once_despite_failures(spark, layer):
    table = layer.table("t").create(COUNTS_SCHEMA, ["part"])
    for change_id in ("first", "second/2", "first"):
        run_with_injected_failures(
            lambda: MergeTable(table).merge(
                make_counts_df(spark, ("a", 1, 1), ("b", 5, 2)), add_up, change_id
            )
        )
    assert collect_sorted_rows(table.read()) == [("a", 2, 1), ("b", 10, 2)]


def test_interrupted_overwrite_is_recovered_before_next_merge(
    spark, layer, monkeypatch
):
    table = (
        layer.table("t")
        .create(COUNTS_SCHEMA, ["part"])
        .append(make_counts_df(spark, ("a", 1, 1), ("b", 1, 1)))
    )

    def truncate_and_fail(self, rows, **options):
        self.overwrite(create_empty_df(spark, COUNTS_SCHEMA))
        raise StagedCrash

    with monkeypatch.context() as patch, pytest.raises(StagedCrash):
        patch.setattr(Table, "overwrite_partitions", truncate_and_fail)
        MergeTable(table).merge(make_counts_df(spark, ("a", 10, 1)), add_up, "stopped")
    for change_id, count in (("next", 100), ("stopped", 10)):
        MergeTable(table).merge(
            make_counts_df(spark, ("a", count, 1)), add_up, change_id
        )
    assert collect_sorted_rows(table.read()) == [("a", 111, 1), ("b", 1, 1)]


@pytest.mark.parametrize("layout", [[], ["part"]])
@pytest.mark.parametrize("more_columns", [[], ["'x' AS note"]])
def test_failed_overwrite_preserves_existing_rows(spark, layer, layout, more_columns):
    table = (
        layer.table("t")
        .create(COUNTS_SCHEMA, layout)
        .overwrite(make_counts_df(spark, ("a", 1, 1)))
    )
    new_df = make_counts_df(spark, ("b", 2, 2), ("c", 3, 2)).selectExpr(
        "*", *more_columns
    )
    failing_df = new_df.withColumn(
        "count", F.expr("if(key = 'c', raise_error('made-up failure'), count)")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(failing_df, replace_schema=bool(more_columns))
    reopened_table = Layer(spark, f"{layer.database}_other", layer.location).table("t")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(reopened_table.read())
        == [("a", 1, 1)]
    )
    table.overwrite(new_df, replace_schema=bool(more_columns))
    assert (
        collect_sorted_rows(spark.table(table.full_name), "key")
        == collect_sorted_rows(reopened_table.read(), "key")
        == [("b",), ("c",)]
    )


def test_update_with_no_matching_rows_writes_no_files(spark, layer):
    table = layer.table("t").overwrite(make_counts_df(spark, ("a", 1, 1)))
    original_files = data_files(layer.location)
    MergeTable(table).update(F.col("key") == "b", {"count": F.lit(2)})
    assert original_files and data_files(layer.location) == original_files


def test_truncated_journal_entry_falls_back_to_backup(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for step in (1, 2):
        journal.put("key", step=step)
    (tmp_path / "key.json").write_bytes(b"")
    assert journal.get("key") == {"step": 2}


def test_keyed_upserts_append_only_changed_rows_until_compaction(spark, layer):
    keyed_table = KeyedTable.create(layer.table("t"), COUNTS_SCHEMA, ["key"])
    original_files = data_files(
        keyed_table.upsert(
            make_counts_df(spark, (None, 1, 1), ("a", 1, 1), ("b", 1, 1)), "first"
        ).table.location
    )
    run_second_upsert = partial(
        keyed_table.upsert,
        make_counts_df(spark, (None, 2, 2), ("c", 2, 2)),
        "second",
        make_counts_df(spark, ("a", 0, 0)),
    )
    assert run_with_injected_failures(run_second_upsert) > 0
    keyed_table.upsert(make_counts_df(spark, ("c", 3, 3)), "third")
    expected = [(None, 2, 2), ("b", 1, 1), ("c", 3, 3)]
    assert (
        collect_sorted_rows(keyed_table.read()) == expected
        and collect_sorted_rows(keyed_table.read(make_counts_df(spark, ("c", 0, 0))))
        == expected[2:]
    )
    assert (
        keyed_table.table.read().count() == 7
        and original_files.items() < data_files(keyed_table.table.location).items()
    )

    assert run_with_injected_failures(KeyedTable(keyed_table.table).compact) > 0
    compacted_files = data_files(layer.location)
    run_second_upsert().compact()
    assert (
        collect_sorted_rows(keyed_table.read())
        == collect_sorted_rows(keyed_table.table.read(), *COUNTS_SCHEMA)
        == expected
    )
    assert data_files(layer.location) == compacted_files


def test_compaction_rewrites_only_fragmented_partitions_despite_failures(spark, layer):
    table = MergeTable(layer.table("t").create(COUNTS_SCHEMA, ["part"]))
    appends = {"first": [(1, None), (1, 1), (1, 2)], "second": [(1, None), (1, 1)]}
    for change_id, rows in appends.items():
        table.append(
            make_counts_df(spark, *((None, *row) for row in rows)), change_id, "key"
        )
    expected = collect_sorted_rows(table.read())
    unaffected_files = data_files(f"{table.table.location}/part=2")
    assert run_with_injected_failures(table.compact) > 0
    table.append(make_counts_df(spark, (None, 1, 1)), "second", "key")
    assert (
        collect_sorted_rows(table.read()) == expected
        and data_files(f"{table.table.location}/part=2") == unaffected_files
    )
    assert collect_sorted_rows(table.table.portions(), "part", "files", "rows") == [
        (None, 1, 2),
        (1, 1, 2),
        (2, 1, 1),
    ]


def test_compaction_uses_target_file_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "500")
    df = session.range(12_000).selectExpr(
        "sha2(string(id), 256) AS key", "id AS count", "int(id < 3000) AS part"
    )
    table = Layer.scratch(session).table("t").create(COUNTS_SCHEMA, ["part"]).append(df)
    session.conf.unset("spark.sql.files.maxRecordsPerFile")
    MergeTable(table).compact(target_file_bytes=200_000)
    assert collect_sorted_rows(table.portions(), "part", "files", "rows") == [
        (0, 3, 9000),
        (1, 1, 3000),
    ]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/x/"}, sparkContext=context
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
