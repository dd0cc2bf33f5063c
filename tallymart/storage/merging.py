"""Merge, upsert and update operations for non-transactional table formats.

Parquet does not support in-place updates, and an interrupted overwrite loses data. Each change therefore writes the
new content of the affected partitions to a staging table, records that in the journal, and only then overwrites the
target partitions. The next operation completes any interrupted copy. Only one writer per table is supported at a
time, and concurrent readers may see an intermediate state while the copy commits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_null_safe,
    lookup,
)
from tallymart.runtime import materialize, tuned
from tallymart.schemas import conform_to_schema, create_empty_df
from tallymart.storage.sizing import TARGET_FILE_BYTES, estimate_num_files, is_compact
from tallymart.storage.tables import Table

_Partitions = list[str | None] | None
"""Partition values as strings (lossless for any type), or None for an unpartitioned table."""

_Files = Sequence[tuple[str | None, int]]
"""Pairs of (partition value as a string, target file count)."""

# Compaction scans each partition separately, so this limits the size of the query plan.
_PARTITIONS_PER_COMPACTION = 64
_SPLITS_PER_FILE = 4


class MergeTable:
    """Applies row-level changes exactly once to a table with at most one partition column.

    A change with a ``change_id`` is skipped if that id was already applied, in this or an earlier session.
    """

    def __init__(self, table: Table) -> None:
        self.table = table
        self._staging = table.layer.table(f"{table.name}_staging")
        self._folded = table.layer.table(f"{table.name}_folded")
        self._journal = table.layer.journal(table.name)
        self._layout = table.require().partition_columns()
        if len(self._layout) > 1:
            raise ValueError(
                f"{table.full_name} is partitioned by more than one column"
            )

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Recover any interrupted change, then read the table, optionally pruned to the partitions in ``filter_df``."""
        self._settle()
        return self._within(
            self.table.read(),
            None if filter_df is None else self._partitions_of(filter_df),
        )

    def has_applied(self, change_id: str | None) -> bool:
        """Return whether the change with this id has been applied."""
        self._settle()
        return self._is_recorded(change_id)

    def append(self, df: DataFrame, change_id: str, id_column: str) -> None:
        """Append rows without rewriting files, storing ``change_id`` in ``id_column`` to allow rollback on failure."""
        if not self.has_applied(change_id):
            self._load(df.withColumn(id_column, F.lit(change_id)), change_id, id_column)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing rows, changes)``.

        ``changes`` is materialized first, unless the table is empty: an initial load is written directly.
        """
        if self.has_applied(change_id):
            return
        existing = self.table.read()
        if existing.isEmpty():
            self._load(merge_fn(self._no_rows(), changes), change_id)
        else:
            changes = materialize(changes)
            partitions = self._partitions_of(changes)
            self._rewrite(
                merge_fn(self._within(existing, partitions), changes),
                partitions,
                change_id,
            )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], change_id: str | None = None
    ) -> None:
        """Upsert ``df`` into the table, matching on ``keys`` with null-safe equality.

        The keys must determine a row's partition. Use a ``KeyedTable`` when changes span all partitions.
        """

        def replace_matches(existing: DataFrame, new: DataFrame) -> DataFrame:
            if existing.isEmpty():
                return new
            return join_null_safe(
                existing, broadcast_if_small(new.select(*keys)), keys, "left_anti"
            ).unionByName(new)

        self.merge(
            conform_to_schema(df, self.table.schema()), replace_matches, change_id
        )

    def replace_groups(
        self,
        groups: DataFrame,
        df: DataFrame | None = None,
        change_id: str | None = None,
    ) -> None:
        """Delete the rows that match a row of ``groups`` on all its columns, and insert ``df``.

        ``groups`` must include the partition column, and ``df`` may only contain rows of those groups.
        """
        if self.has_applied(change_id):
            return
        new_df = (
            self._no_rows()
            if df is None
            else conform_to_schema(df, self.table.schema())
        )
        if self.table.read().isEmpty():
            self._load(new_df, change_id)
            return
        groups = materialize(groups)
        partitions = self._partitions_of(groups)
        if groups.columns == self._layout:
            self._rewrite(new_df, partitions, change_id)
            return
        existing = self._within(self.table.read(), partitions)
        can_broadcast = fits_broadcast(groups)
        retained = lookup(
            existing,
            groups,
            groups.columns,
            "left_anti",
            null_safe=True,
            small=can_broadcast,
        )
        # A broadcast join leaves the retained rows clustered by partition, so only the new rows need a shuffle.
        inserts = new_df.hint("rebalance", *self._layout) if can_broadcast else new_df
        self._rewrite(
            retained.unionByName(inserts),
            partitions,
            change_id,
            rebalance=not can_broadcast,
        )

    def update(
        self,
        condition: Column,
        assignments: Mapping[str, Column],
        change_id: str | None = None,
    ) -> None:
        """Update the rows where ``condition`` is true. Rows where it is false or null are unchanged.

        As in SQL UPDATE, each assignment is evaluated against the row's old values and cast to its column's type.
        """
        if self.has_applied(change_id):
            return
        existing = self.table.read()
        schema = self.table.schema()
        if unknown_cols := sorted(set(assignments) - set(schema)):
            raise ValueError(
                f"{self.table.full_name} has no column {', '.join(unknown_cols)}"
            )
        updates = {
            name: F.when(condition, value.cast(schema[name])).otherwise(F.col(name))
            for name, value in assignments.items()
        }
        matched = existing.where(condition)
        if matched.isEmpty():
            self._finish(change_id)
            return
        updates_partition = set(assignments) & set(self._layout)
        partitions = self._partitions_of(
            matched.union(matched.withColumns(updates))
            if updates_partition
            else matched
        )
        self._rewrite(
            self._within(existing, partitions).withColumns(updates),
            partitions,
            change_id,
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the partitions that have too many small files, leaving all others untouched.

        Compacted files are smaller than their combined inputs, so another pass may be needed. Each pass reduces the
        file count.
        """
        if not self._layout:
            raise ValueError(
                f"{self.table.full_name} has no partitions; overwrite it instead"
            )
        self._settle()
        while True:
            stats = (
                self.table.portions()
                .select(F.col(self._layout[0]).cast("string"), "files", "bytes")
                .collect()
            )
            targets = [
                (value, estimate_num_files(total_bytes, target_file_bytes))
                for value, num_files, total_bytes in stats
                if not is_compact(num_files, total_bytes, target_file_bytes)
            ]
            if not targets:
                return
            self._folded.create(self.table.schema(), self._layout)
            for batch in batched(targets, _PARTITIONS_PER_COMPACTION):
                with self._in_files(self.table, batch, target_file_bytes) as df:
                    self._folded.overwrite(df, replace_schema=True, rebalance=False)
                self._journal.put(
                    "latest", state="folded", files=batch, file_bytes=target_file_bytes
                )
                self._settle()

    @contextmanager
    def _in_files(
        self, source: Table, targets: _Files, target_file_bytes: int
    ) -> Iterator[DataFrame]:
        """Yield the given partitions coalesced to one task per output file, without a shuffle.

        The result must be written inside the ``with`` block.
        """
        spark, df = source.layer.spark, source.read()
        with (
            tuned(
                spark,
                "spark.sql.files.maxPartitionBytes",
                str(target_file_bytes // _SPLITS_PER_FILE + 1),
            ),
            # Spark would otherwise run a union of single-task branches as one task.
            tuned(spark, "spark.sql.unionOutputPartitioning", "false"),
        ):
            yield reduce(
                DataFrame.union,
                (self._within(df, [value]).coalesce(count) for value, count in targets),
            )

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self.table.layer.spark, self.table.schema())

    def _partitions_of(self, df: DataFrame) -> _Partitions:
        if not self._layout:
            return None
        values = df.select(*self._layout).distinct()
        return [
            value
            for (value,) in values.select(
                F.col(self._layout[0]).cast("string")
            ).collect()
        ]

    def _within(self, df: DataFrame, partitions: _Partitions) -> DataFrame:
        if partitions is None:
            return df
        partition_col = F.col(self._layout[0]).cast("string")
        in_partitions = partition_col.isin(
            [value for value in partitions if value is not None]
        )
        return df.where(
            in_partitions | partition_col.isNull()
            if None in partitions
            else in_partitions
        )

    def _load(
        self, df: DataFrame, change_id: str | None, id_column: str | None = None
    ) -> None:
        """Append without staging. For rollback, the table must be empty or ``id_column`` must identify the new rows."""
        self._journal.put(
            "latest", change_id=change_id, state="loading", id_column=id_column
        )
        self.table.append(df)
        self._finish(change_id)

    def _rewrite(
        self,
        df: DataFrame,
        partitions: _Partitions,
        change_id: str | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``df`` via staging. ``rebalance`` clusters the rows by partition first."""
        if partitions == []:
            self._finish(change_id)
            return
        self._staging.overwrite(
            conform_to_schema(df, self.table.schema()), replace_schema=True
        )
        emptied = (
            set(partitions) - set(self._partitions_of(self._staging.read()))
            if partitions
            else ()
        )
        self._journal.put(
            "latest",
            change_id=change_id,
            state="staged",
            emptied=list(emptied),
            rebalance=rebalance,
        )
        self._settle()

    def _settle(self) -> None:
        """Commit a staged change or compaction, or roll back an incomplete load."""
        entry = self._journal.get("latest")
        if entry is None or entry["state"] == "settled":
            return
        if entry["state"] == "folded":
            with self._in_files(
                self._folded, entry["files"], entry["file_bytes"]
            ) as df:
                self.table.overwrite_partitions(df, rebalance=False)
            self._finish(None)
            return
        if entry["state"] == "staged":
            self.table.overwrite_partitions(
                self._staging.read(), rebalance=entry.get("rebalance", True)
            )
            for value in entry["emptied"]:
                self.table.clear_partition(self._layout[0], value)
            self._finish(entry["change_id"])
            return
        if not self._is_recorded(entry["change_id"]):
            self._undo_load(entry["change_id"], entry.get("id_column"))
        self._journal.put("latest", state="settled")

    def _undo_load(self, change_id: str | None, id_column: str | None) -> None:
        if self._layout:
            # The load may have failed after writing a new partition's files but before registering it in the catalog.
            self.table.layer.spark.catalog.recoverPartitions(self.table.full_name)
        if id_column is None:
            self.table.overwrite(self._no_rows())
            return
        existing = self.table.read()
        in_failed_load = F.col(id_column).eqNullSafe(change_id)
        partitions = self._partitions_of(existing.where(in_failed_load))
        self._rewrite(
            self._within(existing, partitions).where(~in_failed_load), partitions
        )

    def _is_recorded(self, change_id: str | None) -> bool:
        return (
            change_id is not None
            and self._journal.get(f"applied-{change_id}") is not None
        )

    def _finish(self, change_id: str | None) -> None:
        if change_id is not None:
            self._journal.put(f"applied-{change_id}")
        self._journal.put("latest", state="settled")
