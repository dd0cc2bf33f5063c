"""Merge-on-read tables with one current row per key, where upserts write only the changed rows.

Each upsert adds a ``version=N`` partition, and readers take the latest row per key. A version is committed once the
journal records it, so an interrupted write is never visible and is overwritten by the next upsert.
``compact`` merges all versions into one. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import broadcast_if_small, join_null_safe
from tallymart.schemas import Schema, conform_to_schema, create_empty_df
from tallymart.storage.files import path_exists
from tallymart.storage.sizing import TARGET_FILE_BYTES, estimate_num_files, is_compact
from tallymart.storage.tables import Table

_METADATA_SCHEMA: Schema = {"is_removed": "boolean", "version": "bigint"}


class KeyedTable:
    """A merge-on-read table previously initialized with ``create``. Key matching is null-safe."""

    def __init__(self, table: Table) -> None:
        self.table = table.require()
        self._journal = table.layer.journal(table.name)
        self.keys: list[str] = self._journal.get("keys")["columns"]
        self.schema = {
            name: dtype
            for name, dtype in table.schema().items()
            if name not in _METADATA_SCHEMA
        }

    @classmethod
    def create(cls, table: Table, schema: Schema, keys: Sequence[str]) -> KeyedTable:
        """Create an empty table if it does not exist. An existing table keeps its rows, columns and keys."""
        if not table.exists():
            table.layer.journal(table.name).put("keys", columns=list(keys))
        return cls(table.create({**schema, **_METADATA_SCHEMA}, ["version"]))

    @property
    def version(self) -> int:
        """The number of committed upserts."""
        return self._head()["version"]

    def has_applied(self, change_id: str | None) -> bool:
        """Return whether the upsert with this ``change_id`` has been committed."""
        if change_id is None:
            return False
        return (
            self._head()["change_id"] == change_id
            or self._journal.get(f"applied-{change_id}") is not None
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only for the keys in ``among``, which should be materialized or cheap.

        The base (oldest) version holds most rows, so it is only filtered. Only later versions are deduplicated by key.
        """
        head = self._head()
        if not head["version"]:
            return create_empty_df(self.table.layer.spark, self.schema)
        df = self.table.read().where(F.col("version") <= head["version"])
        if among is not None:
            df = join_null_safe(
                df, broadcast_if_small(among.select(*self.keys)), self.keys, "left_semi"
            )
        if head["version"] > head["oldest"]:
            is_delta = F.col("version").between(head["oldest"] + 1, head["version"])
            changed_keys = broadcast_if_small(
                self.table.read().where(is_delta).select(*self.keys)
            )
            latest_changes = (
                df.where(is_delta)
                .groupBy(*self.keys)
                .agg(F.max_by(F.struct("*"), "version").alias("row"))
            )
            df = join_null_safe(
                df.where(~is_delta), changed_keys, self.keys, "left_anti"
            ).union(latest_changes.select("row.*"))
        return df.where(F.isnull("is_removed")).drop(*_METADATA_SCHEMA)

    def latest_rows(self) -> DataFrame:
        """Return the rows written by the last upsert, or all rows after ``compact``."""
        latest_partition = self.table.read().where(F.col("version") == self.version)
        return latest_partition.where(F.isnull("is_removed")).drop(*_METADATA_SCHEMA)

    def upsert(
        self,
        updates: DataFrame,
        change_id: str | None = None,
        removed: DataFrame | None = None,
    ) -> KeyedTable:
        """Atomically upsert ``updates`` by key and delete the keys in ``removed``.

        Keys must be unique across both inputs. The upsert is skipped if its ``change_id`` was already applied.
        """
        if self.has_applied(change_id):
            return self
        head = self._head()
        updates = conform_to_schema(updates, self.schema)
        version = head["version"] + 1
        tombstones = (updates.limit(0) if removed is None else removed).select(
            *self.keys, F.lit(True).alias("is_removed")
        )
        if path_exists(
            self.table.layer.spark, f"{self.table.location}/version={version}"
        ):
            self.table.clear_partition("version", version)
        self.table.append(
            updates.unionByName(tombstones, allowMissingColumns=True).withColumn(
                "version", F.lit(version)
            )
        )
        if head["change_id"] is not None:
            self._journal.put(f"applied-{head['change_id']}")
        self._journal.put(
            "head", **{**head, "version": version, "change_id": change_id}
        )
        return self

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite the table with only its current rows, unless it is already a single version with few enough files."""
        while partitions := self.table.portions().collect():
            head = self._head()
            total_bytes = sum(partition.bytes for partition in partitions)
            is_base_only = [partition.version for partition in partitions] == [
                head["oldest"]
            ]
            if is_base_only and is_compact(
                partitions[0].files, total_bytes, target_file_bytes
            ):
                return
            num_files = estimate_num_files(total_bytes, target_file_bytes)
            snapshot = self.read().withColumns(
                {"is_removed": F.lit(None), "version": F.lit(head["version"])}
            )
            self.table.overwrite(
                conform_to_schema(snapshot, self.table.schema()).repartition(
                    num_files, *self.keys
                ),
                rebalance=False,
            )
            self._journal.put("head", **{**head, "oldest": max(head["version"], 1)})

    def _head(self) -> dict:
        return self._journal.get("head") or {
            "version": 0,
            "oldest": 1,
            "change_id": None,
        }
