"""Create, read, overwrite and append to catalog tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.runtime import get_shared_dir, tuned
from tallymart.schemas import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
    quoted,
    get_schema,
)
from tallymart.storage.files import Journal, qualify_path, make_dirs, path_exists

_ALTERNATE_SUFFIX = ".alternate"

# Concurrent writers let a task keep one file open per partition, which avoids sorting and spilling its rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "32"


class SchemaChangeError(ValueError):
    """Raised when an overwrite would change a table's schema and ``replace_schema`` is not set."""


@dataclass(frozen=True)
class Layer:
    """A catalog database whose tables are stored under one shared directory."""

    spark: SparkSession
    database: str
    location: str
    format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Layer:
        """Return a new, empty layer in the cluster's shared directory."""
        name = f"tallymart_{uuid.uuid4().hex[:16]}"
        return cls(spark, name, f"{get_shared_dir(spark)}/{name}")

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self, name)

    def journal(self, name: str) -> Journal:
        """Return a progress journal stored in the layer, so that it is moved or copied along with the tables."""
        return Journal(self.spark, f"{self.location}/_journal/{name}")


@dataclass(frozen=True)
class Table:
    """A table in a layer. Columns are always matched by name, never by position."""

    layer: Layer
    name: str

    @property
    def full_name(self) -> str:
        """The qualified table name, for use in SQL and ``spark.table``."""
        return f"{self.layer.database}.{self.name}"

    @property
    def location(self) -> str:
        """The directory containing the table's current data files."""
        return f"{self.layer.location}/{(self._definitions.get(self.name) or {}).get('folder', self.name)}"

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it if its catalog entry is missing or stale."""
        if self.layer.spark.catalog.tableExists(self.full_name):
            if not self._has_moved():
                return True
            # The table is external, so dropping it only removes the catalog entry.
            self.layer.spark.sql(f"DROP TABLE {self.full_name}")
        return self._register_again()

    def require(self) -> Table:
        """Ensure the table is registered in the catalog, raising ``LookupError`` if it does not exist."""
        if not self.exists():
            raise LookupError(
                f"{self.full_name} has not been built: there is no table at {self.location}"
            )
        return self

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up writes from other sessions and streams."""
        self.layer.spark.catalog.refreshTable(self.require().full_name)
        return self.layer.spark.table(self.full_name)

    def schema(self) -> Schema:
        """Return the table's column names and types."""
        return get_schema(self.layer.spark.table(self.full_name))

    def partition_columns(self) -> list[str]:
        """Return the names of the table's partition columns."""
        # The catalog's listColumns would start a Spark job for every column.
        names = [
            row.col_name
            for row in self.layer.spark.sql(f"DESCRIBE {self.full_name}").collect()
        ]
        return names[names.index("# col_name") + 1 :] if "# col_name" in names else []

    def portions(self) -> DataFrame:
        """Return the number of data ``files``, ``bytes`` and ``rows`` in each non-empty partition."""
        partition_cols = self.require().partition_columns()
        file_stats = (
            self.read()
            .groupBy(*partition_cols, "_metadata.file_path", "_metadata.file_size")
            .count()
        )
        return file_stats.groupBy(*partition_cols).agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )

    def create(self, schema: Schema, partition_by: Sequence[str] = ()) -> Table:
        """Create an empty table with the given schema. An existing table keeps its data and schema."""
        if not self.exists():
            for folder in (self.name, self.name + _ALTERNATE_SUFFIX):
                if path_exists(
                    self.layer.spark, location := f"{self.layer.location}/{folder}"
                ):
                    raise FileExistsError(
                        f"{location} exists, but is not a table of this layer"
                    )
            self._definitions.put(
                self.name, schema=dict(schema), partition_by=list(partition_by)
            )
            self._register(schema, partition_by)
        return self

    def overwrite(
        self, df: DataFrame, *, replace_schema: bool = False, rebalance: bool = True
    ) -> Table:
        """Overwrite the table, creating it if needed. If the write fails, the existing data is preserved.

        A schema mismatch is rejected before anything is written, unless ``replace_schema`` is set.
        Without ``rebalance``, the output files follow the partitioning of ``df``.
        """
        incoming = get_schema(df)
        is_new = not self.exists()
        current = self.create(incoming).schema()
        if incoming != current and not replace_schema:
            raise SchemaChangeError(
                f"{self.full_name} has the columns ({to_ddl(current)}), not ({to_ddl(incoming)})"
            )
        if incoming == current and (is_new or not self.read().inputFiles()):
            return self._insert("OVERWRITE", self._arranged(df, rebalance))
        partition_by = [name for name in self.partition_columns() if name in incoming]
        df = conform_to_schema(df, current) if incoming == current else df
        return self._switch_to(
            df.hint("rebalance", *partition_by) if partition_by and rebalance else df,
            partition_by,
        )

    def append(self, df: DataFrame) -> Table:
        """Append ``df``, cast to the table's schema."""
        return self._insert("INTO", self._arranged(df))

    def overwrite_partitions(self, df: DataFrame, *, rebalance: bool = True) -> Table:
        """Dynamically overwrite the partitions present in ``df``, leaving all others untouched."""
        return self._insert("OVERWRITE", self._arranged(df, rebalance), mode="dynamic")

    def overwrite_partition(
        self, df: DataFrame, partition: Mapping[str, object]
    ) -> Table:
        """Overwrite a single partition with ``df``, which may be empty."""
        data_schema = {
            name: dtype
            for name, dtype in self.schema().items()
            if name not in partition
        }
        return self._insert(
            "OVERWRITE", conform_to_schema(df, data_schema), partition=partition
        )

    def clear_partition(self, column: str, value: object) -> Table:
        """Truncate one partition of a table that is partitioned by a single column."""
        empty_df = create_empty_df(self.layer.spark, self.schema())
        if value is not None:
            return self.overwrite_partition(empty_df, {column: value})
        # Spark's INSERT fails on a PARTITION clause that sets a numeric column to null.
        partition_path = f"{self.location}/{column}=__HIVE_DEFAULT_PARTITION__"
        empty_df.drop(column).write.save(partition_path, self.layer.format, "overwrite")
        return self

    def _arranged(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Cast ``df`` to the table's schema and optionally rebalance it by partition to avoid small files.

        Rebalancing also splits large partitions across tasks.
        """
        df = conform_to_schema(df, get_schema(self.read()))
        partition_cols = self.partition_columns()
        return (
            df.hint("rebalance", *partition_cols)
            if partition_cols and rebalance
            else df
        )

    def _switch_to(self, df: DataFrame, partition_by: Sequence[str]) -> Table:
        """Write ``df`` to the table's inactive directory, and switch the location only once the write succeeds."""
        folder = (
            self.name + _ALTERNATE_SUFFIX
            if self.location.endswith(f"/{self.name}")
            else self.name
        )
        opts = {"overwriteSchema": "true", "partitionOverwriteMode": "static"}
        with _unsorted_writes(df.sparkSession):
            df.write.save(
                f"{self.layer.location}/{folder}",
                self.layer.format,
                "overwrite",
                list(partition_by),
                **opts,
            )
        self._definitions.put(
            self.name,
            schema=get_schema(df),
            partition_by=list(partition_by),
            folder=folder,
        )
        return self.require()

    def _has_moved(self) -> bool:
        """Return whether an overwrite, by this or another application, left a stale location in the catalog."""
        folder = (self._definitions.get(self.name) or {}).get("folder")
        if folder is None:
            return False
        details = {
            name: value
            for name, value, _ in self.layer.spark.sql(
                f"DESC EXTENDED {self.full_name}"
            ).collect()
        }
        return not details["Location"].endswith(f"/{folder}")

    def _insert(
        self,
        insert_type: str,
        df: DataFrame,
        *,
        mode: str = "static",
        partition: Mapping[str, object] | None = None,
    ) -> Table:
        target = f"{self.full_name} WITH (partitionOverwriteMode = '{mode}')"
        if partition:
            target += (
                f" PARTITION ({', '.join(f'{quoted(name)} = ?' for name in partition)})"
            )
        partition_values = list(partition.values()) if partition else None
        with _unsorted_writes(df.sparkSession):
            df.sparkSession.sql(
                f"INSERT {insert_type} {target} SELECT * FROM {{rows}}",
                partition_values,
                rows=df,
            )
        return self

    @property
    def _definitions(self) -> Journal:
        return self.layer.journal("_tables")

    def _register(self, schema: Schema, partition_by: Sequence[str]) -> None:
        spark, layer = self.layer.spark, self.layer
        make_dirs(spark, self.location)
        if not spark.catalog.databaseExists(layer.database):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer.database} LOCATION ?",
                [qualify_path(spark, layer.location)],
            )
        clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({to_ddl(schema)}) USING {layer.format} {clause} LOCATION ?",
            [qualify_path(spark, self.location)],
        )

    def _register_again(self) -> bool:
        """Re-register the table from its saved definition, e.g. in a new session with no persistent metastore."""
        definition = self._definitions.get(self.name)
        if definition is None:
            return False
        self._register(definition["schema"], definition["partition_by"])
        if definition["partition_by"]:
            self.layer.spark.catalog.recoverPartitions(self.full_name)
        return True


def _unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    return tuned(
        spark, _OPEN_FILES_SETTING, spark.conf.get(_OPEN_FILES_SETTING, _OPEN_FILES)
    )
