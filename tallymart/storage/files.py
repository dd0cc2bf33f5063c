"""File system helpers and a JSON journal for any file system that Spark can write to."""

from __future__ import annotations

import json
from contextlib import closing, suppress
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

_BACKUP_SUFFIX = ".spare"


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, including its file system scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def list_source_files(source: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``uri`` of each input file of ``source``. The listing stays in the JVM."""
    spark = source.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


@dataclass(frozen=True)
class Journal:
    """Durable key-value store for job progress. Each key is a small JSON file, so lookups trigger no Spark job."""

    spark: SparkSession
    folder: str

    def put(self, key: str, **entry: Any) -> None:
        """Write the entry for ``key``. When overwriting, write a backup first so that one copy is always intact."""
        file_system, path = self._file(key)
        for target_path in (
            (path.suffix(_BACKUP_SUFFIX), path) if file_system.exists(path) else (path,)
        ):
            with closing(file_system.create(target_path, True)) as stream:
                stream.write(json.dumps(entry).encode())

    def get(self, key: str) -> dict[str, Any] | None:
        """Return the entry for ``key``, or None if it is missing or its initial write was interrupted."""
        file_system, path = self._file(key)
        for candidate_path in (path, path.suffix(_BACKUP_SUFFIX)):
            if not file_system.exists(candidate_path):
                break
            with closing(file_system.open(candidate_path)) as stream, suppress(
                ValueError
            ):
                return json.loads(bytes(stream.readAllBytes()))
        return None

    def _file(self, key: str) -> tuple[Any, Any]:
        return _get_fs_and_path(self.spark, f"{self.folder}/{quote(key, safe='')}.json")
