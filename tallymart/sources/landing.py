"""Read landed files from a directory or from a DataFrame of uploads matching ``UPLOADS_SCHEMA``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.joins import lookup
from tallymart.runtime import materialize, get_shuffle_partitions
from tallymart.schemas import quoted
from tallymart.storage.files import list_source_files

Landing = str | DataFrame
"""A landing directory path, or a DataFrame of its uploads."""

_UPLOAD_KEY = ["file_name", "upload_id"]


def read_folder(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Read the files in a directory as uploads, optionally filtering file names by a glob ``pattern``.

    The upload id is the file's modification time, so a replaced file gets a higher id. Empty files are included
    with a null timestamp. Names starting with ``_`` or ``.`` are ignored, as usual in Spark. File contents are read
    only if the query uses them.
    """
    files = spark.read.load(folder, format="binaryFile", pathGlobFilter=pattern or "*")
    non_empty_uploads = _as_uploads(files)
    # The scan skips empty files, so recover them from the underlying file listing.
    file_name = F.url_decode(
        F.replace(F.substring_index("uri", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    empty_uploads = (
        list_source_files(files)
        .select(file_name.alias("file_name"))
        .join(non_empty_uploads, "file_name", "left_anti")
        .withColumns({"upload_id": F.lit(0), "file_bytes": F.lit(b"")})
    )
    return non_empty_uploads.unionByName(empty_uploads, allowMissingColumns=True)


def stream_folder(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Stream the non-empty files in a directory and its subdirectories as uploads.

    Spark reads each path only once, so a new version of a file must land in another subdirectory, e.g. one per day.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    options = {"recursiveFileLookup": "true", "pathGlobFilter": pattern or "*"}
    return _as_uploads(spark.readStream.load(folder, "binaryFile", schema, **options))


def repartition_uploads(uploads: DataFrame) -> DataFrame:
    """Repartition uploads evenly across tasks, since parsing files costs far more than shuffling their contents."""
    return uploads.repartition(
        get_shuffle_partitions(uploads.sparkSession), *_UPLOAD_KEY
    )


def filter_uploads(uploads: DataFrame, upload_keys: DataFrame) -> DataFrame:
    """Repartition uploads and keep those in ``upload_keys``. The join adds no shuffle or sort of file contents.

    Uses an inner join because Spark would push a semi join below the repartition, then coalesce partitions by size.
    """
    distinct_keys = upload_keys.select(*_UPLOAD_KEY).distinct().hint("shuffle_hash")
    return (
        repartition_uploads(uploads)
        .join(distinct_keys, _UPLOAD_KEY)
        .select(*map(quoted, uploads.columns))
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the upload with the highest id per file name, selected without reading file contents."""
    return filter_uploads(
        uploads, uploads.groupBy("file_name").agg(F.max("upload_id").alias("upload_id"))
    )


def read_landed_files(spark: SparkSession, landing: Landing) -> DataFrame:
    """Read the current contents of a landing directory, with one upload per file name."""
    return (
        read_folder(spark, landing)
        if isinstance(landing, str)
        else get_latest_uploads(landing)
    )


def build_manifest(uploads: DataFrame, folder: str) -> DataFrame:
    """List each landed file's size, modification time, upload count and number of other files with identical content."""
    file_metadata = F.struct(
        F.octet_length("file_bytes").cast("bigint").alias("length"),
        F.col("uploaded_at").alias("modified"),
        F.sha2("file_bytes", 256).alias("digest"),
    )
    files = materialize(
        uploads.select("file_name", "upload_id", file_metadata.alias("version"))
        .groupBy("file_name")
        .agg(
            F.max_by("version", "upload_id").alias("newest"),
            F.count("*").alias("uploads"),
        )
        .select("file_name", "newest.*", "uploads")
    )
    duplicate_counts = (
        files.groupBy("digest")
        .agg((F.count("*") - 1).alias("copies"))
        .where(F.col("copies") > 0)
    )
    manifest = lookup(files, materialize(duplicate_counts), ["digest"]).fillna(
        {"copies": 0}
    )
    return manifest.select(
        F.lit(folder).alias("folder"),
        "file_name",
        "length",
        "modified",
        "uploads",
        "copies",
    )


def _as_uploads(files: DataFrame) -> DataFrame:
    return files.select(
        F.unix_micros("modificationTime").alias("upload_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("content").alias("file_bytes"),
    )
