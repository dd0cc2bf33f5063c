"""Load raw sales from workbooks incrementally. A new upload with the same file name replaces that file's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.cleaning import filter_not_null
from tallymart.operators.joins import lookup
from tallymart.runtime import materialize
from tallymart.schemas import RAW_SALES_SCHEMA, Schema
from tallymart.sources.landing import filter_uploads
from tallymart.sources.workbooks import (
    get_upload_statuses,
    extract_raw_sales,
    parse_sales_sheets,
)
from tallymart.storage.keyed import KeyedTable
from tallymart.storage.tables import Layer

LOADED_FILES_SCHEMA: Schema = {
    "file_name": "string",
    "upload_id": "bigint",
    "status": "string",
    "reason": "string",
    "load": "bigint",
    "replaced_load": "bigint",
}


class WorkbookStore:
    """Incremental store of workbook rows. ``files`` tracks the status and load ID of each file's latest upload.

    Each load only appends a partition. Superseded rows are filtered out on read once ``files`` is updated, so nothing
    is rewritten until ``compact`` runs.
    """

    def __init__(self, layer: Layer) -> None:
        self.files = KeyedTable.create(
            layer.table("loaded_files"), LOADED_FILES_SCHEMA, ["file_name"]
        )
        self._rows = layer.table("workbook_rows").create(
            {**RAW_SALES_SCHEMA, "load": "bigint"}, ["load"]
        )

    def load(self, uploads: DataFrame) -> None:
        """Load each file's latest upload. Uploads no newer than the stored one are skipped without parsing."""
        latest_uploads = materialize(
            uploads.groupBy("file_name").agg(F.max("upload_id").alias("upload_id"))
        )
        stored_files = self.files.read(among=latest_uploads)
        previous_loads = stored_files.selectExpr(
            "file_name", "upload_id AS stored_id", "load AS replaced_load"
        )
        is_newer = F.isnull("stored_id") | (F.col("upload_id") > F.col("stored_id"))
        new_uploads = materialize(
            latest_uploads.join(previous_loads, "file_name", "left").where(is_newer)
        )
        if new_uploads.isEmpty():
            return
        load_id = self.files.version + 1
        sheets = materialize(parse_sales_sheets(filter_uploads(uploads, new_uploads)))
        self._rows.overwrite_partition(extract_raw_sales(sheets), {"load": load_id})
        self.files.upsert(
            get_upload_statuses(sheets)
            .join(new_uploads, ["file_name", "upload_id"])
            .withColumn("load", F.lit(load_id))
        )

    def sales(self) -> DataFrame:
        """Return the raw sales from each file's latest upload."""
        return self._rows_of(self.files.read()).drop("load")

    def latest_change(self) -> tuple[DataFrame, DataFrame]:
        """Return the raw sales added by the latest load and the sales it replaced."""
        is_latest = F.col("load") == self.files.version
        reloaded_files = filter_not_null(
            self.files.latest_rows().where(is_latest), "replaced_load"
        )
        replaced_sales = self._rows_of(
            reloaded_files.select("file_name", F.col("replaced_load").alias("load"))
        )
        return self._rows.read().where(is_latest).drop("load"), replaced_sales.drop(
            "load"
        )

    def compact(self) -> None:
        """Rewrite the table without superseded rows. Consume any ``latest_change`` results before calling this."""
        self._rows.overwrite(self._rows_of(self.files.read()))
        self.files.compact()

    def _rows_of(self, files: DataFrame) -> DataFrame:
        return lookup(
            self._rows.read(),
            files.select("file_name", "load"),
            ["file_name", "load"],
            "left_semi",
        )
