"""Load landed files into raw-layer tables, preserving the source values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallymart.runtime import materialize
from tallymart.schemas import (
    EXTRAS_SCHEMA,
    RAW_GOALS_SCHEMA,
    RAW_SALES_SCHEMA,
    conform_to_schema,
)
from tallymart.sources.goal_files import goal_lines
from tallymart.sources.landing import Landing, read_landed_files
from tallymart.sources.workbooks import (
    REJECTED,
    get_upload_statuses,
    extract_raw_sales,
    parse_sales_sheets,
)
from tallymart.storage.tables import Layer, Table


def load_sales(layer: Layer, landing: Landing, *, extra_columns: bool = False) -> Table:
    """Overwrite ``sales`` with the rows of all landed workbooks, and ``rejected_files`` with the rejected uploads.

    With ``extra_columns``, each sale keeps the values of any additional workbook columns in an ``extras`` array.
    """
    sheets = materialize(
        parse_sales_sheets(
            read_landed_files(layer.spark, landing), extra_columns=extra_columns
        )
    )
    layer.table("rejected_files").overwrite(
        get_upload_statuses(sheets).where(F.col("status") == REJECTED).drop("status")
    )
    schema = (
        {**RAW_SALES_SCHEMA, **EXTRAS_SCHEMA} if extra_columns else RAW_SALES_SCHEMA
    )
    return layer.table("sales").overwrite(
        conform_to_schema(extract_raw_sales(sheets), schema), replace_schema=True
    )


def load_goals(layer: Layer, landing: Landing) -> Table:
    """Overwrite ``goals`` with the lines of all landed goal files."""
    return layer.table("goals").overwrite(
        conform_to_schema(
            goal_lines(read_landed_files(layer.spark, landing)), RAW_GOALS_SCHEMA
        )
    )
