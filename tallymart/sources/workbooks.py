"""Parse sales workbooks into DataFrames of cells, typed sales and column layouts.

A zipped workbook is not splittable, so the unit of work is the file, which the format limits to about a million rows.
Python tasks only extract the cells. Header matching and type casting are done with Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymart.functions.text import POSTAL_CODE_LENGTH, clean_header
from tallymart.schemas import AMOUNT_TYPE, SALES_SCHEMA
from tallymart.sources.xlsx import (
    BOOLEAN,
    DATE,
    NUMBER,
    TEXT,
    WORKBOOK_READ_ERRORS,
    iter_first_sheet_rows,
)

HEADER_ROW = 1
LOADED, REJECTED = "loaded", "rejected"

# Maps each sales column to its cleaned workbook header.
SALES_HEADERS = {
    "customer_id": "Código_do_Cliente",
    "zip_raw": "CEP_cliente",
    "date_raw": "data_doc",
    "material_id": "cod_material",
    "material_type": "material",
    "material_packaging": "materialPackaging",
    "b2b_status": "b2b_status",
    "brand_id": "brand",
    "brand_desc": "brand_desc",
    "amount": "valor",
}

_CELL_ARROW_TYPE = pa.struct(
    {
        "position": pa.int32(),
        "header": pa.string(),
        "kind": pa.string(),
        "value": pa.string(),
    }
)
_SHEET_ROWS_ARROW_SCHEMA = pa.schema(
    {
        "upload_id": pa.int64(),
        "file_name": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(_CELL_ARROW_TYPE),
        "failure": pa.string(),
    }
)
_ROWS_PER_BATCH = 5000
_LINEAGE_COLUMNS = ("upload_id", "file_name", "sheet_row")


def read_sheet_rows(uploads: DataFrame) -> DataFrame:
    """Read the rows of each upload's first sheet, with one ``cells`` entry per header and per headerless value.

    Every upload yields exactly one header row, whose cells have no values. An unreadable workbook yields only that
    row, with the error in ``failure``. Files are parsed in their current partition, so repartition them first.
    """
    return uploads.select("upload_id", "file_name", "file_bytes").mapInArrow(
        _parse_workbook_batches, from_arrow_schema(_SHEET_ROWS_ARROW_SCHEMA)
    )


def parse_sales_sheets(uploads: DataFrame, *, extra_columns: bool = False) -> DataFrame:
    """Parse sheet rows into the ten sales columns, plus a ``reason`` if the row's file is rejected.

    With ``extra_columns``, ``extras`` lists the row's values from all other columns. Each entry has a ``position``, a
    cleaned ``column_name`` if the column has a header, and either a ``number_value`` or a ``text_value``.
    Materialize the result to use both ``extract_raw_sales`` and ``get_upload_statuses`` without parsing twice.
    """

    def is_extra(cell: Column) -> Column:
        is_known = clean_header(cell.header).isin(*SALES_HEADERS.values())
        return cell.kind.isNotNull() & (cell.header.isNull() | ~is_known)

    def to_extra_struct(cell: Column) -> Column:
        return F.struct(
            cell.position.alias("position"),
            clean_header(cell.header).alias("column_name"),
            F.when(cell.kind == NUMBER, cell.value)
            .try_cast("double")
            .alias("number_value"),
            F.when(cell.kind != NUMBER, _as_text(cell.kind, cell.value)).alias(
                "text_value"
            ),
        )

    extras = (
        [F.transform(F.filter("cells", is_extra), to_extra_struct).alias("extras")]
        if extra_columns
        else []
    )
    return _extract_sales_cells(uploads).select(
        *_LINEAGE_COLUMNS,
        "reason",
        *(_cast_cell(name).alias(name) for name in SALES_SCHEMA),
        *extras,
    )


def extract_raw_sales(parsed_sheets: DataFrame) -> DataFrame:
    """Return the rows from accepted files that have at least one non-null sales column."""
    return (
        parsed_sheets.where(F.isnull("reason"))
        .dropna("all", subset=list(SALES_SCHEMA))
        .drop("upload_id", "reason")
    )


def get_upload_statuses(parsed_sheets: DataFrame) -> DataFrame:
    """Return one row per upload with its ``status`` (loaded or rejected) and any rejection ``reason``."""
    status = F.when(F.isnull("reason"), LOADED).otherwise(REJECTED).alias("status")
    return parsed_sheets.where(F.col("sheet_row") == HEADER_ROW).select(
        "file_name", "upload_id", status, "reason"
    )


def find_dropped_cells(uploads: DataFrame) -> DataFrame:
    """Find non-empty cells in accepted workbooks that load as null because they are invalid for the column type."""
    cells = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("cell"),
            _cast_cell(column).isNull().alias("lost"),
        )
        for column in SALES_SCHEMA
    )
    return (
        _extract_sales_cells(uploads)
        .select(
            "file_name",
            "sheet_row",
            F.inline(F.when(F.isnull("reason"), F.array(*cells))),
        )
        .where(F.isnotnull("cell.kind") & F.col("lost"))
        .select("file_name", "sheet_row", "column_name", "cell.kind", "cell.value")
    )


def infer_layouts(uploads: DataFrame) -> DataFrame:
    """Profile the columns of each readable upload: raw header, cleaned name, value count and inferred type."""
    return (
        read_sheet_rows(uploads)
        .select("upload_id", "file_name", F.inline("cells"))
        .where(F.isnotnull("header"))
        .groupBy("upload_id", "file_name", "position", "header")
        .agg(
            clean_header(F.col("header")).alias("column_name"),
            F.count("kind").alias("filled"),
            _infer_common_type().alias("inferred_type"),
        )
    )


def read_workbooks(uploads: DataFrame) -> DataFrame:
    """Return one row per non-empty cell of every readable workbook, regardless of layout.

    Each row has ``file_name``, ``sheet_row``, ``position``, ``column_name``, the column's ``inferred_type`` within
    that file, and the ``value`` as a string. Columns without a header are named by position, e.g. ``column_3``.
    """
    column_name = F.coalesce(
        clean_header(F.col("header")), F.format_string("column_%d", "position")
    )
    column_window = Window.partitionBy("upload_id", "file_name", "position")
    return (
        read_sheet_rows(uploads)
        .select(*_LINEAGE_COLUMNS, F.inline("cells"))
        .where(F.isnotnull("kind"))
        .select(
            "file_name",
            "sheet_row",
            "position",
            column_name.alias("column_name"),
            _infer_common_type(lambda count: count.over(column_window)).alias(
                "inferred_type"
            ),
            _as_text(F.col("kind"), F.col("value")).alias("value"),
        )
    )


def pivot_cells(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot ``read_workbooks`` output into the given string columns. For duplicate names, use the leftmost value."""
    selected_cells = cells.where(F.col("column_name").isin(*columns))
    grouped_cells = selected_cells.groupBy("file_name", "sheet_row")
    positions = {
        name: F.when(F.col("column_name") == name, F.col("position"))
        for name in columns
    }
    return grouped_cells.agg(
        *(
            F.min_by("value", position).alias(name)
            for name, position in positions.items()
        )
    )


def _read_rows_with_column_names(uploads: DataFrame) -> DataFrame:
    """Read sheet rows, adding the cleaned column ``names`` and a ``reason`` if the file is rejected."""
    non_null_names = F.array_compact("names")
    collision_reason = F.when(
        F.size(F.array_distinct(non_null_names)) < F.size(non_null_names),
        "headers collide once cleaned",
    )
    rows_with_names = read_sheet_rows(uploads).withColumn(
        "names", F.transform("cells.header", clean_header)
    )
    return rows_with_names.withColumn("reason", F.coalesce("failure", collision_reason))


def _cell(name: str) -> Column:
    return F.get("cells", (F.array_position("names", name) - 1).cast("int"))


def _extract_sales_cells(uploads: DataFrame) -> DataFrame:
    cells = (_cell(header).alias(column) for column, header in SALES_HEADERS.items())
    return _read_rows_with_column_names(uploads).select(
        *_LINEAGE_COLUMNS, "reason", "cells", *cells
    )


def _infer_common_type(
    apply_window: Callable[[Column], Column] = lambda count: count,
) -> Column:
    """Infer a group of cells' common type, or null if all are empty. ``apply_window`` can apply a window to each count."""
    kind = F.col("kind")
    value_count = apply_window(F.count("kind"))
    return (
        F.when(value_count == 0, None)
        .when(apply_window(F.count_if(kind == BOOLEAN)) == value_count, "boolean")
        .when(apply_window(F.count_if(kind == DATE)) == value_count, "date")
        .when(
            apply_window(F.count_if(_is_whole_number(kind, F.col("value"))))
            == value_count,
            "bigint",
        )
        .when(apply_window(F.count_if(kind == NUMBER)) == value_count, "double")
        .otherwise("string")
    )


def _as_text(kind: Column, raw_value: Column) -> Column:
    return F.when(
        kind == BOOLEAN, raw_value.try_cast("boolean").cast("string")
    ).otherwise(raw_value)


def _is_whole_number(kind: Column, value: Column) -> Column:
    return (kind == NUMBER) & (value.try_cast("double") % 1 == 0)


def _cast_cell(column: str) -> Column:
    """Cast a sales column's cell to the declared type, or return null if the cell's kind is incompatible."""
    kind = F.col(f"{column}.kind")
    value = F.col(f"{column}.value")
    target_type = SALES_SCHEMA[column]
    if target_type == "boolean":
        return F.when(kind == BOOLEAN, value).try_cast(target_type)
    if target_type == AMOUNT_TYPE:
        return F.when(kind == NUMBER, value).try_cast(target_type)
    integer_value = F.when(_is_whole_number(kind, value), value).try_cast(
        "decimal(38,0)"
    )
    if target_type == "bigint":
        return integer_value.try_cast(target_type)
    digits = integer_value.cast("string")
    if column == "zip_raw":
        # Restore the leading zeros that spreadsheets drop when they treat a postal code as a number.
        digits = F.lpad(
            digits, F.greatest(F.length(digits), F.lit(POSTAL_CODE_LENGTH)), "0"
        )
    return F.when(kind.isin(TEXT, DATE), value).otherwise(digits)


def _parse_workbook_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for upload_id, file_name, content in zip(*batch.columns):
            header_row = {
                "upload_id": upload_id.as_py(),
                "file_name": file_name.as_py(),
                "sheet_row": HEADER_ROW,
            }
            records = _iter_sheet_records(header_row, content.as_py())
            output_batches = []
            try:
                # Buffer the whole file before yielding so that a read error never produces partial data.
                while chunk := list(islice(records, _ROWS_PER_BATCH)):
                    output_batches.append(
                        pa.RecordBatch.from_pylist(chunk, _SHEET_ROWS_ARROW_SCHEMA)
                    )
            except WORKBOOK_READ_ERRORS as error:
                failure = f"not a readable workbook: {error!r}"
                output_batches = [
                    pa.RecordBatch.from_pylist(
                        [{**header_row, "failure": failure}], _SHEET_ROWS_ARROW_SCHEMA
                    )
                ]
            yield from output_batches


def _iter_sheet_records(header_row: dict, content: bytes) -> Iterator[dict]:
    headers: dict[int, str] = {}
    for row_number, cells in iter_first_sheet_rows(content):
        if row_number == HEADER_ROW:
            headers = {position: text for position, (_, text) in cells.items() if text}
        elif cells:
            values = [
                (position, headers.get(position), *cells.get(position, (None, None)))
                for position in {**headers, **cells}
            ]
            yield {**header_row, "sheet_row": row_number, "cells": values}
    yield {
        **header_row,
        "cells": [(position, text, None, None) for position, text in headers.items()],
    }
