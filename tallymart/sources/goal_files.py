"""Parse semicolon-delimited goal files into string columns.

Spark's CSV reader assumes the same column order for every file, but the order varies between goal files. Files are
therefore read whole and split with Spark expressions, which also works for files stored as bytes in a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each goal column to its header in the source file.
GOAL_HEADERS = {"brand_desc": "Marca", "goal_raw": "Meta", "year_raw": "Ano"}

_SEPARATOR = ";"
_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f"({_QUOTED_PATTERN}|[^{_SEPARATOR}]*+){_SEPARATOR}"


def goal_lines(uploads: DataFrame) -> DataFrame:
    """Parse each non-blank line after an upload's header into a row with ``line_number`` and the three goal columns.

    Values are kept as untrimmed strings. Empty or missing fields become null, and extra fields are ignored.
    """
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("file_bytes").cast("string")), r"\A\uFEFF", ""
    )
    goal_cols = (
        F.get("fields", (F.array_position("headers", header) - 1).cast("int")).alias(
            column
        )
        for column, header in GOAL_HEADERS.items()
    )
    return (
        uploads.select("upload_id", "file_name", F.split(text, r"\r?\n").alias("lines"))
        .withColumn("headers", _split_fields(F.get("lines", 0)))
        .select(
            "upload_id",
            "file_name",
            "headers",
            F.posexplode("lines").alias("lines_before", "line"),
        )
        .where((F.col("lines_before") > 0) & F.col("line").rlike(r"\S"))
        .withColumn("fields", _split_fields(F.col("line")))
        .select(
            "upload_id",
            "file_name",
            (F.col("lines_before") + 1).alias("line_number"),
            *goal_cols,
        )
    )


def _split_fields(line: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(_SEPARATOR)), F.lit(_FIELD_PATTERN)),
        _parse_field,
    )


def _parse_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted)
        .otherwise(field)
    )
