"""Column expressions for cleaning headers and postal codes and parsing numeric strings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

UNKNOWN = "N/A"
POSTAL_CODE_LENGTH = 8

# Character replacements for converting spreadsheet headers to column names.
HEADER_REPLACEMENTS = {" ": "_", "ç": "c", "ã": "a"}

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,15}(?:\.[0-9]+)? *\z"
EXACT_DECIMAL_TYPE = "decimal(30,15)"


def clean_header(header: Column) -> Column:
    """Convert a spreadsheet header to a column name, preserving case and accents not in ``HEADER_REPLACEMENTS``."""
    return F.translate(
        header, "".join(HEADER_REPLACEMENTS), "".join(HEADER_REPLACEMENTS.values())
    )


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits. The result may be empty."""
    return F.regexp_replace(text, "[^0-9]+", "")


def is_postal_code(digits: Column | str) -> Column:
    """Check whether a digit string has the length of a postal code."""
    return F.length(digits) == POSTAL_CODE_LENGTH


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with ``N/A``."""
    return F.coalesce(text, F.lit(UNKNOWN))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, ignoring surrounding spaces. Other input, even ``12.0``, is null."""
    return F.when(text.rlike(INTEGER_PATTERN), text).try_cast("int")


def parse_number(text: Column) -> Column:
    """Parse an optional sign, up to 15 digits and any fraction to the nearest double, ignoring surrounding spaces."""
    return F.when(text.rlike(NUMBER_PATTERN), text).try_cast("double") + 0.0


def parse_exact_number(text: Column) -> Column:
    """Parse the same format as ``parse_number`` to a decimal with scale 15, for monetary arithmetic.

    Longer fractions are truncated with a sticky digit: the last place is never 0 if nonzero digits were dropped.
    The result therefore keeps the original sign, compares the same with any amount, and rounds to the same cent.
    """
    with_sticky_digit = F.regexp_replace(text, r"(\.[0-9]{14})0++[1-9]", r"$1\1")
    truncated = F.regexp_replace(with_sticky_digit, r"(\.[0-9]{15})[0-9]+", "$1")
    return F.when(text.rlike(NUMBER_PATTERN), truncated).try_cast(EXACT_DECIMAL_TYPE)


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Trim spaces, lowercase and NFC-normalize names. Uses a UDF because Spark has no built-in NFC normalization."""
    return names.str.strip(" ").str.lower().str.normalize("NFC")
