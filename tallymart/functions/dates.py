"""Column expressions for parsing date strings and deriving calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two date formats used in source data. Unlike $, \z does not allow a trailing newline.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

SUNDAY, SATURDAY = 1, 7

# Common date formatting errors, each mapped to a regex pattern and its day-first replacement.
DATE_REPAIR_RULES = {
    "time_suffix": (r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T][0-9:]+", "$3/$2/$1"),
    "unpadded": (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "$3/$2/$1"),
    "short_year": (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", "$1/$2/20$3"),
    "month_first": (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$2/$1/$3"),
}
SPREADSHEET_EPOCH = "1899-12-30"


def date_shape(text: Column) -> Column:
    """Classify the format of a date string as ``iso``, ``day_first``, ``missing`` or ``other``."""
    return (
        F.when(text.isNull(), "missing")
        .when(text.rlike(ISO_DATE_PATTERN), "iso")
        .when(text.rlike(DAY_FIRST_DATE_PATTERN), "day_first")
        .otherwise("other")
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``d/M/yyyy`` string, returning null unless it is a valid date in years 1 to 9999.

    Day-first strings are reordered to year-month-day and cast. This is faster than using a format pattern and is
    independent of the session time zone and parser policy.
    """
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    return (
        F.when(text.rlike(ISO_DATE_PATTERN) & ~text.startswith("0000"), text)
        .when(
            text.rlike(DAY_FIRST_DATE_PATTERN) & ~text.endswith("0000"),
            F.concat_ws("-", year, month, day),
        )
        .try_cast("date")
    )


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def weekend_flag(date: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return F.dayofweek(date).isin(SUNDAY, SATURDAY).cast("int")


def parse_date_candidates(raw_text: Column) -> dict[str, Column]:
    """Return a candidate date per repair rule for a malformed date string, with the most likely rule first."""
    text = F.regexp_replace(raw_text, r"\A\s+|(?<!\s)\s++\z", "")
    serial = F.when(text.rlike(r"\A[0-9]{5}\z"), text).try_cast("int")
    return {
        "outer_space": parse_date(text),
        **{
            rule: parse_date(F.regexp_replace(text, rf"\A{pattern}\z", repl))
            for rule, (pattern, repl) in DATE_REPAIR_RULES.items()
        },
        "serial_number": F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), serial),
    }
