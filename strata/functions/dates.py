"""Date parsing and calendar derivations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of

# Day-first pattern of the order files: one- or two-digit day and month, four-digit year.
DAY_FIRST = "d/M/yyyy"
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_date(c: Column | str, pattern: str) -> Column:
    """Text to DATE with a pattern; text that does not match, and impossible dates, give NULL."""
    text = col_of(c).cast("string")
    if pattern == DAY_FIRST:
        # The pattern alone also takes padded days and signed or longer years.
        text = F.when(text.rlike(DAY_FIRST_SHAPE), text)
    return F.try_to_date(text, pattern)


def parse_day_first(c: Column | str) -> Column:
    """'3/7/2024' and '03/07/2024' are 3 July 2024; ISO text, '31/2/2024', blanks and NULL give NULL."""
    return parse_date(c, DAY_FIRST)


def calendar_columns(date_col: Column | str, prefix: str = "order") -> dict[str, Column]:
    """Year, month and quarter of a date, as INT columns (NULL when the date is NULL)."""
    d = col_of(date_col)
    return {
        f"{prefix}_year": F.year(d).cast("int"),
        f"{prefix}_month": F.month(d).cast("int"),
        f"{prefix}_quarter": F.quarter(d).cast("int"),
    }
