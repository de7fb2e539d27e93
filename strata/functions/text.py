"""Text predicates and case rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming spaces. Tabs are not spaces: a tab-only value is not blank."""
    c = col_of(c)
    return c.isNull() | (F.trim(c.cast("string")) == "")


def title_case(c: Column | str) -> Column:
    """Each space-separated word gets an upper-case first character and a lower-case rest."""
    return F.initcap(col_of(c))
