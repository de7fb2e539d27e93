"""Column functions shared by the operators: text, dates and exact numeric conversion."""

from strata.functions.dates import calendar_columns, parse_day_first
from strata.functions.numbers import double_to_decimal, parse_integer, parse_number, sales_amount, to_decimal
from strata.functions.text import is_blank, title_case

__all__ = [
    "calendar_columns",
    "double_to_decimal",
    "is_blank",
    "parse_day_first",
    "parse_integer",
    "parse_number",
    "sales_amount",
    "title_case",
    "to_decimal",
]
