"""Cleansing rules (action ``clean``): rewrite a field in place.

Rule types: ``not_null`` (default for blanks), ``regex`` (delete every match, then trim),
``case`` (trim, then lower/upper/title), ``date_format`` (parse with a pattern), ``precision``
(``"p,s"`` decimal, half away from zero). A rule whose ``datatype`` is ``integer`` fills blanks
(for ``not_null``) and then casts to INT. Several rules may stack on one field; they nest into
one expression per field and are applied with a single ``withColumns``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, FractionalType, IntegralType, StringType

from strata.functions.dates import parse_date
from strata.functions.numbers import parse_integer, to_decimal
from strata.functions.text import is_blank, title_case
from strata.operators.rules import CLEAN_TYPES, Rule, rules_for

# Default fill values by datatype when a not_null rule has no format.
DEFAULTS = {"string": "UNKNOWN", "decimal": 0.0, "date": dt.date(9999, 12, 31)}


def _kind(dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, DateType):
        return "date"
    if isinstance(dtype, DecimalType):
        return "decimal"
    if isinstance(dtype, FractionalType):
        return "double"
    if isinstance(dtype, IntegralType):
        return "integer"
    return "other"


def fill_blank(c: Column, value, kind: str) -> Column:
    """Replace NULL or blank with a value of the column's type."""
    if value is None:
        filler = F.lit(None)
    elif kind == "string":
        filler = F.lit(str(value))
    elif kind == "date":
        filler = F.lit(value).cast("date")
    elif kind == "decimal":
        filler = F.lit(value).cast("decimal(38,18)")
    elif kind in ("double", "integer"):
        filler = F.lit(value).try_cast("double")
    else:
        filler = F.lit(value)
    return F.when(is_blank(c), filler).otherwise(c)


def to_integer(c: Column, kind: str) -> Column:
    """INT when the value is a whole number in range; anything else gives NULL."""
    if kind == "string":
        return parse_integer(c, "int")
    if kind == "integer":
        return c.try_cast("int")
    if kind in ("double", "decimal"):
        return F.when(c == F.floor(c), c.try_cast("int"))
    return parse_integer(c.cast("string"), "int")


def clean_column(c: Column, rule: Rule, kind: str) -> tuple[Column, str]:
    """One rule's rewrite of a column; returns the new column and its kind."""
    rtype = rule.ruletype
    if rtype not in CLEAN_TYPES:
        raise ValueError(f"unknown cleanse rule type: {rtype!r}")
    if (rule.datatype or "").lower() == "integer":
        if rtype == "not_null":
            c = fill_blank(c, rule.format, kind)
        return to_integer(c, kind), "integer"
    if rtype == "not_null":
        default = rule.format if rule.format is not None else DEFAULTS.get((rule.datatype or "").lower())
        return fill_blank(c, default, kind), kind
    if rtype == "regex":
        return F.trim(F.regexp_replace(c.cast("string"), rule.format or "", "")), "string"
    if rtype == "case":
        mode = rule.format
        if mode == "lower":
            return F.lower(F.trim(c)), "string"
        if mode == "upper":
            return F.upper(F.trim(c)), "string"
        if mode == "title":
            return title_case(F.trim(c)), "string"
        return c, kind
    if rtype == "date_format":
        return parse_date(c, rule.format or "yyyy-MM-dd"), "date"
    # precision "p,s"
    precision, scale = (int(x) for x in (rule.format or "18,2").split(","))
    return to_decimal(c, precision, scale, "double" if kind == "double" else kind), "decimal"


def clean_by_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Apply every ``clean`` rule in rule order; unknown rule types raise before any work."""
    active = rules_for(rules, "clean")
    for r in active:
        if r.ruletype not in CLEAN_TYPES:
            raise ValueError(f"unknown cleanse rule type: {r.ruletype!r}")
    exprs: dict[str, tuple[Column, str]] = {}
    for r in active:
        name = r.field_name
        if name not in exprs:
            exprs[name] = (F.col(name), _kind(df.schema[name].dataType))
        col, kind = exprs[name]
        exprs[name] = clean_column(col, r, kind)
    if not exprs:
        return df
    return df.withColumns({name: col for name, (col, _) in exprs.items()})
