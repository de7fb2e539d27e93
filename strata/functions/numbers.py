"""Exact numeric conversions.

Spark's own cast from DOUBLE to DECIMAL rounds the shortest decimal text of the double
(1.005 becomes 1.01). Money here is rounded half away from zero on the double's exact binary
value (1.005 is really 1.00499999999999989..., so it becomes 1.00). ``double_to_decimal`` does that
with plain double arithmetic: an error-free product (Dekker's two-product) gives the exact
scaled value as a sum of two doubles, so the rounding decision is exact. Everything stays inside
JVM expressions and whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from strata.functions.text import col_of

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign followed by digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves
_LONG_LIMIT = 2.0**63  # doubles below this have a whole part that a BIGINT holds exactly


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    return hi, a - hi


def double_to_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """DOUBLE to DECIMAL(precision, scale), half away from zero on the exact binary value.

    NULL, NaN, infinities and values that do not fit give NULL instead of failing.
    """
    if not 0 <= scale <= 15:
        raise ValueError(f"scale must be between 0 and 15, got {scale}")
    x = col_of(c).cast("double")
    a = F.abs(x)
    m = F.lit(float(10**scale))
    # The whole part and the fraction are both exact; only the fraction is rounded.
    whole = F.floor(a)
    part = a - whole.cast("double")
    p = part * m
    ah, al = _split(part)
    mh, ml = _split(m)
    err = ((ah * mh - p) + ah * ml + al * mh) + al * ml  # exact part*m == p + err
    fl = F.floor(p).cast("double")
    k = fl - F.when((p == fl) & (err < 0), F.lit(1.0)).otherwise(F.lit(0.0))
    up = ((p - k) - F.lit(0.5)) + err >= 0
    n = k + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))
    magnitude = whole.cast(DecimalType(19, 0)) + (n.cast("long").cast(DecimalType(16, 0)) * unit).cast(DecimalType(17 + scale, scale))
    signed = F.when(x < 0, -magnitude).otherwise(magnitude)
    target = DecimalType(precision, scale)
    return (
        F.when(x.isNull() | F.isnan(x) | (a == float("inf")), F.lit(None).cast(target))
        .when(a >= _LONG_LIMIT, x.try_cast(target))
        .otherwise(signed.try_cast(target))
    )


def to_decimal(c: Column | str, precision: int, scale: int, source_type: str = "double") -> Column:
    """Any value to DECIMAL(precision, scale), rounding half away from zero; misfits give NULL.

    Doubles and floats round on their exact binary value; text and integers round on their
    decimal digits.
    """
    if source_type in ("double", "float"):
        return double_to_decimal(c, precision, scale)
    return col_of(c).try_cast(DecimalType(precision, scale))


def parse_number(c: Column | str) -> Column:
    """Text to DOUBLE when it is a plain number; anything else ('n/a', '$12.50', '12,50', '') gives NULL."""
    s = col_of(c).cast("string")
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Text to an integer type when it is an optional sign and digits and in range; else NULL."""
    s = col_of(c).cast("string")
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast(type_name))


def strict_number(c: Column | str, message: str = "malformed number") -> Column:
    """Text to DOUBLE, failing the query on the first non-NULL value that is not a plain number."""
    s = col_of(c).cast("string")
    parsed = parse_number(s)
    return F.when(s.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"{message}: '"), s, F.lit("'")))).otherwise(parsed)


def sales_amount(quantity: Column | str, price: Column | str, discount: Column | str) -> Column:
    """Discounted line revenue, ``quantity * price * (1 - discount)``, rounded half away from zero
    to two places and returned as a double. The discount is read as its shortest decimal text
    (0.1 is exactly 0.1), and the product is computed in decimals."""
    q = col_of(quantity).cast(DecimalType(10, 0))
    p = col_of(price).cast(DecimalType(18, 2))
    d = col_of(discount).try_cast(DecimalType(20, 18))
    return F.round(q * p * (F.lit(Decimal(1)) - d), 2).cast("double")
