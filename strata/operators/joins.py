"""Joins of a source with aliased lookup tables.

A join spec is ``{type, table | frame, alias, condition, join_type}``: ``type`` is ``broadcast``
or ``shuffle``; ``condition`` is a SQL expression over the aliases; ``join_type`` is any Spark join
type (inner, left, right, full, cross, semi, anti). Chains apply left to right and keep aliases.

A third type, ``current_dimension``, is ``{type, table | frame, key, columns}``: it adds the listed
``columns`` (name in the dimension to name in the result) of the dimension's current row.

A ``broadcast`` join hints the lookup only after a bounded count proves it has at most
``max_broadcast_rows`` rows; a larger lookup is joined without the hint, and adaptive execution
still broadcasts it at run time if its measured size is small.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` with a broadcast hint if it fits, so that a join doesn't shuffle the other side's rows."""
    return F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup


def join_broadcast(source: DataFrame, lookup: DataFrame, alias: str, condition: str, join_type: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    right = lookup.alias(alias)
    if fits_broadcast(lookup, max_rows):
        right = F.broadcast(right)
    else:
        log.warning("lookup %s exceeds %d rows; joining without a broadcast hint", alias, max_rows)
    return source.join(right, F.expr(condition), join_type)


def join_shuffle(source: DataFrame, lookup: DataFrame, alias: str, condition: str, join_type: str = "inner") -> DataFrame:
    return source.join(lookup.alias(alias), F.expr(condition), join_type)


JOIN_TYPES = ("broadcast", "shuffle", "current_dimension")


def _lookup(spark: SparkSession, spec: Mapping, tables: Mapping[str, DataFrame] | None) -> DataFrame:
    if "frame" in spec:
        return spec["frame"]
    name = spec["table"]
    if tables and name in tables:
        return tables[name]
    return spark.table(name)


def apply_joins(source: DataFrame, joins: Iterable[Mapping], tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Apply join specs left to right; an unknown ``type`` raises before any join."""
    joins = list(joins)
    for j in joins:
        if j.get("type") not in JOIN_TYPES:
            raise ValueError(f"unknown join type: {j.get('type')!r}")
    out = source
    for j in joins:
        lookup = _lookup(source.sparkSession, j, tables)
        if j["type"] == "current_dimension":
            added = [F.col(f"d.{name}").alias(alias) for name, alias in j["columns"].items()]
            out = join_current_dimension(out, lookup, j["key"]).select("f.*", *added)
            continue
        how = j.get("join_type", "inner")
        if j["type"] == "broadcast":
            out = join_broadcast(out, lookup, j["alias"], j["condition"], how)
        else:
            out = join_shuffle(out, lookup, j["alias"], j["condition"], how)
    return out


def join_current_dimension(facts: DataFrame, dimension: DataFrame, key: str, flag_column: str = "current_flag") -> DataFrame:
    """Left join facts to a dimension's current rows, the current-row test inside the join
    condition, so unmatched facts and facts whose key has only closed versions are kept once."""
    f, d = facts.alias("f"), broadcast_if_small(dimension).alias("d")
    cond = (F.col(f"f.{key}") == F.col(f"d.{key}")) & (F.col(f"d.{flag_column}") == F.lit(True))
    return f.join(d, cond, "left")
