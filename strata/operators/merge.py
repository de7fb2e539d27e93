"""Merges that compute a table's new contents from its current contents and a source.

Both return DataFrames, so they can be checked without storage; ``strata.sinks.tables`` writes
the result.

- ``upsert`` (W4): source rows replace target rows with equal keys, the rest are inserted, other
  target rows stay. Keys compare with ``=``, so a NULL key never matches and is always inserted.
- ``scd2_merge`` (W5): type-2 history. A current row that differs from the source on a tracked
  column (NULL equal to NULL) is closed the day before ``as_of``; a new current version is added
  unless a current row already equals the source. Closed rows and keys absent from the source
  stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import assign_keys

OPEN_END = dt.date(9999, 12, 31)


def _no_null_key(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], key_column: str | None = None, buckets: int | None = None) -> DataFrame:
    """New contents of ``target`` after upserting ``source`` on ``keys``.

    With ``key_column``, a replacing row keeps the smallest surrogate key of the rows it replaces
    and an inserted row gets a fresh one above the current maximum. Source keys are expected to be
    unique (deduplicate first).
    """
    keys = list(keys)
    source_keys = source.filter(_no_null_key(keys)).select(*keys).distinct()
    kept = target.join(source_keys, keys, "left_anti").select(*target.columns)
    incoming = source
    if key_column is not None:
        incoming = assign_keys(source.select(*[c for c in target.columns if c != key_column]), target, keys, key_column, buckets)
    return kept.unionByName(incoming.select(*target.columns))


def affected_partitions(target: DataFrame, source: DataFrame, keys: Sequence[str], partition_column: str) -> list:
    """Partition values an upsert rewrites: those of source rows and of the target rows they
    replace (a line that moves partition leaves its old one). Bounded by the partition count."""
    keys = list(keys)
    source_keys = source.filter(_no_null_key(keys)).select(*keys).distinct()
    replaced = target.join(source_keys, keys, "left_semi").select(partition_column)
    values = source.select(partition_column).union(replaced).distinct().collect()
    return [r[0] for r in values]


def in_partitions(partition_column: str, values: Sequence) -> Column:
    """Whether a row lies in one of the partitions ``values``, among which may be NULL."""
    found = F.col(partition_column).isin([v for v in values if v is not None])
    found = F.coalesce(found, F.lit(False))
    return found | F.col(partition_column).isNull() if None in values else found


def scd2_merge(
    target: DataFrame,
    source: DataFrame,
    business_keys: Sequence[str],
    change_columns: Sequence[str],
    as_of: dt.date,
    effective_date_column: str = "effective_date",
    expiry_date_column: str = "expiry_date",
    current_flag_column: str = "current_flag",
    active_expiry_date: dt.date = OPEN_END,
) -> DataFrame:
    """The whole dimension after merging ``source`` (one row per business key) as of ``as_of``.

    A current row of a changed key that took effect on ``as_of`` itself is replaced rather than
    closed, so no validity range is ever inverted; one that takes effect after ``as_of`` fails the
    query.
    """
    keys, tracked = list(business_keys), list(change_columns)
    eff, exp, cur = effective_date_column, expiry_date_column, current_flag_column
    columns = target.columns
    validity = {eff, exp, cur}
    payload = [c for c in columns if c not in validity]
    as_of_lit = F.lit(as_of).cast("date")

    src = source.select(*[c for c in payload if c in source.columns])
    for c in payload:
        if c not in src.columns:
            src = src.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    is_current = F.coalesce(F.col(cur), F.lit(False))
    history = target.filter(~is_current)
    current = target.filter(is_current)

    probe = src.select(*keys, *[F.col(c).alias(f"__src_{c}") for c in tracked], F.lit(True).alias("__src"))
    matched = current.join(probe, keys, "left")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"__src_{c}"))
    differs = F.col("__src").isNotNull() & ~same
    late = differs & (F.col(eff) > as_of_lit)
    matched = matched.withColumn("__differs", differs).withColumn(
        "__check", F.when(late, F.raise_error(F.concat(F.lit("as_of precedes a current version of key "), F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))))
    )
    kept_current = (
        matched.filter(~F.col("__differs") | F.col("__check").isNotNull())
        .select(*columns)
    )
    closed = (
        matched.filter(F.col("__differs") & (F.col(eff) < as_of_lit))
        .withColumn(cur, F.lit(False))
        .withColumn(exp, F.date_sub(as_of_lit, 1))
        .select(*columns)
    )
    equal_keys = matched.filter(F.col("__src").isNotNull() & ~F.col("__differs")).select(*keys).distinct()
    fresh = (
        src.join(equal_keys, keys, "left_anti")
        .withColumn(eff, as_of_lit)
        .withColumn(exp, F.lit(active_expiry_date).cast("date"))
        .withColumn(cur, F.lit(True))
        .select(*columns)
    )
    return history.select(*columns).unionByName(kept_current).unionByName(closed).unionByName(fresh)
