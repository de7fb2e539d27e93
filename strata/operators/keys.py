"""Surrogate keys: unique BIGINTs above the current maximum, without a single-task global sort.

New rows are hashed into buckets by their business key; each bucket is numbered with
``row_number()`` (one window partition per bucket, so the work spreads over many tasks) and owns
the keys congruent to its number modulo the bucket count. The numbering is a function of the
rows alone, so a retried or repeated run gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import _orderable

_BUCKET = "__key_bucket"


def max_key(df: DataFrame, key_column: str) -> int:
    """The largest existing key, 0 when there is none."""
    value = df.agg(F.max(key_column)).collect()[0][0]
    return int(value) if value is not None else 0


def with_buckets(df: DataFrame, business_keys: Sequence[str], buckets: int | None = None) -> tuple[DataFrame, int]:
    """``df`` with the bucket of each row, by its business key, and the number of buckets.

    There are as many as ``spark.sql.shuffle.partitions``, the setting that follows the data's size,
    and at least 256.
    """
    buckets = buckets or max(256, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    whole = F.xxhash64(*[F.col(c) for c in df.columns if _orderable(df, c)])
    # rows without a full business key would all share one bucket
    hashed = whole
    if business_keys:
        full_key = reduce(and_, [F.col(k).isNotNull() for k in business_keys])
        hashed = F.when(full_key, F.xxhash64(*[F.col(k) for k in business_keys])).otherwise(whole)
    return df.withColumn(_BUCKET, F.pmod(hashed, F.lit(buckets))), buckets


def number_rows(df: DataFrame, key_column: str, business_keys: Sequence[str], start_after: int = 0, buckets: int | None = None) -> DataFrame:
    """Add ``key_column``: unique keys above ``start_after``, a function of the rows alone.

    Row ``rn`` of bucket ``b`` gets ``start_after + (rn - 1) * buckets + b + 1``: buckets own
    disjoint residues, so keys never collide, no count of any bucket is needed first, and the
    input is computed once. Hashing spreads rows evenly, so the gaps stay small.
    """
    df, buckets = with_buckets(df, business_keys, buckets)
    order: list[Column] = [F.col(k).asc_nulls_first() for k in business_keys]
    order += [F.col(c).asc_nulls_first() for c in df.columns if c not in (*business_keys, _BUCKET) and _orderable(df, c)]
    rn = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order)).cast("long")
    return df.withColumn(key_column, _numbered(rn, start_after, buckets)).drop(_BUCKET)


def number_in_place(df: DataFrame, key_column: str) -> DataFrame:
    """Add ``key_column``: unique keys from 1 on for a table's first rows, without an exchange. They
    depend on how the rows lie, so write the result once and read the keys from there."""
    return df.withColumn(key_column, F.monotonically_increasing_id() + 1)


def _numbered(rn: Column, start_after: int, buckets: int) -> Column:
    return F.lit(int(start_after)) + (rn - 1) * F.lit(int(buckets)) + F.col(_BUCKET) + 1


def assign_keys(
    rows: DataFrame,
    existing: DataFrame,
    business_keys: Sequence[str],
    key_column: str,
    buckets: int | None = None,
) -> DataFrame:
    """Give every row a surrogate key: rows whose business key exists in ``existing`` keep the
    smallest existing key for it; the others get fresh unique keys above the existing maximum.
    Of several rows with one known business key, the first by their other columns keeps the key.
    NULL business keys never match. Existing keys are first narrowed to the incoming business
    keys (a semi join), so only matching rows are aggregated and shuffled. They are dealt out together
    with the rows, by bucket, and each stands before the rows of its business key: one exchange and one
    sort serve for finding known keys and for numbering, however many keys are known."""
    keys = list(business_keys)
    not_null = reduce(and_, [F.col(k).isNotNull() for k in keys], F.lit(True))
    wanted = rows.filter(not_null).select(*keys).distinct()
    known = (
        existing.filter(not_null)
        .select(*keys, key_column)
        .join(wanted, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.min(key_column).alias("__known_key"))
    )
    incoming = rows.drop(key_column) if key_column in rows.columns else rows
    columns = incoming.columns
    incoming, buckets = with_buckets(incoming.select(*keys, *[c for c in columns if c not in keys]), keys, buckets)
    # equal keys share a bucket only if their types are the same
    known, _ = with_buckets(known.withColumns({k: F.col(k).cast(rows.schema[k].dataType) for k in keys}), keys, buckets)
    both = incoming.withColumn("__row", F.lit(True)).unionByName(known.withColumn("__row", F.lit(False)), allowMissingColumns=True).repartition(_BUCKET)
    others = [F.col(c).asc_nulls_first() for c in columns if c not in keys and _orderable(rows, c)]
    of_key = Window.partitionBy(_BUCKET, *keys).orderBy("__row", *others)
    # the known key stands first, so the second place is that of the row that keeps it
    kept = F.when(F.row_number().over(of_key) == 2, F.lag("__known_key").over(of_key))
    both = both.withColumn("__kept_key", kept)
    in_bucket = Window.partitionBy(_BUCKET).orderBy(*keys, "__row", *others).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.count_if(F.col("__row") & F.col("__kept_key").isNull()).over(in_bucket)
    fresh = _numbered(rn, max_key(existing, key_column), buckets)
    keyed = both.withColumn(key_column, F.coalesce("__kept_key", fresh)).filter("__row")
    return keyed.select(*columns, key_column)
