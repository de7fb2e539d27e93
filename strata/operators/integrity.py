"""Key, reference and history checks run on their own over whole tables.

Each pre-aggregates before it shuffles: rows collapse to one per key value on the map side, so a
key holding a third of the table costs one row per input partition, not a third of the table in
one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import deduplicate

OPEN_END = dt.date(9999, 12, 31)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values on more than one row, with their row counts; NULL keys form one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def conflicting_keys(df: DataFrame, key: str, columns: Sequence[str], count_names: Sequence[str] | None = None) -> DataFrame:
    """Non-NULL keys with more than one distinct non-NULL value in any of ``columns``, with the
    number of distinct values of each."""
    names = list(count_names or columns)
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(*[F.count_distinct(c).alias(n) for c, n in zip(columns, names)])
    cond = F.lit(False)
    for n in names:
        cond = cond | (F.col(n) > 1)
    return counts.filter(cond).select(key, *[F.col(n).cast("long").alias(n) for n in names])


def missing_references(df: DataFrame, column: str, reference: DataFrame, reference_column: str, label: str | None = None) -> DataFrame:
    """Per value of ``column`` matching no value of the reference column (NULL never matches):
    the number of rows holding it. Values are counted before the anti join, so the join sees one
    row per distinct value."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ref = reference.select(F.col(reference_column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    missing = counts.join(ref, "value", "left_anti")
    return missing.select(F.lit(label or column).alias("ref_column"), "value", F.col("rows").cast("long").alias("rows"))


def rows_without_match(df: DataFrame, column: str, reference: DataFrame, reference_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals no value of the reference column."""
    ref = reference.select(F.col(reference_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return df.join(ref, column, "left_anti")


def version_in_effect(dimension: DataFrame, key: str, on: dt.date, effective: str = "effective_date", expiry: str = "expiry_date") -> DataFrame:
    """Each key's version in effect on a date: effective on or before it, expiring on or after
    it; the latest effective version wins. Inverted ranges never qualify."""
    day = F.lit(on).cast("date")
    live = dimension.filter((F.col(effective) <= day) & (F.col(expiry) >= day) & (F.col(expiry) >= F.col(effective)))
    return deduplicate(live, [key], [{"column": effective, "direction": "desc"}])


def history_problems(dimension: DataFrame, key: str, effective: str = "effective_date", expiry: str = "expiry_date", current: str = "current_flag") -> DataFrame:
    """Violations of type-2 history laws, one row per (key, problem) with the rows involved.

    Problems: several current rows; no current row; inverted range (expiry before effective);
    overlap (two rows, neither inverted, sharing a day); open closed row (closed but open-ended).
    Overlaps are found from the running maximum of earlier expiries and the running minimum of
    later starts within each key, so no pairs are formed.
    """
    eff, exp, cur = F.col(effective), F.col(expiry), F.col(current)
    inverted = exp < eff
    ordered = [eff.asc(), exp.asc()] + [F.col(c).asc_nulls_first() for c in dimension.columns if c not in (key, effective, expiry)]
    ok_rows = dimension.filter(~inverted | exp.isNull() | eff.isNull())
    w = Window.partitionBy(key).orderBy(*ordered)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    overlaps = (
        ok_rows.withColumn("__prev_end", F.max(exp).over(before))
        .withColumn("__next_start", F.min(eff).over(after))
        .withColumn("__overlap", (F.col("__prev_end") >= eff) | (F.col("__next_start") <= exp))
        .groupBy(key)
        .agg(F.count_if(F.col("__overlap")).alias("overlap"))
    )
    per_key = dimension.groupBy(key).agg(
        F.count(F.lit(1)).alias("__all"),
        F.count_if(cur == F.lit(True)).alias("__current"),
        F.count_if(inverted).alias("__inverted"),
        F.count_if((cur == F.lit(False)) & (exp == F.lit(OPEN_END))).alias("__open_closed"),
    )
    joined = per_key.join(overlaps, key, "left")
    problems = F.array(
        F.when(F.col("__current") > 1, F.struct(F.lit("several current rows").alias("problem"), F.col("__current").alias("rows"))),
        F.when(F.col("__current") == 0, F.struct(F.lit("no current row").alias("problem"), F.col("__all").alias("rows"))),
        F.when(F.col("__inverted") > 0, F.struct(F.lit("inverted range").alias("problem"), F.col("__inverted").alias("rows"))),
        F.when(F.coalesce(F.col("overlap"), F.lit(0)) > 0, F.struct(F.lit("overlap").alias("problem"), F.col("overlap").alias("rows"))),
        F.when(F.col("__open_closed") > 0, F.struct(F.lit("open closed row").alias("problem"), F.col("__open_closed").alias("rows"))),
    )
    exploded = joined.select(key, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
    return exploded.select(key, F.col("p.problem").alias("problem"), F.col("p.rows").cast("long").alias("rows"))


def version_changes(dimension: DataFrame, key: str, tracked: Sequence[str], effective: str = "effective_date") -> DataFrame:
    """One row per tracked column that differs (NULL equal to NULL) between a version and the
    key's previous version by effective date: key, the new version's effective date, the
    column, and its old and new values as text. Each key's window holds only its versions."""
    w = Window.partitionBy(key).orderBy(F.col(effective).asc(), *[F.col(c).asc_nulls_first() for c in tracked])
    prev = dimension.select(key, effective, *tracked, *[F.lag(c).over(w).alias(f"__prev_{c}") for c in tracked], F.lag(effective).over(w).alias("__prev_eff"))
    changes = F.array(
        *[
            F.when(~F.col(c).eqNullSafe(F.col(f"__prev_{c}")), F.struct(F.lit(c).alias("column_name"), F.col(f"__prev_{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value")))
            for c in tracked
        ]
    )
    rows = prev.filter(F.col("__prev_eff").isNotNull()).select(key, effective, F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("__c"))
    return rows.select(key, effective, "__c.column_name", "__c.old_value", "__c.new_value")
