"""Quality checks (action ``quarantine``) and the ordered valid/reject split.

Every check tags a failing row with a message in ``_dq_error`` (NULL when it passes):

- ``not_null``: NULL or blank, ``<f> is null``
- ``min``: below the bound, compared as doubles, NULL passes, ``<f> below minimum``
- ``range``: outside an inclusive ``"low,high"``, NULL passes, ``<f> outside allowed range``
- ``duplicate_key``: every row whose key occurs on another surviving row, NULLs one group, ``<f> duplicate key``
- ``conflicting_key``: rows whose non-NULL key has several distinct non-NULL values, among surviving
  rows, in any listed column, ``<f> conflicting definition``
- ``ref_integrity``: key absent from ``table.column``, NULL fails, ``<f> missing reference``

Rules run in rule order and **the first failure wins**: a row rejected by an earlier rule is not a
surviving row for later key rules, so its twin is not a duplicate.

Consecutive rules that look at single rows or at one and the same key are checked together, with one
aggregate of the surviving rows per key (partial aggregation collapses hot keys on the map side). The
keys that fail are joined back, so no key's rows are ever gathered into one task. As the rows are read
for the aggregate and for the join, ``stage`` can store them in between: their source is then read once.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_blank
from strata.operators.joins import broadcast_if_small
from strata.operators.rules import CHECK_TYPES, Rule, rules_for

ERROR = "_dq_error"
KEY_CHECKS = ("duplicate_key", "conflicting_key")
log = logging.getLogger(__name__)


def _message(rule: Rule) -> str:
    f = rule.field_name
    return {
        "not_null": f"{f} is null",
        "min": f"{f} below minimum",
        "range": f"{f} outside allowed range",
        "duplicate_key": f"{f} duplicate key",
        "conflicting_key": f"{f} conflicting definition",
        "ref_integrity": f"{f} missing reference",
    }[rule.ruletype]


def _bounds(rule: Rule) -> tuple[float, float]:
    low, high = (float(x) for x in (rule.format or "").split(","))
    return low, high


def resolve_reference(df: DataFrame, rule: Rule, references: Mapping[str, DataFrame] | None) -> tuple[DataFrame, str]:
    """The DataFrame and column named by ``rule_params`` ('table.column', split at the last dot)."""
    params = rule.rule_params or ""
    if "." not in params:
        raise ValueError(f"ref_integrity rule on {rule.field_name} needs rule_params 'table.column', got {params!r}")
    table, column = params.rsplit(".", 1)
    refs = dict(references or {})
    if params in refs:
        return refs[params], column
    if table in refs:
        return refs[table], column
    short = table.rsplit(".", 1)[-1]
    if short in refs:
        return refs[short], column
    return df.sparkSession.table(table), column


def row_failure(rule: Rule) -> Column:
    """Whether a row fails a ``not_null``, ``min`` or ``range`` rule; never NULL."""
    if rule.ruletype == "not_null":
        return is_blank(rule.field_name)
    value = F.col(rule.field_name).try_cast("double")
    if rule.ruletype == "min":
        fails = value < F.lit(float(rule.format))
    else:
        low, high = _bounds(rule)
        fails = ~value.between(F.lit(low), F.lit(high))
    return F.coalesce(fails, F.lit(False))


def _key_failure(rule: Rule, number: int, alive: Column) -> tuple[list[Column], Column]:
    """Aggregates over a key's ``alive`` rows, and whether they make the key fail the rule."""
    if rule.ruletype == "duplicate_key":
        return [F.count_if(alive).alias(f"__rows_{number}")], F.col(f"__rows_{number}") > 1
    columns = [c.strip() for c in (rule.rule_params or "").split(",") if c.strip()]
    if not columns:
        raise ValueError(f"conflicting_key rule on {rule.field_name} needs rule_params listing columns")
    aggregates, differs = [], F.lit(False)
    for i, c in enumerate(columns):
        low, high = f"__min_{number}_{i}", f"__max_{number}_{i}"
        value = F.when(alive, F.col(c))
        aggregates += [F.min(value).alias(low), F.max(value).alias(high)]
        differs = differs | F.coalesce(F.col(low) != F.col(high), F.lit(False))
    return aggregates, F.col("__key").isNotNull() & differs


def check_rows_and_key(df: DataFrame, rules: Sequence[Rule], scope: Sequence[str] = ()) -> DataFrame:
    """Tag rows by rules on single rows and on one key, in their order, with one aggregate per key.

    A key that fails a rule loses all the rows it still has. So the rows that a later rule on the key
    looks at are those that passed the row checks before it; where an earlier key rule took them, they
    already have its message.
    """
    alive = F.col(ERROR).isNull()
    key, aggregates, failures, errors = None, [], [], [F.col(ERROR)]
    for i, rule in enumerate(rules):
        if rule.ruletype in KEY_CHECKS:
            key = rule.field_name
            needed, fails = _key_failure(rule, i, alive)
            aggregates += needed
            failures.append(fails.alias(f"__fails_{i}"))
            fails = F.col(f"__fails_{i}")
        else:
            fails = row_failure(rule)
            alive = alive & ~fails
        errors.append(F.when(fails, F.lit(_message(rule))))
    if key is None:
        return df.withColumn(ERROR, F.coalesce(*errors))
    parts = [F.col(c).alias(f"__scope_{i}") for i, c in enumerate(scope)]
    per_key = df.filter(F.col(ERROR).isNull()).groupBy(*parts, F.col(key).alias("__key")).agg(*aggregates)
    names = [f"__scope_{i}" for i in range(len(scope))]
    failed = per_key.filter(reduce(or_, failures)).select(*names, "__key", *failures)
    same = df[key].eqNullSafe(failed["__key"])
    for c, name in zip(scope, names, strict=True):
        same = same & df[c].eqNullSafe(failed[name])
    added = [c for c in failed.columns if c not in df.columns]
    return df.join(failed, same, "left").withColumn(ERROR, F.coalesce(*errors)).drop(*added)


def check_reference(df: DataFrame, rule: Rule, references: Mapping[str, DataFrame] | None = None, among: DataFrame | None = None) -> DataFrame:
    """Tag rows whose key the reference lacks. Where it has too many keys to broadcast, the unknown keys
    are found first, in that column of ``among``, as they are few as a rule: ``df`` then stays where it is."""
    ref, column = resolve_reference(df, rule, references)
    k = "__ref_key"
    keys = ref.select(F.col(column).alias(k)).filter(F.col(k).isNotNull()).distinct().withColumn("__ref_hit", F.lit(True))
    lookup = broadcast_if_small(keys)
    if lookup is keys and among is not None:
        held = among.select(F.col(rule.field_name).alias("__held_key")).filter(F.col("__held_key").isNotNull()).distinct()
        unknown = held.join(keys, held["__held_key"] == keys[k], "left_anti")
        joined = df.join(broadcast_if_small(unknown), df[rule.field_name] == unknown["__held_key"], "left")
        missing = F.when(df[rule.field_name].isNull() | F.col("__held_key").isNotNull(), F.lit(_message(rule)))
        return joined.withColumn(ERROR, F.coalesce(F.col(ERROR), missing)).drop("__held_key")
    joined = df.join(lookup, df[rule.field_name] == keys[k], "left")
    missing = F.when(F.col("__ref_hit").isNull(), F.lit(_message(rule)))
    return joined.withColumn(ERROR, F.coalesce(F.col(ERROR), missing)).drop(k, "__ref_hit")


def rule_groups(rules: Iterable[Rule]) -> list[list[Rule]]:
    """Rules in order, cut where a reference is looked up or another key begins."""
    groups: list[list[Rule]] = []
    key = None
    for rule in rules:
        own = rule.field_name if rule.ruletype in KEY_CHECKS else None
        alone = rule.ruletype == "ref_integrity" or (groups and groups[-1][0].ruletype == "ref_integrity")
        if not groups or alone or (own and key and own != key):
            groups.append([])
            key = None
        groups[-1].append(rule)
        key = own or key
    return groups


def tag_by_rules(
    df: DataFrame,
    rules: Iterable[Rule],
    references: Mapping[str, DataFrame] | None = None,
    scope: Sequence[str] = (),
    stage: Callable[[DataFrame], DataFrame] | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """The input rows, each with ``_dq_error`` set to its first failed ``quarantine`` rule (or NULL).

    ``scope`` names columns that split the rows into independent batches (for example a load
    date): key rules then compare rows only within the same batch. ``stage`` stores rows and returns
    a reader of them; it is called before each group of rules that checks a key. ``among`` is a frame that
    is cheap to read and holds all rows of ``df``, and maybe more: see ``check_reference``."""
    active = rules_for(rules, "quarantine")
    for r in active:
        if r.ruletype not in CHECK_TYPES:
            raise ValueError(f"unknown validation rule type: {r.ruletype!r}")
    tagged = df.withColumn(ERROR, F.lit(None).cast("string"))
    for group in rule_groups(active):
        if group[0].ruletype == "ref_integrity":
            tagged = check_reference(tagged, group[0], references, among)
            continue
        if stage and any(r.ruletype in KEY_CHECKS for r in group):
            tagged = stage(tagged)
        tagged = check_rows_and_key(tagged, group, scope)
    return tagged


def split_valid(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without ``_dq_error``, rejected rows with it) from a tagged frame."""
    return tagged.filter(F.col(ERROR).isNull()).drop(ERROR), tagged.filter(F.col(ERROR).isNotNull())


def validate(df: DataFrame, rules: Iterable[Rule], references: Mapping[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected). With no quarantine rules, every row is valid and
    the rejected frame is empty with the same columns plus ``_dq_error``."""
    return split_valid(tag_by_rules(df, rules, references))


# --- freshness -------------------------------------------------------------------------------


class StaleDataError(RuntimeError):
    pass


def freshness(df: DataFrame, timestamp_column: str, as_of: dt.datetime, max_delay_hours: float, name: str | None = None) -> DataFrame:
    """One row: the newest timestamp, its age at ``as_of`` in hours, and whether that age is
    strictly over the limit. A frame with no timestamp at all fails the query."""
    max_ts = F.max(timestamp_column)
    out = df.agg(max_ts.alias("max_ts"))
    age = (F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros(F.col("max_ts"))) / F.lit(3_600_000_000.0)
    out = out.select(
        *([F.lit(name).alias("table_name")] if name is not None else []),
        F.when(F.col("max_ts").isNull(), F.raise_error(F.lit(f"no {timestamp_column} values in {name or 'input'}"))).otherwise(F.col("max_ts")).alias("max_ts"),
        age.cast("double").alias("age_hours"),
    )
    return out.withColumn("is_stale", F.col("age_hours") > F.lit(float(max_delay_hours)))


def enforce_freshness(report: DataFrame, fail_on_stale_data: bool = True) -> DataFrame:
    """Act on a freshness report (a few rows, one per table): raise on stale rows in fail mode,
    log them in warn mode. Returns the report."""
    rows = report.collect()
    stale = [r for r in rows if r["is_stale"]]
    for r in stale:
        msg = f"stale data: {r['table_name'] if 'table_name' in r else 'input'} newest {r['max_ts']} is {r['age_hours']:.1f} h old"
        if fail_on_stale_data:
            raise StaleDataError(msg)
        log.warning(msg)
    return report
