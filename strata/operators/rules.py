"""Quality rules: one row per rule, read once and kept in rule order.

A rule table has the columns ``field_name, datatype, ruletype, format, action, rule_params`` and,
optionally, ``rule_id``, ``rule_set`` and ``rule_order``. Rules are configuration, a few dozen
rows, so they are read to the driver once and compiled into Column expressions.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

CLEAN_TYPES = ("not_null", "regex", "case", "date_format", "precision")
CHECK_TYPES = ("not_null", "min", "range", "duplicate_key", "conflicting_key", "ref_integrity")
# Every rule type a rule table may name.
KNOWN_RULE_TYPES = (
    "not_null",
    "regex",
    "case",
    "date_format",
    "precision",
    "min",
    "range",
    "duplicate_key",
    "conflicting_key",
    "ref_integrity",
)
ACTIONS = ("clean", "quarantine")


@dataclass(frozen=True)
class Rule:
    field_name: str
    ruletype: str
    action: str
    datatype: str | None = None
    format: str | None = None
    rule_params: str | None = None
    rule_order: int = 0
    rule_id: str | None = None
    rule_set: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @staticmethod
    def from_mapping(row: Mapping, position: int = 0) -> "Rule":
        order = row.get("rule_order")
        return Rule(
            field_name=row["field_name"],
            ruletype=row["ruletype"],
            action=row.get("action") or "",
            datatype=row.get("datatype"),
            format=row.get("format") if row.get("format") not in ("",) else None,
            rule_params=row.get("rule_params") if row.get("rule_params") not in ("",) else None,
            rule_order=int(order) if order not in (None, "") else position,
            rule_id=row.get("rule_id"),
            rule_set=row.get("rule_set"),
        )


def load_rules(source: DataFrame | Iterable[Mapping] | str, rule_set: str | None = None) -> list[Rule]:
    """Rules from a DataFrame, a list of dicts or a CSV file, sorted by ``rule_order``.

    Without a ``rule_order`` column, list or file order is kept.
    """
    if isinstance(source, DataFrame):
        df = source
        if rule_set is not None and "rule_set" in df.columns:
            df = df.filter(df["rule_set"] == rule_set)
        rows = [r.asDict() for r in df.collect()]
    elif isinstance(source, str):
        with open(source, newline="") as fh:
            rows = list(csv.DictReader(fh))
    else:
        rows = [dict(r) for r in source]
    rules = [Rule.from_mapping(r, i) for i, r in enumerate(rows)]
    if rule_set is not None:
        rules = [r for r in rules if r.rule_set in (None, rule_set)]
    return sorted(rules, key=lambda r: (r.rule_order, r.rule_id or ""))


def rules_for(rules: Iterable[Rule], action: str) -> list[Rule]:
    return [r for r in rules if r.action == action]
