"""Rule-table lint: find malformed rule rows before any job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.rules import ACTIONS, KNOWN_RULE_TYPES

NEEDS_FORMAT = ("regex", "case", "date_format", "precision", "min", "range")


def _empty(c) -> F.Column:
    return c.isNull() | (c == "")


def lint_rules(rules: DataFrame) -> DataFrame:
    """One row per (rule_id, problem): 'unknown ruletype', 'ignored action', 'missing parameter',
    'repeated order'. Comparisons are exact and case-sensitive."""
    rtype, fmt, params = F.col("ruletype"), F.col("format"), F.col("rule_params")
    repeated = F.count(F.lit(1)).over(Window.partitionBy("rule_set", "rule_order")) > 1
    missing = (
        (rtype.isin(*NEEDS_FORMAT) & _empty(fmt))
        | ((rtype == "ref_integrity") & (params.isNull() | ~params.contains(".")))
        | ((rtype == "conflicting_key") & _empty(params))
    )
    problems = F.array(
        F.when(~rtype.isin(*KNOWN_RULE_TYPES) | rtype.isNull(), F.lit("unknown ruletype")),
        F.when(~F.col("action").isin(*ACTIONS) | F.col("action").isNull(), F.lit("ignored action")),
        F.when(missing, F.lit("missing parameter")),
        F.when(repeated, F.lit("repeated order")),
    )
    flagged = rules.select("rule_id", F.filter(problems, lambda p: p.isNotNull()).alias("__problems"))
    return flagged.select("rule_id", F.explode("__problems").alias("problem"))
