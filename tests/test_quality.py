"""Rule checks, the ordered valid/reject split, freshness and rule-table lint."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import joins
from strata.operators.lint import lint_rules
from strata.operators.quality import ERROR, StaleDataError, enforce_freshness, freshness, tag_by_rules, validate
from strata.operators.rules import Rule


def q(field, ruletype, fmt=None, params=None):
    return Rule(field, ruletype, "quarantine", "string", fmt, params)


@pytest.fixture()
def sample(spark):
    return spark.createDataFrame(
        [(11, "north", 2.5), (12, "\t", -0.01), (13, "  ", 0.0), (14, None, None), (15, "west", -7.0)],
        "id bigint, name string, amount double",
    )


def failing(df, rule):
    return tag_by_rules(df, [rule]).filter(F.col(ERROR).isNotNull()).count()


def test_each_check_on_its_own(spark, sample):
    rejected = {r.id for r in validate(sample, [q("name", "not_null")])[1].collect()}
    assert rejected >= {13, 14} and not rejected & {11, 15}
    assert failing(sample, q("amount", "min", "-0.01")) == 1
    assert failing(sample, q("id", "range", "12,14")) == 2
    routes = spark.createDataFrame([("r", "a"), ("r", "a"), ("s", "a"), ("s", "b"), ("t", "c")], "route string, depot string")
    assert failing(routes, q("route", "duplicate_key")) == 4
    assert failing(routes, q("route", "conflicting_key", params="depot")) == 2


def test_null_and_bounds_pass(spark):
    df = spark.createDataFrame([(None,), (0.0,), (1.0,), (float("nan"),)], "v double")
    assert failing(df, q("v", "range", "0,1")) == 1  # only NaN
    assert failing(df, q("v", "min", "0")) == 0


def test_null_keys(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b"), ("k", "x"), ("k", None)], "k string, v string")
    assert failing(df, q("k", "duplicate_key")) == 4
    assert failing(df, q("k", "conflicting_key", params="v")) == 0
    ref = spark.createDataFrame([("k",)], "k string")
    assert tag_by_rules(df, [q("k", "ref_integrity", params="ref.k")], {"ref": ref}).filter(F.col(ERROR).isNotNull()).count() == 2


def test_earlier_reject_is_not_a_duplicate(spark):
    df = spark.createDataFrame([(1, None), (1, "x"), (2, "y"), (2, "z")], "id bigint, name string")
    tagged = tag_by_rules(df, [q("name", "not_null"), q("id", "duplicate_key")])
    errors = sorted(((r.id, r.name or "", r[ERROR] or "") for r in tagged.collect()))
    assert errors == [(1, "", "name is null"), (1, "x", ""), (2, "y", "id duplicate key"), (2, "z", "id duplicate key")]


def test_first_failure_wins(spark):
    df = spark.createDataFrame([(None, -5.0)], "name string, v double")
    tagged = tag_by_rules(df, [q("v", "min", "0"), q("name", "not_null")])
    assert tagged.first()[ERROR] == "v below minimum"


def test_unknown_rule_type_raises(sample):
    with pytest.raises(ValueError):
        tag_by_rules(sample, [q("name", "is_purple")])


def brute_force(rows, rules):
    """Rule by rule, each seeing only the rows that passed the earlier ones."""
    errors = [None] * len(rows)
    for rule in rules:
        alive = [i for i, e in enumerate(errors) if e is None]
        f = rule.field_name
        for i in alive:
            v = rows[i][f]
            if rule.ruletype == "not_null" and (v is None or str(v).strip(" ") == ""):
                errors[i] = f"{f} is null"
            elif rule.ruletype == "min" and v is not None and v < float(rule.format):
                errors[i] = f"{f} below minimum"
            elif rule.ruletype == "duplicate_key" and sum(1 for j in alive if rows[j][f] == v) > 1:
                errors[i] = f"{f} duplicate key"
            elif rule.ruletype == "conflicting_key" and v is not None:
                col = rule.rule_params
                values = {rows[j][col] for j in alive if rows[j][f] == v and rows[j][col] is not None}
                if len(values) > 1:
                    errors[i] = f"{f} conflicting definition"
    return errors


row = st.fixed_dictionaries(
    {"k": st.sampled_from([None, "a", "b", "c"]), "v": st.sampled_from([None, "x", "y", " ", ""]), "n": st.sampled_from([None, -1.0, 0.0, 2.0])}
)
RULES = [q("v", "not_null"), q("k", "duplicate_key"), q("n", "min", "0"), q("k", "conflicting_key", params="v"), q("v", "duplicate_key")]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=12), st.permutations(RULES))
def test_one_pass_matches_rule_by_rule(spark, rows, rules):
    df = spark.createDataFrame([(i, r["k"], r["v"], r["n"]) for i, r in enumerate(rows)], "i int, k string, v string, n double")
    tagged = {r.i: r[ERROR] for r in tag_by_rules(df, rules).collect()}
    expected = brute_force(rows, rules)
    assert [tagged[i] for i in range(len(rows))] == expected
    valid, rejected = validate(df, rules)
    assert valid.count() + rejected.count() == len(rows)


def test_rows_are_stored_once_per_key(spark):
    stored = []

    def stage(df):
        stored.append(df.columns)
        return spark.createDataFrame(df.collect(), df.schema)

    rows = [(0, "a", "x", 1.0), (0, "a", "y", 1.0), (0, "b", "z", -1.0), (0, "b", "z", 2.0), (0, None, "z", 1.0), (1, "a", "x", 1.0), (1, "c", "x", 1.0)]
    df = spark.createDataFrame(rows, "day int, k string, v string, n double")
    rules = [q("k", "conflicting_key", params="v"), q("n", "min", "0"), q("k", "duplicate_key"), q("k", "not_null"), q("v", "duplicate_key")]
    tagged = tag_by_rules(df, rules, scope=["day"], stage=stage)
    assert len(stored) == 2 and tagged.columns == [*df.columns, ERROR]
    errors = {(r.day, r.k, r.v, r.n): r[ERROR] for r in tagged.collect()}
    messages = ["k conflicting definition"] * 2 + ["n below minimum", None, "k is null"] + ["v duplicate key"] * 2
    assert errors == dict(zip(rows, messages, strict=True))


def test_freshness(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 12, 30, 12, 0),)], "ts timestamp")
    as_of = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    report = freshness(df, "ts", as_of, 24, name="t")
    row = report.first()
    assert row.age_hours == pytest.approx(36.0) and row.is_stale
    with pytest.raises(StaleDataError):
        enforce_freshness(report, True)
    enforce_freshness(report, False)
    empty = spark.createDataFrame([], "ts timestamp")
    with pytest.raises(Exception, match="no ts values"):
        enforce_freshness(freshness(empty, "ts", as_of, 24, name="t"), False)


def test_lint(spark):
    rules = spark.createDataFrame(
        [
            ("r1", "s", 1, "f", "string", "not_null", None, "quarantine", None),
            ("r2", "s", 1, "f", "string", "regex", "", "clean", None),
            ("r3", "s", 2, "f", "string", "ref_integrity", None, "quarantine", "tablecolumn"),
            ("r4", "s", 3, "f", "string", "Not_Null", None, "warn", None),
            ("r5", "s", 4, "f", "string", "conflicting_key", None, "quarantine", None),
        ],
        "rule_id string, rule_set string, rule_order int, field_name string, datatype string, ruletype string, format string, action string, rule_params string",
    )
    got = sorted((r.rule_id, r.problem) for r in lint_rules(rules).collect())
    assert got == [
        ("r1", "repeated order"),
        ("r2", "missing parameter"),
        ("r2", "repeated order"),
        ("r3", "missing parameter"),
        ("r4", "ignored action"),
        ("r4", "unknown ruletype"),
        ("r5", "missing parameter"),
    ]


def test_rows_stay_where_they_are_when_a_reference_is_looked_up(spark, capsys):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the reference were large
    try:
        tagged = tag_by_rules(rows, [q("k", "ref_integrity", params="known.k")], {"known": spark.createDataFrame([("a",), ("a",)], "k string")})
        errors = {r.k: r[ERROR] for r in tagged.collect()}
        tagged.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert errors == {"a": None, "b": "k missing reference", None: "k missing reference"}
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_rows_stay_where_they_are_when_a_reference_is_too_large_to_send(spark, capsys, monkeypatch):
    few = joins.fits_broadcast
    monkeypatch.setattr(joins, "fits_broadcast", lambda lookup, max_rows: few(lookup, 2))
    raw = spark.createDataFrame([("a", 1), ("x", 1), ("x", 2), ("b", 2), (None, 3), ("gone", 4)], "k string, n int")
    known = spark.createDataFrame([("a",), ("b",), ("c",), ("c",), (None,)], "k string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = tag_by_rules(raw.filter("n < 4"), [q("n", "min", "2"), q("k", "ref_integrity", params="known.k")], {"known": known}, among=raw)
        errors = sorted((r.k or "", r.n, r[ERROR]) for r in tagged.collect())
        tagged.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    missing, low = "k missing reference", "n below minimum"
    assert errors == [("", 3, missing), ("a", 1, low), ("b", 2, None), ("x", 1, low), ("x", 2, missing)]
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "LeftOuter, BuildRight" in plan and not any("SortMergeJoin" in line and "LeftOuter" in line for line in plan.splitlines())
