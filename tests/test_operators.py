"""Row operators on small frames built by the tests, including NULLs, blanks and repeats."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import parse_day_first
from strata.functions.numbers import double_to_decimal, parse_integer, parse_number, strict_number
from strata.operators.cleanse import clean_by_rules
from strata.operators.dedup import deduplicate
from strata.operators.joins import apply_joins, join_current_dimension
from strata.operators.rules import Rule, load_rules


@pytest.fixture()
def sample(spark):
    return spark.createDataFrame(
        [(41, "  blue kettle", 7.349, "2025-02-28"), (42, "   ", 0.5, "2025-02-30"), (43, None, None, None), (44, "LAMP ", -3.25, "28.02.2025")],
        "id bigint, name string, amount double, event_date string",
    )


def clean(df, field, ruletype, fmt=None, datatype="string"):
    return clean_by_rules(df, [Rule(field, ruletype, "clean", datatype, fmt)])


def test_default_for_blank(sample):
    out = [r.name for r in clean(sample, "name", "not_null", "no name").orderBy("id").collect()]
    assert out == ["  blue kettle", "no name", "no name", "LAMP "]


def test_default_by_datatype_when_no_format(spark):
    df = spark.createDataFrame([(None, None), ("x", dt.date(2020, 1, 1))], "s string, d date")
    out = clean_by_rules(df, [Rule("s", "not_null", "clean", "string"), Rule("d", "not_null", "clean", "date")]).orderBy("s").collect()
    assert out[0].s == "UNKNOWN" and out[0].d == dt.date(9999, 12, 31)


def test_regex_deletes_every_match_then_trims(spark):
    df = spark.createDataFrame([("lot 7/19 b",), (" Zoë D'Arcy-Hall 3 ",)], "code string")
    out = [r.code for r in clean(df, "code", "regex", "[^0-9]").collect()]
    assert out == ["719", "3"]
    names = [r.code for r in clean(df, "code", "regex", "[^A-Za-z .'-]").collect()]
    assert names == ["lot  b", "Zo D'Arcy-Hall"]


@pytest.mark.parametrize("mode,expected", [("lower", "blue kettle"), ("upper", "BLUE KETTLE"), ("title", "Blue Kettle"), ("UPPER", "  blue kettle"), ("swap", "  blue kettle")])
def test_case_modes(sample, mode, expected):
    assert clean(sample, "name", "case", mode).filter("id = 41").first().name == expected


def test_title_case_splits_on_spaces_only(spark):
    df = spark.createDataFrame([("o'neil mary-jane\tx",)], "s string")
    assert clean(df, "s", "case", "title").first().s == "O'neil Mary-jane\tx"


def test_date_format_rule(spark):
    df = spark.createDataFrame([("2024|366",), ("2023|366",), ("2023|59",)], "dt string")
    out = [r.dt for r in clean(df, "dt", "date_format", "yyyy|D").collect()]
    assert out == [dt.date(2024, 12, 31), None, dt.date(2023, 2, 28)]


def test_precision_rule_rounds_exact_value(spark):
    df = spark.createDataFrame([(8.345,), (0.125,), (-6.875,), (70368744177664.125,), (None,)], "amount double")
    out = [r.amount for r in clean(df, "amount", "precision", "18,2", "decimal").collect()]
    assert out == [Decimal("8.35"), Decimal("0.13"), Decimal("-6.88"), Decimal("70368744177664.13"), None]


def test_integer_rule_casts(spark):
    df = spark.createDataFrame([("10",), ("02134",), ("10.5",), ("",), (None,), ("99999999999",)], "id string")
    out = [r.id for r in clean(df, "id", "regex", "x", "integer").collect()]
    assert out == [10, 2134, None, None, None, None]


def test_stacked_rules_run_in_order(spark):
    rules = load_rules(
        [
            {"field_name": "n", "datatype": "string", "ruletype": "not_null", "format": "UNKNOWN CUSTOMER", "action": "clean", "rule_params": None},
            {"field_name": "n", "datatype": "string", "ruletype": "regex", "format": "[^A-Za-z .'-]", "action": "clean", "rule_params": None},
            {"field_name": "n", "datatype": "string", "ruletype": "case", "format": "title", "action": "clean", "rule_params": None},
        ]
    )
    df = spark.createDataFrame([("123",), (None,), ("  JOHN   smith ",)], "n string")
    assert [r.n for r in clean_by_rules(df, rules).collect()] == ["", "Unknown Customer", "John   Smith"]


def test_unknown_cleanse_rule_raises(sample):
    with pytest.raises(ValueError):
        clean(sample, "name", "sparkle")


def test_exact_rounding_matches_python_decimal(spark):
    values = [0.005, 0.015, 0.125, 1.115, 2.675, 99.995, 123456.785, -0.045, 1e-9, 12.3450, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_to_decimal("x", 18, 2)).collect()]
    want = [Decimal(v).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP") for v in values]
    assert got == want


def test_number_parsing(spark):
    df = spark.createDataFrame([("12.50",), ("n/a",), ("$12.50",), ("12,50",), ("",), (None,), ("1e3",), (" 5",)], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [12.5, None, None, None, None, None, 1000.0, None]
    assert [r[0] for r in df.select(parse_integer(F.lit("-007"))).limit(1).collect()] == [-7]


def test_strict_number_fails_on_malformed(spark):
    df = spark.createDataFrame([("1.5",), ("n/a",)], "s string")
    with pytest.raises(Exception, match="n/a"):
        df.select(strict_number("s")).collect()
    assert spark.createDataFrame([("1.5",), (None,)], "s string").select(strict_number("s")).count() == 2


def test_dedup_keeps_first_by_order(spark):
    df = spark.createDataFrame([(7, 3), (7, 9), (7, 5), (8, 1)], "id bigint, amount bigint")
    desc = {r.id: r.amount for r in deduplicate(df, ["id"], [{"column": "amount", "direction": "desc"}]).collect()}
    asc = {r.id: r.amount for r in deduplicate(df, ["id"], [{"column": "amount", "direction": "asc"}]).collect()}
    assert desc == {7: 9, 8: 1} and asc == {7: 3, 8: 1}


def test_dedup_null_keys_one_group_and_ties_stable(spark):
    rows = [(None, 5, "a"), (None, 5, "b"), (1, 1, "z"), (1, 1, "y")]
    df = spark.createDataFrame(rows, "k bigint, ts bigint, v string")
    one = sorted(deduplicate(df, ["k"], ["ts"]).collect(), key=str)
    other = sorted(deduplicate(df.repartition(5), ["k"], ["ts"]).collect(), key=str)
    assert one == other and len(one) == 2
    with pytest.raises(ValueError):
        deduplicate(df, ["k"], ["ts"], strategy="rank")


def test_dedup_plan_limits_before_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("ts"))
    plan = deduplicate(df, ["k"], ["ts"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_joins_keep_aliases_and_types(spark):
    gates = spark.createDataFrame([(5, "east"), (6, "west"), (6, "south"), (None, "north")], "depot_id bigint, gate string")
    modes = spark.createDataFrame([(6, "rail"), (9, "sea")], "depot_id bigint, mode string")
    left = apply_joins(gates.alias("o"), [{"type": "broadcast", "frame": modes, "alias": "t", "condition": "o.depot_id = t.depot_id", "join_type": "left"}])
    assert sorted((r.gate, r.mode) for r in left.collect()) == [("east", None), ("north", None), ("south", "rail"), ("west", "rail")]
    inner = apply_joins(gates.alias("o"), [{"type": "shuffle", "frame": modes, "alias": "t", "condition": "o.depot_id = t.depot_id", "join_type": "inner"}])
    assert inner.count() == 2
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    with pytest.raises(ValueError):
        apply_joins(gates, [{"type": "hash", "frame": modes, "alias": "t", "condition": "true"}])


def test_current_dimension_join_keeps_unmatched_once(spark):
    facts = spark.createDataFrame([(1, "c1"), (2, "c2"), (3, None)], "order_key bigint, customer_id string")
    dim = spark.createDataFrame([("c1", "Old", False), ("c1", "New", True), ("c2", "Closed", False)], "customer_id string, customer_name string, current_flag boolean")
    out = {r.order_key: r.customer_name for r in join_current_dimension(facts, dim, "customer_id").select("f.order_key", "d.customer_name").collect()}
    assert out == {1: "New", 2: None, 3: None}


def test_sales_amount_exact(spark):
    from strata.functions.numbers import sales_amount

    df = spark.createDataFrame([(3, Decimal("19.99"), 0.15), (1, Decimal("0.05"), 0.1), (2, Decimal("10.00"), None)], "q int, p decimal(18,2), d double")
    assert [r[0] for r in df.select(sales_amount("q", "p", "d")).collect()] == [50.97, 0.05, None]


def test_day_first_dates_need_the_full_shape(spark):
    texts = ["3/7/2024", "03/07/2024", "003/7/2024", "3/7/+12024", "3/7/24", " 3/7/2024", "31/2/2024", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(parse_day_first("s")).collect()] == [dt.date(2024, 7, 3)] * 2 + [None] * 6
