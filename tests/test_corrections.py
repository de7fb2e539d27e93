"""Corrections and restatements against reference SQL, or against a refresh without the wrong rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import ERROR
from strata.plans import corrections, restatements
from strata.plans import corrections_sql as S
from strata.plans import curated as C
from strata.plans.history import customer_history
from strata.plans.layers import Refresh
from tests.oracle import assert_same_rows

CASES = [
    ("repair_customer_history", corrections.run_repair_customer_history, S.REPAIR_CUSTOMER_HISTORY_SQL),
    ("trace_profit_to_files", restatements.run_trace_profit_to_files, S.TRACE_PROFIT_TO_FILES_SQL),
    ("profit_as_known_by_month", restatements.run_profit_as_known_by_month, S.PROFIT_AS_KNOWN_BY_MONTH_SQL),
]


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    assert_same_rows(job(spark, folder), sql, folder)


def test_repairing_again_changes_nothing(spark, odd):
    once = corrections.run_repair_customer_history(spark, odd)
    assert same_rows(corrections.repair_history(once, "customer_id", C.CUSTOMER_CHANGE_COLUMNS), once)


def test_late_customers_give_the_whole_replay(spark, folder):
    refresh = Refresh(spark, folder)
    raw = refresh.source("bronze_customers")
    late = F.col("load_date").between(F.lit(dt.date(2024, 4, 1)), F.lit(dt.date(2024, 9, 30)))
    refresh.write_table("dim_customer_history", customer_history(raw.filter(~late))[0], "bronze_customers")
    merged = corrections.merge_late_customers(refresh, raw.filter(late))
    assert same_rows(merged, customer_history(raw)[0].select(*merged.columns))


def test_withdrawn_deliveries_leave_what_the_others_say(spark, folder):
    first, last = dt.date(2026, 11, 1), dt.date(2026, 11, 30)
    refresh = Refresh(spark, folder)
    start = refresh.orders().select("row_id", F.col("order_key").alias("old")).filter("row_id is not null").collect()
    after = corrections.withdraw_order_deliveries(refresh, first, last)
    kept = {n: Refresh(spark, folder).source(n).filter(~F.coalesce(F.col("load_date").between(F.lit(first), F.lit(last)), F.lit(False))) for n in ("bronze_orders", "silver_orders")}
    assert same_rows(after.drop("order_key"), Refresh(spark, folder, sources=kept).orders().drop("order_key"))
    rows = after.select("row_id", "order_key").collect()
    assert len({r.order_key for r in rows}) == len(rows)
    keys = {}
    for r in start:
        keys.setdefault(r.row_id, set()).add(r.old)
    assert all(r.order_key in keys[r.row_id] for r in rows if r.row_id in keys)
    before = after.collect()
    again = corrections.withdraw_order_deliveries(refresh, first, last)
    assert sorted(map(str, before)) == sorted(map(str, again.collect()))


def test_lines_are_marked_without_moving_their_rows(spark, capsys):
    day, other = dt.date(2026, 11, 5), dt.date(2026, 10, 5)
    rows = spark.createDataFrame([(1, day, "a"), (1, other, "b"), (2, other, "c"), (None, day, "d"), (None, other, "e"), (3, None, "f")], "row_id long, load_date date, v string")
    wrong = F.coalesce(F.col("load_date") == F.lit(day), F.lit(False))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        marked = corrections._mark_lines(rows, rows.filter(wrong).select("row_id").distinct(), wrong)
        found = {r.v for r in marked.filter("__line").collect()}
        marked.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == {"a", "b", "d", "e"} and marked.count() == 6
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftOuter" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_quarantined_orders_are_released_once(spark, sf0001):
    early = {n: Refresh(spark, sf0001).source(n).filter(F.col("load_date") <= F.lit(dt.date(2025, 12, 31))) for n in ("bronze_orders", "bronze_customers", "bronze_products")}
    rejected = Refresh(spark, sf0001, sources=early).tagged_orders().filter(F.col(ERROR).isNotNull())
    refresh = Refresh(spark, sf0001)
    refresh.store.create_from("order_quarantine", rejected)
    found = corrections.release_quarantined_orders(refresh)
    outcomes = {r["outcome"]: r["count"] for r in found.groupBy("outcome").count().collect()}
    assert sum(outcomes.values()) == rejected.count()
    assert refresh.store.read("order_quarantine").count() == outcomes.get("kept", 0)
    released = found.filter("outcome = 'released' and row_id is not null")
    assert released.join(refresh.table("orders"), "row_id", "left_anti").isEmpty()
    # a line whose latest delivery is the quarantined one has today's error
    today = Refresh(spark, sf0001).tagged_orders().select("row_id", F.col(ERROR).alias("today"))
    current = found.filter("outcome <> 'superseded' and row_id is not null").join(today, "row_id")
    assert current.filter(~F.col("error_now").eqNullSafe(F.col("today"))).isEmpty()
    assert corrections.release_quarantined_orders(refresh).filter("outcome = 'released'").isEmpty()
