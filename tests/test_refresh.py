"""Resuming a stopped refresh, and the stepwise replay agreeing with the set-based one."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import ERROR
from strata.plans import curated as C
from strata.plans import replays, runs
from strata.plans.history import customer_history, product_history
from strata.plans.layers import Refresh
from strata.plans.runs import run_gold_incremental_refresh, run_gold_profit
from strata.session import new_run_dir, source_table
from strata.sinks.tables import TableStore


def test_resumed_refresh_writes_each_table_once(spark, sf0001):
    store = TableStore(spark, new_run_dir(spark, "resume-test"))
    first = Refresh(spark, sf0001, store=store, run_id="resume-1")
    first.customers()
    first.products()
    first.orders()  # stopped here
    second = Refresh(spark, sf0001, store=store, run_id="resume-1")
    audit = second.run_all()
    targets = [r.target for r in audit.collect()]
    assert sorted(targets) == sorted(set(targets))
    assert set(targets) == {"customer_quarantine", "dim_customer", "product_quarantine", "dim_product", "order_quarantine", "orders", "sales", "gold_profit"}
    assert second.table("orders").count() == first.table("orders").count()


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).fillna("").collect())


def test_order_replay_keeps_valid_and_newest_rows(spark):
    def row(row_id, quantity, load_day, hour, error=None):
        at = dt.datetime(2026, 1, load_day, hour)
        return ("o", row_id, dt.date(2026, 1, 1), "c", "p", quantity, None, 0.0, None, None, "x", dt.date(2026, 1, load_day), at, error)

    schema = "order_id string, row_id long, order_date date, customer_id string, product_id string, quantity int, price decimal(18,2), discount double, profit decimal(18,2), ship_date date, ship_mode string, load_date date, ingestion_timestamp timestamp, " + f"{ERROR} string"
    rows = [row(1, 10, 5, 8), row(1, 11, 5, 9, "bad"), row(2, 20, 5, 9)]
    late = list(row(2, 21, 6, 1))
    late[12] = dt.datetime(2026, 1, 4)  # a later load of an earlier delivery
    tagged = spark.createDataFrame([*rows, tuple(late), row(None, 30, 5, 1), row(None, 31, 6, 1)], schema)
    assert sorted((r.row_id or 0, r.quantity) for r in replays.applicable_rows(tagged).collect()) == [(0, 30), (0, 31), (1, 10), (2, 20)]


@pytest.mark.parametrize(("run", "whole", "quarantine"), [(replays.replay_customers, customer_history, "customer_quarantine"), (replays.replay_products, product_history, "product_quarantine")])
def test_stopped_history_replays_resume(spark, odd, run, whole, quarantine):
    store = TableStore(spark, new_run_dir(spark, "replay-test"))
    first = Refresh(spark, odd, store=store)
    stopped = run(first, dates_per_step=9, stop_after=1)
    # Stopped once more, after a commit and before its record: the step is applied again.
    journal = store.read(replays.JOURNAL).collect()
    run(first, dates_per_step=9, stop_after=1)
    store.replace(replays.JOURNAL, spark.createDataFrame(journal, replays.JOURNAL_SCHEMA))
    resumed = run(Refresh(spark, odd, store=store), dates_per_step=150)
    history, rejected = whole(first.source("bronze_" + quarantine.replace("_quarantine", "s")))
    assert _sorted(resumed) == _sorted(history) and stopped.count() > 0
    assert store.read(quarantine).count() == rejected.count()


def test_stopped_order_replay_resumes(spark, odd):
    store = TableStore(spark, new_run_dir(spark, "replay-test"))
    replays.replay_orders(Refresh(spark, odd, store=store), stop_after=1)
    assert 0 < store.read(replays.JOURNAL).count() < 2
    resumed = replays.replay_orders(Refresh(spark, odd, store=store))
    at_once = replays.replay_orders(Refresh(spark, odd), dates_per_step=10_000)
    keyed = [df.filter("row_id is not null").drop("order_key") for df in (resumed, at_once)]
    assert sorted(map(str, keyed[0].collect())) == sorted(map(str, keyed[1].collect()))


def test_repeated_attempts_add_no_rejects(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, why string")
    for run in ("r1", "r1", "r2"):
        store.put_run("rejects", rows, run)
    store.put_run("rejects", rows.withColumn("more", F.lit(1)).limit(1), "r2")
    assert sorted(r.written_by_run for r in store.read("rejects").collect()) == ["r1", "r1", "r2"]
    assert store.put_run("rejects", rows.limit(0), "r2").get["rows"] == 0
    assert store.read("rejects").count() == 2

def test_history_laws(spark, sf0001):
    dim, _ = customer_history(source_table(spark, sf0001, "bronze_customers"))
    per_key = dim.groupBy("customer_id").agg(F.count_if("current_flag").alias("cur"), F.count(F.lit(1)).alias("n"))
    assert per_key.filter("cur != 1").count() == 0
    w = dim.alias("a").join(dim.alias("b"), "customer_id").filter(
        (F.col("a.effective_date") < F.col("b.effective_date")) & (F.col("a.expiry_date") >= F.col("b.effective_date"))
    )
    assert w.count() == 0
    assert dim.filter(F.col("current_flag") & (F.col("expiry_date") != F.lit(dt.date(9999, 12, 31)))).count() == 0


def test_sales_refreshed_again_add_no_lines(spark, odd):
    """The odd tables hold curated orders without a row_id, which no key can match."""
    store = TableStore(spark, new_run_dir(spark, "sales-test"))
    Refresh(spark, odd, store=store, run_id="sales-1").sales()
    second = Refresh(spark, odd, store=store, run_id="sales-2")
    sales, orders = second.sales(), second.table("orders")
    assert orders.filter("row_id IS NULL").count() > 0
    assert sales.count() == orders.count() == sales.select("sales_key").distinct().count()


def test_incremental_gold_compares_sales_as_written(spark, monkeypatch, capsys):
    def orders(quantity):
        order = {"order_id": "o", "customer_id": "c", "product_id": "p", "discount": 0.5, "profit": Decimal(3)}
        lines = [{**order, "order_key": n, "row_id": n, "order_year": 2020 + n, "quantity": quantity if n == 2 else 1} for n in (1, 2)]
        return spark.createDataFrame([tuple(line.get(c) for c in C.ORDERS_SCHEMA.names) for line in lines], C.ORDERS_SCHEMA)

    refresh = Refresh(spark, "no sources")
    for table, schema in (("dim_customer", C.DIM_CUSTOMER_SCHEMA), ("dim_product", C.DIM_PRODUCT_SCHEMA)):
        refresh.store.create(table, schema)
        refresh.audit.log(refresh.run_id, "source", table, "SUCCESS", None, None)
    refresh.write_table("sales", C.build_sales_fact(None, orders(1), refresh.customers(), refresh.products(), refresh.as_of), "orders", partition_by=["order_year"])
    refresh.write_table("gold_profit", C.gold_profit(refresh.table("sales")), "sales", partition_by=["order_year"])
    compare, plans = runs.partition_fingerprints, []

    def spy(df, column):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return compare(df, column)

    monkeypatch.setattr(runs, "partition_fingerprints", spy)
    assert runs.refresh_gold_incrementally(refresh, orders(5)) == [2022]
    assert len(plans) == 2 and not [p for p in plans if "Window" in p or "Join" in p]
    assert sorted(r.quantity for r in refresh.table("sales").collect()) == [1, 5]


def test_incremental_gold_equals_full_gold(spark, odd):
    def rows(gold):
        return sorted(map(str, gold.select(*C.GOLD_SCHEMA.fieldNames()).collect()))

    assert rows(run_gold_incremental_refresh(spark, odd)) == rows(run_gold_profit(spark, odd))


def test_stop_after_quarantine_repeats_nothing(spark, sf0001, monkeypatch):
    store = TableStore(spark, new_run_dir(spark, "stop-test"))
    first = Refresh(spark, sf0001, store=store, run_id="stop-1")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt  # made up for the test: stopped between two writes

    monkeypatch.setattr(first, "write_table", stop)
    with pytest.raises(KeyboardInterrupt):
        first.customers()
    rejected = store.read("customer_quarantine").count()
    second = Refresh(spark, sf0001, store=store, run_id="stop-1")
    second.customers()
    assert store.read("customer_quarantine").count() == rejected > 0
    targets = [r.target for r in second.audit.read().collect()]
    assert sorted(targets) == ["customer_quarantine", "dim_customer"]


def test_failure_before_a_write_leaves_one_failed_row(spark, sf0001):
    raw = source_table(spark, sf0001, "bronze_customers").withColumn("name", F.raise_error(F.lit("unreadable name")).cast("string"))
    refresh = Refresh(spark, sf0001, run_id="fail-1", sources={"bronze_customers": raw})
    with pytest.raises(Exception, match="unreadable name"):
        refresh.customers()
    assert [(r.target, r.status) for r in refresh.audit.read().collect()] == [("dim_customer", "FAILED")]
