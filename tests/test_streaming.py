"""File streams on small JSON deliveries written by the tests: restart, replay, incremental runs,
schema growth, type conflicts, and the streaming upsert's ordering guard."""

import datetime as dt
import json
import os

import pytest

from strata.plans import curated as C
from strata.sinks.tables import TableStore
from strata.streaming.upsert import UpsertBatchSink, start_upsert_stream


def deliver(root, name, rows, mtime):
    path = os.path.join(root, "landing", "orders", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        json.dump(rows, fh)
    os.utime(path, (mtime, mtime))


def order(i, channel=None, with_channel=False):
    row = {"Row ID": i, "Order ID": f"O{i}", "Order Date": "3/7/2024", "Ship Date": "5/7/2024", "Ship Mode": "Air",
           "Customer ID": "C1", "Product ID": "P1", "Quantity": 2, "Price": 9.5, "Discount": 0.1, "Profit": 1.25}
    if with_channel:
        row["Sales Channel"] = channel
    return row


def test_stream_upsert_never_lets_older_rows_win(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.create("orders", C.ORDERS_SCHEMA, ["order_year"])
    dims = spark.createDataFrame([("C1", "P1")], "customer_id string, product_id string")
    base = {"order_id": "O1", "order_date": "3/7/2024", "ship_date": "4/7/2024", "ship_mode": "Air", "customer_id": "C1", "product_id": "P1",
            "price": 1.0, "discount": 0.0, "profit": 0.5, "source_file_name": "f", "run_id": "r", "sales_channel": None}
    schema = "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, product_id string, quantity bigint, price double, discount double, profit double, ingestion_timestamp timestamp, source_file_name string, run_id string, sales_channel string, load_date date"
    folder = str(tmp_path / "raw")

    def batch(day, ts, qty, mtime):
        row = {**base, "row_id": 1, "quantity": qty, "ingestion_timestamp": ts, "load_date": day}
        df = spark.createDataFrame([tuple(row[c.split()[0]] for c in schema.split(", "))], schema)
        df.write.mode("append").partitionBy("load_date").parquet(folder)
        for d, _, files in os.walk(folder):
            for f in files:
                p = os.path.join(d, f)
                if os.path.getmtime(p) > 10_000_000 and f.endswith(".parquet"):
                    os.utime(p, (mtime, mtime))

    batch(dt.date(2024, 7, 10), dt.datetime(2024, 7, 10, 1), 5, 2_000)
    batch(dt.date(2024, 7, 3), dt.datetime(2024, 7, 3, 1), 1, 3_000)
    sink = UpsertBatchSink(store, dims, dims, "up", "R")
    start_upsert_stream(spark, folder, sink, str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
    rows = store.read("orders").collect()
    assert [(r.row_id, r.quantity) for r in rows] == [(1, 5)]


def test_stream_upsert_replay_after_crash_adds_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.create("orders", C.ORDERS_SCHEMA, ["order_year"])
    dims = spark.createDataFrame([("C1", "P1")], "customer_id string, product_id string")
    schema = "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, product_id string, quantity bigint, price double, discount double, profit double, ingestion_timestamp timestamp, source_file_name string, run_id string, sales_channel string, load_date date"
    ts, day = dt.datetime(2024, 7, 10, 1), dt.date(2024, 7, 10)
    rows = [(1, "O1", "3/7/2024", None, "Air", "C1", "P1", 2, 1.0, 0.0, 0.5, ts, "f", "r", None, day), (None, "O2", "3/7/2024", None, "Air", "C1", "P1", 1, 2.0, 0.0, 0.5, ts, "f", "r", None, day)]
    rows.append((3, "O3", "3/7/2024", None, "Air", "unknown", "P1", 1, 2.0, 0.0, 0.5, ts, "f", "r", None, day))
    folder = str(tmp_path / "raw")
    spark.createDataFrame(rows, schema).write.partitionBy("load_date").parquet(folder)

    class CrashBeforeSuccess(UpsertBatchSink):
        """Fails once after the upsert is written, before logging success (made up for the test)."""

        crashed = False

        def _log(self, batch_id, status, start, rows, error):
            if status == "SUCCESS" and not CrashBeforeSuccess.crashed:
                CrashBeforeSuccess.crashed = True
                raise RuntimeError("crash before the success row")
            super()._log(batch_id, status, start, rows, error)

    ckpt = str(tmp_path / "ckpt")
    with pytest.raises(Exception):
        start_upsert_stream(spark, folder, CrashBeforeSuccess(store, dims, dims, "up", "R"), ckpt).awaitTermination()
    first = sorted((r.row_id or 0, r.order_key) for r in store.read("orders").collect())
    start_upsert_stream(spark, folder, UpsertBatchSink(store, dims, dims, "up", "R"), ckpt).awaitTermination()
    again = sorted((r.row_id or 0, r.order_key) for r in store.read("orders").collect())
    assert len(first) == 2 and again == first
    assert [r.row_id for r in store.read("order_quarantine").collect()] == [3]


def test_stream_upsert_works_off_a_backlog_in_few_batches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.create("orders", C.ORDERS_SCHEMA, ["order_year"])
    dims = spark.createDataFrame([("C1", "P1")], "customer_id string, product_id string")
    schema = "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, product_id string, quantity bigint, price double, discount double, profit double, ingestion_timestamp timestamp, source_file_name string, run_id string, sales_channel string, load_date date"
    rows = [(n or None, "O1", "3/7/2024", None, "Air", "C1", "P1", 2, 1.0, 0.0, 0.5, dt.datetime(2024, 7, 10 + n), "f", "r", None, dt.date(2024, 7, 10 + n)) for n in range(8)]
    folder = str(tmp_path / "raw")
    spark.createDataFrame(rows, schema).repartition(1).write.partitionBy("load_date").parquet(folder)
    sink = UpsertBatchSink(store, dims, dims, "up", "R")
    start_upsert_stream(spark, folder, sink, str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
    batches = store.read("stream_audit").filter("status = 'SUCCESS'").collect()
    assert len(batches) == 4 and sum(b.records_ingested for b in batches) == 8
    assert store.read("orders").count() == 8
