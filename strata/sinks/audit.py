"""Audit log: one typed row per write or failure, appended to a table (never SQL text)."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from strata.sinks.tables import TableStore

AUDIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("source", StringType()),
        StructField("target", StringType()),
        StructField("status", StringType()),
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
        StructField("records_ingested", LongType()),
        StructField("error_message", StringType()),
    ]
)


def utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class AuditLog:
    """Append-only run records in ``store``'s table ``table``."""

    def __init__(self, store: TableStore, table: str = "ingestion_audit", schema: StructType = AUDIT_SCHEMA):
        self.store = store
        self.table = table
        self.schema = schema
        store.create(table, schema)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def log(self, run_id, source, target, status, start_time, end_time, records_ingested=0, error_message=None, **extra) -> None:
        row = {
            "run_id": run_id,
            "source": source,
            "target": target,
            "status": status,
            "start_time": start_time,
            "end_time": end_time,
            "records_ingested": int(records_ingested or 0),
            "error_message": None if error_message is None else str(error_message),
            **extra,
        }
        values = [tuple(row.get(f.name) for f in self.schema.fields)]
        self.store.append(self.table, self.spark.createDataFrame(values, self.schema))

    @contextmanager
    def failures(self, run_id: str, source: str, target: str):
        """Audit work that prepares a write of ``target``: only a failure is logged, and re-raised."""
        start = utcnow()
        try:
            yield
        except Exception as exc:
            self.log(run_id, source, target, "FAILED", start, utcnow(), 0, f"{type(exc).__name__}: {exc}")
            raise

    @contextmanager
    def step(self, run_id: str, source: str, target: str):
        """Audit one write: the body sets ``record["rows"]``; success and failure are both logged,
        and a failure is re-raised."""
        record = {"rows": 0}
        start = utcnow()
        with self.failures(run_id, source, target):
            yield record
        self.log(run_id, source, target, "SUCCESS", start, utcnow(), record["rows"], None)

    def read(self):
        return self.store.read(self.table)
