"""Continuous refresh of the curated order table from a stream of raw order rows.

Each micro-batch is cleansed and checked by the order rules; rejected rows go to the quarantine
with ``_dq_error``. Among the valid rows, the one with the greatest ingestion time per row_id
is upserted, unless the stream already applied a newer version of that row_id, so a late batch
never overwrites a newer version. The versions applied are the stream's state: an append-only
table of (row_id, ingestion time). Only the order years holding replaced or inserted rows are
rewritten. Rows with a NULL row_id never match; each load date's valid one is inserted, unless an
identical row is already in the table (a replayed attempt).

A batch is written once: its audit row, keyed by (stream, batch id), makes a replay a no-op.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators.quality import ERROR
from strata.plans import curated as C
from strata.sinks.audit import utcnow
from strata.sinks.tables import TableStore
from strata.streaming.files import STREAM_AUDIT_SCHEMA


#: A backlog is worked off in about so many batches: each rewrites the years that it touches, so their
#: number must not grow with the backlog.
BACKLOG_BATCHES = 4


class UpsertBatchSink:
    def __init__(
        self,
        store: TableStore,
        products: DataFrame,
        customers: DataFrame,
        stream: str,
        run_id: str,
        target: str = "orders",
        quarantine: str = "order_quarantine",
        audit_table: str = "stream_audit",
    ):
        self.store, self.products, self.customers = store, products, customers
        self.stream, self.run_id, self.target, self.quarantine, self.audit_table = stream, run_id, target, quarantine, audit_table
        self.applied = f"{target}_stream_applied"
        store.create(audit_table, STREAM_AUDIT_SCHEMA)
        store.create(self.applied, StructType.fromDDL("stream string, row_id bigint, ingestion_timestamp timestamp"))

    def statuses(self, batch_id: int) -> set[str]:
        """How earlier attempts of a batch stand in the audit log (a few rows per batch)."""
        df = self.store.read(self.audit_table)
        rows = df.filter((F.col("stream") == self.stream) & (F.col("batch_id") == batch_id)).select("status").collect()
        return {r[0] for r in rows}

    def _log(self, batch_id, status, start, rows, error) -> None:
        row = [(self.stream, f"{self.run_id}_{batch_id}", int(batch_id), "raw orders", self.target, status, start, utcnow(), int(rows), 0, error)]
        self.store.append(self.audit_table, self.store.spark.createDataFrame(row, STREAM_AUDIT_SCHEMA))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.statuses(batch_id)
        if "SUCCESS" in earlier:
            return
        start = utcnow()
        self._log(batch_id, "PENDING", start, 0, None)
        try:
            tagged = C.tag_orders(batch, self.products, self.customers).persist()
            rejected = tagged.filter(F.col(ERROR).isNotNull())
            if not self.store.exists(self.quarantine):
                self.store.create(self.quarantine, rejected.schema)
            if earlier:  # an attempt that stopped may have written them
                rejected = rejected.exceptAll(self.store.read(self.quarantine).select(*rejected.columns))
            self.store.append(self.quarantine, rejected)
            valid = tagged.filter(F.col(ERROR).isNull())
            picked = C.pick_latest(valid.filter(F.col("row_id").isNotNull()), ["row_id"])
            current = self.store.read(self.target)
            applied = self.store.read(self.applied).filter(F.col("stream") == self.stream)
            newest = applied.groupBy("row_id").agg(F.max("ingestion_timestamp").alias("__applied_ts"))
            fresh = picked.join(newest, "row_id", "left").filter(F.col("__applied_ts").isNull() | (F.col("ingestion_timestamp") >= F.col("__applied_ts"))).drop("__applied_ts")
            # of rows without row_id, one per load date
            keyless = C.pick_latest(valid.filter(F.col("row_id").isNull()), ["load_date"])
            curated = C.curated_orders(fresh.unionByName(keyless))
            # a row without row_id never matches; insert it only if an identical row is not
            # already there, so replaying a crashed attempt adds nothing. Rows are stored, as each
            # write below would drop them from the cache.
            rows = self.store.stage(C.without_known_keyless(curated, current), "upsert")
            years = C.affected_partitions(current, rows, ["row_id"], "order_year")
            merged = C.upsert(current.select(*C.ORDERS_SCHEMA.fieldNames()), rows, ["row_id"], key_column="order_key").filter(C.in_partitions("order_year", years))
            written = self.store.replace_partitions(self.target, merged, years).get["rows"] if years else 0
            n = rows.count()
            self.store.append(self.applied, rows.filter(F.col("row_id").isNotNull()).select(F.lit(self.stream).alias("stream"), "row_id", "ingestion_timestamp"))
            tagged.unpersist()
        except Exception as exc:
            self._log(batch_id, "FAILED", start, 0, f"{type(exc).__name__}: {exc}")
            raise
        self._log(batch_id, "SUCCESS", start, n, None)


def start_upsert_stream(
    spark: SparkSession,
    source_path: str,
    sink: UpsertBatchSink,
    checkpoint: str,
    available_now: bool = True,
    trigger: str = "5 minutes",
    max_files_per_trigger: int = 64,
) -> StreamingQuery:
    """Stream raw order Parquet files (oldest first) into the curated order table. A batch has up to
    ``max_files_per_trigger`` files, or more if the folder's files would make over ``BACKLOG_BATCHES``."""
    delivered = spark.read.parquet(source_path)
    files = max(max_files_per_trigger, math.ceil(len(delivered.inputFiles()) / BACKLOG_BATCHES))
    stream = spark.readStream.schema(delivered.schema).option("maxFilesPerTrigger", str(files)).parquet(source_path)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
