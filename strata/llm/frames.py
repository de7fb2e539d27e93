"""Helpers shared by the corpus operators: stored intermediates, Arrow tasks and row numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import new_run_dir, ship_package

#: Rows per Arrow batch when texts go to Python: a text can hold megabytes.
TEXT_ROWS_PER_BATCH = 1000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared run folder and read it back: cuts the lineage, fixes the rows.

    Survives lost executors, unlike cached blocks. The files stay until the folder is cleared.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_tasks(spark: SparkSession, rows_per_batch: int = TEXT_ROWS_PER_BATCH) -> None:
    """Prepare a session for Python tasks over large values: ship the code, keep Arrow batches small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch))


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to each Arrow batch; batches for which it returns None yield no rows."""
    text_tasks(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``keys`` into one table per key.

    Holds one key's rows at a time, so callers bound the rows of a key before they sort.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(column[start] for column in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def numbered(df: DataFrame, group: list[str], order: list[Column], name: str, value: Column | None = None) -> DataFrame:
    """Running totals of ``value`` (row numbers from 1 without it) within each group, in ``order``.

    Rows are dealt by ranges of group and order and stored, so a group that holds most rows spans
    many tasks: each task counts its own range and adds what the ranges before it hold. Rows that
    agree in group and order are dealt apart at random and then stay put, as they are stored.
    """
    value = F.lit(1) if value is None else value
    keyed = df.withColumns({f"__g{i}": F.col(c) for i, c in enumerate(group)} | {f"__o{i}": c for i, c in enumerate(order)})
    keyed = keyed.withColumns({"__tie": F.monotonically_increasing_id(), "__value": value.cast("long")})
    by = [*(f"__g{i}" for i in range(len(group))), *(f"__o{i}" for i in range(len(order))), "__tie"]
    ranged = stored(keyed.repartitionByRange(*by).withColumn("__part", F.spark_partition_id()), "ranges")
    groups = by[: len(group)]
    parts = ranged.groupBy("__part", *groups).agg(F.sum("__value").alias("__sum"))
    before = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("__part", *groups, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    own = Window.partitionBy("__part", *groups).orderBy(*by[len(group) :]).rowsBetween(Window.unboundedPreceding, 0)
    rows = ranged.withColumn("__own", F.sum("__value").over(own)).alias("r")
    same = F.col("r.__part") == F.col("p.__part")
    for g in groups:
        same &= F.col(f"r.{g}").eqNullSafe(F.col(f"p.{g}"))
    joined = rows.join(parts.alias("p"), same)
    return joined.select(*(F.col(f"r.`{c}`") for c in df.columns), (F.col("r.__own") + F.col("p.__before")).alias(name))
