"""Table layout jobs: compaction and multi-column clustering of partitioned Parquet tables.

Both write the table's rows to a fresh version folder and then switch partitions to it with
``ALTER TABLE PARTITION SET LOCATION``: readers of a partition see the old files or the new ones,
never both. Rows are never changed, added or dropped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from strata.sinks.tables import TableStore

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _partition_bytes(df: DataFrame, partition_column: str) -> DataFrame:
    """Bytes of the files behind each partition, from file metadata."""
    files = df.select(partition_column, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")).distinct()
    return files.groupBy(partition_column).agg(F.sum("s").alias("bytes"), F.count(F.lit(1)).alias("files"))


def compact(store: TableStore, table: str, target_file_bytes: int = TARGET_FILE_BYTES) -> dict:
    """Rewrite each partition's small files as files near ``target_file_bytes``.

    A partition of B bytes is written as ceil(B / target) files: rows get a file number from
    a hash of the row modulo that count, and ``repartition`` on (partition, file number) sends
    each file's rows to one task. The per-partition sizes come from file metadata and have one
    row per partition. Returns file counts before and after.
    """
    df = store.read(table)
    pcol = store.partition_columns(table)[0]
    # one row per partition, found in one pass over the files
    sizes = _partition_bytes(df, pcol).collect()
    counts = {r[pcol]: max(1, math.ceil(r["bytes"] / target_file_bytes)) for r in sizes}
    schema = StructType([df.schema[pcol], StructField("__nfiles", IntegerType())])
    plan = store.spark.createDataFrame(list(counts.items()), schema)
    data_cols = [c for c in df.columns]
    bucketed = df.join(F.broadcast(plan), pcol, "left").withColumn(
        "__file", F.pmod(F.xxhash64(*[F.col(c) for c in data_cols]), F.col("__nfiles"))
    )
    version = store.new_version_folder(table)
    out = bucketed.repartition(max(1, sum(counts.values())), pcol, "__file").drop("__nfiles", "__file")
    out.select(*data_cols).write.partitionBy(pcol).mode("errorifexists").parquet(version)
    store.adopt_partitions(table, version)
    after = _partition_bytes(store.read(table), pcol).agg(F.sum("files")).collect()[0][0] or 0
    return {"files_before": sum(r["files"] for r in sizes), "files_after": int(after)}


def rank_buckets(column: Column, boundaries: Sequence) -> Column:
    """Number of boundaries (sorted) strictly below the value: an order-preserving bucket id (NULL is 0).

    Found by halving, so a value is compared with few of the boundaries.
    """
    if not boundaries:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in boundaries])
    steps = F.array(*[F.lit(2**i) for i in reversed(range(len(boundaries).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: found + F.when(F.get(arr, found + step - 1) < column, step).otherwise(0))


def interleave(buckets: Sequence[Column], bits: int) -> Column:
    """Z-order value: bit i of every bucket id interleaved, most significant bits first."""
    z = F.lit(0).cast("long")
    n = len(buckets)
    for bit in range(bits - 1, -1, -1):
        for j, b in enumerate(buckets):
            pos = bit * n + (n - 1 - j)
            z = z.bitwiseOR(F.shiftleft(F.bit_get(b.cast("long"), F.lit(bit)).cast("long"), pos))
    return z


def sample_boundaries(df: DataFrame, columns: Sequence[str], count: int, sample_rows: int = 20000, seed: int = 17) -> list[list]:
    """About ``count`` quantile boundaries of each column from one bounded random sample."""
    fraction = min(1.0, sample_rows / max(1, df.count()))
    rows = df.select(*columns).sample(False, fraction, seed).limit(sample_rows * 2).collect()
    found = []
    for i in range(len(columns)):
        values = sorted(r[i] for r in rows if r[i] is not None)
        step = len(values) / (count + 1)
        found.append(sorted({values[min(len(values) - 1, int(step * (j + 1)))] for j in range(count)}) if values else [])
    return found


def cluster(store: TableStore, table: str, columns: Sequence[str], bits: int = 8, target_file_bytes: int = TARGET_FILE_BYTES, max_records_per_file: int | None = None) -> dict:
    """Rewrite a partitioned table so rows with similar values of ``columns`` share files.

    Each column's values map to an order-preserving bucket id (quantiles of a bounded sample);
    the ids are bit-interleaved into a Z-order value; rows are range-partitioned on
    (partition column, Z value) and sorted within each file, so every file covers a narrow range
    of all the columns at once.
    """
    df = store.read(table)
    pcol = store.partition_columns(table)[0]
    boundaries = sample_boundaries(df, columns, 2**bits - 1)
    # columns of their own, as every bit of a bucket id is taken from it
    buckets = {f"__bucket_{i}": rank_buckets(F.col(c), found) for i, (c, found) in enumerate(zip(columns, boundaries, strict=True))}
    z = interleave([F.col(b) for b in buckets], bits)
    total_bytes = _partition_bytes(df, pcol).agg(F.sum("bytes")).collect()[0][0] or 0
    n_files = max(1, math.ceil(total_bytes / target_file_bytes), store.spark.sparkContext.defaultParallelism)
    data_cols = list(df.columns)
    placed = df.withColumns(buckets).withColumn("__z", z).drop(*buckets)
    out = placed.repartitionByRange(n_files, pcol, "__z").sortWithinPartitions(pcol, "__z").drop("__z")
    version = store.new_version_folder(table)
    writer = out.select(*data_cols).write.partitionBy(pcol).mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(version)
    store.adopt_partitions(table, version)
    return {"files": n_files}
