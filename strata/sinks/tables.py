"""Catalog tables stored as Parquet.

``TableStore`` owns one catalog database whose tables live under a root folder. Writes are the
ones a Spark user issues against Parquet tables, arranged so that readers never see a half-written
state:

- ``append``: conform to the table's columns by name, optionally adding new columns first
  (``ALTER TABLE ADD COLUMNS``), then ``insertInto``.
- ``replace``: write the new contents to a fresh version folder, then point the table at it with
  one ``ALTER TABLE SET LOCATION`` (unpartitioned tables).
- ``put_run``: the rows of one run as a partition of their own, which a repeated attempt replaces.
- ``replace_partitions``: write new contents of some partitions to a fresh version folder, then
  swap each partition's location with ``ALTER TABLE PARTITION SET LOCATION`` and drop partitions
  that became empty. Each partition switches atomically; a set of partitions does not.

Versions are written before any switch, so a job that reads a table and replaces it never
overwrites what it is reading.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Partition column of tables that hold the rows of each run apart.
RUN = "written_by_run"

#: Smaller files than with Parquet's default, at little more CPU time.
COMPRESSION = "zstd"

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class SchemaConflictError(ValueError):
    """A column's incoming type conflicts with the table's declared type."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(value) -> str:
    if value is None:
        raise ValueError("NULL partition values cannot be swapped by location")
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def conform(df: DataFrame, schema: StructType, strict_types: bool = False) -> DataFrame:
    """Select ``schema``'s columns by name, casting to its types; missing columns read NULL."""
    cols = []
    present = {c.lower(): c for c in df.columns}
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(_quote(src)).alias(f.name))
        else:
            if strict_types:
                raise SchemaConflictError(f"column {f.name}: incoming {df.schema[src].dataType.simpleString()} vs table {f.dataType.simpleString()}")
            cols.append(F.col(_quote(src)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class TableStore:
    """A catalog database of Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"strata_{uuid.uuid4().hex[:12]}"
        if not _IDENT.match(self.database):
            raise ValueError(f"bad database name {self.database!r}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/{self.database}.db'")

    # --- names and metadata ---------------------------------------------------------------

    def name(self, table: str) -> str:
        if "." in table:
            return table
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def schema(self, table: str) -> StructType:
        return self.read(table).schema

    def partition_columns(self, table: str) -> list[str]:
        cols = self.spark.catalog.listColumns(self.name(table))
        return [c.name for c in cols if c.isPartition]

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").filter("col_name = 'Location'").collect()
        return rows[0]["data_type"].rstrip("/")

    def refresh(self, table: str) -> None:
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    # --- creation -------------------------------------------------------------------------

    def create(self, table: str, schema: StructType, partition_by: Sequence[str] = (), if_not_exists: bool = True) -> str:
        """Create a Parquet table with a declared schema and partition columns (last).

        Tables are external (their folder is given explicitly), so dropping a partition or a
        table removes catalog entries only and never deletes data files."""
        ordered = [f for f in schema.fields if f.name not in partition_by] + [schema[p] for p in partition_by]
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in ordered)
        part = f" PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})" if partition_by else ""
        exists = " IF NOT EXISTS" if if_not_exists else ""
        folder = f"{self.root}/{self.database}.db/{table}"
        self.spark.sql(f"CREATE TABLE{exists} {self.name(table)} ({cols}) USING parquet OPTIONS (compression '{COMPRESSION}'){part} LOCATION '{folder}'")
        return self.name(table)

    def create_from(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Create a table with ``df``'s schema and fill it with ``df``'s rows."""
        self.create(table, df.schema, partition_by)
        self.append(table, df)
        return self.name(table)

    def stage(self, df: DataFrame, name: str = "rows") -> DataFrame:
        """Write ``df`` to a table of this call's own, which no other run or try adds to, and read it."""
        table = f"stage_{name}_{uuid.uuid4().hex}"
        self.create_from(table, df)
        return self.read(table)

    # --- schema growth --------------------------------------------------------------------

    def add_columns(self, table: str, df: DataFrame) -> list[str]:
        """Add ``df``'s columns that the table lacks; raise if a shared column's type differs.

        Earlier rows read NULL for the added columns.
        """
        current = {f.name.lower(): f for f in self.schema(table).fields}
        new = []
        for f in df.schema.fields:
            have = current.get(f.name.lower())
            if have is None:
                new.append(f)
            elif have.dataType != f.dataType and not _widens(f.dataType, have.dataType):
                raise SchemaConflictError(f"column {f.name}: incoming {f.dataType.simpleString()} conflicts with table type {have.dataType.simpleString()}")
        if new:
            cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")
        return [f.name for f in new]

    # --- writes ---------------------------------------------------------------------------

    def append(self, table: str, df: DataFrame, evolve: bool = False, observation: Observation | None = None, by_partition: bool = False) -> Observation:
        """Append rows by column name. With ``evolve``, new columns are added to the table first
        and conflicting types fail before anything is written. ``by_partition`` is for rows of many
        partitions: they are dealt out by partition first, large ones to several tasks, so that a task
        sorts a bounded part of them however large the files are that they come from. Returns an observation holding the
        row count written (``rows``)."""
        if evolve:
            self.add_columns(table, df)
        schema = self.schema(table)
        out = conform(df, schema, strict_types=evolve)
        if by_partition:
            out = out.hint("rebalance", *self.partition_columns(table))
        obs = observation or Observation()
        out.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(self.name(table))
        # rows of a micro-batch are written by the stream's own session: drop this one's file list
        self.refresh(table)
        return obs

    def put_run(self, table: str, df: DataFrame, run: str) -> Observation:
        """Make ``df`` the rows that ``run`` added to ``table``, created on first use and partitioned by
        run: a repeated attempt replaces the rows of the one before. Tables without such partitions are
        appended to."""
        rows = df.drop(RUN).withColumn(RUN, F.lit(run))
        if not self.exists(table):
            self.create(table, rows.schema, [RUN])
        if self.partition_columns(table) != [RUN]:
            return self.append(table, df, evolve=True)
        self.add_columns(table, rows)
        return self.replace_partitions(table, rows, [run])

    def replace(self, table: str, df: DataFrame) -> Observation:
        """Replace an unpartitioned table's contents with one location switch."""
        if self.partition_columns(table):
            raise ValueError(f"{table} is partitioned; use replace_partitions or replace_all_partitions")
        out = conform(df, self.schema(table))
        version = f"{self.location(table)}/_v/{uuid.uuid4().hex}"
        obs = Observation()
        out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(version, compression=COMPRESSION)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{version}'")
        self.refresh(table)
        return obs

    def replace_partitions(self, table: str, df: DataFrame, partitions: Iterable | None = None, drop_empty: bool = True) -> Observation:
        """Make ``df`` the new contents of the partitions it holds plus ``partitions``.

        ``partitions`` lists values of the (single) partition column that must be rewritten even
        if ``df`` has no row for them; those left without rows are dropped. Partitions outside
        both stay untouched.
        """
        parts = self.partition_columns(table)
        if len(parts) != 1:
            raise ValueError(f"{table} must have exactly one partition column, has {parts}")
        pcol = parts[0]
        out = conform(df, self.schema(table))
        version = self.new_version_folder(table)
        obs = Observation()
        out.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(pcol).mode("errorifexists").parquet(version, compression=COMPRESSION)
        self.adopt_partitions(table, version, partitions, drop_empty)
        return obs

    def new_version_folder(self, table: str) -> str:
        """A fresh folder under the table's folder for a new version of some partitions."""
        return f"{self.location(table)}/_v/{uuid.uuid4().hex}"

    def adopt_partitions(self, table: str, version: str, also_replace: Iterable | None = None, drop_empty: bool = True) -> list:
        """Point the table's partitions at the partition folders written under ``version``.

        Partitions found there are switched one catalog operation each, or added all at once. Values in
        ``also_replace`` with no folder there are dropped from the catalog, or, with
        ``drop_empty=False``, pointed at a new empty folder: a table that later receives appends
        must keep such partitions registered, since an append to an unregistered partition writes
        to its default folder, where files of the old contents remain. Returns the values
        switched."""
        pcol = self.partition_columns(table)[0]
        written = self._written_partitions(version, pcol)
        existing = self._existing_partitions(table, pcol)
        wanted = set(written) | {None if p is None else str(p) for p in (also_replace or [])}
        dtype = self.schema(table)[pcol].dataType.simpleString()
        added = []
        for value in sorted(wanted, key=lambda v: (v is None, v)):
            spec = f"{_quote(pcol)}={_typed(value, dtype)}"
            if value in written:
                path = f"{version}/{pcol}={written[value]}"
                if value in existing:
                    self.spark.sql(f"ALTER TABLE {self.name(table)} PARTITION ({spec}) SET LOCATION '{path}'")
                else:
                    added.append(f"PARTITION ({spec}) LOCATION '{path}'")
            elif value in existing and drop_empty:
                self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({spec})")
            elif value in existing:
                path = f"{version}/{pcol}={existing[value]}"
                self._mkdirs(path)
                self.spark.sql(f"ALTER TABLE {self.name(table)} PARTITION ({spec}) SET LOCATION '{path}'")
        if added:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {' '.join(added)}")
        self.refresh(table)
        return sorted(written, key=lambda v: (v is None, v))

    def _mkdirs(self, folder: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def replace_all_partitions(self, table: str, df: DataFrame) -> Observation:
        """Replace every partition of a partitioned table (absent ones are dropped)."""
        pcol = self.partition_columns(table)[0]
        return self.replace_partitions(table, df, self._existing_partitions(table, pcol).keys())

    # --- partition listing (metadata only) --------------------------------------------------

    def _existing_partitions(self, table: str, pcol: str) -> dict:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        out = {}
        for r in rows:
            k, v = r[0].split("=", 1)
            out[None if v == "__HIVE_DEFAULT_PARTITION__" else _unescape(v)] = v
        return out

    def _written_partitions(self, folder: str, pcol: str) -> dict:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = {}
        if not fs.exists(path):
            return out
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(pcol + "="):
                raw = name.split("=", 1)[1]
                out[None if raw == "__HIVE_DEFAULT_PARTITION__" else _unescape(raw)] = raw
        return out


def _unescape(value: str) -> str:
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), value)


def _typed(value, dtype: str) -> str:
    if value is None:
        raise ValueError("NULL partition values cannot be swapped by location")
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return str(int(value))
    if dtype == "date":
        return f"DATE'{value}'"
    return _sql_literal(value)


def _widens(incoming, declared) -> bool:
    """Whether values of ``incoming`` type can be stored in ``declared`` without loss."""
    order = ["tinyint", "smallint", "int", "bigint"]
    a, b = incoming.simpleString(), declared.simpleString()
    if a in order and b in order:
        return order.index(a) <= order.index(b)
    if a in order + ["float"] and b == "double":
        return True
    return a == "void"
