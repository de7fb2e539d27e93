"""Tables (appends with growth, atomic replacement, partition swaps, layout jobs), file readers
and CSV export, on small inputs written by the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from strata.session import new_run_dir
from strata.sinks import layout
from strata.sinks.audit import AuditLog
from strata.sinks.export import export_csv, read_csv_export
from strata.sinks.tables import SchemaConflictError, TableStore


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "wh"))


def test_append_adds_new_columns_and_rejects_conflicts(spark, store):
    old = spark.createDataFrame([(1, "a", dt.date(2025, 1, 1))], "id bigint, v string, load_date date")
    store.create("t", old.schema, ["load_date"])
    store.append("t", old)
    new = spark.createDataFrame([(2, "b", "web", dt.date(2025, 8, 1))], "id bigint, v string, channel string, load_date date")
    assert store.append("t", new, evolve=True).get["rows"] == 1
    rows = {r.id: r.channel for r in store.read("t").collect()}
    assert rows == {1: None, 2: "web"}
    bad = spark.createDataFrame([(3, 5, dt.date(2025, 8, 2))], "id bigint, v int, load_date date")
    with pytest.raises(SchemaConflictError):
        store.append("t", bad, evolve=True)
    assert store.read("t").count() == 2


def test_replace_and_partition_swap(spark, store):
    df = spark.createDataFrame([(1, 2020), (2, 2021), (3, 2021)], "id bigint, y int")
    store.create("p", df.schema, ["y"])
    store.replace_partitions("p", df)
    current = store.read("p")
    moved = current.filter("id = 2").withColumn("y", F.lit(2022))
    store.replace_partitions("p", current.filter("y = 2021 and id != 2").unionByName(moved), [2021, 2022])
    assert sorted((r.id, r.y) for r in store.read("p").collect()) == [(1, 2020), (2, 2022), (3, 2021)]
    store.replace_partitions("p", store.read("p").filter("y = 2022 and id = 0"), [2022])
    assert sorted(r.y for r in store.read("p").select("y").distinct().collect()) == [2020, 2021]
    flat = spark.createDataFrame([(1,)], "id bigint")
    store.create("u", flat.schema)
    store.append("u", flat)
    store.replace("u", store.read("u").withColumn("id", F.col("id") + 1))
    assert [r.id for r in store.read("u").collect()] == [2]


def test_audit_step_logs_failures(spark, store):
    audit = AuditLog(store)
    with audit.step("r", "src", "ok") as rec:
        rec["rows"] = 3
    with pytest.raises(RuntimeError):
        with audit.step("r", "src", "bad"):
            raise RuntimeError("it's broken")  # made up for the test
    rows = {r.target: (r.status, r.records_ingested, r.error_message) for r in audit.read().collect()}
    assert rows["ok"] == ("SUCCESS", 3, None)
    assert rows["bad"][0] == "FAILED" and "it's broken" in rows["bad"][2]


def _raw_table(spark, store, n=600, per_file=10):
    df = spark.range(n).select(
        F.col("id").alias("row_id"),
        F.format_string("O-%05d", (F.col("id") * 7919) % n).alias("order_id"),
        F.format_string("C-%03d", F.col("id") % 37).alias("customer_id"),
        F.format_string("P-%03d", (F.col("id") * 13) % 53).alias("product_id"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int")).alias("load_date"),
    )
    store.create("raw", df.schema, ["load_date"])
    df.repartition(1).write.option("maxRecordsPerFile", per_file).partitionBy("load_date").parquet(store.location("raw") + "/_v/seed")
    store.adopt_partitions("raw", store.location("raw") + "/_v/seed")
    return df


def _files(df):
    return df.select(F.col("_metadata.file_path")).distinct().count()


def test_compaction_keeps_rows_and_cuts_files(spark, store):
    src = _raw_table(spark, store)
    before = _files(store.read("raw"))
    report = layout.compact(store, "raw", target_file_bytes=1 << 20)
    after = store.read("raw")
    assert sorted(map(tuple, after.select(*src.columns).collect())) == sorted(map(tuple, src.collect()))
    assert _files(after) < before and report["files_after"] == _files(after)


def test_new_partitions_are_added_in_one_statement(spark, store, monkeypatch):
    statements, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, **kwargs: statements.append(text) or run(self, text, *args, **kwargs))
    src = _raw_table(spark, store)
    assert sum(" ADD PARTITION " in text for text in statements) == 1
    assert store.read("raw").count() == src.count() and store.read("raw").select("load_date").distinct().count() == 3


def test_clustering_keeps_rows_and_narrows_file_ranges(spark, store):
    src = _raw_table(spark, store)

    def spread(df):
        per_file = df.groupBy(F.col("_metadata.file_path")).agg(
            *[(F.max(F.conv(F.substring(c, 3, 5), 10, 10).cast("int")) - F.min(F.conv(F.substring(c, 3, 5), 10, 10).cast("int"))).alias(c) for c in ("order_id", "customer_id", "product_id")]
        )
        return per_file.agg(*[F.avg(c).alias(c) for c in ("order_id", "customer_id", "product_id")]).first()

    before = spread(store.read("raw"))
    layout.cluster(store, "raw", ["order_id", "customer_id", "product_id"], bits=4, max_records_per_file=10)
    after_df = store.read("raw")
    after = spread(after_df)
    assert sorted(map(tuple, after_df.select(*src.columns).collect())) == sorted(map(tuple, src.collect()))
    assert sum(after) < sum(before)


def test_bucket_ids_count_lower_boundaries_in_few_steps(spark):
    values = ["a", "b", "bb", "c", "d", "e", "z", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for boundaries in ([], ["b"], ["b", "c"], ["b", "c", "d"], ["a", "b", "c", "d", "e"]):
        got = {r.v: r.b for r in df.select("v", layout.rank_buckets(F.col("v"), boundaries).alias("b")).collect()}
        assert got == {v: sum(b < v for b in boundaries) if v else 0 for v in values}
    # one step per halving, not one per boundary
    assert "filter(" not in str(layout.rank_buckets(F.col("v"), ["a", "b"]))


def test_csv_export_round_trip(spark, tmp_path):
    schema = "y int, name string, v double"
    folder = str(tmp_path / "out")
    export_csv(spark.createDataFrame([(1999, "old", 1.0)], schema), folder)
    data = spark.createDataFrame([(2020, 'a, "b"', 1.5), (None, None, None), (2021, "", -2.0), (2022, " padded ", 0.0)], schema)
    export_csv(data, folder)
    back = read_csv_export(spark, folder, data.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, data.collect()))
    header = [open(os.path.join(folder, f)).readline().strip() for f in os.listdir(folder) if f.endswith(".csv")]
    assert set(header) == {"y,name,v"}


def test_appended_rows_are_dealt_out_by_partition(spark):
    store = TableStore(spark, new_run_dir(spark, "by-partition"))
    store.create("lines", StructType.fromDDL("n bigint, day int"), ["day"])
    rows = spark.range(0, 600, 1, 6).select(F.col("id").alias("n"), (F.col("id") % 5).cast("int").alias("day"))
    assert store.append("lines", rows, by_partition=True).get["rows"] == 600
    assert sorted(map(tuple, store.read("lines").collect())) == [(n, n % 5) for n in range(600)]
    # one task has all rows of so small a partition, where each of the six wrote a file of its own
    assert store.read("lines").select(F.input_file_name()).distinct().count() == 5
