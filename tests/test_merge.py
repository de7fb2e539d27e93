"""Upserts, type-2 history merges and surrogate keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.keys import assign_keys, number_rows
from strata.operators.merge import OPEN_END, scd2_merge, upsert
from strata.plans import curated as C

DIM = "id string, name string, seg string, effective_date date, expiry_date date, current_flag boolean"
D = dt.date


def dim(spark, rows):
    return spark.createDataFrame(rows, DIM)


def src(spark, rows):
    return spark.createDataFrame(rows, "id string, name string, seg string")


def key(row):
    return tuple((v is None, v) for v in row)


def merged(spark, target, source, as_of):
    return sorted((tuple(r) for r in scd2_merge(dim(spark, target), src(spark, source), ["id"], ["name", "seg"], as_of).collect()), key=key)


def test_history_cases(spark):
    target = [
        ("a", "A", "x", D(2020, 1, 1), OPEN_END, True),  # changes
        ("b", "B", "y", D(2020, 1, 1), OPEN_END, True),  # unchanged
        ("c", "C", "z", D(2020, 1, 1), OPEN_END, True),  # absent from source
        ("a", "A0", "x", D(2019, 1, 1), D(2019, 12, 31), False),  # closed: untouched
        ("n", "N", None, D(2020, 1, 1), OPEN_END, True),  # NULL to value
    ]
    source = [("a", "A", "w"), ("b", "B", "y"), ("d", "D", "q"), ("n", "N", "v"), (None, "Z", "z")]
    out = merged(spark, target, source, D(2021, 6, 1))
    assert ("a", "A", "x", D(2020, 1, 1), D(2021, 5, 31), False) in out
    assert ("a", "A", "w", D(2021, 6, 1), OPEN_END, True) in out
    assert ("b", "B", "y", D(2020, 1, 1), OPEN_END, True) in out
    assert ("c", "C", "z", D(2020, 1, 1), OPEN_END, True) in out
    assert ("a", "A0", "x", D(2019, 1, 1), D(2019, 12, 31), False) in out
    assert ("d", "D", "q", D(2021, 6, 1), OPEN_END, True) in out
    assert ("n", "N", "v", D(2021, 6, 1), OPEN_END, True) in out
    assert (None, "Z", "z", D(2021, 6, 1), OPEN_END, True) in out
    assert ("n", "N", None, D(2020, 1, 1), D(2021, 5, 31), False) in out
    assert len(out) == 9
    # a repeated merge with non-NULL keys changes nothing else
    again = sorted((tuple(r) for r in scd2_merge(dim(spark, out), src(spark, source[:4]), ["id"], ["name", "seg"], D(2021, 6, 2)).collect()), key=key)
    assert again == out


def test_same_day_change_replaces_and_earlier_as_of_raises(spark):
    target = [("a", "A", "x", D(2021, 6, 1), OPEN_END, True)]
    out = merged(spark, target, [("a", "A", "y")], D(2021, 6, 1))
    assert out == [("a", "A", "y", D(2021, 6, 1), OPEN_END, True)]
    with pytest.raises(Exception, match="as_of precedes"):
        merged(spark, target, [("a", "A", "z")], D(2021, 5, 1))


def test_several_current_rows(spark):
    target = [("a", "A", "x", D(2020, 1, 1), OPEN_END, True), ("a", "A", "y", D(2020, 2, 1), OPEN_END, True)]
    out = merged(spark, target, [("a", "A", "y")], D(2021, 1, 1))
    assert sum(1 for r in out if r[5]) == 1 and ("a", "A", "y", D(2020, 2, 1), OPEN_END, True) in out


def test_upsert_keeps_keys_and_moves_partitions(spark):
    target = spark.createDataFrame([(10, 1, "old", 2020), (11, 2, "keep", 2020), (12, 1, "twin", 2021)], "k bigint, row_id bigint, v string, y int")
    source = spark.createDataFrame([(1, "new", 2022), (3, "ins", 2022), (None, "nul", 2022)], "row_id bigint, v string, y int")
    out = sorted((tuple(r) for r in upsert(target, source, ["row_id"], key_column="k").collect()), key=key)
    keys = [r[0] for r in out]
    assert (10, 1, "new", 2022) in out and (11, 2, "keep", 2020) in out
    assert len(out) == 4 and len(set(keys)) == 4 and all(k > 12 for k, rid, _, _ in out if rid in (3, None))
    again = sorted((tuple(r) for r in upsert(spark.createDataFrame(out, target.schema), source.filter("row_id is not null"), ["row_id"], key_column="k").collect()), key=key)
    assert again == out


def test_numbering_is_unique_above_start_and_stable(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("b"))
    a = number_rows(rows, "key", ["b"], start_after=50, buckets=16)
    b = number_rows(rows.repartition(7), "key", ["b"], start_after=50, buckets=16)
    ka = sorted(r.key for r in a.collect())
    assert len(set(ka)) == 1000 and ka[0] > 50
    assert sorted((r.b, r.key) for r in a.collect()) == sorted((r.b, r.key) for r in b.collect())


def test_assign_keys(spark):
    existing = spark.createDataFrame([(1, 100), (1, 90), (2, 120)], "row_id bigint, order_key bigint")
    rows = spark.createDataFrame([(1,), (2,), (3,), (4,)], "row_id bigint")
    out = {r.row_id: r.order_key for r in assign_keys(rows, existing, ["row_id"], "order_key").collect()}
    assert out[1] == 90 and out[2] == 120 and min(out[3], out[4]) > 120 and out[3] != out[4]


def test_repeated_known_key_keeps_its_surrogate_key_once(spark):
    known = spark.createDataFrame([(7, 1)], "sk long, id long")
    rows = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (None, "d"), (None, "d")], "id long, v string")
    keyed = assign_keys(rows, known, ["id"], "sk").collect()
    assert [r.v for r in keyed if r.sk == 7] == ["a"]
    assert len({r.sk for r in keyed}) == 5


def test_keys_are_assigned_with_one_exchange_of_the_rows(spark, capsys):
    rows = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    existing = spark.range(10).select(F.col("id").alias("k"), (F.col("id") + 100).alias("sk"))
    keyed = assign_keys(rows, existing, ["k"], "sk")
    found = {r.k: r.sk for r in keyed.collect()}
    assert len(set(found.values())) == 1000 and all(found[k] == k + 100 for k in range(10)) and min(found[k] for k in range(10, 1000)) > 109
    keyed.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(__key_bucket" in line]
    assert exchanges and all("REPARTITION_BY_COL" in line for line in exchanges)


def test_rows_are_not_joined_for_their_known_keys(spark, capsys):
    rows = spark.range(100).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    existing = spark.range(50).select(F.col("id").cast("int").alias("k"), (F.col("id") + 100).alias("sk"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if many keys were known
    try:
        keyed = assign_keys(rows, existing, ["k"], "sk")
        found = {r.k: r.sk for r in keyed.collect()}
        keyed.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(set(found.values())) == 100 and all(found[k] == k + 100 for k in range(50))
    assert "LeftOuter" not in capsys.readouterr().out


def test_first_sales_fact_is_numbered_without_an_exchange(spark, capsys):
    order = {"order_key": 1, "order_id": "o", "customer_id": "c", "product_id": "p", "quantity": 2, "discount": 0.5}
    orders = spark.createDataFrame([tuple({**order, "row_id": n}.get(c) for c in C.ORDERS_SCHEMA.names) for n in (1, 1, None)], C.ORDERS_SCHEMA).repartition(3)
    customers = spark.createDataFrame([("c", "Name", *[None] * 6, D(2020, 1, 1), OPEN_END, True)], C.DIM_CUSTOMER_SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the dimensions were large
    try:
        sales = C.build_sales_fact(None, orders, customers, C.empty(spark, C.DIM_PRODUCT_SCHEMA), D(2021, 1, 1))
        rows = sales.collect()
        sales.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len({r.sales_key for r in rows}) == 3 and {r.customer_name for r in rows} == {"Name"}
    plan = capsys.readouterr().out
    assert "__key_bucket" not in plan and "SortMergeJoin" not in plan


def test_upsert_moves_only_columns_of_the_target(spark, capsys):
    target = spark.createDataFrame([(10, 1, "old")], "k bigint, row_id bigint, v string")
    source = spark.createDataFrame([(1, "new", "x"), (2, "ins", "y")], "row_id bigint, v string, file_name string")
    merged = upsert(target, source, ["row_id"], key_column="k")
    assert {(r.row_id, r.v) for r in merged.collect()} == {(1, "new"), (2, "ins")}
    merged.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Window" in line and "file_name" in line]
