"""Plan checks: hot keys are reduced before shuffles, scans read only needed columns, and no
Python runs on the row path outside the workbook decoder."""

import pytest

from strata.operators import integrity, profile
from strata.plans import curated as C
from strata.plans import runs
from strata.session import source_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return {t: source_table(spark, sf0001, t) for t in ("bronze_orders", "bronze_customers", "bronze_products", "silver_orders", "silver_dim_customer")}


def test_latest_rows_limit_before_shuffle(tables):
    p = plan(C.latest_orders(tables["bronze_orders"]))
    assert p.index("WindowGroupLimit") < p.index("Exchange") or p.count("WindowGroupLimit") == 2


def test_reference_checks_aggregate_before_the_anti_join(tables):
    p = plan(integrity.missing_references(tables["bronze_orders"], "customer_id", tables["bronze_customers"], "customer_id"))
    assert "partial_count" in p and "LeftAnti" in p


def test_profile_is_one_scan_with_partial_sketches(tables):
    p = plan(profile.column_profile(tables["bronze_orders"]))
    assert p.count("FileScan") == 1 and "partial_approx_count_distinct" in p


def test_segment_report_pre_aggregates_lines(spark, tables):
    p = plan(runs.profit_by_segment_as_of_order(tables["silver_orders"], tables["silver_dim_customer"]))
    assert p.index("partial_count") > p.index("Join")  # the aggregate sits below the join
    assert "order_date" in p and "ReadSchema: struct<order_date:date,order_year:int,customer_id:string,profit:decimal(18,2)>" in p


def test_no_python_on_the_row_path(tables):
    frames = [
        C.tag_orders(C.latest_orders(tables["bronze_orders"]), tables["bronze_products"], tables["silver_dim_customer"]),
        C.customer_candidates(tables["bronze_customers"]),
        C.product_candidates(tables["bronze_products"]),
        C.gold_profit(C.sales_rows(C.curated_orders(tables["silver_orders"].drop("order_key")), tables["silver_dim_customer"], C.empty(tables["silver_orders"].sparkSession, C.DIM_PRODUCT_SCHEMA), C.OPEN_END)),
    ]
    for df in frames:
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES)


def test_windows_are_partitioned(tables):
    frames = [C.latest_orders(tables["bronze_orders"]), integrity.history_problems(tables["silver_dim_customer"], "customer_id")]
    for df in frames:
        for line in plan(df).splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and "specifiedwindowframe" in line.lower() or "row_number" in line
                assert "SinglePartition" not in line


def test_lines_keep_their_keys_without_moving_to_them(spark, capsys):
    names = C.ORDERS_SCHEMA.fieldNames()

    def lines(*given):
        return spark.createDataFrame([tuple({"row_id": r, "order_key": k, "quantity": n}.get(c) for c in names) for r, k, n in given], C.ORDERS_SCHEMA)

    current = lines((1, 7, 0), (1, 5, 0), (2, 9, 0), (None, 3, 0))
    latest = lines((1, None, 1), (4, None, 1), (5, None, 1), (None, None, 1)).drop("order_key")
    rows = C.upsert_with_known_keys(current, C.with_known_keys(latest, current).localCheckpoint())
    got = {(r.row_id, r.quantity): r.order_key for r in rows.collect()}
    assert rows.count() == 6 and len(set(got.values())) == 6
    assert (got[1, 1], got[2, 0], got[None, 0]) == (5, 9, 3)
    assert min(got[4, 1], got[5, 1], got[None, 1]) > 9
    rows.explain()
    assert "Window" not in capsys.readouterr().out
