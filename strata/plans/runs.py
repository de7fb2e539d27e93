"""Jobs of the raw-to-gold chain, each runnable on its own against a folder of source tables.

Every ``run_*`` function takes a session and the folder holding the raw and previous curated
tables (``<name>.parquet``), runs one refresh into a fresh table store under the cluster's shared
folder, and returns the table the job produces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import calendar_columns, parse_day_first
from strata.operators.quality import ERROR
from strata.plans import curated as C
from strata.plans import replays
from strata.plans.layers import DEFAULT_AS_OF, Refresh
from strata.session import source_table


def run_dedup_latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest delivery of every order line in the raw order table."""
    return C.latest_orders(source_table(spark, source_dir, "bronze_orders"))


def run_parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row with its day-first dates parsed and calendar columns derived."""
    orders = source_table(spark, source_dir, "bronze_orders")
    parsed = orders.select("row_id", F.col("order_date").alias("order_date_text"), parse_day_first("order_date").alias("order_date"), parse_day_first("ship_date").alias("ship_date"))
    return parsed.withColumns(calendar_columns("order_date"))


def run_refine_customer_history(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return Refresh(spark, source_dir, as_of=as_of).customers()


def run_refine_customer_snapshot(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return Refresh(spark, source_dir, as_of=as_of).customer_snapshot()


def run_refine_product_history(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return Refresh(spark, source_dir, as_of=as_of).products()


def run_validate_orders(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest order lines, cleansed, each tagged with its first failed rule (NULL if valid)."""
    return Refresh(spark, source_dir, as_of=as_of).tagged_orders()


def run_refine_orders(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return Refresh(spark, source_dir, as_of=as_of).orders()


def run_build_sales_fact(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return Refresh(spark, source_dir, as_of=as_of).sales()


def run_gold_profit(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return Refresh(spark, source_dir, as_of=as_of).gold()


def run_profit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.profit_by_year(run_gold_profit(spark, source_dir))


def run_profit_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.profit_by_customer(run_gold_profit(spark, source_dir))


def run_profit_by_customer_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.profit_by_customer_year(run_gold_profit(spark, source_dir))


def run_profit_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.profit_by_year_category(run_gold_profit(spark, source_dir))


def run_refresh_audit(spark: SparkSession, source_dir: str, run_id: str = "refresh-audit", as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One full refresh from raw to gold; the audit rows it wrote, one per table."""
    return Refresh(spark, source_dir, run_id=run_id, as_of=as_of).run_all()


RAW_TABLES = {"customers": "bronze_customers", "products": "bronze_products", "orders": "bronze_orders"}


def _tagged_datasets(spark: SparkSession, source_dir: str, as_of: dt.date) -> tuple[Refresh, dict[str, DataFrame]]:
    refresh = Refresh(spark, source_dir, as_of=as_of)
    refresh.customers()
    refresh.products()
    refresh.tagged_orders()
    return refresh, refresh.tagged


def run_quality_scorecard(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per dataset: raw rows, rows left after keeping the latest per key, valid and rejected
    rows, and the pass rate."""
    refresh, tagged = _tagged_datasets(spark, source_dir, as_of)
    parts = []
    none = F.lit(None).cast("long")
    for dataset in ("customers", "products", "orders"):
        raw = refresh.source(RAW_TABLES[dataset]).agg(F.count(F.lit(1)).alias("raw_rows"))
        parts.append(raw.select(F.lit(dataset).alias("dataset"), "raw_rows", none.alias("latest_rows"), none.alias("rejected_rows")))
        scored = tagged[dataset].agg(
            F.count(F.lit(1)).alias("latest_rows"),
            F.count_if(F.col(ERROR).isNotNull()).alias("rejected_rows"),
        )
        parts.append(scored.select(F.lit(dataset).alias("dataset"), none.alias("raw_rows"), "latest_rows", "rejected_rows"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    out = stacked.groupBy("dataset").agg(*[F.max(c).alias(c) for c in ("raw_rows", "latest_rows", "rejected_rows")])
    return out.select(
        "dataset",
        F.col("raw_rows").cast("long"),
        F.col("latest_rows").cast("long"),
        (F.col("latest_rows") - F.col("rejected_rows")).cast("long").alias("valid_rows"),
        F.col("rejected_rows").cast("long"),
        ((F.col("latest_rows") - F.col("rejected_rows")) / F.col("latest_rows")).cast("double").alias("pass_rate"),
    )


def run_quarantine_by_reason(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rejected rows per dataset and failure message."""
    _, tagged = _tagged_datasets(spark, source_dir, as_of)
    parts = [
        tagged[d].filter(F.col(ERROR).isNotNull()).groupBy(F.col(ERROR).alias("reason")).agg(F.count(F.lit(1)).cast("long").alias("rejected_rows")).select(F.lit(d).alias("dataset"), "reason", "rejected_rows")
        for d in ("customers", "products", "orders")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def profit_by_segment_as_of_order(orders: DataFrame, customer_dimension: DataFrame) -> DataFrame:
    """Order lines and profit per order year and the customer segment in effect on each order date.

    Lines are first summed per (customer, order date, year), so the range join with the history
    sees one row per customer and day however many lines a customer has.
    """
    daily = orders.groupBy("customer_id", "order_date", "order_year").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.sum(F.col("profit").cast(C.MONEY)).alias("__profit"),
    )
    versions = customer_dimension.select(
        F.col("customer_id").alias("__cid"), "segment", F.col("effective_date").alias("__eff"), F.col("expiry_date").alias("__exp")
    )
    cond = (F.col("customer_id") == F.col("__cid")) & (F.col("__eff") <= F.col("order_date")) & (F.col("__exp") >= F.col("order_date"))
    matched = daily.join(versions, cond, "left")
    picked = C.deduplicate(matched, ["customer_id", "order_date", "order_year"], [{"column": "__eff", "direction": "desc"}])
    return picked.groupBy("order_year", "segment").agg(
        F.sum("__lines").cast("long").alias("lines"),
        F.sum("__profit").cast("double").alias("total_profit"),
    )


def run_profit_by_segment_as_of_order(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    refresh = Refresh(spark, source_dir, as_of=as_of)
    return profit_by_segment_as_of_order(refresh.orders(), refresh.customers())


def run_customer_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension rebuilt by replaying every raw customer delivery in load order."""
    return replays.replay_customers(Refresh(spark, source_dir))


def run_product_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension rebuilt by replaying every raw product delivery in load order."""
    return replays.replay_products(Refresh(spark, source_dir))


def run_orders_upsert_replay(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Curated orders backfilled by replaying every raw order load, in date order, through
    validation and upsert."""
    return replays.replay_orders(Refresh(spark, source_dir, as_of=as_of))


def partition_fingerprints(df: DataFrame, partition_column: str) -> DataFrame:
    """Per partition value: row count and two sums of independent 64-bit row hashes.

    Equal multisets of rows give equal fingerprints; different ones collide with negligible
    probability. The sums are exact decimals, so nothing overflows, and the aggregation combines
    on the map side: a partition of any size costs one row per task.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    # hashes pass over NULLs: say where they are, so a value that moves to another column counts
    cols += [c.isNull() for c in cols]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("salt"), *cols).cast("decimal(38,0)")
    return df.groupBy(partition_column).agg(F.count(F.lit(1)).alias("__n"), F.sum(h1).alias("__h1"), F.sum(h2).alias("__h2"))


def partition_marks(df: DataFrame, partition_column: str) -> dict:
    """The ``partition_fingerprints`` by partition value. Two versions of a table differ as multisets of
    rows in the partitions whose marks differ."""
    return {r[0]: tuple(r)[1:] for r in partition_fingerprints(df, partition_column).collect()}  # one row per partition


def refresh_gold_incrementally(refresh: Refresh, orders: DataFrame) -> list:
    """Upsert ``orders`` into the sales fact and recompute only the gold years that changed.

    The years to compare are those the upsert can touch; within them the old and new sales are diffed, so a year whose rows came back
    identical is left alone. The new sales are compared as written: the upsert runs once. Returns the recomputed years."""
    store = refresh.store
    customers, products = refresh.customers(), refresh.products()
    before = refresh.table("sales")
    touched = C.touched_sales_years(before, orders)
    after = C.build_sales_fact(before, orders, customers, products, refresh.as_of)
    in_touched = C.in_partitions("order_year", touched)
    old = partition_marks(before.filter(in_touched), "order_year")
    with refresh.audit.step(refresh.run_id, "orders", "sales") as rec:
        rec["rows"] = store.replace_partitions("sales", after.filter(in_touched), touched).get["rows"]
    sales = refresh.table("sales")
    new = partition_marks(sales.filter(in_touched), "order_year")
    years = [year for year in old.keys() | new.keys() if old.get(year) != new.get(year)]
    with refresh.audit.step(refresh.run_id, "sales", "gold_profit") as rec:
        recomputed = C.gold_profit(sales.filter(C.in_partitions("order_year", years)))
        rec["rows"] = store.replace_partitions("gold_profit", recomputed, years).get["rows"]
    return years


def run_gold_incremental_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Gold built first from the curated orders as they were, then refreshed after the latest
    order lines are upserted, recomputing only the order years that changed."""
    refresh = Refresh(spark, source_dir, as_of=as_of)
    store = refresh.store
    customers, products = refresh.customers(), refresh.products()
    initial = C.build_sales_fact(None, refresh.source("silver_orders"), customers, products, as_of)
    store.create("sales", C.SALES_SCHEMA, ["order_year"])
    store.replace_partitions("sales", initial)
    store.create("gold_profit", C.GOLD_SCHEMA, ["order_year"])
    store.replace_partitions("gold_profit", C.gold_profit(refresh.table("sales")))
    refresh_gold_incrementally(refresh, refresh.orders())
    return refresh.table("gold_profit")
