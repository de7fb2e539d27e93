"""Checks, profiles and single-operator jobs over the source tables.

Each ``run_*`` function takes a session and the folder of source tables and returns its result.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import parse_day_first
from strata.functions.numbers import double_to_decimal, parse_integer, strict_number
from strata.operators import integrity, profile
from strata.operators.joins import join_current_dimension
from strata.operators.keys import assign_keys
from strata.operators.lint import lint_rules
from strata.operators.quality import ERROR, enforce_freshness, freshness, tag_by_rules
from strata.operators.rules import load_rules
from strata.operators.cleanse import clean_by_rules
from strata.operators.transforms import apply_steps
from strata.plans import curated as C
from strata.session import new_run_dir, source_table
from strata.sinks.tables import TableStore

log = logging.getLogger(__name__)

FRESHNESS_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
SNAPSHOT_DATE = dt.date(2021, 6, 30)


def run_check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids on more than one raw row (NULL ids form one group)."""
    products = source_table(spark, source_dir, "bronze_products")
    return integrity.duplicate_keys(products, "product_id").select("product_id", F.col("rows").cast("long"))


def run_check_conflicting_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids whose raw rows disagree on name, category or subcategory."""
    products = source_table(spark, source_dir, "bronze_products")
    return integrity.conflicting_keys(products, "product_id", ["product_name", "category", "subcategory"], ["names", "categories", "subcategories"])


def run_check_missing_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows whose customer or product id matches no raw customer or product row."""
    orders = source_table(spark, source_dir, "bronze_orders")
    customers = source_table(spark, source_dir, "bronze_customers")
    products = source_table(spark, source_dir, "bronze_products")
    return integrity.missing_references(orders, "customer_id", customers, "customer_id").unionByName(
        integrity.missing_references(orders, "product_id", products, "product_id")
    )


def run_check_freshness(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime = FRESHNESS_AS_OF,
    max_delay_hours: float = 24,
    fail_on_stale_data: bool = False,
) -> DataFrame:
    """Age of each raw table's newest ingestion time against a maximum delay.

    In fail mode a stale table stops the job; in warn mode stale tables are logged."""
    reports = [
        freshness(source_table(spark, source_dir, t), "ingestion_timestamp", as_of, max_delay_hours, name=t)
        for t in ("bronze_orders", "bronze_customers", "bronze_products")
    ]
    report = reports[0].unionByName(reports[1]).unionByName(reports[2])
    enforce_freshness(report, fail_on_stale_data)
    return report


def run_source_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing dataset: files, non-empty files, bytes, and whether a load may start."""
    files = source_table(spark, source_dir, "landing_files")
    return inventory(files)


def inventory(files: DataFrame) -> DataFrame:
    """From a listing (``dataset, size_bytes``): counts, bytes and ``ok``/``fail`` status."""
    out = files.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.count_if(F.col("size_bytes") > 0).cast("long").alias("non_empty_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    )
    return out.withColumn("status", F.when(F.col("non_empty_files") >= 1, F.lit("ok")).otherwise(F.lit("fail")))


def run_bronze_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.load_summary(source_table(spark, source_dir, "bronze_orders"))


def run_approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.column_profile(source_table(spark, source_dir, "bronze_orders"))


def run_approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and approximate distinct customers per order month, from the latest lines."""
    latest = C.latest_orders(source_table(spark, source_dir, "bronze_orders"))
    dated = latest.select(parse_day_first("order_date").alias("d"), "customer_id").filter(F.col("d").isNotNull())
    return dated.groupBy(F.trunc("d", "month").alias("order_month")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.approx_count_distinct("customer_id", profile.SKETCH_RSD).cast("double").alias("approx_customers"),
    )


def run_clean_integer_postal(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = source_table(spark, source_dir, "bronze_customers")
    return customers.select("customer_id", "postal_code", parse_integer("postal_code", "int").alias("postal_code_int"))


def run_strict_cast_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product price text as double, failing the job on the first malformed value."""
    products = source_table(spark, source_dir, "bronze_products")
    return products.select("product_id", strict_number("price_per_product", "price_per_product is not a number").alias("price"))


def run_round_order_money(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = source_table(spark, source_dir, "bronze_orders")
    return orders.select("row_id", double_to_decimal("price", 18, 2).alias("price"), double_to_decimal("profit", 18, 2).alias("profit"))


# Column steps applied to raw order rows by the transform-chain job.
ORDER_STEPS = [
    {"type": "rename", "source_column": "order_id", "target_column": "order_ref"},
    {"type": "rename", "source_column": "coupon_code", "target_column": "coupon"},
    {"type": "expression", "target_column": "line_value", "expression": "quantity * price"},
    {"type": "try_cast", "target_column": "quantity", "datatype": "int"},
    {"type": "cast", "target_column": "row_id", "datatype": "string"},
    {"type": "literal", "target_column": "source_system", "value": "orders-feed"},
    {"type": "round", "target_column": "profit", "scale": 2},
    {"type": "alias", "source_column": "customer_id", "alias": "customer_key"},
    {"type": "drop", "columns": ["run_id", "sales_channel"]},
    {"type": "select", "columns": ["row_id", "order_ref", "customer_id", "customer_key", "quantity", "line_value", "profit", "source_system", "load_date"]},
]


def run_transform_chain_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return apply_steps(source_table(spark, source_dir, "bronze_orders"), ORDER_STEPS)


def run_join_current_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = source_table(spark, source_dir, "silver_orders")
    dim = source_table(spark, source_dir, "silver_dim_customer")
    return join_current_dimension(orders, dim, "customer_id").select("f.order_key", "f.customer_id", "d.customer_name", "d.segment")


def run_orders_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = source_table(spark, source_dir, "silver_orders")
    dim = source_table(spark, source_dir, "silver_dim_customer")
    return integrity.rows_without_match(orders, "customer_id", dim, "customer_id").select("order_key", "customer_id", "order_year")


def run_customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = source_table(spark, source_dir, "silver_orders")
    dim = source_table(spark, source_dir, "silver_dim_customer")
    current = C.current_versions(dim, "customer_id").select("customer_id", "customer_name")
    ordered = orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return current.join(ordered, "customer_id", "left_anti")


def reconcile(source: DataFrame, target: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Status per key on either side: 'new', 'only_target', 'unchanged' (some target row equals
    the source on ``compare``, NULL equal to NULL) or 'changed'.

    Both sides are unioned and aggregated twice on keys that start with ``key``, after one
    repartition by ``key``: no join, and no key is ever paired with itself.
    """
    s = source.filter(F.col(key).isNotNull()).select(key, *compare, F.lit(1).alias("__s"), F.lit(0).alias("__t"))
    t = target.filter(F.col(key).isNotNull()).select(key, *compare, F.lit(0).alias("__s"), F.lit(1).alias("__t"))
    both = s.unionByName(t).repartition(key)
    per_value = both.groupBy(key, *compare).agg(F.max("__s").alias("__s"), F.max("__t").alias("__t"))
    per_key = per_value.groupBy(key).agg(
        F.max("__s").alias("__s"),
        F.max("__t").alias("__t"),
        F.max(F.col("__s") * F.col("__t")).alias("__same"),
    )
    status = (
        F.when(F.col("__t") == 0, F.lit("new"))
        .when(F.col("__s") == 0, F.lit("only_target"))
        .when(F.col("__same") == 1, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return per_key.select(key, status.alias("status"))


def run_reconcile_orders_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = C.latest_orders(source_table(spark, source_dir, "bronze_orders"))
    target = source_table(spark, source_dir, "silver_orders")
    cols = ["customer_id", "product_id", "quantity", "discount"]
    src = latest.select("row_id", "customer_id", "product_id", F.col("quantity").cast("long").alias("quantity"), F.col("discount").cast("double").alias("discount"))
    tgt = target.select("row_id", "customer_id", "product_id", F.col("quantity").cast("long").alias("quantity"), F.col("discount").cast("double").alias("discount"))
    return reconcile(src, tgt, "row_id", cols)


def run_customer_snapshot_as_of(spark: SparkSession, source_dir: str, on: dt.date = SNAPSHOT_DATE) -> DataFrame:
    dim = source_table(spark, source_dir, "silver_dim_customer")
    snap = integrity.version_in_effect(dim, "customer_id", on)
    return snap.select("customer_id", "customer_name", "segment", "country", "region", "state", "city", "postal_code", "effective_date")


def run_check_history_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.history_problems(source_table(spark, source_dir, "silver_dim_customer"), "customer_id")


def run_assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stable key for every order line id in the raw or curated tables."""
    bronze = source_table(spark, source_dir, "bronze_orders")
    silver = source_table(spark, source_dir, "silver_orders")
    ids = bronze.select("row_id").unionByName(silver.select("row_id")).filter(F.col("row_id").isNotNull()).distinct()
    return assign_keys(ids, silver.select("row_id", "order_key"), ["row_id"], "order_key").select("row_id", "order_key")


def run_lint_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return lint_rules(source_table(spark, source_dir, "quality_rules"))


def run_clean_by_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers cleansed in place by the customer rule set of the rule table."""
    rules = load_rules(source_table(spark, source_dir, "quality_rules"), rule_set="customers")
    customers = source_table(spark, source_dir, "bronze_customers").withColumnRenamed("name", "customer_name")
    return clean_by_rules(customers, rules)


def run_validate_by_rules(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every raw product row tagged by the product quarantine rules of the rule table; rejects
    are appended to a quarantine table."""
    rules = load_rules(source_table(spark, source_dir, "quality_rules"), rule_set="products")
    rows = C.product_rows(source_table(spark, source_dir, "bronze_products"))
    store = store or TableStore(spark, new_run_dir(spark, "validate"))
    store.create_from("product_rows_tagged", tag_by_rules(rows, rules, stage=store.stage))
    tagged = store.read("product_rows_tagged")
    if not store.exists("product_quarantine"):
        store.create("product_quarantine", tagged.schema)
    store.append("product_quarantine", tagged.filter(F.col(ERROR).isNotNull()))
    return tagged


LATE_DAYS = 30


def order_date_anomalies(orders: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per load date of raw order rows: lines, unreadable order dates, late lines (ordered at
    least ``late_days`` before the load), lines ordered after the load, and lines shipped before
    they were ordered. One aggregation, combined on the map side."""
    od, sd = parse_day_first("order_date"), parse_day_first("ship_date")
    return orders.groupBy("load_date").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(od.isNull()).cast("long").alias("unreadable_order_dates"),
        F.count_if(od <= F.date_sub(F.col("load_date"), late_days)).cast("long").alias("late_lines"),
        F.count_if(od > F.col("load_date")).cast("long").alias("future_orders"),
        F.count_if(sd < od).cast("long").alias("ship_before_order"),
    )


def run_order_date_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date problems of raw order deliveries per load date, for load monitoring."""
    return order_date_anomalies(source_table(spark, source_dir, "bronze_orders"))


def run_customer_version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer version changed relative to the one before it, attribute by attribute."""
    dim = source_table(spark, source_dir, "silver_dim_customer")
    return integrity.version_changes(dim, "customer_id", C.CUSTOMER_CHANGE_COLUMNS)
