"""Raw-to-curated refreshes as DataFrame functions.

Each function takes raw rows (and the current curated table where there is one) and returns the
new contents, plus the rejected rows with ``_dq_error``. Writing is left to ``strata.plans.layers``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from strata.functions.dates import calendar_columns
from strata.functions.numbers import parse_number, sales_amount
from strata.operators.cleanse import clean_by_rules
from strata.operators.dedup import deduplicate, latest_per_key
from strata.operators.joins import broadcast_if_small
from strata.operators.keys import max_key, number_in_place
from strata.operators.merge import OPEN_END, affected_partitions, in_partitions, scd2_merge, upsert
from strata.operators.quality import ERROR, split_valid, tag_by_rules
from strata.plans.rulesets import CUSTOMER_RULES, ORDER_RULES, PRODUCT_RULES

CUSTOMER_CHANGE_COLUMNS = ["customer_name", "segment", "country", "region", "state", "city", "postal_code"]
PRODUCT_CHANGE_COLUMNS = ["product_name", "category", "sub_category", "standard_price"]

VALIDITY = [
    StructField("effective_date", DateType()),
    StructField("expiry_date", DateType()),
    StructField("current_flag", BooleanType()),
]
DIM_CUSTOMER_SCHEMA = StructType([StructField(c, StringType()) for c in ["customer_id", *CUSTOMER_CHANGE_COLUMNS]] + VALIDITY)
DIM_PRODUCT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ["product_id", "category", "sub_category", "product_name"]]
    + [StructField("standard_price", DoubleType())]
    + VALIDITY
)
ORDERS_SCHEMA = StructType(
    [
        StructField("order_key", LongType()),
        StructField("order_id", StringType()),
        StructField("row_id", LongType()),
        StructField("order_date", DateType()),
        StructField("order_year", IntegerType()),
        StructField("order_month", IntegerType()),
        StructField("order_quarter", IntegerType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DecimalType(18, 2)),
        StructField("discount", DoubleType()),
        StructField("profit", DecimalType(18, 2)),
        StructField("ship_date", DateType()),
        StructField("ship_mode", StringType()),
        StructField("load_date", DateType()),
        StructField("ingestion_timestamp", TimestampType()),
    ]
)
SALES_SCHEMA = StructType(
    [
        StructField("sales_key", LongType()),
        StructField("order_id", StringType()),
        StructField("row_id", LongType()),
        StructField("order_date", DateType()),
        StructField("order_year", IntegerType()),
        StructField("order_month", IntegerType()),
        StructField("order_quarter", IntegerType()),
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
        StructField("product_name", StringType()),
        StructField("quantity", IntegerType()),
        StructField("sales_amount", DoubleType()),
        StructField("discount", DoubleType()),
        StructField("profit", DoubleType()),
        StructField("load_date", DateType()),
        StructField("effective_date", DateType()),
        StructField("expiry_date", DateType()),
        StructField("is_active", BooleanType()),
    ]
)
GOLD_SCHEMA = StructType(
    [
        StructField("order_year", IntegerType()),
        StructField("product_category", StringType()),
        StructField("product_sub_category", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("total_profit", DoubleType()),
    ]
)


def empty(spark, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# --- customers ---------------------------------------------------------------------------------


def customer_candidates(bronze_customers: DataFrame, rules=CUSTOMER_RULES, scope=(), stage=None) -> DataFrame:
    """Latest raw row per customer_id (NULLs one group), name cleansed into customer_name, tagged
    with ``_dq_error`` by the quarantine rules. With ``scope`` (e.g. ``["load_date"]``), each
    batch of rows is deduplicated and checked on its own. ``stage`` is that of ``tag_by_rules``."""
    latest = latest_per_key(bronze_customers, [*scope, "customer_id"]).withColumnRenamed("name", "customer_name")
    return tag_by_rules(clean_by_rules(latest, rules), rules, scope=scope, stage=stage)


def refine_customer_history(bronze_customers: DataFrame, dimension: DataFrame, as_of: dt.date, rules=CUSTOMER_RULES) -> tuple[DataFrame, DataFrame]:
    """(new type-2 customer dimension, rejected rows). Personal data never reaches the dimension."""
    valid, rejected = split_valid(customer_candidates(bronze_customers, rules))
    source = valid.select("customer_id", *CUSTOMER_CHANGE_COLUMNS)
    return scd2_merge(dimension, source, ["customer_id"], CUSTOMER_CHANGE_COLUMNS, as_of), rejected


def refine_customer_snapshot(bronze_customers: DataFrame, as_of: dt.date, rules=CUSTOMER_RULES) -> tuple[DataFrame, DataFrame]:
    """(current snapshot with one open version per valid customer, rejected rows)."""
    valid, rejected = split_valid(customer_candidates(bronze_customers, rules))
    snapshot = valid.select(
        "customer_id",
        *CUSTOMER_CHANGE_COLUMNS,
        F.lit(as_of).cast("date").alias("effective_date"),
        F.lit(OPEN_END).cast("date").alias("expiry_date"),
        F.lit(True).alias("current_flag"),
    )
    return snapshot, rejected


# --- products ----------------------------------------------------------------------------------


def product_rows(bronze_products: DataFrame) -> DataFrame:
    """Raw product rows in dimension naming, with the price text read as a number."""
    cols = []
    for c in bronze_products.columns:
        if c == "subcategory":
            cols.append(F.col(c).alias("sub_category"))
        elif c == "price_per_product":
            cols.append(parse_number(c).alias("standard_price"))
        else:
            cols.append(F.col(c))
    return bronze_products.select(*cols)


def product_candidates(bronze_products: DataFrame, rules=PRODUCT_RULES, scope=(), stage=None) -> DataFrame:
    latest = latest_per_key(bronze_products, [*scope, "product_id"])
    return tag_by_rules(clean_by_rules(product_rows(latest), rules), rules, scope=scope, stage=stage)


def refine_product_history(bronze_products: DataFrame, dimension: DataFrame, as_of: dt.date, rules=PRODUCT_RULES) -> tuple[DataFrame, DataFrame]:
    """(new type-2 product dimension, rejected rows)."""
    valid, rejected = split_valid(product_candidates(bronze_products, rules))
    source = valid.select("product_id", *PRODUCT_CHANGE_COLUMNS)
    return scd2_merge(dimension, source, ["product_id"], PRODUCT_CHANGE_COLUMNS, as_of), rejected


# --- orders ------------------------------------------------------------------------------------


def latest_orders(bronze_orders: DataFrame) -> DataFrame:
    """The latest delivery of each order line; NULL row_id rows form one group."""
    return latest_per_key(bronze_orders, ["row_id"])


def tag_orders(orders: DataFrame, product_dimension: DataFrame, customer_dimension: DataFrame, rules=ORDER_RULES, stage=None, among=None) -> DataFrame:
    """Cleansed order rows, each with its first failed rule in ``_dq_error``. ``among`` is the raw table
    that they were taken from."""
    references = {"silver_dim_product": product_dimension, "silver_dim_customer": customer_dimension}
    among = among if among is None else clean_by_rules(among, rules)
    return tag_by_rules(clean_by_rules(orders, rules), rules, references, stage=stage, among=among)


VALID = "__valid"


def pick_latest(tagged: DataFrame, keys) -> DataFrame:
    """Per key, the row with the greatest ingestion_timestamp; among rows tied on it, a valid one
    is preferred, then the tie is broken by the other columns."""
    flagged = tagged.withColumn(VALID, F.col(ERROR).isNull())
    order = [{"column": "ingestion_timestamp", "direction": "desc"}, {"column": VALID, "direction": "desc"}]
    return deduplicate(flagged, list(keys), order).drop(VALID)


def curated_orders(valid: DataFrame, with_key: bool = False) -> DataFrame:
    """Valid order rows in the curated table's shape (without ``order_key``, unless ``with_key``)."""
    shaped = valid.withColumns(calendar_columns("order_date")).withColumn("quantity", F.col("quantity").try_cast("int"))
    return shaped.select(*[f.name for f in ORDERS_SCHEMA.fields if with_key or f.name != "order_key"])


def refine_orders(target: DataFrame, valid: DataFrame, buckets: int | None = None) -> DataFrame:
    """New curated order contents: valid rows upserted by row_id with stable surrogate keys."""
    return upsert_curated(target, curated_orders(valid), buckets)


def upsert_curated(target: DataFrame, rows: DataFrame, buckets: int | None = None) -> DataFrame:
    """``target`` with ``rows`` of ``curated_orders`` upserted by row_id."""
    return upsert(target.select(*[f.name for f in ORDERS_SCHEMA.fields]), rows, ["row_id"], key_column="order_key", buckets=buckets)


KNOWN_KEY = "__known_order_key"


def with_known_keys(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``latest_orders`` with the smallest order_key that ``current`` has for their row_id. They
    already lie by row_id, so only the keys move."""
    known = current.filter(F.col("row_id").isNotNull()).groupBy("row_id").agg(F.min("order_key").alias(KNOWN_KEY))
    return latest.join(known, "row_id", "left").select(*latest.columns, KNOWN_KEY)


def upsert_with_known_keys(target: DataFrame, valid: DataFrame) -> DataFrame:
    """As ``refine_orders``, for valid rows of ``with_known_keys``: they are numbered where they are, without
    an exchange. New keys depend on how the rows lie, so write the result once and read the keys from there."""
    replaced = valid.filter(F.col(KNOWN_KEY).isNotNull()).select("row_id")
    fresh = F.monotonically_increasing_id() + F.lit(max_key(target, "order_key") + 1)
    keyed = valid.withColumn("order_key", F.coalesce(F.col(KNOWN_KEY), fresh))
    columns = ORDERS_SCHEMA.fieldNames()
    return target.join(replaced, "row_id", "left_anti").select(*columns).unionByName(curated_orders(keyed, with_key=True).select(*columns))


def without_known_keyless(rows: DataFrame, current: DataFrame) -> DataFrame:
    """``rows`` less those without row_id that ``current`` already holds in full: such rows never
    match on upsert, so a repeated one would be inserted again."""
    keyless = rows.filter(F.col("row_id").isNull())
    present = current.filter(F.col("row_id").isNull()).select(*rows.columns)
    same = reduce(and_, [keyless[c].eqNullSafe(present[c]) for c in rows.columns])
    return rows.filter(F.col("row_id").isNotNull()).unionByName(keyless.join(present, same, "left_anti"))


# --- sales -------------------------------------------------------------------------------------


def current_versions(dimension: DataFrame, key: str) -> DataFrame:
    """One current row per key: the one with the latest effective_date (ties broken by the
    other columns, deterministically)."""
    current = dimension.filter(F.col("current_flag") == F.lit(True))
    return deduplicate(current, [key], [{"column": "effective_date", "direction": "desc"}])


def sales_rows(orders: DataFrame, customer_dimension: DataFrame, product_dimension: DataFrame, as_of: dt.date) -> DataFrame:
    """Order lines enriched with the current customer and product versions; unmatched orders
    are kept with NULL attributes."""
    customers = current_versions(customer_dimension, "customer_id").select("customer_id", "customer_name")
    products = current_versions(product_dimension, "product_id").select(
        "product_id", "category", F.col("sub_category").alias("subcategory"), "product_name"
    )
    enriched = orders.join(broadcast_if_small(customers), "customer_id", "left").join(broadcast_if_small(products), "product_id", "left")
    amount = sales_amount("quantity", "price", "discount")
    return enriched.select(
        "order_id",
        "row_id",
        "order_date",
        "order_year",
        "order_month",
        "order_quarter",
        "customer_id",
        "customer_name",
        "product_id",
        "category",
        "subcategory",
        "product_name",
        F.col("quantity").cast("int").alias("quantity"),
        amount.alias("sales_amount"),
        F.col("discount").cast("double").alias("discount"),
        F.col("profit").cast("double").alias("profit"),
        F.lit(as_of).cast("date").alias("load_date"),
        F.lit(as_of).cast("date").alias("effective_date"),
        F.lit(OPEN_END).cast("date").alias("expiry_date"),
        F.lit(True).alias("is_active"),
    )


def build_sales_fact(existing_sales: DataFrame | None, orders: DataFrame, customer_dimension: DataFrame, product_dimension: DataFrame, as_of: dt.date, buckets: int | None = None) -> DataFrame:
    """New sales fact contents: enriched order lines upserted by row_id, keyed by sales_key.

    ``orders`` is the whole curated order table, so its lines without a row_id replace all such
    lines of the fact: no key tells them apart, and adding them would repeat them on every refresh.
    Without a fact so far (``None``), the lines are numbered where they are, without an exchange.
    """
    rows = sales_rows(orders, customer_dimension, product_dimension, as_of)
    if existing_sales is None:
        return number_in_place(rows, "sales_key").select(*SALES_SCHEMA.names)
    keyed = existing_sales.filter(F.col("row_id").isNotNull())
    return upsert(keyed.select(*[f.name for f in SALES_SCHEMA.fields]), rows, ["row_id"], key_column="sales_key", buckets=buckets)


def touched_sales_years(existing_sales: DataFrame, orders: DataFrame) -> list:
    """Order years that ``build_sales_fact`` can change: those of the incoming lines, of the lines
    they replace, and of the fact's lines without a row_id."""
    years = set(affected_partitions(existing_sales, orders, ["row_id"], "order_year"))
    keyless = existing_sales.filter(F.col("row_id").isNull()).select("order_year").distinct()
    return list(years | {r[0] for r in keyless.collect()})


# --- gold and reports --------------------------------------------------------------------------

MONEY = DecimalType(38, 2)


def exact_sum(column: str) -> F.Column:
    """Sum of a two-place money column, added exactly in decimals and returned as a double."""
    return F.sum(F.col(column).cast(MONEY)).cast("double")


def gold_profit(sales: DataFrame) -> DataFrame:
    """Total profit of active sales by year, category, subcategory and customer."""
    return (
        sales.filter(F.col("is_active") == F.lit(True))
        .groupBy(
            "order_year",
            F.col("category").alias("product_category"),
            F.col("subcategory").alias("product_sub_category"),
            "customer_id",
            "customer_name",
        )
        .agg(exact_sum("profit").alias("total_profit"))
    )


def profit_by_year(gold: DataFrame) -> DataFrame:
    return gold.groupBy("order_year").agg(exact_sum("total_profit").alias("total_profit")).orderBy(F.col("order_year").asc_nulls_first())


def profit_by_customer(gold: DataFrame) -> DataFrame:
    return gold.groupBy("customer_id", "customer_name").agg(exact_sum("total_profit").alias("total_profit")).orderBy(F.col("total_profit").desc_nulls_last())


def profit_by_customer_year(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy("customer_id", "customer_name", "order_year")
        .agg(exact_sum("total_profit").alias("total_profit"))
        .orderBy(F.col("customer_name").asc_nulls_first(), F.col("order_year").asc_nulls_first())
    )


def profit_by_year_category(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy("order_year", "product_category")
        .agg(exact_sum("total_profit").alias("total_profit"))
        .orderBy(F.col("order_year").asc_nulls_first(), F.col("product_category").asc_nulls_first())
    )


__all__ = [name for name in dir() if not name.startswith("_")]
