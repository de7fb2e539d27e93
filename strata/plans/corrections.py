"""Corrections after the fact: late, wrong and quarantined deliveries, and damaged histories.

Each job changes only what the correction touches, writes through a ``Refresh`` (so every write is
audited), and changes nothing when it is run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedup import deduplicate
from strata.operators.joins import broadcast_if_small
from strata.operators.keys import assign_keys
from strata.operators.quality import ERROR, tag_by_rules
from strata.plans import curated as C
from strata.plans.history import customer_history, versions_from_deliveries
from strata.plans.layers import WITHDRAWN, WITHDRAWN_SCHEMA, Refresh

# --- customer history --------------------------------------------------------------------------


def repair_history(dimension: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """A sound type-2 history from a damaged one.

    Versions that end before they start go, unless a key has no others. Of several versions with one
    start, the current one stays, else the one that ends last. A version equal to the one before it
    is merged into that one. Each version then ends the day before the next starts; the last is
    open-ended and alone current.
    """
    flagged = dimension.withColumn("__sound", F.coalesce(F.col("expiry_date") >= F.col("effective_date"), F.lit(True)))
    flagged = flagged.withColumn("__current", F.coalesce("current_flag", F.lit(False)))
    order = [{"column": c, "direction": "desc"} for c in ("__sound", "__current", "expiry_date")]
    # one row per key and start date from here on, however often rows repeat
    starts = deduplicate(flagged, [key, "effective_date"], order)
    any_sound = F.max("__sound").over(Window.partitionBy(key))
    kept = starts.withColumn("__any", any_sound).filter(F.col("__sound") | ~F.col("__any"))
    return versions_from_deliveries(kept, key, tracked, step="effective_date").select(*dimension.columns)


def run_repair_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated customer dimension, repaired and written back in one commit."""
    refresh = Refresh(spark, source_dir)
    dimension = refresh.source("silver_dim_customer").select(*C.DIM_CUSTOMER_SCHEMA.names)
    repaired = repair_history(dimension, "customer_id", C.CUSTOMER_CHANGE_COLUMNS)
    return refresh.write_table("dim_customer", repaired, "silver_dim_customer")


def merge_late_customers(refresh: Refresh, late: DataFrame, table: str = "dim_customer_history") -> DataFrame:
    """Work ``late`` raw customer rows into the replayed history ``table`` at their own load dates.

    The raw customer table already holds the late rows. Only their customers' versions are derived
    anew, from all deliveries of these customers; all other versions stay as they are.
    """
    late_customers = late.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    rejected = C.customer_candidates(late, scope=["load_date"]).filter(F.col(ERROR).isNotNull())
    refresh.append_rows("customer_quarantine", rejected, "bronze_customers")
    redone, _ = customer_history(refresh.source("bronze_customers").join(late_customers, "customer_id", "left_semi"))
    untouched = refresh.store.read(table).join(late_customers, "customer_id", "left_anti")
    return refresh.write_table(table, untouched.unionByName(redone), "bronze_customers")


# --- quarantined orders ------------------------------------------------------------------------


def release_quarantined_orders(refresh: Refresh, table: str = "order_quarantine") -> DataFrame:
    """Check the quarantined order lines again and release those that now pass.

    A line that a later delivery replaced is 'superseded'; others are 'released' into the curated
    orders or 'kept' with their present error. Curated orders are written before the quarantine, and
    writing a line twice changes nothing, so a stop in between is mended by the next run. Returns
    row_id, first_error, error_now and outcome of every line that was in quarantine.
    """
    references = {"silver_dim_product": refresh.products(), "silver_dim_customer": refresh.customers()}
    held = refresh.store.read(table).withColumnRenamed(ERROR, "first_error")
    newest = refresh.source("bronze_orders").filter(F.col("row_id").isNotNull()).groupBy("row_id").agg(F.max("ingestion_timestamp").alias("__newest"))
    checked = tag_by_rules(held, refresh.rules["orders"], references).join(newest, "row_id", "left")
    outcome = (
        F.when(F.col("__newest") > F.col("ingestion_timestamp"), "superseded").when(F.col(ERROR).isNull(), "released").otherwise("kept")
    )
    checked = refresh.stage("release", checked.withColumn("outcome", outcome).drop("__newest"))
    released = checked.filter("outcome = 'released'").drop(ERROR, "first_error", "outcome")
    refresh.upsert_orders(released, released.count(), source=table, repeat_keyless=False)
    kept = checked.filter("outcome = 'kept'").drop("first_error", "outcome")
    refresh.write_table(table, kept, table, partition_by=refresh.store.partition_columns(table))
    return checked.select("row_id", "first_error", F.col(ERROR).alias("error_now"), "outcome")


# --- withdrawn deliveries ----------------------------------------------------------------------


def _mark_lines(df: DataFrame, lines: DataFrame, wrong: Column) -> DataFrame:
    """``df`` with ``__line``: whether the row's row_id is among ``lines``, the row_ids of all ``wrong`` rows.

    Only rows that are not ``wrong`` themselves have to be looked up. As few lines have such rows, their
    ids are found first, and the whole rows then stay where they are.
    """
    ids = df.filter(~wrong).select("row_id").distinct()
    again = ids.alias("d").join(lines.alias("l"), F.col("d.row_id").eqNullSafe(F.col("l.row_id")), "left_semi")
    again = broadcast_if_small(again.select(F.col("row_id").alias("__again"), F.lit(True).alias("__hit")))
    marked = df.join(again, df["row_id"].eqNullSafe(again["__again"]), "left")
    return marked.withColumn("__line", wrong | F.col("__hit").isNotNull()).drop("__again", "__hit")


def _line_contents(before: DataFrame, curated: DataFrame, valid: DataFrame, keys: DataFrame) -> DataFrame:
    """Order lines from their previous ``curated`` rows and ``valid`` deliveries, which win; each line
    keeps the order_key that it has in ``before``, its present rows. ``keys`` has all order_keys in use."""
    names = C.ORDERS_SCHEMA.names
    known = before.filter(F.col("row_id").isNotNull()).groupBy("row_id").agg(F.min("order_key").alias("__key"), F.collect_set("order_key").alias("__keys"))
    rest = curated.select(*names).join(valid.select("row_id"), "row_id", "left_anti").join(known, "row_id", "left")
    keyless = rest.filter(F.col("row_id").isNull())
    keyed = rest.filter(F.col("row_id").isNotNull())
    first = F.row_number().over(Window.partitionBy("row_id").orderBy("order_key")) == 1
    lost = first & F.col("__key").isNotNull() & ~F.array_contains("__keys", F.col("order_key"))
    keyed = keyed.withColumn("order_key", F.when(lost, F.col("__key")).otherwise(F.col("order_key")))
    # keys of previous curated rows may come back: new keys lie above them, too
    used = keys.select("row_id", "order_key").unionByName(curated.select(F.lit(None).cast("long").alias("row_id"), "order_key"))
    delivered = assign_keys(C.curated_orders(valid), used, ["row_id"], "order_key")
    return keyed.select(*names).unionByName(keyless.select(*names)).unionByName(delivered.select(*names))


def withdraw_order_deliveries(refresh: Refresh, first: dt.date, last: dt.date) -> DataFrame:
    """Take the order deliveries loaded from ``first`` to ``last`` out of the curated orders.

    Their lines fall back to the latest remaining delivery if it is valid, else to the previous
    curated row, or go. Only years that lose or change a line are rewritten. The withdrawal is
    recorded last, and refreshes of this store pass over the deliveries from then on.
    """
    before = refresh.orders()
    wrong = F.coalesce(F.col("load_date").between(F.lit(first), F.lit(last)), F.lit(False))
    deliveries, curated = refresh.source("bronze_orders"), refresh.source("silver_orders")
    lines = deliveries.filter(wrong).select("row_id").union(curated.filter(wrong).select("row_id")).distinct()

    def left(df: DataFrame) -> DataFrame:
        return _mark_lines(df, lines, wrong).filter(F.col("__line") & ~wrong).drop("__line")

    latest = C.latest_orders(left(deliveries))
    valid = C.tag_orders(latest, refresh.products(), refresh.customers(), refresh.rules["orders"]).filter(F.col(ERROR).isNull()).drop(ERROR)
    valid = refresh.stage("fallback_orders", valid)
    marked = _mark_lines(before, lines, wrong)
    present = refresh.stage("withdrawn_lines", marked.filter("__line").select(*C.ORDERS_SCHEMA.names))
    contents = refresh.stage("withdrawal", _line_contents(present, left(curated), valid, before))

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.select("order_key", F.struct(*C.ORDERS_SCHEMA.names).alias(name))

    both = rows(present, "old").join(rows(contents, "new"), "order_key", "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    gone = F.col("new").isNull()
    found = both.agg(F.count_if(~gone).alias("changed"), F.count_if(gone).alias("removed"), F.collect_set("old.order_year").alias("a"), F.collect_set("new.order_year").alias("b")).first()
    years = sorted({*found["a"], *found["b"]})
    with refresh.audit.step(refresh.run_id, "withdrawn deliveries: removed lines", "orders") as removed:
        with refresh.audit.step(refresh.run_id, "withdrawn deliveries: changed lines", "orders") as changed:
            if years:
                after = marked.filter("NOT __line").select(*C.ORDERS_SCHEMA.names).unionByName(contents.select(*C.ORDERS_SCHEMA.names))
                refresh.store.replace_partitions("orders", after.filter(C.in_partitions("order_year", years)), years)
            changed["rows"] = found["changed"]
        removed["rows"] = found["removed"]
    refresh.store.create(WITHDRAWN, WITHDRAWN_SCHEMA)
    refresh.store.append(WITHDRAWN, refresh.spark.createDataFrame([(first, last)], WITHDRAWN_SCHEMA))
    return refresh.table("orders")


def run_withdraw_order_deliveries(
    spark: SparkSession, source_dir: str, first: dt.date = dt.date(2026, 11, 1), last: dt.date = dt.date(2026, 11, 30)
) -> DataFrame:
    """The refreshed curated orders after the deliveries of a period were withdrawn."""
    return withdraw_order_deliveries(Refresh(spark, source_dir), first, last)
