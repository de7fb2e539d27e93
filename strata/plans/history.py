"""Type-2 histories derived from raw deliveries as one set-based job.

A type-2 merge per load date only ever compares a key's new row with its current version, so the
final history is the sequence of a key's valid daily rows with consecutive duplicates removed: a window
over each key's deliveries (at most one row per key and load date, so the window stays small however
much a key is delivered) yields every version, its start and its end. ``strata.plans.replays`` applies
deliveries in steps that are committed one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.merge import OPEN_END
from strata.operators.quality import ERROR
from strata.plans import curated as C

STEP = "load_date"


def versions_from_deliveries(rows: DataFrame, key: str, tracked: Sequence[str], step: str = STEP) -> DataFrame:
    """Type-2 versions from one valid row per (key, step): a version starts at the first step and
    wherever a tracked column differs from the previous step's row (NULL equal to NULL); it ends
    the day before the next version starts, and the last one is current and open-ended."""
    w = Window.partitionBy(key).orderBy(F.col(step).asc())
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = rows.withColumn("__first", F.lag(step).over(w).isNull()).withColumn("__same", same)
    changes = starts.filter(F.col("__first") | ~F.col("__same"))
    nxt = F.lead(step).over(Window.partitionBy(key).orderBy(F.col(step).asc()))
    return changes.select(
        key,
        *tracked,
        F.col(step).cast("date").alias("effective_date"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END).cast("date")).alias("expiry_date"),
        nxt.isNull().alias("current_flag"),
    )


def customer_history(bronze_customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customer dimension rebuilt from every delivery, rejects of every step)."""
    tagged = C.customer_candidates(bronze_customers, scope=[STEP])
    valid = tagged.filter(F.col(ERROR).isNull()).filter(F.col("customer_id").isNotNull())
    dim = versions_from_deliveries(valid, "customer_id", C.CUSTOMER_CHANGE_COLUMNS)
    return dim.select(*C.DIM_CUSTOMER_SCHEMA.fieldNames()), tagged.filter(F.col(ERROR).isNotNull())


def product_history(bronze_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(product dimension rebuilt from every delivery, rejects of every step). A product rejected
    on a date keeps its earlier versions."""
    tagged = C.product_candidates(bronze_products, scope=[STEP])
    valid = tagged.filter(F.col(ERROR).isNull()).filter(F.col("product_id").isNotNull())
    dim = versions_from_deliveries(valid, "product_id", C.PRODUCT_CHANGE_COLUMNS)
    return dim.select(*C.DIM_PRODUCT_SCHEMA.fieldNames()), tagged.filter(F.col(ERROR).isNotNull())
