"""Where reported profit comes from, and how later deliveries restated it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.quality import ERROR
from strata.plans import curated as C
from strata.plans.layers import Refresh


def profit_by_file(valid: DataFrame, curated: DataFrame) -> DataFrame:
    """Order lines and profit per (source_file_name, order_year), from the ``valid`` latest deliveries
    and the previous ``curated`` rows that none of them replaces (no file)."""
    delivered = valid.select("source_file_name", F.year("order_date").alias("order_year"), "profit")
    kept = curated.join(valid.select("row_id"), "row_id", "left_anti").select(F.lit(None).cast("string").alias("source_file_name"), "order_year", "profit")
    return delivered.unionByName(kept).groupBy("source_file_name", "order_year").agg(F.count(F.lit(1)).alias("lines"), C.exact_sum("profit").alias("total_profit"))


def run_trace_profit_to_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and profit per order year that rest on each delivered order file."""
    refresh = Refresh(spark, source_dir)
    valid = refresh.tagged_orders().filter(F.col(ERROR).isNull()).drop(ERROR)
    return profit_by_file(valid, refresh.source("silver_orders"))


def profit_as_known(tagged: DataFrame) -> DataFrame:
    """Each order year's lines and profit as they stood at the end of every load month.

    Per line and load month only the winning delivery is kept, so a line that is delivered very often
    costs one row per month. A line then counts by its changes: where a later month has a better
    delivery, the old values go and the new ones come. Sums over the months give what was known.
    """
    month = F.trunc("load_date", "month").alias("known_month")
    months = tagged.select(month).filter("known_month is not null").distinct()
    # the greatest is the latest delivery, then the one with the lowest profit, then any
    version = F.struct("ingestion_timestamp", F.col("profit").isNotNull().alias("has_profit"), (-F.col("profit")).alias("loss"), F.year("order_date").alias("order_year"))
    valid = tagged.filter(F.col(ERROR).isNull() & F.col("load_date").isNotNull())
    monthly = valid.groupBy("row_id", month).agg(F.max(version).alias("v"))
    so_far = Window.partitionBy("row_id").orderBy("known_month")
    known = monthly.withColumn("new", F.max("v").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    known = known.withColumn("old", F.lag("new").over(so_far)).filter(~F.col("new").eqNullSafe(F.col("old")))

    def change(version: str, sign: int) -> DataFrame:
        profit = (F.lit(-sign) * F.col(f"{version}.loss")).cast(C.MONEY)
        return known.filter(F.col(version).isNotNull()).select(
            "known_month", F.col(f"{version}.order_year").alias("order_year"), F.lit(sign).alias("lines"),
            F.when(F.col(f"{version}.has_profit"), sign).otherwise(0).alias("profits"), profit.alias("profit"),
        )

    sums = [F.sum(c).alias(c) for c in ("lines", "profits", "profit")]
    changes = change("new", 1).unionByName(change("old", -1)).groupBy("known_month", "order_year").agg(*sums)
    # from here on there is one row per month and year at most
    by_year = Window.partitionBy("order_year").orderBy("known_month")
    up_to = by_year.rowsBetween(Window.unboundedPreceding, 0)
    last = months.agg(F.max("known_month")).first()[0]
    state = changes.select("order_year", "known_month", F.lead("known_month").over(by_year).alias("next"), *[F.sum(c).over(up_to).alias(c) for c in ("lines", "profits", "profit")])
    until = F.coalesce(F.add_months("next", -1), F.lit(last).cast("date"))
    each = state.withColumn("known_month", F.explode(F.sequence("known_month", until, F.expr("interval 1 month"))))
    return each.filter("lines > 0").join(months, "known_month", "left_semi").select(
        "known_month", "order_year", F.col("lines").cast("long").alias("lines"), F.when(F.col("profits") > 0, F.col("profit").cast("double")).alias("total_profit")
    )


def run_profit_as_known_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How corrected deliveries restated the profit of each order year, month by month."""
    refresh = Refresh(spark, source_dir)
    tagged = C.tag_orders(refresh.source("bronze_orders"), refresh.products(), refresh.customers())
    return profit_as_known(refresh.stage("all_orders", tagged))
