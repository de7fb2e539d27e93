"""Replays of every raw delivery in steps, each committed and recorded on its own.

A step applies the next load dates, ``DATES_PER_STEP`` of them, as one job: as the histories and upserts
of single dates build on each other by rules that a window can follow, the result is that of one refresh
per date. After a step's commit the journal records its dates, and a stopped replay goes on with the first
date that the journal lacks. A step that was committed but not recorded is applied again, which changes
nothing: history from its first date on is derived anew, upserted rows replace themselves, and its rejects
replace those of the earlier attempt.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from strata.operators.dedup import deduplicate
from strata.operators.quality import ERROR
from strata.plans import curated as C
from strata.plans.history import STEP, versions_from_deliveries
from strata.plans.layers import Refresh

#: Two years of twice-weekly loads. Fewer dates a step lose less work in a stop, and cost more commits.
DATES_PER_STEP = 208
JOURNAL = "replay_journal"
JOURNAL_SCHEMA = StructType([StructField("replay", StringType()), StructField("first_load_date", DateType()), StructField("last_load_date", DateType())])


def applied_until(refresh: Refresh, name: str) -> dt.date | None:
    """The last load date that the replay ``name`` has applied."""
    refresh.store.create(JOURNAL, JOURNAL_SCHEMA)
    return refresh.store.read(JOURNAL).filter(F.col("replay") == name).agg(F.max("last_load_date")).collect()[0][0]


def replay(
    refresh: Refresh, name: str, deliveries: DataFrame, apply: Callable[[dt.date, dt.date], None], dates_per_step: int = DATES_PER_STEP, stop_after: int | None = None
) -> None:
    """Call ``apply`` with the first and last load date of each step that is still to be applied, in
    order; it commits the step. ``stop_after`` ends the run after that many steps."""
    last = applied_until(refresh, name)
    dates = deliveries.select(STEP).distinct()
    todo = sorted(r[0] for r in (dates if last is None else dates.filter(F.col(STEP) > F.lit(last))).collect())  # one row per load date
    for start in list(range(0, len(todo), dates_per_step))[:stop_after]:
        days = todo[start : start + dates_per_step]
        apply(days[0], days[-1])
        refresh.store.append(JOURNAL, refresh.spark.createDataFrame([(name, days[0], days[-1])], JOURNAL_SCHEMA))


def extend_history(history: DataFrame, valid: DataFrame, key: str, tracked: Sequence[str], first: dt.date) -> DataFrame:
    """A type-2 ``history`` with all versions from the date ``first`` on derived from ``valid``, one row
    per key and load date. Versions that ended before that stay as they are."""
    before = history.filter(F.col("effective_date") < F.lit(first))
    # Whatever was open on that date ends on the day before it at the earliest.
    was_open = F.col("expiry_date") >= F.date_sub(F.lit(first), 1)
    rows = before.filter(was_open).withColumn(STEP, F.col("effective_date")).select(key, *tracked, STEP)
    later = versions_from_deliveries(rows.unionByName(valid.select(key, *tracked, STEP)), key, tracked)
    return before.filter(~was_open).select(*history.columns).unionByName(later.select(*history.columns))


def _quarantine(refresh: Refresh, table: str, rejected: DataFrame, source: str, step: str) -> None:
    with refresh.audit.step(refresh.run_id, source, table) as rec:
        rec["rows"] = refresh.store.put_run(table, rejected, step).get["rows"]


def _replay_history(refresh: Refresh, dataset: str, key: str, tracked: Sequence[str], schema: StructType, candidates: Callable[..., DataFrame], **steps) -> DataFrame:
    source, table = f"bronze_{dataset}s", f"dim_{dataset}_history"
    raw = refresh.source(source)

    def apply(first: dt.date, last: dt.date) -> None:
        with refresh.audit.failures(refresh.run_id, source, table):
            rows = raw.filter(F.col(STEP).between(F.lit(first), F.lit(last)))
            tagged = refresh.stage(f"{dataset}s", candidates(rows, scope=[STEP], stage=partial(refresh.stage, f"{dataset}_rows")))
        _quarantine(refresh, f"{dataset}_quarantine", tagged.filter(F.col(ERROR).isNotNull()), source, f"{table}-{first}")
        valid = tagged.filter(F.col(ERROR).isNull() & F.col(key).isNotNull())
        before = refresh.store.read(table) if refresh.store.exists(table) else C.empty(refresh.spark, schema)
        refresh.write_table(table, extend_history(before, valid, key, tracked, first), source)

    replay(refresh, table, raw, apply, **steps)
    return refresh.store.read(table) if refresh.store.exists(table) else C.empty(refresh.spark, schema)


def replay_customers(refresh: Refresh, **steps) -> DataFrame:
    """The type-2 customer history of all raw deliveries; ``steps`` are options of ``replay``."""
    return _replay_history(refresh, "customer", "customer_id", C.CUSTOMER_CHANGE_COLUMNS, C.DIM_CUSTOMER_SCHEMA, C.customer_candidates, **steps)


def replay_products(refresh: Refresh, **steps) -> DataFrame:
    """The type-2 product history of all raw deliveries; ``steps`` are options of ``replay``."""
    return _replay_history(refresh, "product", "product_id", C.PRODUCT_CHANGE_COLUMNS, C.DIM_PRODUCT_SCHEMA, C.product_candidates, **steps)


def applicable_rows(tagged: DataFrame) -> DataFrame:
    """The valid row that each load date upserts for each line: its latest one, unless an earlier date
    has one that was ingested later. Of rows without row_id each date has one."""
    valid = deduplicate(tagged.filter(F.col(ERROR).isNull()), [STEP, "row_id"], [{"column": "ingestion_timestamp", "direction": "desc"}])
    # One row per line and load date, however often a line is delivered.
    before = Window.partitionBy("row_id").orderBy(STEP).rowsBetween(Window.unboundedPreceding, -1)
    keyed = valid.filter(F.col("row_id").isNotNull()).withColumn("__before", F.max("ingestion_timestamp").over(before))
    keyed = keyed.filter(F.col("__before").isNull() | (F.col("ingestion_timestamp") >= F.col("__before"))).drop("__before")
    return keyed.unionByName(valid.filter(F.col("row_id").isNull()))


def replay_orders(refresh: Refresh, **steps) -> DataFrame:
    """Curated orders after upserting every load date of the raw orders; ``steps`` are options of
    ``replay``. A step rewrites only the order years that it changes."""
    source = "bronze_orders"
    products, customers = refresh.products(), refresh.customers()
    with refresh.audit.failures(refresh.run_id, source, "orders"):
        raw = refresh.source(source)
        tagged = refresh.stage("orders", C.tag_orders(raw, products, customers, among=raw))
        applicable = refresh.stage("applicable", applicable_rows(tagged))

    def apply(first: dt.date, last: dt.date) -> None:
        now = F.col(STEP).between(F.lit(first), F.lit(last))
        rejected = C.pick_latest(tagged.filter(now), [STEP, "row_id"]).filter(F.col(ERROR).isNotNull())
        _quarantine(refresh, "order_quarantine", rejected, source, f"orders-{first}")
        rows = applicable.filter(now)
        order = [{"column": c, "direction": "desc"} for c in ("ingestion_timestamp", STEP)]
        newest = deduplicate(rows.filter(F.col("row_id").isNotNull()), ["row_id"], order)
        newest = refresh.stage("step", newest.unionByName(rows.filter(F.col("row_id").isNull())))
        refresh.upsert_orders(newest.drop(ERROR), refresh.valid_rows["step"], repeat_keyless=False)

    replay(refresh, "orders", tagged, apply, **steps)
    return refresh.table("orders")
