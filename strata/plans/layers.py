"""One refresh of the curated and gold tables, written to a ``TableStore`` and audited.

``Refresh`` runs the layer jobs in dependency order:

    customers, products -> validated orders -> orders -> sales -> gold

Every job reads its inputs from the source folder (raw tables and the previous curated tables)
or from tables written earlier in the same refresh, writes its outputs, and appends one typed
audit row per table written, for failures (of the checks before a write, too) as well as successes. A job whose outputs are already
audited as written for this run id is skipped, so re-running a stopped refresh with the same run
id finishes the remaining jobs without writing anything twice.

Tagged rows (every input row with its ``_dq_error``) are written once to a staging table and
both the quarantine and the valid rows are read from it, so the rule checks run once and the
lineage of the downstream merge is cut.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from strata.operators.quality import ERROR
from strata.operators.rules import Rule
from strata.plans import curated as C
from strata.plans.rulesets import CUSTOMER_RULES, ORDER_RULES, PRODUCT_RULES
from strata.session import new_run_dir, new_run_id, source_table
from strata.sinks.audit import AuditLog
from strata.sinks.tables import TableStore

# Refresh date used when a job is run without one: later than any version in the source tables.
DEFAULT_AS_OF = dt.date(2027, 1, 1)

# Periods of load dates whose order deliveries were withdrawn: refreshes pass over them.
WITHDRAWN = "withdrawn_order_deliveries"
WITHDRAWN_SCHEMA = StructType([StructField("first_load_date", DateType()), StructField("last_load_date", DateType())])


class Refresh:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        store: TableStore | None = None,
        run_id: str | None = None,
        as_of: dt.date = DEFAULT_AS_OF,
        sources: dict[str, DataFrame] | None = None,
        rules: dict[str, list[Rule]] | None = None,
    ):
        """``sources`` replaces tables of ``source_dir``; ``rules`` replaces the built-in quality
        rules of ``customers``, ``products`` or ``orders``."""
        self.spark = spark
        self.sources = dict(sources or {})
        self.rules = {"customers": CUSTOMER_RULES, "products": PRODUCT_RULES, "orders": ORDER_RULES, **(rules or {})}
        self.source_dir = source_dir
        self.store = store or TableStore(spark, new_run_dir(spark, "refresh"))
        self.audit = AuditLog(self.store)
        self.run_id = run_id or new_run_id()
        self.as_of = as_of
        self.tagged: dict[str, DataFrame] = {}
        self._done: set[str] | None = None
        self.valid_rows: dict[str, int] = {}

    # --- helpers ------------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """A written table with its columns in declared order (partition columns in place)."""
        schema = {"orders": C.ORDERS_SCHEMA, "sales": C.SALES_SCHEMA, "gold_profit": C.GOLD_SCHEMA}.get(name)
        df = self.store.read(name)
        return df.select(*schema.fieldNames()) if schema is not None else df

    def source(self, name: str) -> DataFrame:
        df = self.sources[name] if name in self.sources else source_table(self.spark, self.source_dir, name)
        if name in ("bronze_orders", "silver_orders") and self.store.exists(WITHDRAWN):
            for first, last in self.store.read(WITHDRAWN).distinct().collect():
                df = df.filter(~F.coalesce(F.col("load_date").between(F.lit(first), F.lit(last)), F.lit(False)))
        return df

    def done(self, target: str) -> bool:
        """Whether this run id already wrote ``target`` (read once from the audit log)."""
        if self._done is None:
            log = self.audit.read().filter((F.col("run_id") == self.run_id) & (F.col("status") == "SUCCESS"))
            self._done = {r[0] for r in log.select("target").distinct().collect()}
        return target in self._done

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a fresh staging table and return a reader of it. The number of rows
        without ``_dq_error`` is observed during the write (``self.valid_rows[name]``)."""
        table = f"stage_{name}_{uuid.uuid4().hex[:8]}"
        self.store.create(table, df.schema)
        obs = Observation()
        observed = df.observe(obs, F.count_if(F.col(ERROR).isNull()).alias("valid")) if ERROR in df.columns else df
        self.store.append(table, observed)
        if ERROR in df.columns:
            self.valid_rows[name] = int(obs.get["valid"])
        return self.store.read(table)

    def append_rows(self, table: str, df: DataFrame, source: str) -> int:
        """Append and audit, unless this run id already did; the table is created on first use. Rows of
        an attempt that stopped before its audit row are replaced."""
        if self.done(table):
            return 0
        with self.audit.step(self.run_id, source, table) as rec:
            rec["rows"] = self.store.put_run(table, df, self.run_id).get["rows"]
        self._mark(table)
        return rec["rows"]

    def _mark(self, target: str) -> None:
        if self._done is not None:
            self._done.add(target)

    def write_table(self, table: str, df: DataFrame, source: str, records: int | None = None, partition_by=()) -> DataFrame:
        """Replace a table's contents (created on first use) and audit the write."""
        with self.audit.step(self.run_id, source, table) as rec:
            if not self.store.exists(table):
                self.store.create(table, df.schema, partition_by)
            if partition_by:
                obs = self.store.replace_all_partitions(table, df)
            else:
                obs = self.store.replace(table, df)
            rec["rows"] = obs.get["rows"] if records is None else records
        self._mark(table)
        return self.table(table)

    # --- dimensions ---------------------------------------------------------------------

    def customer_dimension_before(self) -> DataFrame:
        return self.store.read("dim_customer") if self.store.exists("dim_customer") else self.source("silver_dim_customer")

    def customers(self) -> DataFrame:
        """Type-2 customer dimension refreshed from the latest raw customer rows."""
        if self.done("dim_customer"):
            return self.store.read("dim_customer")
        with self.audit.failures(self.run_id, "bronze_customers", "dim_customer"):
            tagged = self.stage("customers", C.customer_candidates(self.source("bronze_customers"), self.rules["customers"], stage=partial(self.stage, "customer_rows")))
        self.tagged["customers"] = tagged
        rejected = tagged.filter(F.col(ERROR).isNotNull())
        valid = tagged.filter(F.col(ERROR).isNull()).drop(ERROR)
        self.append_rows("customer_quarantine", rejected, "bronze_customers")
        offered = self.valid_rows["customers"]
        source = valid.select("customer_id", *C.CUSTOMER_CHANGE_COLUMNS)
        merged = C.scd2_merge(self.customer_dimension_before(), source, ["customer_id"], C.CUSTOMER_CHANGE_COLUMNS, self.as_of)
        return self.write_table("dim_customer", merged, "bronze_customers", records=offered)

    def customer_snapshot(self) -> DataFrame:
        """Customer dimension rebuilt as a plain current snapshot (contents replaced)."""
        if self.done("dim_customer_snapshot"):
            return self.store.read("dim_customer_snapshot")
        with self.audit.failures(self.run_id, "bronze_customers", "dim_customer_snapshot"):
            tagged = self.stage("customers", C.customer_candidates(self.source("bronze_customers"), self.rules["customers"], stage=partial(self.stage, "customer_rows")))
        self.append_rows("customer_quarantine", tagged.filter(F.col(ERROR).isNotNull()), "bronze_customers")
        valid = tagged.filter(F.col(ERROR).isNull()).drop(ERROR)
        snapshot = valid.select(
            "customer_id",
            *C.CUSTOMER_CHANGE_COLUMNS,
            F.lit(self.as_of).cast("date").alias("effective_date"),
            F.lit(C.OPEN_END).cast("date").alias("expiry_date"),
            F.lit(True).alias("current_flag"),
        )
        return self.write_table("dim_customer_snapshot", snapshot, "bronze_customers")

    def product_dimension_before(self) -> DataFrame:
        if self.store.exists("dim_product"):
            return self.store.read("dim_product")
        return C.empty(self.spark, C.DIM_PRODUCT_SCHEMA)

    def products(self) -> DataFrame:
        """Type-2 product dimension refreshed from the latest raw product rows."""
        if self.done("dim_product"):
            return self.store.read("dim_product")
        with self.audit.failures(self.run_id, "bronze_products", "dim_product"):
            tagged = self.stage("products", C.product_candidates(self.source("bronze_products"), self.rules["products"], stage=partial(self.stage, "product_rows")))
        self.tagged["products"] = tagged
        rejected = tagged.filter(F.col(ERROR).isNotNull())
        valid = tagged.filter(F.col(ERROR).isNull()).drop(ERROR)
        self.append_rows("product_quarantine", rejected, "bronze_products")
        offered = self.valid_rows["products"]
        source = valid.select("product_id", *C.PRODUCT_CHANGE_COLUMNS)
        merged = C.scd2_merge(self.product_dimension_before(), source, ["product_id"], C.PRODUCT_CHANGE_COLUMNS, self.as_of)
        return self.write_table("dim_product", merged.select(*C.DIM_PRODUCT_SCHEMA.fieldNames()), "bronze_products", records=offered)

    # --- orders -------------------------------------------------------------------------

    def tagged_orders(self) -> DataFrame:
        """Latest order lines, cleansed and tagged, with rejects appended to the quarantine."""
        if "orders" not in self.tagged:
            self._tag_orders()
        return self.tagged["orders"]

    def _tag_orders(self, before: DataFrame | None = None) -> DataFrame:
        """Tag the latest order lines; with ``before``, those returned carry the keys they have there."""
        products, customers = self.products(), self.customers()
        with self.audit.failures(self.run_id, "bronze_orders", "orders"):
            raw = self.source("bronze_orders")
            latest = C.latest_orders(raw) if before is None else C.with_known_keys(C.latest_orders(raw), before)
            tagged = C.tag_orders(latest, products, customers, self.rules["orders"], partial(self.stage, "order_rows"), among=raw)
            tagged_table = self.stage("orders", tagged)
        self.tagged["orders"] = tagged_table.drop(C.KNOWN_KEY)
        self.append_rows("order_quarantine", self.tagged["orders"].filter(F.col(ERROR).isNotNull()), "bronze_orders")
        return tagged_table

    def orders(self) -> DataFrame:
        """Curated orders: valid latest lines upserted by row_id, partitioned by order_year;
        only the years holding replaced or inserted lines are rewritten (into an empty store, the
        previous curated orders and the upsert are written in one pass)."""
        if self.done("orders"):
            return self.table("orders")
        if "orders" in self.tagged or self.store.exists("orders"):
            tagged = self.tagged_orders()
        else:
            tagged = self._tag_orders(self.source("silver_orders"))
        valid = tagged.filter(F.col(ERROR).isNull()).drop(ERROR)
        offered = self.valid_rows.get("orders")
        if offered is None:
            offered = valid.count()
        return self.upsert_orders(valid, offered)

    def upsert_orders(self, valid: DataFrame, records: int, source: str = "bronze_orders", repeat_keyless: bool = True) -> DataFrame:
        """Upsert cleansed order rows into the curated orders by row_id. A row without row_id is
        always inserted; with ``repeat_keyless`` off, only if no identical row is there."""
        with self.audit.step(self.run_id, source, "orders") as rec:
            first = not self.store.exists("orders")
            before = self.source("silver_orders") if first else self.table("orders")
            keyed = first and repeat_keyless and C.KNOWN_KEY in valid.columns
            rows = C.curated_orders(valid)
            if not repeat_keyless:
                rows = C.without_known_keyless(rows, before)
            if first:
                # first refresh into this store: the previous curated orders and the upsert are
                # written together, in one pass
                self.store.create("orders", C.ORDERS_SCHEMA, ["order_year"])
                self.store.replace_partitions("orders", C.upsert_with_known_keys(before, valid) if keyed else C.upsert_curated(before, rows))
            else:
                years = C.affected_partitions(before, rows, ["row_id"], "order_year")
                self.store.replace_partitions("orders", C.upsert_curated(before, rows).filter(C.in_partitions("order_year", years)), years)
            rec["rows"] = records
        self._mark("orders")
        return self.table("orders")

    # --- sales and gold -----------------------------------------------------------------

    def sales(self) -> DataFrame:
        """Sales fact: curated orders joined to current customer and product versions."""
        if self.done("sales"):
            return self.table("sales")
        orders, customers, products = self.orders(), self.customers(), self.products()
        before = self.store.read("sales") if self.store.exists("sales") else None
        merged = C.build_sales_fact(before, orders, customers, products, self.as_of)
        return self.write_table("sales", merged, "orders", partition_by=["order_year"])

    def gold(self) -> DataFrame:
        """Gold profit aggregate, replaced on every refresh."""
        if self.done("gold_profit"):
            return self.table("gold_profit")
        return self.write_table("gold_profit", C.gold_profit(self.sales()), "sales", partition_by=["order_year"])

    def run_all(self) -> DataFrame:
        """The whole refresh; returns the audit rows of this run."""
        self.customers()
        self.products()
        self.orders()
        self.sales()
        self.gold()
        return self.audit.read().filter(F.col("run_id") == self.run_id)


__all__ = ["DEFAULT_AS_OF", "Refresh"]
