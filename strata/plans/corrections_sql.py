"""Reference SQL (DuckDB dialect) for corrections and restatements, used to test the Spark jobs."""

from strata.plans.curated_sql import GOLD, TAGGED_ORDERS

TRACE_PROFIT_TO_FILES_SQL = f"""WITH {TAGGED_ORDERS},
valid_orders AS (SELECT * FROM orders_tagged WHERE _dq_error IS NULL),
lines AS (
  SELECT source_file_name, CAST(year(order_date) AS INTEGER) AS order_year, profit FROM valid_orders
  UNION ALL
  SELECT NULL, order_year, profit FROM silver_orders s WHERE NOT EXISTS (SELECT 1 FROM valid_orders v WHERE v.row_id = s.row_id))
SELECT source_file_name, order_year, count(*) AS lines, CAST(sum(profit) AS DOUBLE) AS total_profit FROM lines GROUP BY 1, 2"""

# All deliveries are checked here, not only each line's latest.
_ALL_TAGGED = TAGGED_ORDERS.replace("FROM latest_orders)", "FROM bronze_orders)")

PROFIT_AS_KNOWN_BY_MONTH_SQL = f"""WITH {_ALL_TAGGED},
months AS (SELECT DISTINCT CAST(date_trunc('month', load_date) AS DATE) AS known_month FROM bronze_orders WHERE load_date IS NOT NULL),
known AS (
  SELECT m.known_month, CAST(year(o.order_date) AS INTEGER) AS order_year, o.profit,
         row_number() OVER (PARTITION BY m.known_month, o.row_id
                            ORDER BY o.ingestion_timestamp DESC NULLS LAST, o.profit ASC NULLS LAST, year(o.order_date) DESC) AS rn
  FROM months m JOIN orders_tagged o ON o._dq_error IS NULL AND o.load_date < m.known_month + INTERVAL 1 MONTH)
SELECT known_month, order_year, count(*) AS lines, CAST(sum(profit) AS DOUBLE) AS total_profit FROM known WHERE rn = 1 GROUP BY 1, 2"""

_TRACKED = ("customer_name", "segment", "country", "region", "state", "city", "postal_code")
_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in _TRACKED)
REPAIR_CUSTOMER_HISTORY_SQL = f"""WITH
sound AS (
  SELECT * FROM silver_dim_customer d WHERE NOT coalesce(expiry_date < effective_date, false)
     OR NOT EXISTS (SELECT 1 FROM silver_dim_customer g WHERE g.customer_id = d.customer_id AND NOT coalesce(g.expiry_date < g.effective_date, false))),
once AS (
  SELECT * FROM sound
  QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY coalesce(current_flag, false) DESC, expiry_date DESC NULLS LAST) = 1),
compared AS (
  SELECT *, lag(effective_date) OVER w IS NOT NULL AND {_SAME} AS repeats FROM once
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)),
followed AS (
  SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS next FROM compared WHERE NOT repeats)
SELECT customer_id, {", ".join(_TRACKED)}, effective_date,
       coalesce(CAST(next - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS expiry_date, next IS NULL AS current_flag
FROM followed"""

_REPORTS = {
    "profit_by_year": ("order_year",),
    "profit_by_customer": ("customer_id", "customer_name"),
    "profit_by_customer_year": ("customer_id", "customer_name", "order_year"),
    "profit_by_year_category": ("order_year", "product_category"),
}
_REPORT_KEYS = ("order_year", "product_category", "customer_id", "customer_name")


def _report(name: str, keys: tuple[str, ...]) -> str:
    columns = ", ".join(c if c in keys else f"NULL AS {c}" for c in _REPORT_KEYS)
    return f"SELECT '{name}' AS report, {columns}, CAST(sum(CAST(total_profit AS DECIMAL(38,2))) AS DOUBLE) AS total_profit FROM gold GROUP BY {', '.join(keys)}"


ALL_REPORTS_SQL = f"WITH {GOLD}\n" + "\nUNION ALL\n".join(_report(name, keys) for name, keys in _REPORTS.items())
