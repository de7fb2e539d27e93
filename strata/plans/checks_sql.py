"""Reference SQL (DuckDB dialect) for the checks, profiles and reports, used to test the jobs."""

from strata.plans.curated_sql import (
    GOLD,
    LATEST_ORDERS,
    TAGGED_ORDERS,
    _blank,
    _day_first,
    _money,
    _plain_number,
    _title,
)

CHECK_DUPLICATE_KEYS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS rows FROM bronze_products GROUP BY product_id HAVING count(*) > 1"""

CHECK_CONFLICTING_KEYS_SQL = """
SELECT product_id, CAST(count(DISTINCT product_name) AS BIGINT) AS names, CAST(count(DISTINCT category) AS BIGINT) AS categories,
       CAST(count(DISTINCT subcategory) AS BIGINT) AS subcategories
FROM bronze_products WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT category) > 1 OR count(DISTINCT subcategory) > 1"""

CHECK_MISSING_REFERENCES_SQL = """
SELECT 'customer_id' AS ref_column, customer_id AS value, CAST(count(*) AS BIGINT) AS rows FROM bronze_orders o
WHERE NOT EXISTS (SELECT 1 FROM bronze_customers c WHERE c.customer_id = o.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'product_id', product_id, CAST(count(*) AS BIGINT) FROM bronze_orders o
WHERE NOT EXISTS (SELECT 1 FROM bronze_products p WHERE p.product_id = o.product_id) GROUP BY product_id"""

CHECK_FRESHNESS_SQL = """
SELECT table_name, max_ts, CAST((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max_ts)) / 3600000000.0 AS DOUBLE) AS age_hours,
       (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max_ts)) / 3600000000.0 > 24 AS is_stale
FROM (SELECT 'bronze_orders' AS table_name, max(ingestion_timestamp) AS max_ts FROM bronze_orders
      UNION ALL SELECT 'bronze_customers', max(ingestion_timestamp) FROM bronze_customers
      UNION ALL SELECT 'bronze_products', max(ingestion_timestamp) FROM bronze_products)"""

SOURCE_INVENTORY_SQL = """
SELECT dataset, CAST(count(*) AS BIGINT) AS files, CAST(count(*) FILTER (WHERE size_bytes > 0) AS BIGINT) AS non_empty_files,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
       CASE WHEN count(*) FILTER (WHERE size_bytes > 0) >= 1 THEN 'ok' ELSE 'fail' END AS status
FROM landing_files GROUP BY dataset"""

BRONZE_LOAD_SUMMARY_SQL = """
WITH whole AS (SELECT source_file_name, CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM bronze_orders) GROUP BY 1)
SELECT b.source_file_name, min(load_date) AS load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT row_id) AS BIGINT) AS distinct_lines, CAST(count(*) FILTER (WHERE row_id IS NULL) AS BIGINT) AS null_row_ids,
       CAST(count(*) - any_value(w.distinct_rows) AS BIGINT) AS replayed_rows, min(ingestion_timestamp) AS first_ingested
FROM bronze_orders b JOIN whole w ON b.source_file_name = w.source_file_name GROUP BY b.source_file_name"""

CLEAN_INTEGER_POSTAL_SQL = """
SELECT customer_id, postal_code,
       CASE WHEN regexp_full_match(postal_code, '[+-]?[0-9]+') THEN TRY_CAST(postal_code AS INTEGER) END AS postal_code_int
FROM bronze_customers"""

ROUND_ORDER_MONEY_SQL = f"SELECT row_id, {_money('price')} AS price, {_money('profit')} AS profit FROM bronze_orders"

TRANSFORM_CHAIN_ORDERS_SQL = """
SELECT CAST(row_id AS VARCHAR) AS row_id, order_id AS order_ref, customer_id, customer_id AS customer_key,
       TRY_CAST(quantity AS INTEGER) AS quantity, quantity * price AS line_value,
       CAST(round(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS profit,
       'orders-feed' AS source_system, load_date
FROM bronze_orders"""

JOIN_CURRENT_DIMENSION_SQL = """
SELECT o.order_key, o.customer_id, d.customer_name, d.segment
FROM silver_orders o LEFT JOIN silver_dim_customer d ON o.customer_id = d.customer_id AND d.current_flag = true"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT order_key, customer_id, order_year FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_dim_customer d WHERE d.customer_id = o.customer_id)"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, customer_name FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST,
         country ASC NULLS FIRST, region ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST,
         expiry_date ASC NULLS FIRST) AS rn
  FROM silver_dim_customer WHERE current_flag) d
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.customer_id = d.customer_id)"""

RECONCILE_ORDERS_CHANGES_SQL = f"""
WITH {LATEST_ORDERS},
s AS (SELECT row_id, customer_id, product_id, quantity, discount FROM latest_orders WHERE row_id IS NOT NULL),
t AS (SELECT row_id, customer_id, product_id, CAST(quantity AS BIGINT) AS quantity, discount FROM silver_orders WHERE row_id IS NOT NULL),
ids AS (SELECT row_id FROM s UNION SELECT row_id FROM t)
SELECT ids.row_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM t WHERE t.row_id = ids.row_id) THEN 'new'
       WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.row_id = ids.row_id) THEN 'only_target'
       WHEN EXISTS (SELECT 1 FROM s JOIN t ON s.row_id = t.row_id AND s.customer_id IS NOT DISTINCT FROM t.customer_id
                    AND s.product_id IS NOT DISTINCT FROM t.product_id AND s.quantity IS NOT DISTINCT FROM t.quantity
                    AND s.discount IS NOT DISTINCT FROM t.discount WHERE s.row_id = ids.row_id) THEN 'unchanged'
       ELSE 'changed' END AS status
FROM ids"""

CUSTOMER_SNAPSHOT_AS_OF_SQL = """
SELECT customer_id, customer_name, segment, country, region, state, city, postal_code, effective_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST,
         country ASC NULLS FIRST, region ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST,
         expiry_date ASC NULLS FIRST, current_flag ASC NULLS FIRST) AS rn
  FROM silver_dim_customer
  WHERE effective_date <= DATE '2021-06-30' AND expiry_date >= DATE '2021-06-30' AND expiry_date >= effective_date)
WHERE rn = 1"""

CHECK_HISTORY_INTEGRITY_SQL = """
WITH d AS (SELECT *, row_number() OVER () AS rid FROM silver_dim_customer),
ov AS (
  SELECT a.customer_id, count(DISTINCT a.rid) AS n FROM d a JOIN d b
    ON a.customer_id = b.customer_id AND a.rid <> b.rid AND a.expiry_date >= a.effective_date AND b.expiry_date >= b.effective_date
   AND a.effective_date <= b.expiry_date AND b.effective_date <= a.expiry_date
  GROUP BY 1),
k AS (
  SELECT customer_id, count(*) AS n_all, count(*) FILTER (WHERE current_flag) AS n_cur,
         count(*) FILTER (WHERE expiry_date < effective_date) AS n_inv,
         count(*) FILTER (WHERE NOT current_flag AND expiry_date = DATE '9999-12-31') AS n_open
  FROM silver_dim_customer GROUP BY 1)
SELECT customer_id, 'several current rows' AS problem, CAST(n_cur AS BIGINT) AS rows FROM k WHERE n_cur > 1
UNION ALL SELECT customer_id, 'no current row', CAST(n_all AS BIGINT) FROM k WHERE n_cur = 0
UNION ALL SELECT customer_id, 'inverted range', CAST(n_inv AS BIGINT) FROM k WHERE n_inv > 0
UNION ALL SELECT customer_id, 'overlap', CAST(n AS BIGINT) FROM ov WHERE n > 0
UNION ALL SELECT customer_id, 'open closed row', CAST(n_open AS BIGINT) FROM k WHERE n_open > 0"""

LINT_QUALITY_RULES_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY rule_set, rule_order) AS n_same FROM quality_rules)
SELECT rule_id, 'unknown ruletype' AS problem FROM r
  WHERE ruletype IS NULL OR ruletype NOT IN ('not_null','regex','case','date_format','precision','min','range','duplicate_key','conflicting_key','ref_integrity')
UNION ALL SELECT rule_id, 'ignored action' FROM r WHERE action IS NULL OR action NOT IN ('clean', 'quarantine')
UNION ALL SELECT rule_id, 'missing parameter' FROM r
  WHERE (ruletype IN ('regex','case','date_format','precision','min','range') AND (format IS NULL OR format = ''))
     OR (ruletype = 'ref_integrity' AND (rule_params IS NULL OR NOT contains(rule_params, '.')))
     OR (ruletype = 'conflicting_key' AND (rule_params IS NULL OR rule_params = ''))
UNION ALL SELECT rule_id, 'repeated order' FROM r WHERE n_same > 1"""

CLEAN_BY_RULES_SQL = f"""
SELECT customer_id,
       {_title("trim(trim(regexp_replace(CASE WHEN " + _blank("name") + " THEN 'UNKNOWN CUSTOMER' ELSE name END, '[^A-Za-z .''-]', '', 'g')))")} AS customer_name,
       email, phone, address, segment, country, city, state, postal_code, region, ingestion_timestamp, source_file_name, load_date, run_id
FROM bronze_customers"""

VALIDATE_BY_RULES_SQL = f"""
WITH p AS (
  SELECT product_id, category, subcategory AS sub_category, product_name, state, {_plain_number("price_per_product")} AS standard_price,
         ingestion_timestamp, source_file_name, load_date, run_id FROM bronze_products),
r1 AS (SELECT *, CASE WHEN {_blank("product_id")} THEN 'product_id is null' END AS e1 FROM p),
r2 AS (SELECT *, coalesce(e1, CASE WHEN e1 IS NULL AND count(*) FILTER (WHERE e1 IS NULL) OVER (PARTITION BY product_id) > 1
                                   THEN 'product_id duplicate key' END) AS e2 FROM r1),
r3 AS (SELECT *, coalesce(e2, CASE WHEN e2 IS NULL AND product_id IS NOT NULL AND (
      min(product_name) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id) <> max(product_name) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id)
   OR min(category) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id) <> max(category) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id)
   OR min(sub_category) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id) <> max(sub_category) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id))
   THEN 'product_id conflicting definition' END) AS e3 FROM r2)
SELECT * EXCLUDE (e1, e2, e3), coalesce(e3, CASE WHEN standard_price IS NULL THEN 'standard_price is null' END) AS _dq_error FROM r3"""

QUALITY_SCORECARD_SQL = f"""
WITH {TAGGED_ORDERS},
counts AS (
  SELECT 'customers' AS dataset, (SELECT count(*) FROM bronze_customers) AS raw_rows, count(*) AS latest_rows,
         count(*) FILTER (WHERE _dq_error IS NOT NULL) AS rejected_rows FROM cust_tagged
  UNION ALL SELECT 'products', (SELECT count(*) FROM bronze_products), count(*), count(*) FILTER (WHERE _dq_error IS NOT NULL) FROM prod_tagged
  UNION ALL SELECT 'orders', (SELECT count(*) FROM bronze_orders), count(*), count(*) FILTER (WHERE _dq_error IS NOT NULL) FROM orders_tagged)
SELECT dataset, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(latest_rows AS BIGINT) AS latest_rows,
       CAST(latest_rows - rejected_rows AS BIGINT) AS valid_rows, CAST(rejected_rows AS BIGINT) AS rejected_rows,
       CAST((latest_rows - rejected_rows) / latest_rows AS DOUBLE) AS pass_rate
FROM counts"""

QUARANTINE_BY_REASON_SQL = f"""
WITH {TAGGED_ORDERS}
SELECT 'customers' AS dataset, _dq_error AS reason, CAST(count(*) AS BIGINT) AS rejected_rows FROM cust_tagged WHERE _dq_error IS NOT NULL GROUP BY 2
UNION ALL SELECT 'products', _dq_error, CAST(count(*) AS BIGINT) FROM prod_tagged WHERE _dq_error IS NOT NULL GROUP BY 2
UNION ALL SELECT 'orders', _dq_error, CAST(count(*) AS BIGINT) FROM orders_tagged WHERE _dq_error IS NOT NULL GROUP BY 2"""

PROFIT_BY_SEGMENT_AS_OF_ORDER_SQL = f"""
WITH {GOLD},
picked AS (
  SELECT o.order_year, o.profit, (
    SELECT segment FROM dim_customer d
    WHERE d.customer_id = o.customer_id AND d.effective_date <= o.order_date AND d.expiry_date >= o.order_date
    ORDER BY d.effective_date DESC, d.segment ASC NULLS FIRST LIMIT 1) AS segment
  FROM orders_new o)
SELECT order_year, segment, CAST(count(*) AS BIGINT) AS lines, CAST(sum(CAST(profit AS DECIMAL(18,2))) AS DOUBLE) AS total_profit
FROM picked GROUP BY 1, 2"""

ORDER_DATE_ANOMALIES_SQL = f"""
SELECT load_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE {_day_first("order_date")} IS NULL) AS BIGINT) AS unreadable_order_dates,
       CAST(count(*) FILTER (WHERE {_day_first("order_date")} <= load_date - INTERVAL 30 DAY) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE {_day_first("order_date")} > load_date) AS BIGINT) AS future_orders,
       CAST(count(*) FILTER (WHERE {_day_first("ship_date")} < {_day_first("order_date")}) AS BIGINT) AS ship_before_order
FROM bronze_orders GROUP BY load_date"""


CUSTOMER_VERSION_CHANGES_SQL = """
WITH v AS (
  SELECT *, lag(customer_name) OVER w AS prev_customer_name, lag(segment) OVER w AS prev_segment, lag(country) OVER w AS prev_country, lag(region) OVER w AS prev_region, lag(state) OVER w AS prev_state, lag(city) OVER w AS prev_city, lag(postal_code) OVER w AS prev_postal_code, lag(effective_date) OVER w AS prev_eff
  FROM silver_dim_customer WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date ASC, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST, country ASC NULLS FIRST, region ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST))
SELECT customer_id, effective_date, 'customer_name' AS column_name, CAST(prev_customer_name AS VARCHAR) AS old_value, CAST(customer_name AS VARCHAR) AS new_value FROM v WHERE prev_eff IS NOT NULL AND customer_name IS DISTINCT FROM prev_customer_name
UNION ALL SELECT customer_id, effective_date, 'segment' AS column_name, CAST(prev_segment AS VARCHAR) AS old_value, CAST(segment AS VARCHAR) AS new_value FROM v WHERE prev_eff IS NOT NULL AND segment IS DISTINCT FROM prev_segment
UNION ALL SELECT customer_id, effective_date, 'country' AS column_name, CAST(prev_country AS VARCHAR) AS old_value, CAST(country AS VARCHAR) AS new_value FROM v WHERE prev_eff IS NOT NULL AND country IS DISTINCT FROM prev_country
UNION ALL SELECT customer_id, effective_date, 'region' AS column_name, CAST(prev_region AS VARCHAR) AS old_value, CAST(region AS VARCHAR) AS new_value FROM v WHERE prev_eff IS NOT NULL AND region IS DISTINCT FROM prev_region
UNION ALL SELECT customer_id, effective_date, 'state' AS column_name, CAST(prev_state AS VARCHAR) AS old_value, CAST(state AS VARCHAR) AS new_value FROM v WHERE prev_eff IS NOT NULL AND state IS DISTINCT FROM prev_state
UNION ALL SELECT customer_id, effective_date, 'city' AS column_name, CAST(prev_city AS VARCHAR) AS old_value, CAST(city AS VARCHAR) AS new_value FROM v WHERE prev_eff IS NOT NULL AND city IS DISTINCT FROM prev_city
UNION ALL SELECT customer_id, effective_date, 'postal_code' AS column_name, CAST(prev_postal_code AS VARCHAR) AS old_value, CAST(postal_code AS VARCHAR) AS new_value FROM v WHERE prev_eff IS NOT NULL AND postal_code IS DISTINCT FROM prev_postal_code"""
