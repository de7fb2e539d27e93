"""Reference SQL (DuckDB dialect) for the raw-to-gold chain, used to test the Spark jobs.

Each constant is a complete query over the source tables registered as views under their names.
The statements repeat the jobs' definitions in plain SQL: latest row per key with the same
deterministic tie-break, the same cleansing and rule order, the type-2 merge as of 2027-01-01, and
money rounded half away from zero on the double's exact value (``printf('%.25f')`` prints the
exact expansion to 25 places).
"""

AS_OF = "DATE '2027-01-01'"


def _title(x: str) -> str:
    # Upper-case first character of each space-separated word, lower-case rest.
    return f"array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR trim(CAST({x} AS VARCHAR)) = '')"


def _money(x: str) -> str:
    return f"CAST(round(CAST(printf('%.25f', {x}) AS DECIMAL(38,25)), 2) AS DECIMAL(18,2))"


def _day_first(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END"


def _plain_number(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) END"


def _asc(cols: str) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols.split())


ORDER_COLS = "order_id order_date ship_date ship_mode customer_id product_id quantity price discount profit source_file_name load_date run_id sales_channel"
CUSTOMER_COLS = "name email phone address segment country city state postal_code region source_file_name load_date run_id"
PRODUCT_COLS = "category subcategory product_name state price_per_product source_file_name load_date run_id"

LATEST_ORDERS = f"""
latest_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingestion_timestamp DESC NULLS LAST, {_asc(ORDER_COLS)}) AS rn
    FROM bronze_orders) WHERE rn = 1)"""

CUSTOMER_CANDIDATES = f"""
cust_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC NULLS LAST, {_asc(CUSTOMER_COLS)}) AS rn
    FROM bronze_customers) WHERE rn = 1),
cust_tagged AS (
  SELECT customer_id,
         {_title("trim(trim(regexp_replace(CASE WHEN " + _blank("name") + " THEN 'UNKNOWN CUSTOMER' ELSE name END, '[^A-Za-z .''-]', '', 'g')))")} AS customer_name,
         email, phone, address, segment, country, city, state, postal_code, region,
         ingestion_timestamp, source_file_name, load_date, run_id,
         CASE WHEN {_blank("customer_id")} THEN 'customer_id is null' END AS _dq_error
  FROM cust_latest),
cust_src AS (
  SELECT customer_id, customer_name, segment, country, region, state, city, postal_code FROM cust_tagged WHERE _dq_error IS NULL)"""

_TRACKED_CUSTOMER = ["customer_name", "segment", "country", "region", "state", "city", "postal_code"]
_SAME_CUSTOMER = " AND ".join(f"c.{c} IS NOT DISTINCT FROM s.{c}" for c in _TRACKED_CUSTOMER)
_DIM_CUSTOMER_COLS = "customer_id, customer_name, segment, country, region, state, city, postal_code, effective_date, expiry_date, current_flag"

CUSTOMER_HISTORY = f"""
{CUSTOMER_CANDIDATES},
cur AS (SELECT * FROM silver_dim_customer WHERE coalesce(current_flag, false)),
hist AS (SELECT * FROM silver_dim_customer WHERE NOT coalesce(current_flag, false)),
matched AS (
  SELECT c.*, s.customer_id IS NOT NULL AS has_src,
         (s.customer_id IS NOT NULL AND NOT ({_SAME_CUSTOMER})) AS differs
  FROM cur c LEFT JOIN cust_src s ON c.customer_id = s.customer_id),
dim_customer AS (
  SELECT {_DIM_CUSTOMER_COLS} FROM hist
  UNION ALL SELECT {_DIM_CUSTOMER_COLS} FROM matched WHERE NOT differs
  UNION ALL SELECT customer_id, customer_name, segment, country, region, state, city, postal_code,
                   effective_date, CAST({AS_OF} - INTERVAL 1 DAY AS DATE), false FROM matched WHERE differs AND effective_date < {AS_OF}
  UNION ALL SELECT s.*, {AS_OF}, DATE '9999-12-31', true FROM cust_src s
            WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.customer_id = s.customer_id AND m.has_src AND NOT m.differs))"""

PRODUCT_HISTORY = f"""
prod_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC NULLS LAST, {_asc(PRODUCT_COLS)}) AS rn
    FROM bronze_products) WHERE rn = 1),
prod_clean AS (
  SELECT product_id,
         {_title("trim(category)")} AS category,
         {_title("trim(subcategory)")} AS sub_category,
         {_title("trim(CASE WHEN " + _blank("product_name") + " THEN 'UNKNOWN PRODUCT' ELSE product_name END)")} AS product_name,
         state, {_plain_number("price_per_product")} AS standard_price,
         ingestion_timestamp, source_file_name, load_date, run_id
  FROM prod_latest),
prod_r1 AS (SELECT *, CASE WHEN {_blank("product_id")} THEN 'product_id is null' END AS e1 FROM prod_clean),
prod_r2 AS (
  SELECT *, coalesce(e1, CASE WHEN e1 IS NULL AND count(*) FILTER (WHERE e1 IS NULL) OVER (PARTITION BY product_id) > 1
                              THEN 'product_id duplicate key' END) AS e2 FROM prod_r1),
prod_r3 AS (
  SELECT *, coalesce(e2, CASE WHEN e2 IS NULL AND product_id IS NOT NULL AND (
      min(product_name) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id) <> max(product_name) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id)
   OR min(category) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id) <> max(category) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id)
   OR min(sub_category) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id) <> max(sub_category) FILTER (WHERE e2 IS NULL) OVER (PARTITION BY product_id))
   THEN 'product_id conflicting definition' END) AS e3 FROM prod_r2),
prod_tagged AS (
  SELECT * EXCLUDE (e1, e2, e3), coalesce(e3, CASE WHEN standard_price IS NULL THEN 'standard_price is null' END) AS _dq_error FROM prod_r3),
dim_product AS (
  SELECT product_id, category, sub_category, product_name, standard_price,
         {AS_OF} AS effective_date, DATE '9999-12-31' AS expiry_date, true AS current_flag
  FROM prod_tagged WHERE _dq_error IS NULL)"""

TAGGED_ORDERS = f"""
{LATEST_ORDERS},
{CUSTOMER_HISTORY},
{PRODUCT_HISTORY},
orders_clean AS (
  SELECT row_id, order_id, {_day_first("order_date")} AS order_date, {_day_first("ship_date")} AS ship_date, ship_mode,
         customer_id, product_id, quantity, {_money("price")} AS price, discount, {_money("profit")} AS profit,
         ingestion_timestamp, source_file_name, load_date, run_id, sales_channel
  FROM latest_orders),
orders_tagged AS (
  SELECT o.*, CASE
    WHEN {_blank("o.order_id")} THEN 'order_id is null'
    WHEN {_blank("o.customer_id")} THEN 'customer_id is null'
    WHEN {_blank("o.product_id")} THEN 'product_id is null'
    WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = o.product_id) THEN 'product_id missing reference'
    WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = o.customer_id) THEN 'customer_id missing reference'
    WHEN TRY_CAST(o.quantity AS DOUBLE) < 1 THEN 'quantity below minimum'
    WHEN NOT (TRY_CAST(o.discount AS DOUBLE) BETWEEN 0 AND 1) THEN 'discount outside allowed range'
    WHEN o.order_date IS NULL THEN 'order_date is null'
  END AS _dq_error
  FROM orders_clean o)"""

GOLD = f"""
{TAGGED_ORDERS},
valid_orders AS (SELECT * FROM orders_tagged WHERE _dq_error IS NULL),
orders_new AS (
  SELECT order_id, row_id, order_date, CAST(order_year AS INTEGER) AS order_year, customer_id, product_id, profit FROM silver_orders s
  WHERE NOT EXISTS (SELECT 1 FROM valid_orders v WHERE v.row_id = s.row_id)
  UNION ALL
  SELECT order_id, row_id, order_date, CAST(year(order_date) AS INTEGER), customer_id, product_id, profit FROM valid_orders),
cur_customer AS (
  SELECT customer_id, customer_name FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC NULLS LAST, {_asc("customer_name segment country region state city postal_code expiry_date current_flag")}) AS rn
    FROM dim_customer WHERE current_flag) WHERE rn = 1),
cur_product AS (
  SELECT product_id, category, sub_category, product_name FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY effective_date DESC NULLS LAST, {_asc("category sub_category product_name standard_price expiry_date current_flag")}) AS rn
    FROM dim_product WHERE current_flag) WHERE rn = 1),
sales AS (
  SELECT o.order_year, p.category, p.sub_category AS subcategory, o.customer_id, c.customer_name, CAST(o.profit AS DOUBLE) AS profit
  FROM orders_new o LEFT JOIN cur_customer c ON o.customer_id = c.customer_id LEFT JOIN cur_product p ON o.product_id = p.product_id),
gold AS (
  SELECT order_year, category AS product_category, subcategory AS product_sub_category, customer_id, customer_name,
         CAST(sum(CAST(profit AS DECIMAL(18,2))) AS DOUBLE) AS total_profit
  FROM sales GROUP BY ALL)"""

LATEST_ORDERS_SQL = f"WITH {LATEST_ORDERS} SELECT * FROM latest_orders"

PARSE_ORDER_DATES_SQL = f"""
SELECT row_id, order_date AS order_date_text, {_day_first("order_date")} AS order_date, {_day_first("ship_date")} AS ship_date,
       CAST(year({_day_first("order_date")}) AS INTEGER) AS order_year,
       CAST(month({_day_first("order_date")}) AS INTEGER) AS order_month,
       CAST(quarter({_day_first("order_date")}) AS INTEGER) AS order_quarter
FROM bronze_orders"""

CUSTOMER_HISTORY_SQL = f"WITH {CUSTOMER_HISTORY} SELECT * FROM dim_customer"

CUSTOMER_SNAPSHOT_SQL = f"""WITH {CUSTOMER_CANDIDATES}
SELECT *, {AS_OF} AS effective_date, DATE '9999-12-31' AS expiry_date, true AS current_flag FROM cust_src"""

PRODUCT_HISTORY_SQL = f"WITH {PRODUCT_HISTORY} SELECT * FROM dim_product"

VALIDATE_ORDERS_SQL = f"WITH {TAGGED_ORDERS} SELECT * FROM orders_tagged"

GOLD_PROFIT_SQL = f"WITH {GOLD} SELECT * FROM gold"

PROFIT_BY_YEAR_SQL = f"""WITH {GOLD}
SELECT order_year, CAST(sum(CAST(total_profit AS DECIMAL(38,2))) AS DOUBLE) AS total_profit FROM gold GROUP BY 1 ORDER BY 1 NULLS FIRST"""

PROFIT_BY_CUSTOMER_SQL = f"""WITH {GOLD}
SELECT customer_id, customer_name, CAST(sum(CAST(total_profit AS DECIMAL(38,2))) AS DOUBLE) AS total_profit FROM gold GROUP BY 1, 2 ORDER BY 3 DESC"""

PROFIT_BY_CUSTOMER_YEAR_SQL = f"""WITH {GOLD}
SELECT customer_id, customer_name, order_year, CAST(sum(CAST(total_profit AS DECIMAL(38,2))) AS DOUBLE) AS total_profit
FROM gold GROUP BY 1, 2, 3 ORDER BY customer_name NULLS FIRST, order_year NULLS FIRST"""

PROFIT_BY_YEAR_CATEGORY_SQL = f"""WITH {GOLD}
SELECT order_year, product_category, CAST(sum(CAST(total_profit AS DECIMAL(38,2))) AS DOUBLE) AS total_profit
FROM gold GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
