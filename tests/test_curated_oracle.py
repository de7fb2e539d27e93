"""The raw-to-gold jobs against their reference SQL, on the regular tables and the odd ones."""

import pytest

from strata.plans import curated_sql as S
from strata.plans import runs
from tests.oracle import assert_same_rows

CASES = [
    ("dedup_latest_orders", runs.run_dedup_latest_orders, S.LATEST_ORDERS_SQL),
    ("parse_order_dates", runs.run_parse_order_dates, S.PARSE_ORDER_DATES_SQL),
    ("refine_customer_history", runs.run_refine_customer_history, S.CUSTOMER_HISTORY_SQL),
    ("refine_customer_snapshot", runs.run_refine_customer_snapshot, S.CUSTOMER_SNAPSHOT_SQL),
    ("refine_product_history", runs.run_refine_product_history, S.PRODUCT_HISTORY_SQL),
    ("validate_orders", runs.run_validate_orders, S.VALIDATE_ORDERS_SQL),
    ("gold_profit", runs.run_gold_profit, S.GOLD_PROFIT_SQL),
    ("profit_by_year", runs.run_profit_by_year, S.PROFIT_BY_YEAR_SQL),
    ("profit_by_customer", runs.run_profit_by_customer, S.PROFIT_BY_CUSTOMER_SQL),
    ("profit_by_customer_year", runs.run_profit_by_customer_year, S.PROFIT_BY_CUSTOMER_YEAR_SQL),
    ("profit_by_year_category", runs.run_profit_by_year_category, S.PROFIT_BY_YEAR_CATEGORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
