"""Checks, profiles and reports against their reference SQL."""

import pytest

from strata.plans import checks, runs
from strata.plans import checks_sql as S
from tests.oracle import assert_same_rows

CASES = [
    ("quality_scorecard", runs.run_quality_scorecard, S.QUALITY_SCORECARD_SQL),
    ("quarantine_by_reason", runs.run_quarantine_by_reason, S.QUARANTINE_BY_REASON_SQL),
    ("profit_by_segment_as_of_order", runs.run_profit_by_segment_as_of_order, S.PROFIT_BY_SEGMENT_AS_OF_ORDER_SQL),
    ("check_duplicate_keys", checks.run_check_duplicate_keys, S.CHECK_DUPLICATE_KEYS_SQL),
    ("check_conflicting_keys", checks.run_check_conflicting_keys, S.CHECK_CONFLICTING_KEYS_SQL),
    ("check_missing_references", checks.run_check_missing_references, S.CHECK_MISSING_REFERENCES_SQL),
    ("check_freshness", checks.run_check_freshness, S.CHECK_FRESHNESS_SQL),
    ("source_inventory", checks.run_source_inventory, S.SOURCE_INVENTORY_SQL),
    ("bronze_load_summary", checks.run_bronze_load_summary, S.BRONZE_LOAD_SUMMARY_SQL),
    ("clean_integer_postal", checks.run_clean_integer_postal, S.CLEAN_INTEGER_POSTAL_SQL),
    ("round_order_money", checks.run_round_order_money, S.ROUND_ORDER_MONEY_SQL),
    ("transform_chain_orders", checks.run_transform_chain_orders, S.TRANSFORM_CHAIN_ORDERS_SQL),
    ("join_current_dimension", checks.run_join_current_dimension, S.JOIN_CURRENT_DIMENSION_SQL),
    ("orders_without_customer", checks.run_orders_without_customer, S.ORDERS_WITHOUT_CUSTOMER_SQL),
    ("customers_without_orders", checks.run_customers_without_orders, S.CUSTOMERS_WITHOUT_ORDERS_SQL),
    ("reconcile_orders_changes", checks.run_reconcile_orders_changes, S.RECONCILE_ORDERS_CHANGES_SQL),
    ("customer_snapshot_as_of", checks.run_customer_snapshot_as_of, S.CUSTOMER_SNAPSHOT_AS_OF_SQL),
    ("check_history_integrity", checks.run_check_history_integrity, S.CHECK_HISTORY_INTEGRITY_SQL),
    ("lint_quality_rules", checks.run_lint_quality_rules, S.LINT_QUALITY_RULES_SQL),
    ("clean_by_rules", checks.run_clean_by_rules, S.CLEAN_BY_RULES_SQL),
    ("validate_by_rules", checks.run_validate_by_rules, S.VALIDATE_BY_RULES_SQL),
    ("order_date_anomalies", checks.run_order_date_anomalies, S.ORDER_DATE_ANOMALIES_SQL),
    ("customer_version_changes", checks.run_customer_version_changes, S.CUSTOMER_VERSION_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
