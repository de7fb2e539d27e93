"""The built-in rule sets of the curated tables, in rule order.

Each is the same table a user can supply as a CSV file or a rules table: field, datatype, rule
type, format (default, pattern, mode or bound), action and parameters.
"""

from strata.operators.rules import Rule, load_rules

# Customers: reject blank ids; default, strip and title-case the name.
CUSTOMER_RULES = load_rules(
    [
        {"field_name": "customer_id", "datatype": "string", "ruletype": "not_null", "format": None, "action": "quarantine", "rule_params": None},
        {"field_name": "customer_name", "datatype": "string", "ruletype": "not_null", "format": "UNKNOWN CUSTOMER", "action": "clean", "rule_params": None},
        {"field_name": "customer_name", "datatype": "string", "ruletype": "regex", "format": "[^A-Za-z .'-]", "action": "clean", "rule_params": None},
        {"field_name": "customer_name", "datatype": "string", "ruletype": "case", "format": "title", "action": "clean", "rule_params": None},
    ]
)

# Products: reject blank, duplicate or conflicting ids and missing prices; default and title-case text.
PRODUCT_RULES = load_rules(
    [
        {"field_name": "product_id", "datatype": "string", "ruletype": "not_null", "format": None, "action": "quarantine", "rule_params": None},
        {"field_name": "product_id", "datatype": "string", "ruletype": "duplicate_key", "format": None, "action": "quarantine", "rule_params": None},
        {"field_name": "product_id", "datatype": "string", "ruletype": "conflicting_key", "format": None, "action": "quarantine", "rule_params": "product_name,category,sub_category"},
        {"field_name": "product_name", "datatype": "string", "ruletype": "not_null", "format": "UNKNOWN PRODUCT", "action": "clean", "rule_params": None},
        {"field_name": "product_name", "datatype": "string", "ruletype": "case", "format": "title", "action": "clean", "rule_params": None},
        {"field_name": "category", "datatype": "string", "ruletype": "case", "format": "title", "action": "clean", "rule_params": None},
        {"field_name": "sub_category", "datatype": "string", "ruletype": "case", "format": "title", "action": "clean", "rule_params": None},
        {"field_name": "standard_price", "datatype": "double", "ruletype": "not_null", "format": None, "action": "quarantine", "rule_params": None},
    ]
)

# Orders: day-first dates, two-place money; reject blank or unknown ids, quantity under 1,
# discount outside 0..1 and orders whose date could not be read.
ORDER_RULES = load_rules(
    [
        {"field_name": "order_id", "datatype": "string", "ruletype": "not_null", "format": None, "action": "quarantine", "rule_params": None},
        {"field_name": "customer_id", "datatype": "string", "ruletype": "not_null", "format": None, "action": "quarantine", "rule_params": None},
        {"field_name": "product_id", "datatype": "string", "ruletype": "not_null", "format": None, "action": "quarantine", "rule_params": None},
        {"field_name": "product_id", "datatype": "string", "ruletype": "ref_integrity", "format": None, "action": "quarantine", "rule_params": "silver_dim_product.product_id"},
        {"field_name": "customer_id", "datatype": "string", "ruletype": "ref_integrity", "format": None, "action": "quarantine", "rule_params": "silver_dim_customer.customer_id"},
        {"field_name": "order_date", "datatype": "date", "ruletype": "date_format", "format": "d/M/yyyy", "action": "clean", "rule_params": None},
        {"field_name": "ship_date", "datatype": "date", "ruletype": "date_format", "format": "d/M/yyyy", "action": "clean", "rule_params": None},
        {"field_name": "quantity", "datatype": "integer", "ruletype": "min", "format": "1", "action": "quarantine", "rule_params": None},
        {"field_name": "price", "datatype": "decimal", "ruletype": "precision", "format": "18,2", "action": "clean", "rule_params": None},
        {"field_name": "discount", "datatype": "decimal", "ruletype": "range", "format": "0,1", "action": "quarantine", "rule_params": None},
        {"field_name": "profit", "datatype": "decimal", "ruletype": "precision", "format": "18,2", "action": "clean", "rule_params": None},
        {"field_name": "order_date", "datatype": "date", "ruletype": "not_null", "format": None, "action": "quarantine", "rule_params": None},
    ]
)

__all__ = ["CUSTOMER_RULES", "ORDER_RULES", "PRODUCT_RULES", "Rule"]
