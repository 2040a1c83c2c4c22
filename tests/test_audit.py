from hashlib import sha256
from importlib.resources import files

from loadbay.monitoring.integrity import audit_replica, audit_warehouse
from loadbay.warehouse.model import CUSTOMERS, FACTS, PRODUCTS, UNKNOWN_MEMBER
from tests.support import (
    assert_equals_sql,
    to_multiset,
    customer,
    day,
    rows,
    make_shop_order,
)


def test_warehouse_audit_reports_expected_violation_counts(spark, source):
    surrogate_key = sha256(b"4:shop1:1").hexdigest()
    customers = [customer(1, customer_key=surrogate_key)] * 2 + [
        customer(2, customer_key=None)
    ]
    source.deliver(CUSTOMERS, customers)
    source.deliver(PRODUCTS, [UNKNOWN_MEMBER])
    customer_refs = [(1, surrogate_key), (2, surrogate_key), (2, None), (None, "-1")]
    source.deliver(
        FACTS,
        [
            make_shop_order(
                order_id, day(1), customer_id=customer_id, customer_key=customer_key
            )
            for order_id, (customer_id, customer_key) in enumerate(customer_refs)
        ],
    )
    assert rows(
        audit_warehouse(spark, source.path).filter("failed_rows > 0")
    ) == to_multiset(
        ("dw_customers", "shop", "duplicate_row", 3, 2),
        ("dw_customers", "shop", "foreign_member_key", 3, 1),
        ("dw_customers", "unknown", "missing_unknown_member", 1, 1),
        ("dw_orders", "shop", "wrong_customer", 4, 1),
        ("dw_orders", "shop", "dangling_customer", 4, 1),
        ("dw_orders", "shop", "unknown_product", 4, 4),
    )


def test_corrupted_replica_audit_matches_reference_sql(spark, sample_dir):
    sql = files("loadbay.monitoring").joinpath("sql/audit_warehouse.sql").read_text()
    replica_sql = sql.replace("FROM dw_", "FROM replica_")
    assert_equals_sql(audit_replica(spark, sample_dir), sample_dir, replica_sql)
