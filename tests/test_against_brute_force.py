from loadbay.matching.customers import match_customers_by_name
from loadbay.plans.app_orders import add_json_source
from loadbay.profiling.json_drift import detect_json_drift
from loadbay.sources import app, partner
from loadbay.warehouse.model import CUSTOMERS, PRODUCTS
from tests import brute_force
from tests.support import read_records, rows


def test_json_order_lines_match_brute_force(spark, data_dir):
    messages = read_records(data_dir, app.MESSAGES)
    products = read_records(data_dir, PRODUCTS)
    assert rows(add_json_source(spark, data_dir)) == brute_force.order_lines(
        messages, products
    )


def test_json_paths_match_brute_force(spark, data_dir):
    expected = brute_force.json_paths(read_records(data_dir, app.MESSAGES))
    assert rows(detect_json_drift(spark, data_dir)) == expected


def test_closest_customer_names_match_brute_force(spark, data_dir):
    buyers = read_records(data_dir, partner.BUYERS)
    customers = read_records(data_dir, CUSTOMERS)
    expected = brute_force.closest_names(buyers, customers)
    assert rows(match_customers_by_name(spark, data_dir)) == expected
