"""Evaluate the models on held-out data."""

from datetime import date
from decimal import Decimal
from itertools import product
from statistics import mean

import pytest

from loadbay.learning.column_mapping import propose_mapping, suggest_column_mapping
from loadbay.learning.customer_match import MATCH_REVIEWS, learn_customer_match
from loadbay.learning.product_category import CategoryModel, learn_product_category
from loadbay.learning.unusual_rows import flag_unusual_rows
from loadbay.sources import partner, shop
from loadbay.sources.reader import read_table
from loadbay.warehouse.model import CUSTOMER_FIELDS, CUSTOMERS, FACTS, PRODUCTS
from tests.support import (
    to_multiset,
    day,
    frame,
    make_order_change,
    read_records,
    rows,
    make_shop_order,
)


def test_customer_match_auc_on_held_out_labels(spark, sample_dir):
    reviews = read_records(sample_dir, MATCH_REVIEWS)
    labels = {row["review_id"]: row["same_person"] for row in reviews}
    scored = learn_customer_match(spark, sample_dir).collect()
    positive_scores = [row.score for row in scored if labels[row.review_id] is True]
    negative_scores = [row.score for row in scored if labels[row.review_id] is False]
    roc_auc = mean(
        (a > b) + (a == b) / 2 for a, b in product(positive_scores, negative_scores)
    )
    assert roc_auc >= 0.92


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, source):
    reviews = read_records(sample_dir, MATCH_REVIEWS)
    for review in reviews:
        if review["queued_at"] >= day(5):
            review["same_person"] = not review["same_person"]
    source.deliver(MATCH_REVIEWS, reviews[::-1])
    for table in (partner.BUYERS, shop.CUSTOMERS):
        source.deliver(table, read_records(sample_dir, table))
    assert rows(learn_customer_match(spark, source.path)) == rows(
        learn_customer_match(spark, sample_dir)
    )


def test_each_unlabeled_or_held_out_pair_gets_one_score(spark, data_dir):
    expected_ids = [
        row["review_id"]
        for row in read_records(data_dir, MATCH_REVIEWS)
        if row["same_person"] is None or row["queued_at"] >= day(5)
    ]
    scored = learn_customer_match(spark, data_dir).collect()
    assert sorted(row.review_id for row in scored) == sorted(expected_ids)
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row[1:] for row in scored}) == len({row[1:3] for row in scored})


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.5), ("sf0.1", 0.8)])
def test_category_accuracy_on_held_out_products(spark, samples, scale, accuracy):
    data_dir = str(samples / scale)
    labels = {
        row["product_key"]: row["category"] for row in read_records(data_dir, PRODUCTS)
    }
    is_correct = [
        predicted == labels[product_key]
        for origin, product_key, predicted in learn_product_category(
            spark, data_dir
        ).collect()
        if origin == "warehouse" and labels[product_key] is not None
    ]
    assert mean(is_correct) >= accuracy


def test_every_product_gets_a_category_unless_training_set_is_empty(spark):
    train_rows = [
        ("red kettle", "A", "kitchen"),
        ("red lamp", "A", "light"),
        ("lamp", None, "light"),
    ]
    train_df = frame(
        spark, train_rows, title="string", brand="string", category="string"
    )
    product_rows = [(1, " KETTLE  red", "A"), (2, "unseen", None), (3, None, None)]
    products_df = frame(spark, product_rows, id="int", title="string", brand="string")
    predictions_df = CategoryModel(train_df).predict(products_df, ["id"])
    assert rows(predictions_df) == to_multiset(
        (1, "kitchen"), (2, "light"), (3, "light")
    )
    untrained_predictions_df = CategoryModel(train_df.limit(0)).predict(
        products_df, ["id"]
    )
    assert rows(untrained_predictions_df) == to_multiset(
        (1, None), (2, None), (3, None)
    )


def test_suggested_mapping_matches_load_mapping(spark, sample_dir):
    mapping_df = suggest_column_mapping(spark, sample_dir).filter(
        "warehouse_column IS NOT NULL"
    )
    assert rows(
        mapping_df, "source_column", "warehouse_table", "warehouse_column"
    ) == to_multiset(
        ("order_no", "dw_orders", "order_id"),
        ("buyer_id", "dw_orders", "customer_id"),
        ("article", "dw_orders", "product_key"),
        ("placed_on", "dw_orders", "order_date"),
        ("state", "dw_orders", "status"),
        ("qty", "dw_orders", "quantity"),
        ("total", "dw_orders", "amount"),
        ("changed_at", "dw_orders", "updated_at"),
        ("buyer_id", "dw_customers", "customer_id"),
        ("full_name", "dw_customers", "name"),
        ("email", "dw_customers", "email"),
        ("phone", "dw_customers", "phone"),
        ("town", "dw_customers", "city"),
        ("changed_at", "dw_customers", "updated_at"),
        ("article", "dw_products", "sku"),
        ("title", "dw_products", "title"),
        ("brand", "dw_products", "brand"),
    )


def test_columns_are_mapped_without_descriptive_names(spark, sample_dir):
    buyers_df = read_table(spark, sample_dir, partner.BUYERS)
    renamed_df = buyers_df.selectExpr(
        "town AS a", "phone AS b", "full_name AS c", "string(NULL) AS d"
    )
    customers_df = read_table(spark, sample_dir, CUSTOMERS).select(*CUSTOMER_FIELDS)
    mapping_df = propose_mapping({"people": renamed_df}, {"members": customers_df})
    assert rows(mapping_df, "source_column", "warehouse_column") == to_multiset(
        ("a", "city"), ("b", "phone"), ("c", "name"), ("d", None)
    )


def test_id_content_similarity_ignores_data_type(spark):
    ids_df = spark.range(100_000, 105_000)
    source_dfs = {
        dtype: ids_df.selectExpr(f"{dtype}(id) AS a")
        for dtype in ("bigint", "int", "string")
    }
    mapping_df = propose_mapping(
        source_dfs | {"others": ids_df.selectExpr("id + 5000 AS a")}, {"known": ids_df}
    )
    scores = dict(mapping_df.select("source_table", "content_similarity").collect())
    assert scores == {"bigint": 1.0, "int": 1.0, "string": 1.0, "others": 0.6667}


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_models_handle_edge_case_and_empty_tables(spark, data_dir):
    tables = (partner.ORDERS, partner.BUYERS, partner.PRODUCTS)
    mapped = rows(
        suggest_column_mapping(spark, data_dir), "source_table", "source_column"
    )
    assert mapped == to_multiset(
        *((table.name, name) for table in tables for name in table.columns)
    )
    assert set(rows(flag_unusual_rows(spark, data_dir), "change_id").values()) <= {1}
    assert (None,) not in rows(
        learn_product_category(spark, data_dir), "predicted_category"
    )


def test_anomalous_orders_are_flagged_despite_baseline_outliers(spark, source):
    baseline = [
        make_shop_order(
            n, day(1, 5 + n % 4), quantity=1 + n % 5, amount=Decimal(10 + n % 90)
        )
        for n in range(5_000)
    ]
    outlier = make_shop_order(
        -1, day(1, 5), quantity=9_999, order_date=date(1970, 1, 1), status="odd"
    )
    source.deliver(FACTS, [*baseline, outlier])
    cases = [
        {},
        {"qty": None, "state": None},
        {"qty": 9_999},
        {"qty": 0},
        {"total": "-10.00"},
        {"placed_on": "1970-01-01"},
        {"state": "odd"},
        {"qty": 9_999, "total": "invalid"},
    ]
    changes = [
        make_order_change(n, n, day(1, 6), **overrides)
        for n, overrides in enumerate(cases)
    ]
    source.deliver(partner.ORDERS, changes * 2)
    assert rows(
        flag_unusual_rows(spark, source.path), "change_id", "reasons"
    ) == to_multiset(
        (2, "quantity_high,unit_price_low"),
        (3, "quantity_low"),
        (4, "amount_low,unit_price_low"),
        (5, "days_since_order_high"),
        (6, "status_unfamiliar"),
    )
