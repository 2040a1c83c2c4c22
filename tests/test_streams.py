"""Streaming tests covering out-of-order input and restarts after pre- and post-commit failures."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, to_date

from loadbay.functions.keys import member_key, key_or_unknown
from loadbay.operators.validation import split_by_rules, union_with_verdicts
from loadbay.plans.shop_orders import apply_shop_orders
from loadbay.sources import app, partner, shop
from loadbay.sources.reader import read_table
from loadbay.streaming import facts, landing, totals, validation
from loadbay.streaming.batches import Pace
from loadbay.warehouse import Warehouse
from loadbay.warehouse.model import FACTS
from tests.support import (
    to_multiset,
    day,
    make_order_change,
    read_records,
    rows,
    stop_at_record,
)


@pytest.fixture
def stream_roughly(source, awkward_dir):
    def run_stream_with_failures(start_stream, warehouse, *tables):
        table_records = [read_records(awkward_dir, table) for table in tables]
        for records in table_records:
            random.Random(5).shuffle(records)

        def deliver_and_run(batch_index):
            for table, records in zip(tables, table_records):
                source.deliver(table, records[batch_index::3])
            start_stream(source.path, warehouse).awaitTermination()

        with stop_at_record():
            deliver_and_run(0)
        with stop_at_record(recorded=True):
            deliver_and_run(1)
        start_stream(source.path, warehouse).awaitTermination()
        deliver_and_run(2)

    return run_stream_with_failures


@pytest.fixture
def orders(spark, awkward_dir):
    return read_table(spark, awkward_dir, partner.ORDERS)


def test_raw_ingestion_is_exactly_once_and_preserves_source_duplicates(
    stream_roughly, warehouse, orders
):
    stream_roughly(landing.start_raw_orders, warehouse, partner.ORDERS)
    assert rows(warehouse.read(landing.RAW_ORDERS)) == rows(orders)
    assert rows(warehouse.control.read(), "batch_id") == to_multiset((0,), (1,), (2,))


def test_messages_are_deduplicated_across_batch_and_stream(
    spark, stream_roughly, warehouse, awkward_dir
):
    messages_df = read_table(spark, awkward_dir, app.MESSAGES)
    landing.store_messages(warehouse, messages_df.filter("month(received_at) = 3"))
    stream_roughly(landing.start_new_messages, warehouse, app.MESSAGES)
    assert rows(warehouse.read(landing.STORED_MESSAGES)) == Counter(
        (message_id, received_at, body, "batch" if received_at.month == 3 else "stream")
        for message_id, received_at, body in rows(messages_df)
    )


def test_validation_outputs_and_counts_match_batch_results(
    stream_roughly, warehouse, orders
):
    stream_roughly(validation.start_order_validation, warehouse, partner.ORDERS)
    accepted_df, rejected_df = split_by_rules(orders, partner.order_rules())
    assert rows(warehouse.read(validation.ACCEPTED)) == rows(accepted_df)
    assert rows(warehouse.read(validation.QUARANTINE)) == rows(rejected_df)
    late_change_id = expr(
        "if(exported_at > changed_at + INTERVAL 1 DAY, change_id, NULL)"
    )
    expected_counts_df = (
        union_with_verdicts(accepted_df, rejected_df)
        .groupBy(to_date("exported_at"), "verdict")
        .agg(count("*"), count_distinct("change_id"), count_distinct(late_change_id))
    )
    assert rows(warehouse.read(validation.DAILY_VERDICTS)) == rows(expected_counts_df)


def test_buyer_totals_match_full_recomputation(stream_roughly, warehouse, orders):
    stream_roughly(totals.start_buyer_totals, warehouse, partner.ORDERS)
    accepted_df, _ = split_by_rules(orders, partner.order_rules())
    by_buyer = partner.current_orders(accepted_df).groupBy("customer_id")
    expected_df = by_buyer.agg(count("*"), F.sum("amount"), F.max("updated_at"))
    assert rows(warehouse.read(totals.BUYER_TOTALS)) == rows(expected_df)


def test_reassigning_order_recomputes_buyer_totals_and_timestamps(source, warehouse):
    unchanged_order = make_order_change(1, 10, day(1))
    order_to_reassign = make_order_change(2, 20, day(2))
    source.deliver(
        partner.ORDERS,
        [
            unchanged_order,
            order_to_reassign,
            make_order_change(3, 30, day(2), buyer_id=3),
        ],
    )
    totals.start_buyer_totals(source.path, warehouse).awaitTermination()
    updates = [
        make_order_change(4, 20, day(3), buyer_id=None),
        make_order_change(5, 30, day(4), buyer_id=None),
    ]
    source.deliver(partner.ORDERS, updates)
    totals.start_buyer_totals(source.path, warehouse).awaitTermination()
    totals_df = warehouse.read(totals.BUYER_TOTALS)
    assert rows(totals_df) == to_multiset((1, 1, 10, day(1)), (None, 2, 20, day(4)))


def test_facts_are_updated_for_late_arriving_buyers(
    spark, stream_roughly, warehouse, orders, awkward_dir
):
    stream_roughly(facts.start_partner_facts, warehouse, partner.ORDERS, partner.BUYERS)
    buyers_df = partner.current_buyers(
        read_table(spark, awkward_dir, partner.BUYERS)
    ).select(
        col("buyer_id").alias("customer_id"),
        member_key("partner", "buyer_id").alias("key"),
        "town",
    )
    expected_df = (
        partner.current_orders(orders.filter("order_no IS NOT NULL"))
        .join(buyers_df, "customer_id", "left")
        .select(
            "order_id",
            "change_id",
            "customer_id",
            key_or_unknown("key"),
            "town",
            "updated_at",
        )
    )
    assert rows(warehouse.read(facts.PARTNER_FACTS)) == rows(expected_df)


def test_streamed_shop_orders_match_batch_load(
    spark, stream_roughly, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), inherited=awkward_dir)
    batch_load = warehouse.begin("never published")
    apply_shop_orders(batch_load, read_table(spark, awkward_dir, shop.ORDERS))
    stream_roughly(facts.start_shop_orders, warehouse, shop.ORDERS)
    assert rows(warehouse.read(FACTS)) == rows(batch_load.read(FACTS))


def test_backlog_processing_respects_max_files_per_trigger(source, warehouse):
    for n in range(3):
        source.deliver(partner.ORDERS, [make_order_change(n, n, day(1))])
    query = landing.start_raw_orders(
        source.path, warehouse, Pace("0.1 seconds", max_files=2)
    )
    query.processAllAvailable()
    query.stop()
    assert rows(warehouse.control.read(), "batch_id", "loaded_rows") == to_multiset(
        (0, 2), (1, 1)
    )


def test_stream_restart_fails_when_checkpoint_is_missing(source, warehouse):
    source.deliver(partner.ORDERS, [])
    warehouse.begin(landing.RAW_ORDERS.name).publish()
    with pytest.raises(RuntimeError, match="progress"):
        landing.start_raw_orders(source.path, warehouse)
