"""Tests for declarative loads and for loads that restate previously stored data."""

from datetime import date, datetime
from unittest import mock

import pytest

from loadbay.cli import main
from loadbay.increments import declared
from loadbay.increments.declared import load_declared
from loadbay.modelling.milestones import ORDER_MILESTONES, load_order_milestones
from loadbay.modelling.snapshots import DAILY_SNAPSHOT, load_daily_snapshot
from loadbay.plans import quality_gate
from loadbay.plans.wholesale_lines import CURRENT_LINES, QUARANTINE, WHOLESALE_LINES
from loadbay.sources import outlets, partner, wholesale
from loadbay.streaming.guarded_files import account_for_files, start_guarded_files
from loadbay.warehouse.model import FACTS
from tests.support import (
    to_multiset,
    data_files,
    day,
    make_order_change,
    rows,
    make_shop_order,
    stop_at_record,
)


def test_declared_load_is_idempotent_across_interruption_and_redelivery(
    source, warehouse
):
    shipments = [(1, 1, day(1)), (1, 2, None), (5, 1, day(1))]
    lines = [
        (order, line, 7, 7, 2.0, 9.0, ship_date) for order, line, ship_date in shipments
    ]
    source.deliver(wholesale.ORDERS, [(1, 44)])
    source.deliver(wholesale.LINES, lines)
    load_declared(WHOLESALE_LINES, source.path, warehouse)
    source.deliver(wholesale.LINES, [*lines, (1, 1, 8, 7, 3.0, None, day(2))])
    with stop_at_record():
        load_declared(WHOLESALE_LINES, source.path, warehouse)
    load_record = load_declared(WHOLESALE_LINES, source.path, warehouse)
    assert load_record.details == {"inserted": 0, "updated": 1, "rejected": 0}
    stored_rows = rows(warehouse.read(CURRENT_LINES))
    assert stored_rows == to_multiset(
        ("wholesale", 1, 1, 44, 8, 3.0, None, day(2), 1, 2)
    )
    assert rows(warehouse.read(QUARANTINE), "reason") == to_multiset(
        ("no_ship_date",), ("unknown_order",)
    )


@pytest.mark.parametrize(("line_count", "working_tables"), [(40, 1), (2, 3)])
def test_lookup_table_is_prefiltered_only_for_small_batches(
    source, warehouse, no_broadcast, line_count, working_tables
):
    source.deliver(
        wholesale.ORDERS, [(order, 100 + order, day(1)) for order in range(40)]
    )
    lines = [(order, 1, 7, 7, 2.0, 9.0, day(1)) for order in range(-1, line_count)]
    source.deliver(wholesale.LINES, lines)
    with mock.patch.object(
        declared, "materialize", wraps=declared.materialize
    ) as materialize_spy:
        load_declared(WHOLESALE_LINES, source.path, warehouse)
    materialized_dfs = [call.args[0] for call in materialize_spy.call_args_list]
    assert len(materialized_dfs) == working_tables
    assert not any("o_orderdate" in df.columns for df in materialized_dfs)
    assert all(
        file.endswith(".zstd.parquet") for file in data_files(warehouse, CURRENT_LINES)
    )
    stored_rows = rows(warehouse.read(CURRENT_LINES), "order_id", "customer_id")
    assert stored_rows == to_multiset(
        *((order, 100 + order) for order in range(line_count))
    )
    assert rows(warehouse.read(QUARANTINE), "l_orderkey", "reason") == to_multiset(
        (-1, "unknown_order")
    )


def test_quality_gate_persists_held_changes_and_is_idempotent(source, warehouse):
    valid = [make_order_change(n, n, day(1, 3)) for n in range(10, 40)]
    invalid = [
        make_order_change(3, 10, day(1, 4), day(1, 3), qty=3),
        make_order_change(4, None, day(1, 3)),
    ]
    failing_day = [
        make_order_change(1, 1, day(1)),
        make_order_change(2, 2, day(1), total="x"),
    ]
    source.deliver(FACTS, [make_shop_order(1, day(1))])
    for _ in range(2):
        source.deliver(partner.ORDERS, valid + invalid + failing_day)
        quality_gate.load_gated_orders(source.path, warehouse)
    assert rows(warehouse.read(quality_gate.GATED_ORDERS), "change_id") == to_multiset(
        *zip(range(10, 40))
    )
    assert rows(
        warehouse.read(quality_gate.HELD_CHANGES), "change_id", "total", "reason"
    ) == to_multiset(
        (1, "10.00", "held_errors"), (2, "x", "held_errors"), (3, "10.00", "held_row")
    )
    assert rows(warehouse.read(quality_gate.QUARANTINE), "reason") == to_multiset(
        ("no_order_no",)
    )
    assert rows(warehouse.read(quality_gate.DELIVERIES)) == to_multiset(
        (date(2024, 1, 1), 2, 1, None, "held_errors"),
        (date(2024, 1, 3), 32, 1, None, "passed"),
    )


def test_release_persists_across_loads_and_preserves_newer_changes(source, warehouse):
    first_day = [make_order_change(1, 1, day(1)), make_order_change(2, 2, day(1))]
    first_day += [
        make_order_change(3, 3, day(1), qty=3),
        make_order_change(4, None, day(1)),
    ]
    passing_day = [make_order_change(5, 5, day(1, 2))]
    late = [
        make_order_change(6, 5, day(1), day(1, 3)),
        make_order_change(7, 7, day(1, 3)),
    ]
    invalid = [
        make_order_change(8, 8, day(1, 3), qty=3),
        make_order_change(9, None, day(1, 3)),
    ]
    source.deliver(FACTS, [make_shop_order(1, day(1))])
    source.deliver(partner.ORDERS, first_day + passing_day + late + invalid)
    watermark = quality_gate.load_gated_orders(source.path, warehouse).loaded_through

    held_date = date(2024, 1, 3)
    date_args = ["--first", "2024-01-02", "--last", str(held_date)]
    main(["release-deliveries", "--warehouse", warehouse.folder.location, *date_args])
    rerun_record = quality_gate.release_deliveries(warehouse, held_date, held_date)
    assert (rerun_record.details["released"], rerun_record.loaded_through) == (
        0,
        watermark,
    )
    source.deliver(
        partner.ORDERS, [*late, *invalid, make_order_change(10, 10, day(1, 3))]
    )
    quality_gate.load_gated_orders(source.path, warehouse)

    assert rows(
        quality_gate.gate_outcomes(warehouse), "change_id", "outcome"
    ) == to_multiset(
        *((change_id, "held_errors") for change_id in (1, 2, 3, 4)),
        *((change_id, "published") for change_id in (5, 7, 10)),
        (6, "superseded"),
        (8, "held_row"),
        (9, "rejected"),
    )
    held_ids = rows(warehouse.read(quality_gate.HELD_CHANGES), "change_id")
    assert held_ids == to_multiset(*zip((1, 2, 3, 4, 8)))
    assert rows(warehouse.read(quality_gate.QUARANTINE), "reason") == to_multiset(
        ("no_order_no",)
    )
    verdicts = rows(warehouse.read(quality_gate.DELIVERIES), "change_count", "verdict")
    assert verdicts == to_multiset((4, "held_errors"), (1, "passed"), (5, "released"))


def test_late_arriving_change_backfills_milestone_and_restates_snapshots(
    source, warehouse
):
    on_time = [
        make_order_change(1, 10, day(1)),
        make_order_change(3, 10, day(1, 4), state="Delivered "),
    ]
    late = make_order_change(
        2, 10, day(1, 2), datetime(2024, 2, 1), state="paid", total="7"
    )
    for delivery in (on_time, [late, *on_time]):
        source.deliver(partner.ORDERS, delivery)
        load_order_milestones(source.path, warehouse)
        load_daily_snapshot(source.path, warehouse)
    milestones = rows(
        warehouse.read(ORDER_MILESTONES), "status", "paid_at", "seconds_to_deliver"
    )
    assert milestones == to_multiset(("delivered", day(1, 2), 3 * 86_400))
    assert rows(warehouse.read(DAILY_SNAPSHOT)) == to_multiset(
        (date(2024, 1, 1), "new", 1, 10, 1),
        (date(2024, 1, 2), "paid", 1, 7, 1),
        (date(2024, 1, 3), "paid", 1, 7, 0),
        (date(2024, 1, 4), "delivered", 1, 10, 1),
    )


def test_redelivered_file_does_not_overwrite_correction(source, warehouse):
    header = "receipt,sold_on,sku,qty,amount"
    original = [header, "R-1,2024-01-05,S-1,1,10", "R-2,2024-01-05,S-1,1,5", ""]
    correction = [header, "R-1,2024-01-05,S-1,1,8"]
    deliveries = [{"a": original, "b": correction}, {"c": original, "d": ["no header"]}]
    for files in deliveries:
        lines = [
            (name, line_no, line)
            for name in files
            for line_no, line in enumerate(files[name])
        ]
        source.deliver(outlets.FILES, lines)
        start_guarded_files(source.path, warehouse).awaitTermination()
    assert rows(account_for_files(warehouse)) == to_multiset(
        ("a", "loaded", 1, 1, 5),
        ("b", "loaded", 0, 1, 8),
        ("c", "resent", 0, 0, 0),
        ("d", "refused", 0, 0, 0),
    )
