import os
from pathlib import Path

import pytest

from loadbay.modelling.history import BUYER_HISTORY, load_buyer_history
from loadbay.modelling.keys import SURROGATE_KEY_MAP, number_members
from loadbay.plans import onboarding
from loadbay.plans.order_stage import ORDER_STAGE, stage_partner_orders
from loadbay.plans.partner_buyers import CURRENT_BUYERS, load_partner_buyers
from loadbay.plans.partner_orders import CURRENT_ORDERS, QUARANTINE, load_partner_orders
from loadbay.plans.partner_run import (
    BUYER_QUARANTINE,
    LISTING_QUARANTINE,
    STAR_TARGET,
    run_partner_load,
)
from loadbay.repairs.rejects import repair_rejected_orders
from loadbay.repairs.withdrawal import withdraw_buyer_load
from loadbay.sources import partner
from loadbay.sources.reader import SchemaMismatchError, read_table
from loadbay.staging import order_feed
from loadbay.warehouse import Warehouse
from loadbay.warehouse.model import CUSTOMERS, FACTS, PRODUCTS
from tests.support import (
    to_multiset,
    make_buyer_change,
    day,
    frame,
    make_order_change,
    rows,
    count_written_rows,
    corrupt_data_files,
    stop_at_record,
)


@pytest.fixture
def small_partner(source):
    source.deliver(
        partner.ORDERS,
        [
            make_order_change(1, 10, day(1)),
            make_order_change(2, 20, day(1), buyer_id=2),
            make_order_change(3, 30, day(1), buyer_id=None, article="P-2"),
            make_order_change(4, 10, day(2), total="12,50", remark="raw"),
        ],
    )
    source.deliver(
        partner.BUYERS,
        [make_buyer_change(1, 1, day(1)), make_buyer_change(2, None, day(1))],
    )
    source.deliver(
        partner.PRODUCTS, [(1, " P-1 ", "Kettle", None, 5), (2, " ", "Lamp")]
    )
    source.deliver(partner.CATEGORIES, [(5, None, "Kitchen")])
    return source.path


def test_onboarding_recovers_from_failure_and_is_idempotent(small_partner, warehouse):
    with stop_at_record():
        onboarding.onboard_partner(small_partner, warehouse)
    assert warehouse.read(FACTS).isEmpty() and warehouse.read(CUSTOMERS).isEmpty()
    for _ in range(2):
        load_record = onboarding.onboard_partner(small_partner, warehouse)
    assert (load_record.loaded_through, load_record.stored_rows) == (day(2), 3)
    facts_df = warehouse.read(FACTS)
    assert rows(facts_df, "order_id") == to_multiset((10,), (20,), (30,))
    for dimension in (CUSTOMERS, PRODUCTS):
        keys = rows(warehouse.read(dimension), dimension.surrogate_key)
        assert (
            keys == to_multiset(*set(rows(facts_df, dimension.surrogate_key)))
            and ("-1",) in keys
        )
    rejected_df = warehouse.read(QUARANTINE)
    assert rows(rejected_df, "total", "remark", "reason") == to_multiset(
        ("12,50", "raw", "bad_amount")
    )
    assert rows(warehouse.read(BUYER_QUARANTINE), "reason") == to_multiset(
        ("no_buyer_id",)
    )
    assert rows(warehouse.read(LISTING_QUARANTINE), "reason") == to_multiset(
        ("no_article",)
    )


@pytest.mark.parametrize("job", [onboarding.onboard_partner, run_partner_load])
def test_schema_mismatch_fails_load_before_any_write(source, warehouse, job):
    for table in (partner.ORDERS, partner.BUYERS, partner.PRODUCTS):
        source.deliver(table, [])
    source.deliver(partner.CATEGORIES, [], partner.CATEGORIES.columns | {"name": "int"})
    with pytest.raises(SchemaMismatchError):
        job(source.path, warehouse)
    assert not Path(warehouse.folder.location).exists()


def test_incremental_loads_equal_full_load(
    spark, small_partner, source, warehouse, tmp_path
):
    onboarding.onboard_partner(small_partner, warehouse)
    source.deliver(
        partner.PRODUCTS, [(3, "P-2", "Late listing"), (4, None, "No article")]
    )
    source.deliver(partner.BUYERS, [make_buyer_change(5, None, day(3))])
    source.deliver(
        partner.BUYERS,
        [
            make_buyer_change(3, 2, day(1), day(3)),
            make_buyer_change(4, 1, day(3), town="New"),
        ],
    )
    late_change = make_order_change(0, 10, day(1), day(3), state="lost the tie")
    source.deliver(partner.ORDERS, [late_change, make_order_change(5, 40, day(3))])
    with stop_at_record(STAR_TARGET):
        run_partner_load(small_partner, warehouse)
    star_load = run_partner_load(small_partner, warehouse)[-1]
    assert (star_load.details["inserted"], star_load.details["updated"]) == (1, 2)
    full_load_warehouse = Warehouse(spark, str(tmp_path / "at_once"))
    onboarding.onboard_partner(small_partner, full_load_warehouse)
    for table in (CUSTOMERS, PRODUCTS, FACTS, BUYER_QUARANTINE, LISTING_QUARANTINE):
        assert rows(warehouse.read(table)) == rows(full_load_warehouse.read(table))
    corrupt_data_files(warehouse.folder.location)
    assert run_partner_load(small_partner, warehouse)[-1].written_tables == []


def test_rollback_propagates_to_star_schema(small_partner, source, warehouse):
    initial_version = onboarding.onboard_partner(small_partner, warehouse).version
    source.deliver(
        partner.BUYERS,
        [make_buyer_change(2 + n, n, day(3), town="Bad") for n in (1, 2)],
    )
    buyer_load, _, star_load = run_partner_load(small_partner, warehouse)
    assert star_load.details["updated"] == 1
    withdraw_buyer_load(warehouse, buyer_load.batch_id)
    run_partner_load(small_partner, warehouse)
    for table in (CUSTOMERS, FACTS):
        assert rows(warehouse.read(table)) == rows(
            warehouse.read(table, initial_version)
        )


def test_new_file_with_old_modification_time_is_not_skipped(source, warehouse):
    source.deliver(partner.ORDERS, [make_order_change(1, 10, day(1))])
    stage_partner_orders(source.path, warehouse)
    source.deliver(partner.ORDERS, [make_order_change(2, 20, day(2))])
    os.utime(Path(source.path, "partner_orders.parquet", "delivery-1.parquet"), (1, 1))
    assert stage_partner_orders(source.path, warehouse).stored_rows == 2


def test_validation_splits_raw_rows_into_accepted_and_rejected(
    spark, small_partner, warehouse
):
    order_feed.validate_partner_orders(small_partner, warehouse)
    changes_df = read_table(spark, small_partner, partner.ORDERS)
    assert rows(warehouse.read(order_feed.ACCEPTED)) == rows(
        changes_df.filter("change_id != 4")
    )
    rejected_df = changes_df.filter("change_id = 4").selectExpr("*", "'bad_amount'")
    assert rows(warehouse.read(order_feed.REJECTED)) == rows(rejected_df)


def test_partially_staged_export_resumes_without_duplicates(source, warehouse):
    first = make_order_change(1, 10, day(1))
    second = make_order_change(2, 20, day(1))
    source.deliver(partner.ORDERS, [first, first])
    stage_partner_orders(source.path, warehouse)
    source.deliver(partner.ORDERS, [first, second])
    load_record = stage_partner_orders(source.path, warehouse)
    assert (
        load_record.loaded_through,
        load_record.loaded_rows,
        load_record.stored_rows,
    ) == (day(1), 1, 2)
    assert rows(warehouse.read(ORDER_STAGE), "change_id", "batch_id") == to_multiset(
        (1, 1), (2, 2)
    )


def test_rejects_are_quarantined_once_and_released_when_repaired(
    small_partner, source, warehouse
):
    source.deliver(
        partner.ORDERS,
        [make_order_change(5, 20, day(3), placed_on="05.01.2024", total="x")],
    )
    assert load_partner_orders(small_partner, warehouse).details["rejected"] == 2
    assert load_partner_orders(small_partner, warehouse).details["rejected"] == 0
    assert repair_rejected_orders(warehouse).loaded_through == day(3)
    assert (10, 4, 12.5) in rows(
        warehouse.read(CURRENT_ORDERS), "order_id", "change_id", "amount"
    )
    remaining = rows(warehouse.read(QUARANTINE), "change_id", "placed_on", "reason")
    assert remaining == to_multiset((5, "05.01.2024", "bad_amount"))


def test_late_change_turns_no_op_update_into_history_version(source, warehouse):
    other_buyer_change = make_buyer_change(9, 2**21, day(1), town="C")
    same_town_changes = [
        make_buyer_change(1, 1, day(1), town="A"),
        make_buyer_change(3, 1, day(3), town="A"),
    ]
    source.deliver(partner.BUYERS, [*same_town_changes, other_buyer_change])
    load_buyer_history(source.path, warehouse)
    source.deliver(partner.BUYERS, [make_buyer_change(2, 1, day(2), day(4), town="B")])
    assert load_buyer_history(source.path, warehouse).loaded_rows == 1
    history_df = warehouse.read(BUYER_HISTORY)
    assert rows(
        history_df, "version_no", "valid_from", "valid_to", "town"
    ) == to_multiset(
        (1, day(1), day(2), "A"),
        (2, day(2), day(3), "B"),
        (3, day(3), None, "A"),
        (1, day(1), None, "C"),
    )
    assert count_written_rows(warehouse, BUYER_HISTORY, 2) == 3 + 1


def test_rolled_back_loads_are_not_reapplied(source, warehouse):
    for month in (1, 2, 3):
        source.deliver(partner.BUYERS, [make_buyer_change(month, 1, day(month))])
        load_partner_buyers(source.path, warehouse)
    withdraw_buyer_load(warehouse, 2)
    load_record = withdraw_buyer_load(warehouse, 3)
    assert (load_record.action, load_record.details["withdrawn_batch_id"]) == (
        "withdrawal",
        3,
    )
    load_partner_buyers(source.path, warehouse)
    assert rows(warehouse.read(CURRENT_BUYERS), "change_id") == to_multiset((1,))
    assert rows(warehouse.read(CURRENT_BUYERS, version=2), "change_id") == to_multiset(
        (2,)
    )
    with pytest.raises(ValueError):
        withdraw_buyer_load(warehouse, 99)


def test_surrogate_keys_are_sequential_and_stable_across_loads(spark, warehouse):
    for ids in ([9, 5, 5, None], [5, 9], [1, 9]):
        customers = [("shop", customer_id) for customer_id in ids]
        number_members(warehouse, frame(spark, customers, **CUSTOMERS.columns))
    key_map = rows(
        warehouse.read(SURROGATE_KEY_MAP), "customer_id", "member_no", "load_no"
    )
    assert key_map == to_multiset((5, 1, 1), (9, 2, 1), (1, 3, 3))
