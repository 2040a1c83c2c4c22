from datetime import date, timedelta
from decimal import Decimal

import pytest

from loadbay.monitoring.integrity import audit_warehouse
from loadbay.monitoring.reconciliation import find_missed_changes
from loadbay.plans.monthly_totals import MONTHLY_TOTALS, build_monthly_totals
from loadbay.plans.shop_customers import load_shop_customers
from loadbay.plans.shop_deletes import (
    ORDER_ARCHIVE,
    delete_vanished_rows,
    deletion_outcomes,
)
from loadbay.plans.shop_orders import load_shop_orders
from loadbay.plans.shop_run import CUSTOMER_TOTALS, run_shop_load
from loadbay.repairs.fact_table import (
    backfill_shop_orders,
    order_ids_in_date_range,
    rekey_facts,
    repoint_merged_accounts,
    resync_shop_orders,
)
from loadbay.sources import shop
from loadbay.sources.reader import read_table
from loadbay.streaming.facts import start_shop_orders
from loadbay.warehouse import Warehouse
from loadbay.warehouse.maintenance import adopt_table
from loadbay.warehouse.model import CUSTOMERS, FACTS
from loadbay.warehouse.versions import changed_rows
from tests.support import (
    SourceLocation,
    to_multiset,
    customer,
    day,
    get_query_plan,
    rows,
    count_written_rows,
    make_shop_order,
    corrupt_data_files,
    stop_at_record,
)


def make_orders_for_year(count, updated_at, **overrides):
    dates = [date(2023, 1 + n % 12, 9) for n in range(count)]
    return [
        make_shop_order(n, updated_at, order_date=dt, **overrides)
        for n, dt in enumerate(dates)
    ]


def test_orders_are_loaded_exactly_once_from_lookback_start(source, warehouse):
    lookback = timedelta(days=2)
    lookback_start = day(6) - lookback
    source.deliver(FACTS, [make_shop_order(1, day(6))])
    source.deliver(
        shop.ORDERS,
        [
            make_shop_order(1, day(6), status="same time, other value"),
            make_shop_order(2, lookback_start),
            make_shop_order(3, lookback_start - timedelta(seconds=1)),
            make_shop_order(4, day(6, 2)),
        ],
    )
    with stop_at_record():
        load_shop_orders(source.path, warehouse, lookback)
    assert warehouse.read(FACTS).count() == 1
    first_run, second_run = (
        load_shop_orders(source.path, warehouse, lookback) for _ in range(2)
    )
    assert (first_run.loaded_through, first_run.loaded_rows, first_run.stored_rows) == (
        day(6, 2),
        2,
        3,
    )
    assert (
        second_run.loaded_through,
        second_run.loaded_rows,
        second_run.written_tables,
    ) == (day(6, 2), 0, [])
    stored_rows = rows(warehouse.read(FACTS), "order_id", "status")
    assert stored_rows == to_multiset((1, "new"), (2, "new"), (4, "new"))


def test_customer_load_counts_each_change_type(source, warehouse):
    source.deliver(CUSTOMERS, [customer(1), customer(2, city="A"), customer(3)])
    source.deliver(shop.CUSTOMERS, [customer(1), customer(2, city="a"), customer(4)])
    record = load_shop_customers(source.path, warehouse, day(7))
    assert record.details == {"inserted": 1, "updated": 1, "unchanged": 1, "missing": 1}
    customers = rows(warehouse.read(CUSTOMERS), "customer_key", "city", "updated_at")
    assert customers >= to_multiset(
        ("key-1", None, day(1)), ("key-2", "a", day(7)), ("key-3", None, day(1))
    )
    assert load_shop_customers(source.path, warehouse, day(8)).written_tables == []


def test_interrupted_run_resumes_from_first_uncommitted_table(source, warehouse):
    source.deliver(FACTS, [make_shop_order(1, day(1), source_system="store")])
    source.deliver(shop.CUSTOMERS, [customer(1, name="New")])
    source.deliver(shop.ORDERS, [make_shop_order(1, day(1))])
    with stop_at_record("shop_run.dw_orders"):
        run_shop_load(source.path, warehouse, day(7))
    resumed = run_shop_load(source.path, warehouse, day(7))
    assert [record.written_tables for record in resumed] == [
        [FACTS.name],
        [CUSTOMER_TOTALS.name],
    ]
    unknown_key, customer_key = sorted(
        key for (key,) in rows(warehouse.read(CUSTOMERS), "customer_key")
    )
    assert unknown_key == "-1"
    facts = rows(warehouse.read(FACTS), "source_system", "customer_key")
    assert facts == to_multiset(("shop", customer_key), ("store", "-1"))
    assert rows(warehouse.read(CUSTOMER_TOTALS), "name", "order_count") == to_multiset(
        ("New", 1)
    )
    assert [
        record.batch_id for record in run_shop_load(source.path, warehouse, day(8))
    ] == [2] * 3


def test_monthly_totals_update_when_order_changes_customer_and_month(source, warehouse):
    january, march, may = (date(2024, month, 1) for month in (1, 3, 5))
    unchanged_orders = [
        make_shop_order(2, day(5), customer_id=2),
        make_shop_order(3, day(5), order_date=may),
    ]
    source.deliver(FACTS, [make_shop_order(1, day(5)), *unchanged_orders])
    source.deliver(
        shop.ORDERS, [make_shop_order(1, day(6), customer_id=None, order_date=march)]
    )
    build_monthly_totals(warehouse)
    load_shop_orders(source.path, warehouse)
    assert rows(warehouse.read(MONTHLY_TOTALS)) == to_multiset(
        (2, january, 1, 10), (None, march, 1, 10), (1, may, 1, 10)
    )


def test_backfill_applies_older_versions_without_advancing_watermark(source, warehouse):
    source.deliver(FACTS, [make_shop_order(1, day(5))])
    source.deliver(
        shop.ORDERS,
        [make_shop_order(1, day(4), amount=Decimal(7)), make_shop_order(2, day(9))],
    )
    backfill_shop_orders(source.path, warehouse, date(2024, 1, 5), date(2024, 1, 5))
    assert rows(warehouse.read(FACTS), "order_id", "amount") == to_multiset(
        (1, 7), (2, 10)
    )
    assert warehouse.begin(shop.ORDERS.name).mark == day(5)


def test_duplicate_dimension_rows_do_not_duplicate_facts(source, warehouse):
    source.deliver(CUSTOMERS, [customer(1), customer(1, customer_key="other")])
    source.deliver(FACTS, [make_shop_order(1, day(5))])
    source.deliver(shop.ORDERS, [make_shop_order(2, day(6))])
    load_shop_orders(source.path, warehouse)
    assert [rekey_facts(warehouse).updated for _ in range(2)] == [1, 0]
    assert rows(warehouse.read(FACTS), "customer_key") == to_multiset(
        ("key-1",), ("key-1",)
    )


def test_resync_leaves_only_purged_and_stale_source_mismatches(
    spark, sample_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), inherited=sample_dir)
    assert resync_shop_orders(sample_dir, warehouse).counts["loaded_rows"] > 0
    reasons = rows(find_missed_changes(spark, sample_dir, warehouse), "reason")
    assert set(reasons) == {("purged",), ("source_older",)}


@pytest.mark.parametrize(
    "load",
    [load_shop_orders, lambda *args: start_shop_orders(*args).awaitTermination()],
)
def test_updates_across_all_months_write_and_export_only_changed_rows(
    source, warehouse, load
):
    source.deliver(FACTS, make_orders_for_year(6000, day(1)))
    source.deliver(shop.ORDERS, make_orders_for_year(12, day(2), status="paid"))
    adopt_table(warehouse, FACTS)
    load(source.path, warehouse)
    assert count_written_rows(warehouse, FACTS, 2) == 2 * 12
    assert rows(warehouse.read(FACTS), "status") == {("new",): 5988, ("paid",): 12}
    changes_df = changed_rows(warehouse, FACTS, 1, 2)
    assert rows(changes_df, "change_type", "changed_columns") == {
        ("update", "status,updated_at"): 12
    }
    assert "FullOuter" not in get_query_plan(changes_df)


def test_load_without_new_data_does_not_scan_fact_table(source, warehouse):
    source.deliver(shop.ORDERS, make_orders_for_year(24, day(1)))
    load_shop_orders(source.path, warehouse)
    corrupt_data_files(warehouse.folder.location)
    record = load_shop_orders(source.path, warehouse)
    assert (record.loaded_through, record.loaded_rows, record.stored_rows) == (
        day(1),
        0,
        24,
    )


def test_longer_lookback_rereads_processed_files(source, warehouse):
    source.deliver(FACTS, [make_shop_order(1, day(6))])
    source.deliver(shop.ORDERS, [make_shop_order(2, day(1))])
    runs = [
        load_shop_orders(source.path, warehouse, timedelta(days)) for days in (30, 300)
    ]
    assert [record.loaded_rows for record in runs] == [0, 1]


def test_backfill_prunes_by_date_and_includes_orders_crossing_range_boundary(
    spark, source, warehouse
):
    start_date = date(2023, 3, 1)
    end_date = date(2023, 3, 31)
    source.deliver(FACTS, make_orders_for_year(4, day(1)))
    new_dates = {
        0: date(2023, 2, 1),
        1: end_date,
        2: date(2023, 4, 1),
        3: date(2023, 5, 1),
    }
    stale_order_in_range = make_shop_order(3, day(1), order_date=start_date)
    latest_orders = [
        make_shop_order(n, day(2), order_date=dt) for n, dt in new_dates.items()
    ]
    source.deliver(shop.ORDERS, [*latest_orders, stale_order_in_range])
    adopt_table(warehouse, FACTS)
    extract_df = read_table(spark, source.path, shop.ORDERS)
    ids_df = order_ids_in_date_range(
        warehouse.begin("ids"), extract_df, start_date, end_date
    )
    assert (
        get_query_plan(ids_df).count("GreaterThanOrEqual(order_date,2023-03-01)") == 2
    )
    assert [
        "2023-03" in file for file in ids_df.inputFiles() if "order_month" in file
    ] == [True]
    result = backfill_shop_orders(source.path, warehouse, start_date, end_date)
    assert rows(result.changes, "order_id", "order_date") == to_multiset(
        (1, new_dates[1]), (2, new_dates[2])
    )


def test_facts_reference_surviving_account_until_merge_is_reverted(
    spark, source, warehouse, tmp_path
):
    source.deliver(CUSTOMERS, [customer(1), customer(2)])
    source.deliver(
        FACTS, [make_shop_order(n, day(5), customer_key="key-1") for n in (1, 2)]
    )
    source.deliver(shop.CUSTOMERS, [customer(1, merged_into=2), customer(2)])
    source.deliver(
        shop.ORDERS, [make_shop_order(n, day(5 if n == 2 else 6)) for n in (1, 2, 3)]
    )
    assert repoint_merged_accounts(source.path, warehouse).updated == 2
    load_shop_orders(source.path, warehouse)
    backfill_shop_orders(source.path, warehouse, date(2024, 1, 1), date(2024, 1, 31))
    assert rows(warehouse.read(FACTS), "customer_id", "customer_key") == {
        (1, "key-2"): 3
    }
    audit_df = audit_warehouse(spark, source.path, warehouse).filter(
        "check_name = 'wrong_customer'"
    )
    assert rows(audit_df, "checked_rows", "failed_rows") == to_multiset((3, 0))

    unmerged_source = SourceLocation(tmp_path / "later")
    unmerged_source.deliver(shop.CUSTOMERS, [customer(1), customer(2)])
    repoint_merged_accounts(unmerged_source.path, warehouse)
    assert rows(warehouse.read(FACTS), "customer_key") == {("key-1",): 3}


def test_deleted_rows_are_archived_unless_extract_is_truncated(
    source, warehouse, tmp_path
):
    orders = [make_shop_order(n, day(1), customer_id=10) for n in range(3, 10)]
    orders += [
        make_shop_order(1, day(1)),
        make_shop_order(2, day(1), customer_id=None, customer_key="key-2"),
    ]
    source.deliver(FACTS, [*orders, make_shop_order(0, day(1), customer_id=0)])
    source.deliver(CUSTOMERS, map(customer, range(30)))
    truncated_source = SourceLocation(tmp_path / "cut_short")
    for extract, remaining_orders in ((source, orders), (truncated_source, orders[1:])):
        extract.deliver(shop.ORDERS, remaining_orders)
        extract.deliver(shop.CUSTOMERS, map(customer, range(3, 30)))
    build_monthly_totals(warehouse)

    blocked_run = delete_vanished_rows(truncated_source.path, warehouse, day(6))
    assert (blocked_run.details["held"], blocked_run.written_tables) == (
        5,
        ["held_deletes"],
    )
    record = delete_vanished_rows(source.path, warehouse, day(7))
    assert record.details == {"kept": 36, "archived": 2, "retired": 2, "held": 0}
    delete_vanished_rows(source.path, warehouse, day(8))
    assert rows(
        deletion_outcomes(warehouse).filter("outcome != 'kept'")
    ) == to_multiset(
        ("order", "shop", 0, "archived", day(7)),
        ("customer", "shop", 0, "archived", day(7)),
        ("customer", "shop", 1, "retired", day(7)),
        ("customer", "shop", 2, "retired", day(7)),
    )
    assert rows(warehouse.read(ORDER_ARCHIVE), "order_id", "amount") == to_multiset(
        (0, 10)
    )
    assert (0,) not in rows(warehouse.read(MONTHLY_TOTALS), "customer_id")
