from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from loadbay.plans import onboarding
from loadbay.plans.shop_customers import load_shop_customers
from loadbay.plans.shop_orders import load_shop_orders
from loadbay.sources import partner, shop
from loadbay.sources.reader import SchemaMismatchError, read_checked, read_table
from loadbay.streaming import facts
from loadbay.tables import Table
from tests.support import to_multiset, day, make_order_change, rows, make_shop_order

NOTES = Table("notes", {"note_id": "bigint", "text": "string"})


def rename_schema_column(table, column):
    return {
        "other" if name == column else name: dtype
        for name, dtype in table.columns.items()
    }


def test_files_with_different_schemas_read_as_one_table(spark, source):
    source.deliver(NOTES, [(1,)], {"note_id": "bigint"})
    source.deliver(
        NOTES, [(0, "b", 2)], {"added": "int", "text": "string", "NOTE_ID": "bigint"}
    )
    for read, table in (
        (read_table, NOTES),
        (read_checked, replace(NOTES, optional=["text"])),
    ):
        notes_df = read(spark, source.path, table)
        assert notes_df.columns == ["note_id", "text"]
        assert rows(notes_df) == to_multiset((1, None), (2, "b"))


@pytest.mark.parametrize(
    "column", ["order_id", "sku", "order_date", "quantity", "updated_at"]
)
def test_valid_file_does_not_mask_missing_column_in_another_file(spark, source, column):
    source.deliver(shop.ORDERS, [make_shop_order(1, day(1))])
    source.deliver(
        shop.ORDERS,
        [make_shop_order(2, day(1))],
        rename_schema_column(shop.ORDERS, column),
    )
    with pytest.raises(
        SchemaMismatchError, match=f"delivery-1.parquet: {column} is missing"
    ):
        read_checked(spark, source.path, shop.ORDERS)


def test_nulls_and_extreme_values_are_not_reported_as_missing_columns(spark, source):
    for record in ((None, None), (1 - 2**63, "\U0010fffd")):
        source.deliver(NOTES, [record])
    assert read_checked(spark, source.path, NOTES).count() == 2
    source.deliver(NOTES, [("3", "c")], NOTES.columns | {"note_id": "string"})
    with pytest.raises(SchemaMismatchError, match="type"):
        read_checked(spark, source.path, NOTES)


def make_blocking_stream_runner(start_stream):
    return lambda source_path, warehouse: start_stream(
        source_path, warehouse
    ).awaitTermination()


@pytest.mark.parametrize(
    "job, table, column",
    [
        (onboarding.onboard_partner, partner.ORDERS, "buyer_id"),
        (onboarding.onboard_buyers, partner.BUYERS, "email"),
        (onboarding.onboard_catalogue, partner.PRODUCTS, "title"),
        (load_shop_orders, shop.ORDERS, "amount"),
        (partial(load_shop_customers, load_time=day(7)), shop.CUSTOMERS, "email"),
        (make_blocking_stream_runner(facts.start_shop_orders), shop.ORDERS, "amount"),
        (
            make_blocking_stream_runner(facts.start_partner_facts),
            partner.BUYERS,
            "town",
        ),
    ],
)
def test_renamed_column_in_later_file_fails_load_before_any_write(
    source, warehouse, job, table, column
):
    def make_record(month):
        return make_order_change(
            month, 1, day(month), listing_id=month
        ) | make_shop_order(1, day(month))

    def get_warehouse_state():
        return (
            set(Path(warehouse.folder.location).glob("*/*=*")),
            warehouse.control.latest(),
        )

    for source_table in (*partner.TABLES, shop.ORDERS, shop.CUSTOMERS):
        source.deliver(source_table, [make_record(1)] if source_table is table else [])
    job(source.path, warehouse)
    state_before = get_warehouse_state()
    source.deliver(table, [make_record(2)], rename_schema_column(table, column))
    with pytest.raises(Exception, match=f"{column} is missing"):
        job(source.path, warehouse)
    assert get_warehouse_state() == state_before


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, source):
    source.deliver(NOTES, [], {"note_id": "string", "body": "string"})
    with pytest.raises(SchemaMismatchError, match="note_id is string.*text is missing"):
        read_checked(spark, source.path, NOTES)
