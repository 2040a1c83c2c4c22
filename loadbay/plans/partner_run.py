"""End-to-end periodic partner load: apply both change logs, then refresh the star schema.

Changes cannot be applied directly to the fact table, which has neither the change_id used as a
tiebreaker nor the SKU used to match late-arriving listings. The logs are therefore applied to the
partner's current-state tables, and the star schema is synced from those. This also propagates any
repairs made to those tables.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from loadbay.functions.keys import UNKNOWN_KEY
from loadbay.increments.deliveries import SourceFileTracker
from loadbay.operators.groups import latest_per_key
from loadbay.operators.key_filter import filter_by_keys
from loadbay.operators.lookup import lookup
from loadbay.operators.reshape import union_by_name
from loadbay.operators.validation import split_by_rules
from loadbay.parallel import run_concurrently
from loadbay.plans.partner_buyers import (
    BUYER_JOURNAL,
    CURRENT_BUYERS,
    load_partner_buyers,
)
from loadbay.plans.partner_orders import CURRENT_ORDERS, load_partner_orders
from loadbay.scratch import materialize
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.tables import quarantine_for
from loadbay.warehouse import LoadRecord, Warehouse, job
from loadbay.warehouse.merge import (
    UpsertResult,
    apply_changes,
    replace_rows,
    replace_groups,
)
from loadbay.warehouse.model import (
    CUSTOMER_FIELDS,
    CUSTOMERS,
    FACTS,
    PRODUCT_FIELDS,
    PRODUCTS,
    Dimension,
)
from loadbay.warehouse.star import SourceStarWriter
from loadbay.warehouse.versions import diff_versions

STAR_TARGET = partner.NAME

BUYER_QUARANTINE = quarantine_for(partner.BUYERS, "partner_rejected_buyers")
LISTING_QUARANTINE = quarantine_for(partner.PRODUCTS, "partner_rejected_listings")

# Orders with an unresolved buyer or SKU, tracked separately to avoid scanning the fact table.
PENDING_ORDERS = replace(CURRENT_ORDERS, name="partner_waiting_orders", partition_by={})

_CATALOGUE = (partner.PRODUCTS, partner.CATEGORIES)


@job
def run_partner_load(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> list[LoadRecord]:
    """Update the partner's dimension members and facts from its new exports.

    The run continues from onboarding or the previous run and writes only changes. Facts get their
    surrogate keys when a late buyer or product arrives, and lose them if the buyer is deleted. Each
    of the three steps has its own load record, and an interrupted run is safe to retry.
    """
    return [*load_logs(source, warehouse, until), refresh_star(source, warehouse)]


def load_logs(
    source: str, warehouse: Warehouse, until: datetime | None
) -> list[LoadRecord]:
    """Validate the new files of every partner table, then load the buyer and order change logs."""
    tables_by_target = {
        CURRENT_ORDERS.name: [partner.ORDERS],
        CURRENT_BUYERS.name: [partner.BUYERS],
    }
    checks = [
        SourceFileTracker(warehouse.begin(target), source, table).read
        for target, tables in (tables_by_target | {STAR_TARGET: _CATALOGUE}).items()
        for table in tables
    ]
    run_concurrently(warehouse.spark, *checks)
    return run_concurrently(
        warehouse.spark,
        lambda: load_partner_buyers(source, warehouse, until),
        lambda: load_partner_orders(source, warehouse, until),
    )


def refresh_star(source: str, warehouse: Warehouse, anew: bool = False) -> LoadRecord:
    """Sync the star schema with the change logs and the catalogue.

    Performs a full refresh on the first run or if ``anew`` is set, otherwise an incremental one.
    """
    load = warehouse.begin(STAR_TARGET)
    writer = SourceStarWriter(load, partner.NAME)
    trackers = [SourceFileTracker(load, source, table) for table in _CATALOGUE]
    catalogue = [read_table(load.spark, source, table) for table in _CATALOGUE]
    if anew or "followed_version" not in load.previous.details:
        counts = _write_full_refresh(writer, catalogue)
    else:
        counts = _write_incremental(
            writer, catalogue if any(t.changed for t in trackers) else None
        )
    for tracker in trackers:
        tracker.finish()
    orders_run, buyers_run = map(
        load.latest_of, (CURRENT_ORDERS.name, CURRENT_BUYERS.name)
    )
    load.advance_mark(orders_run.loaded_through)
    return load.publish(
        orders_run=orders_run.batch_id,
        buyers_run=buyers_run.batch_id,
        followed_version=load.seen_version,
        **counts,
    )


def replace_customers(
    writer: SourceStarWriter, buyers: DataFrame, changes: DataFrame
) -> None:
    """Overwrite partner customers with the current ``buyers``; quarantine invalid ``changes``."""
    _, rejected = split_by_rules(changes, partner.buyer_rules())
    run_concurrently(
        writer.load.spark,
        lambda: writer.replace_members(CUSTOMERS, partner.customer_members(buyers)),
        lambda: writer.load.replace(BUYER_QUARANTINE, rejected),
    )


def replace_products(
    writer: SourceStarWriter, listings: DataFrame, categories: DataFrame
) -> None:
    """Overwrite partner products with the latest valid listings; quarantine invalid ones."""
    valid, rejected = split_by_rules(listings, partner.listing_rules())
    run_concurrently(
        writer.load.spark,
        lambda: writer.replace_members(
            PRODUCTS, partner.product_members(valid, categories)
        ),
        lambda: writer.load.replace(LISTING_QUARANTINE, rejected),
    )


def _write_full_refresh(
    writer: SourceStarWriter, catalogue: list[DataFrame]
) -> dict[str, int]:
    load = writer.load
    run_concurrently(
        load.spark,
        lambda: replace_customers(
            writer, load.read(CURRENT_BUYERS), load.read(BUYER_JOURNAL)
        ),
        lambda: replace_products(writer, *catalogue),
    )
    orders = load.read(CURRENT_ORDERS)
    facts = writer.with_keys(orders)
    _, _, order_count = run_concurrently(
        load.spark,
        lambda: writer.replace_facts(facts),
        lambda: load.replace(PENDING_ORDERS, facts.filter(_is_pending())),
        orders.count,
    )
    return {"loaded_rows": order_count, "stored_rows": order_count}


def _write_incremental(
    writer: SourceStarWriter, catalogue: list[DataFrame] | None
) -> dict[str, int]:
    """Write changed dimension members and orders; rekey facts whose member was added or deleted."""
    load = writer.load
    affected_by_buyers, affected_by_products = run_concurrently(
        load.spark,
        lambda: (
            _sync_buyers(writer) if load.changed_since_last_run(CURRENT_BUYERS) else []
        ),
        lambda: _sync_catalogue(writer, *catalogue) if catalogue else [],
    )
    if load.changed_since_last_run(BUYER_JOURNAL):
        last_buyers_run = load.previous.details["buyers_run"]
        new_changes = load.read(BUYER_JOURNAL).filter(col("batch_id") > last_buyers_run)
        load.append(
            BUYER_QUARANTINE, split_by_rules(new_changes, partner.buyer_rules())[1]
        )
    affected_orders = affected_by_buyers + affected_by_products
    if load.changed_since_last_run(CURRENT_ORDERS):
        is_changed = col("last_run") > load.previous.details["orders_run"]
        affected_orders.append(load.read(CURRENT_ORDERS).filter(is_changed))
    if not affected_orders:
        return {"loaded_rows": 0, "stored_rows": load.previous.stored_rows}

    orders = union_by_name(affected_orders)
    facts = materialize(
        writer.with_keys(latest_per_key(orders, ["order_id"], ["last_run"]), orders)
    )
    pending = facts.filter(_is_pending())
    result, _ = run_concurrently(
        load.spark,
        lambda: apply_changes(
            load, FACTS, writer.with_stored(FACTS, facts, [], ids_from=facts)
        ),
        lambda: replace_groups(load, PENDING_ORDERS, facts.select("order_id"), pending),
    )
    return result.counts | {"stored_rows": load.previous.stored_rows + result.inserted}


def _sync_buyers(writer: SourceStarWriter) -> list[DataFrame]:
    """Upsert changed buyers, remove deleted ones, and return the affected orders."""
    load = writer.load
    versions = load.previous.details["followed_version"], load.seen_version
    removed_rows, added_rows = diff_versions(load.warehouse, CURRENT_BUYERS, *versions)
    members = partner.customer_members(added_rows)
    result = writer.upsert_members(CUSTOMERS, members, [*CUSTOMER_FIELDS, "updated_at"])
    affected_orders = [_pending_orders_for(writer, CUSTOMERS, result)]
    deleted_buyers = removed_rows.join(added_rows, "buyer_id", "left_anti")
    deleted_buyers = materialize(deleted_buyers.selectExpr("buyer_id AS customer_id"))
    if not deleted_buyers.isEmpty():
        members_to_delete = filter_by_keys(
            writer.read(CUSTOMERS), deleted_buyers, ["customer_id"]
        )
        replace_rows(load, CUSTOMERS, members_to_delete, None)
        affected_orders.append(
            filter_by_keys(load.read(CURRENT_ORDERS), deleted_buyers, ["customer_id"])
        )
    return affected_orders


def _sync_catalogue(
    writer: SourceStarWriter, listings: DataFrame, categories: DataFrame
) -> list[DataFrame]:
    valid, rejected = split_by_rules(listings, partner.listing_rules())
    writer.load.replace(LISTING_QUARANTINE, rejected)
    members = partner.product_members(valid, categories)
    return [
        _pending_orders_for(
            writer, PRODUCTS, writer.upsert_members(PRODUCTS, members, PRODUCT_FIELDS)
        )
    ]


def _pending_orders_for(
    writer: SourceStarWriter, dimension: Dimension, result: UpsertResult
) -> DataFrame:
    """Return the pending orders that reference a newly inserted dimension member."""
    inserted_keys = result.changes.filter(isnull("stored")).select(
        dimension.business_key
    )
    return lookup(
        writer.load.read(PENDING_ORDERS),
        inserted_keys,
        inserted_keys.columns,
        "left_semi",
    )


def _is_pending() -> Column:
    is_buyer_pending = (col("customer_key") == UNKNOWN_KEY) & isnotnull("customer_id")
    return is_buyer_pending | ((col("product_key") == UNKNOWN_KEY) & isnotnull("sku"))
