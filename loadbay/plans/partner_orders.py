"""Incrementally load the partner's current orders table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.parsing import MONEY_TYPE
from loadbay.increments.declared import SourceConfig, load_declared
from loadbay.increments.logs import BACKFILL_CUTOFFS
from loadbay.sources import partner
from loadbay.tables import Table, quarantine_for
from loadbay.warehouse import Load, LoadRecord, Warehouse, trial_warehouse
from loadbay.warehouse.merge import UpsertResult, upsert_versions
from loadbay.warehouse.model import BY_ORDER_MONTH

CURRENT_ORDERS = Table(
    "partner_current_orders",
    {
        "order_id": "bigint",
        "change_id": "bigint",
        "customer_id": "bigint",
        "sku": "string",
        "order_date": "date",
        "status": "string",
        "quantity": "int",
        "amount": MONEY_TYPE,
        "updated_at": "timestamp_ntz",
        "first_run": "int",
        "last_run": "int",
    },
    keys=("order_id",),
    partition_by=BY_ORDER_MONTH,
)

QUARANTINE = quarantine_for(partner.ORDERS, "partner_rejected_orders")

PARTNER_ORDERS = SourceConfig(
    log=partner.ORDERS,
    rules=partner.order_rules,
    mapping=partner.conform_orders,
    target=CURRENT_ORDERS,
    version=("updated_at", "change_id"),
    quarantine=QUARANTINE,
)


def load_partner_orders(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Apply the order changes exported since the last run; the first run loads the full history.

    Invalid changes are quarantined. ``until`` is an exclusive upper bound on the export time,
    which allows a long history to be backfilled in batches.
    """
    return load_declared(PARTNER_ORDERS, source, warehouse, until)


def apply_order_changes(
    load: Load, table: Table, valid_changes: DataFrame
) -> UpsertResult:
    """Upsert the latest change per order, ignoring older changes that are late or replayed.

    ``table`` has a subset of the ``CURRENT_ORDERS`` columns. The result also includes the previous
    customer and amount of each updated row.
    """
    changes = partner.conform_orders(valid_changes)
    return upsert_versions(
        load, table, changes, PARTNER_ORDERS.version, ["customer_id", "amount"]
    )


def load_new_source_in_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the partner's orders, with their insert and last-update run IDs."""
    warehouse = trial_warehouse(spark)
    for until in BACKFILL_CUTOFFS:
        load_partner_orders(data_dir, warehouse, until)
    return warehouse.read(CURRENT_ORDERS).drop("sku", "quantity", "updated_at")
