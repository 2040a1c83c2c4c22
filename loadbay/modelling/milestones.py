"""Accumulating snapshot fact table recording when each partner order first reached each status."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, struct, when

from loadbay.functions.text import normalize_text
from loadbay.functions.times import seconds_between
from loadbay.increments.logs import BACKFILL_CUTOFFS, read_increment
from loadbay.sources import partner
from loadbay.tables import Table
from loadbay.warehouse import LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.merge import apply_changes, is_different, is_newer, with_stored
from loadbay.warehouse.partitions import by_id_block

# Maps each milestone column to the order status that sets it.
MILESTONES = {
    "created_at": "new",
    "paid_at": "paid",
    "shipped_at": "shipped",
    "delivered_at": "delivered",
    "cancelled_at": "cancelled",
    "returned_at": "returned",
}

ORDER_MILESTONES = Table(
    "partner_order_milestones",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "status": "string",
        **dict.fromkeys(MILESTONES, "timestamp_ntz"),
        "seconds_to_deliver": "bigint",
        "changed_at": "timestamp_ntz",
        "change_id": "bigint",
    },
    keys=("order_id",),
    partition_by=by_id_block("order_id"),
)

_LATEST_CHANGE_COLUMNS = (*partner.CHANGE_ORDERING, "customer_id", "status")


@job
def load_order_milestones(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Upsert milestones for orders with newly exported changes, leaving other orders unchanged.

    Each milestone is a minimum timestamp and the status comes from the latest change, so arrival
    order and duplicates do not affect the result. An older, late-arriving change can only fill a
    missing milestone or move it earlier.
    """
    load = warehouse.begin(ORDER_MILESTONES.name)
    changes = (
        read_increment(load, source, partner.ORDERS, until)
        .filter(isnotnull("order_no"))
        .withColumnsRenamed({"order_no": "order_id", "buyer_id": "customer_id"})
        .withColumn("status", normalize_text("state"))
    )
    milestone_aggs = (
        F.min(when(col("status") == status, col("changed_at"))).alias(name)
        for name, status in MILESTONES.items()
    )
    orders = (
        changes.groupBy("order_id")
        .agg(F.max(struct(*_LATEST_CHANGE_COLUMNS)).alias("latest"), *milestone_aggs)
        .select("order_id", "latest.*", *MILESTONES)
    )
    tracked_columns = [*_LATEST_CHANGE_COLUMNS, *MILESTONES]
    incoming_is_newer = is_newer(*partner.CHANGE_ORDERING)
    merged_columns = {name: least(name, f"stored.{name}") for name in MILESTONES} | {
        name: when(incoming_is_newer, col(name)).otherwise(col(f"stored.{name}"))
        for name in _LATEST_CHANGE_COLUMNS
    }
    upserts = (
        with_stored(load, ORDER_MILESTONES, orders, tracked_columns, ids_from=changes)
        .withColumns(merged_columns)
        .filter(is_different(*tracked_columns))
        .withColumn("seconds_to_deliver", seconds_between("created_at", "delivered_at"))
    )
    return load.publish(**apply_changes(load, ORDER_MILESTONES, upserts).counts)


def build_order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the milestones table and return each order's current status and milestones."""
    warehouse = trial_warehouse(spark)
    for cutoff in BACKFILL_CUTOFFS:
        load_order_milestones(data_dir, warehouse, cutoff)
    return warehouse.read(ORDER_MILESTONES).drop(*partner.CHANGE_ORDERING)
