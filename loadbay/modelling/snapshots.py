"""Periodic snapshot fact table of end-of-day partner order counts and amounts by status.

To avoid cross joining orders with dates, an order's last change of each day is recorded as a
movement out of one status and into another. Daily figures are the running totals of these
movements. A late-arriving change reverses and recomputes the movements of its own order, which
restates all days from that date onwards.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
)

from loadbay.functions.parsing import MONEY_TYPE, MONEY_SUM_TYPE
from loadbay.functions.times import day_of
from loadbay.increments.logs import BACKFILL_CUTOFFS, read_increment
from loadbay.operators.changes import get_high_watermark
from loadbay.operators.key_filter import filter_by_keys
from loadbay.operators.reshape import union_by_name
from loadbay.operators.validation import split_by_rules
from loadbay.sources import partner
from loadbay.tables import Table
from loadbay.warehouse import LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.merge import upsert_versions
from loadbay.warehouse.partitions import by_id_block

# Each order's end-of-day state, for every day on which it changed.
END_OF_DAY_STATES = Table(
    "partner_order_day_ends",
    {
        "snapshot_date": "date",
        "order_id": "bigint",
        "updated_at": "timestamp_ntz",
        "change_id": "bigint",
        "status": "string",
        "amount": MONEY_TYPE,
    },
    keys=("snapshot_date", "order_id"),
    partition_by=by_id_block("order_id"),
)

_MEASURES = {
    "order_count": "bigint",
    "amount_sum": MONEY_SUM_TYPE,
    "entered_count": "bigint",
}

DAILY_SNAPSHOT = Table(
    "partner_daily_snapshot",
    {"snapshot_date": "date", "status": "string", **_MEASURES},
    keys=("snapshot_date", "status"),
)

# Same schema as the snapshot, but order counts and amounts are daily deltas instead of totals.
DAILY_MOVEMENTS = Table(
    "partner_daily_movements", DAILY_SNAPSHOT.columns, DAILY_SNAPSHOT.keys
)


@job
def load_daily_snapshot(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Apply newly exported valid changes to the snapshot, restating the affected days."""
    load = warehouse.begin(DAILY_SNAPSHOT.name)
    exports = read_increment(load, source, partner.ORDERS, until)
    valid_rows, _ = split_by_rules(exports, partner.order_rules())
    changes = partner.conform_orders(valid_rows).withColumn(
        "snapshot_date", day_of("updated_at")
    )
    previous_states = load.read(END_OF_DAY_STATES)
    upsert_result = upsert_versions(
        load, END_OF_DAY_STATES, changes, ["updated_at", "change_id"]
    )
    if upsert_result.inserted or upsert_result.updated:
        affected_ids = upsert_result.changes.select("order_id")
        adjustments = [
            _compute_status_movements(
                filter_by_keys(states, affected_ids, ["order_id"]), sign
            )
            for states, sign in (
                (previous_states, -1),
                (load.read(END_OF_DAY_STATES), 1),
            )
        ]
        movements = union_by_name([load.read(DAILY_MOVEMENTS), *adjustments]).groupBy(
            *DAILY_MOVEMENTS.keys
        )
        sums = (
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in _MEASURES.items()
        )
        load.replace(DAILY_MOVEMENTS, movements.agg(*sums))
        load.replace(
            DAILY_SNAPSHOT, _compute_running_totals(load.read(DAILY_MOVEMENTS))
        )
    return load.publish(**upsert_result.counts)


def _compute_status_movements(states: DataFrame, sign: int) -> DataFrame:
    """For each end-of-day state, emit an inflow to its status and an outflow from the previous one.

    The window has one row per order and day, so partitions stay small even for orders that
    change frequently.
    """
    order_window = Window.partitionBy("order_id").orderBy("snapshot_date")
    status_changed = "was IS NULL OR NOT was.status <=> status"
    inflow = f"struct(status, {sign} AS orders, amount, {status_changed} AS enters)"
    outflow = f"struct(was.status, {-sign} AS orders, was.amount, false AS enters)"
    return (
        states.withColumn("was", lag(struct("status", "amount")).over(order_window))
        .selectExpr("snapshot_date", f"inline(array({inflow}, {outflow}))")
        .filter(isnotnull("amount"))
        .select(
            *DAILY_MOVEMENTS.keys,
            col("orders").cast("bigint").alias("order_count"),
            (col("orders") * col("amount")).cast(MONEY_SUM_TYPE).alias("amount_sum"),
            (sign * col("enters").cast("bigint")).alias("entered_count"),
        )
    )


def _compute_running_totals(movements: DataFrame) -> DataFrame:
    """Compute running totals per status and forward-fill the days until its next movement."""
    day = col("snapshot_date")
    status_window = Window.partitionBy("status").orderBy(day)
    last_day = lit(get_high_watermark(movements, "snapshot_date")).cast("date")
    fill_end_date = coalesce(date_sub(lead(day).over(status_window), 1), last_day)
    totals = {
        "order_count": F.sum("order_count").over(status_window),
        "amount_sum": F.sum("amount_sum").over(status_window).cast(MONEY_SUM_TYPE),
    }
    return (
        movements.withColumns(totals | {"quiet_days": datediff(fill_end_date, day)})
        .filter("order_count > 0")
        .withColumn("later", explode(sequence(lit(0), "quiet_days")))
        .withColumn("snapshot_date", date_add(day, "later"))
        .withColumn("entered_count", expr("if(later = 0, entered_count, 0)"))
    )


def build_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the order count, amount and newly entered orders per day and status."""
    warehouse = trial_warehouse(spark)
    for cutoff in BACKFILL_CUTOFFS:
        load_daily_snapshot(data_dir, warehouse, cutoff)
    return warehouse.read(DAILY_SNAPSHOT)
