"""Incrementally aggregate partner order changes into per-buyer totals."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.parsing import MONEY_SUM_TYPE
from loadbay.operators.lookup import semi_join_null_safe
from loadbay.operators.reshape import union_by_name
from loadbay.operators.validation import split_by_rules
from loadbay.plans.partner_orders import CURRENT_ORDERS, apply_order_changes
from loadbay.scratch import materialize
from loadbay.sources import partner
from loadbay.streaming.batches import AVAILABLE_NOW, Pace, start_table_stream
from loadbay.tables import Table
from loadbay.warehouse import Load, Warehouse
from loadbay.warehouse.merge import UpsertResult, replace_rows
from loadbay.warehouse.partitions import by_id_block

# The version of each order that is currently included in the totals.
COUNTED_ORDERS = replace(
    CURRENT_ORDERS,
    name="stream_counted_orders",
    columns={
        name: data_type
        for name, data_type in CURRENT_ORDERS.columns.items()
        if name not in ("sku", "status", "quantity")
    },
)

BUYER_TOTALS = Table(
    "stream_buyer_totals",
    {
        "buyer_id": "bigint",
        "order_count": "bigint",
        "amount_sum": MONEY_SUM_TYPE,
        "last_change": "timestamp_ntz",
    },
    keys=("buyer_id",),
    partition_by=by_id_block("buyer_id"),
)


def start_buyer_totals(
    source: str, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each partner buyer's order count, total amount and last change time.

    Each order counts once: when it changes, its previous contribution is retracted and the new one
    added. This is safe because orders and totals are published atomically. Buyers with no remaining
    orders are removed.
    """
    tables = [partner.ORDERS]
    return start_table_stream(
        source, tables, warehouse, BUYER_TOTALS.name, _refresh_totals, pace
    )


def _refresh_totals(load: Load, changes: DataFrame) -> dict[str, int]:
    valid_changes, _ = split_by_rules(changes, partner.order_rules())
    upsert = apply_order_changes(load, COUNTED_ORDERS, valid_changes)
    if upsert.inserted or upsert.updated:
        deltas = union_by_name(
            [_signed_deltas(upsert.changes, 1), _signed_deltas(upsert.replaced, -1)]
        )
        affected_buyers = deltas.select("buyer_id").distinct()
        stored_totals = materialize(
            semi_join_null_safe(load.read(BUYER_TOTALS), affected_buyers)
        )
        new_totals = (
            union_by_name(
                [
                    stored_totals,
                    deltas,
                    _remaining_change_times(load, upsert, stored_totals),
                ]
            )
            .groupBy("buyer_id")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("amount_sum").cast(MONEY_SUM_TYPE).alias("amount_sum"),
                coalesce(F.max("remaining_change"), F.max("last_change")).alias(
                    "last_change"
                ),
            )
        )
        replace_rows(
            load, BUYER_TOTALS, stored_totals, new_totals.filter("order_count > 0")
        )
    return upsert.counts


def _signed_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.select(
        col("customer_id").alias("buyer_id"),
        lit(sign).cast("bigint").alias("order_count"),
        (sign * col("amount")).cast(MONEY_SUM_TYPE).alias("amount_sum"),
        col("updated_at").alias("last_change"),
    )


def _remaining_change_times(
    load: Load, upsert: UpsertResult, stored_totals: DataFrame
) -> DataFrame:
    """Return the remaining orders' change times for buyers whose latest order was reassigned.

    Unlike a sum, a maximum does not support retraction, so it is recomputed for these buyers. If
    there are none, the stored orders are not scanned.
    """
    reassigned = upsert.changes.filter(
        "stored IS NOT NULL AND NOT customer_id <=> stored.customer_id"
    )
    retracted = reassigned.selectExpr(
        "stored.customer_id AS buyer_id", "stored.updated_at AS last_change"
    )
    former_buyers = semi_join_null_safe(stored_totals, retracted.distinct()).select(
        "buyer_id"
    )
    orders = load.read(COUNTED_ORDERS).selectExpr(
        "customer_id AS buyer_id", "updated_at AS remaining_change"
    )
    if not upsert.updated or former_buyers.isEmpty():
        return orders.limit(0)
    return semi_join_null_safe(orders, materialize(former_buyers))
