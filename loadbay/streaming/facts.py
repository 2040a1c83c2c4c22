"""Streaming upserts into fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.keys import UNKNOWN_KEY, member_key, key_or_unknown
from loadbay.operators.groups import latest_per_key
from loadbay.operators.lookup import lookup
from loadbay.operators.sizing import materialize_if_large
from loadbay.plans.partner_buyers import apply_buyer_changes
from loadbay.plans.shop_orders import apply_shop_orders
from loadbay.sources import partner, shop
from loadbay.streaming.batches import AVAILABLE_NOW, Pace, start_table_stream
from loadbay.tables import Table
from loadbay.warehouse import Load, Warehouse
from loadbay.warehouse.merge import (
    UpsertResult,
    apply_changes,
    is_different,
    is_newer,
    with_stored,
)
from loadbay.warehouse.partitions import Partitions, by_id_block, by_month

KNOWN_BUYERS = Table(
    "stream_known_buyers",
    {
        "buyer_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_id": "bigint",
        "town": "string",
    },
    keys=("buyer_id",),
    partition_by=by_id_block("buyer_id"),
)

# Facts with an unresolved buyer are partitioned separately, so backfilling a late-arriving buyer
# scans only those partitions.
PARTNER_FACTS = Table(
    "stream_partner_facts",
    {
        "order_no": "bigint",
        "change_id": "bigint",
        "buyer_id": "bigint",
        "customer_key": "string",
        "town": "string",
        "changed_at": "timestamp_ntz",
    },
    keys=("order_no",),
    partition_by={
        "waiting": f"customer_key = '{UNKNOWN_KEY}' AND buyer_id IS NOT NULL",
        **by_month("change_month", "changed_at"),
    },
)
_WAITING, _SETTLED = {("true",)}, {("false",)}

_ORDER_COLUMNS = ("order_no", "buyer_id", *partner.CHANGE_ORDERING)


def start_shop_orders(
    source: str, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert shop orders into the fact table as their files arrive.

    Only a strictly newer version replaces a stored one, so arrival order does not matter.
    """
    return start_table_stream(
        source,
        [shop.ORDERS],
        warehouse,
        "shop_orders_stream",
        lambda load, orders: apply_shop_orders(load, orders).counts,
        pace,
    )


def start_partner_facts(
    source: str, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one fact per partner order, with its customer key and town from the buyer stream.

    An order with a late-arriving buyer gets the unknown member key and is backfilled when the buyer
    arrives. A stream-stream join cannot update rows it has already emitted, so both streams feed
    a single query, which is the fact table's only writer.
    """
    logs = [partner.ORDERS, partner.BUYERS]
    return start_table_stream(
        source, logs, warehouse, PARTNER_FACTS.name, _apply_orders_and_buyers, pace
    )


def _apply_orders_and_buyers(load: Load, batch: DataFrame) -> dict[str, int]:
    is_order = col("source_table") == partner.ORDERS.name
    buyer_upsert = apply_buyer_changes(
        load, KNOWN_BUYERS, batch.filter(~is_order), ["town"]
    )
    incoming_orders = batch.filter(is_order & isnotnull("order_no")).select(
        *_ORDER_COLUMNS
    )
    candidates = incoming_orders.unionByName(_facts_to_correct(load, buyer_upsert))

    latest = latest_per_key(candidates, ["order_no"], partner.CHANGE_ORDERING)
    compare_columns = [*partner.CHANGE_ORDERING, "customer_key", "town"]
    orders_with_stored = with_stored(
        load, PARTNER_FACTS, latest, compare_columns, ids_from=candidates
    )
    buyer_dim = load.read(KNOWN_BUYERS).select(
        "buyer_id", member_key(partner.NAME, "buyer_id").alias("customer_key"), "town"
    )
    is_correction = expr("change_id = stored.change_id") & is_different(
        "customer_key", "town"
    )
    changes = (
        lookup(orders_with_stored, buyer_dim, ["buyer_id"], keys_like=candidates)
        .withColumn("customer_key", key_or_unknown("customer_key"))
        .filter(is_newer(*partner.CHANGE_ORDERING) | is_correction)
    )
    return apply_changes(load, PARTNER_FACTS, changes).counts


def _facts_to_correct(load: Load, buyer_upsert: UpsertResult) -> DataFrame:
    """Return stored facts whose buyer is new or changed town, as order changes to reprocess.

    Facts with a resolved buyer are read only if an existing buyer's town has changed.
    """

    def read_buyer_facts(buyers: DataFrame, partitions: Partitions) -> DataFrame:
        stored = load.read(PARTNER_FACTS, partitions).select(*_ORDER_COLUMNS)
        return lookup(stored, buyers.select("buyer_id"), ["buyer_id"], "left_semi")

    facts = read_buyer_facts(buyer_upsert.changes.filter(isnull("stored")), _WAITING)
    relocated_buyers = buyer_upsert.changes.filter(
        isnotnull("stored") & is_different("town")
    )
    if buyer_upsert.updated and not relocated_buyers.isEmpty():
        facts = facts.union(read_buyer_facts(relocated_buyers, _SETTLED))
    return materialize_if_large(facts)
