"""Append-only streaming ingestion into landing tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from loadbay.increments.logs import find_duplicate_candidates
from loadbay.operators.groups import deduplicate_by_id
from loadbay.sources import app, partner
from loadbay.streaming.batches import AVAILABLE_NOW, Pace, start_table_stream
from loadbay.tables import Table
from loadbay.warehouse import Load, LoadRecord, Warehouse, job

RAW_ORDERS = Table("partner_orders_raw", partner.ORDERS.columns)

STORED_MESSAGES = Table(
    "app_stored_messages",
    {**app.MESSAGES.columns, "loaded_by": "string"},
    keys=("message_id",),
)


def start_raw_orders(
    source: str, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest each partner order file exactly once. Duplicate source rows are preserved."""

    def append_batch(load: Load, batch: DataFrame) -> dict[str, int]:
        return {"loaded_rows": load.append(RAW_ORDERS, batch).count()}

    return start_table_stream(
        source, [partner.ORDERS], warehouse, RAW_ORDERS.name, append_batch, pace
    )


@job
def store_messages(warehouse: Warehouse, messages: DataFrame) -> LoadRecord:
    """Insert app messages in a batch load, deduplicated by message_id."""
    load = warehouse.begin("app_messages_batch")
    return load.publish(**_insert_new(load, messages, "batch"))


def start_new_messages(
    source: str, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Insert app messages as they arrive, deduplicated by message_id.

    Messages are deduplicated against the target table, so the stream may overlap with data from a
    batch load and duplicates may arrive arbitrarily late.
    """
    return start_table_stream(
        source, [app.MESSAGES], warehouse, "app_messages_stream", _insert_new, pace
    )


def _insert_new(
    load: Load, messages: DataFrame, loaded_by: str = "stream"
) -> dict[str, int]:
    stored = find_duplicate_candidates(
        load.read(STORED_MESSAGES), app.MESSAGES, messages
    )
    new_messages = deduplicate_by_id(messages, "message_id").join(
        stored, "message_id", "left_anti"
    )
    inserted = load.append(
        STORED_MESSAGES, new_messages.withColumn("loaded_by", lit(loaded_by))
    )
    return {"loaded_rows": inserted.count()}
