"""Load the app's JSON messages as order line facts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loadbay.functions.parsing import MONEY_TYPE
from loadbay.increments.logs import append_new_entries, read_increment
from loadbay.operators.sizing import materialize_if_large, repartition_for_parsing
from loadbay.operators.validation import OK
from loadbay.parallel import run_concurrently
from loadbay.scratch import materialize
from loadbay.sources import app, shop
from loadbay.tables import Table, quarantine_for
from loadbay.warehouse import Load, LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.merge import replace_groups
from loadbay.warehouse.model import PRODUCTS
from loadbay.warehouse.partitions import by_month
from loadbay.warehouse.star import SourceStarWriter

ORDER_LINES = Table(
    "app_order_lines",
    {
        "order_ref": "string",
        "line_no": "int",
        "message_id": "bigint",
        "user_ref": "string",
        "sku": "string",
        "product_key": "string",
        "quantity": "int",
        "price": MONEY_TYPE,
        "received_at": "timestamp_ntz",
    },
    keys=("order_ref", "line_no"),
    partition_by=by_month("received_month", "received_at"),
)

QUARANTINE = quarantine_for(app.MESSAGES, "app_rejected_messages")


@job
def load_app_orders(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Apply the messages received since the last run; each replaces all lines of its order.

    Invalid messages are quarantined. Message bodies are parsed once for both output tables.
    """
    load = warehouse.begin(ORDER_LINES.name)
    messages_df = repartition_for_parsing(
        read_increment(load, source, app.MESSAGES, until)
    )
    is_valid = col("verdict") == OK
    parsed_df = materialize(
        app.parse_messages(messages_df).withColumn("body", when(~is_valid, col("body")))
    )
    rejected_df = parsed_df.filter(~is_valid).withColumnRenamed("verdict", "reason")
    _, rejected_count = run_concurrently(
        load.spark,
        lambda: _replace_order_lines(load, parsed_df.filter(is_valid)),
        lambda: append_new_entries(load, app.MESSAGES, QUARANTINE, rejected_df).count(),
    )
    return load.publish(
        stored_rows=load.read(ORDER_LINES).count(), rejected=rejected_count
    )


def _replace_order_lines(load: Load, valid_df: DataFrame) -> None:
    # Messages are ordered by arrival time, so incoming ones are never older than stored ones.
    order_refs_df = valid_df.select("order_ref").distinct()
    lines_df = materialize_if_large(app.current_lines(valid_df))
    keyed_df = SourceStarWriter(load, shop.NAME).with_key(lines_df, PRODUCTS)
    replace_groups(load, ORDER_LINES, order_refs_df, keyed_df)


def add_json_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the app's messages into a trial warehouse and return each order's current lines."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    load_app_orders(data_dir, warehouse)
    return warehouse.read(ORDER_LINES).drop("received_at")
