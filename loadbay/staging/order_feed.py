"""Staging steps for the partner order log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from loadbay.operators.groups import latest_per_key
from loadbay.operators.id_sets import count_distinct_ids
from loadbay.operators.validation import split_by_rules, union_with_verdicts
from loadbay.parallel import run_concurrently
from loadbay.sources import partner
from loadbay.sources.reader import (
    ColumnCheck,
    compare_schema,
    read_checked,
    read_table,
    table_path,
)
from loadbay.tables import Table, literal_table, quarantine_for
from loadbay.warehouse import LoadRecord, Warehouse, job, trial_warehouse

# Order log schema from the data contract, which differs slightly from the delivered schema.
EXPECTED_ORDER_COLUMNS = {
    "change_id": "bigint",
    "ORDER_NO": "bigint",
    "buyer_id": "string",
    "article": "string",
    "placed_on": "date",
    "state": "string",
    "qty": "int",
    "total": "decimal(18,2)",
    "currency": "string",
    "changed_at": "timestamp_ntz",
    "exported_at": "timestamp_ntz",
}

ACCEPTED = Table("validation_accepted_orders", partner.ORDERS.columns)
REJECTED = quarantine_for(partner.ORDERS, "validation_rejected_orders")


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered order log column with the data contract, without reading rows."""
    checks = compare_schema(
        spark, [table_path(data_dir, partner.ORDERS)], EXPECTED_ORDER_COLUMNS
    )
    columns = dict.fromkeys([*ColumnCheck._fields, "status"], "string")
    return literal_table(spark, columns, [(*check, check.status) for check in checks])


def conform_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every order log row to the warehouse schema; unparseable values become null."""
    return partner.conform_orders(read_table(spark, data_dir, partner.ORDERS))


@job
def validate_partner_orders(source: str, warehouse: Warehouse) -> LoadRecord:
    """Split the full order log into accepted and rejected tables, preserving raw values."""
    orders = read_checked(warehouse.spark, source, partner.ORDERS)
    accepted, rejected = split_by_rules(orders, partner.order_rules())
    load = warehouse.begin(ACCEPTED.name)
    run_concurrently(
        warehouse.spark,
        lambda: load.replace(ACCEPTED, accepted),
        lambda: load.replace(REJECTED, rejected),
    )
    return load.publish()


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order log and return each stored row with 'ok' or its first failed rule."""
    warehouse = trial_warehouse(spark)
    validate_partner_orders(data_dir, warehouse)
    validated = union_with_verdicts(warehouse.read(ACCEPTED), warehouse.read(REJECTED))
    return validated.select("change_id", "order_no", "placed_on", "total", "verdict")


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw change and the distinct change count for each order."""
    changes = read_table(spark, data_dir, partner.ORDERS).filter(isnotnull("order_no"))
    # Count separately: a count in the same window would shuffle all of an order's rows to one task.
    version_counts = count_distinct_ids(changes, ["order_no"], "change_id", "versions")
    latest = latest_per_key(changes, ["order_no"], partner.CHANGE_ORDERING)
    return latest.join(version_counts, "order_no").select(*changes.columns, "versions")
