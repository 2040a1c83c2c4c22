"""Propagate the shop's deletes to the warehouse, which its regular loads never do.

The shop signals a delete only by omitting the row from its full extract. A truncated extract looks
the same, so deletes are held when too many rows are missing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from loadbay.functions.times import moment
from loadbay.operators.key_filter import filter_by_keys
from loadbay.operators.reshape import union_by_name, union_with_label
from loadbay.parallel import run_concurrently
from loadbay.plans.monthly_totals import MONTHLY_TOTALS, refresh_monthly_totals
from loadbay.plans.shop_customers import TRIAL_LOAD_TIME
from loadbay.scratch import materialize
from loadbay.sources import shop
from loadbay.sources.reader import read_all_checked
from loadbay.tables import Table
from loadbay.warehouse import Load, LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.merge import replace_rows
from loadbay.warehouse.model import CUSTOMERS, FACTS, partitions_of

MAX_MISSING_PERCENT = 10

_DELETED_AT = {"deleted_at": "timestamp_ntz"}

ORDER_ARCHIVE = Table("archived_orders", {**FACTS.columns, **_DELETED_AT})
CUSTOMER_ARCHIVE = Table("archived_customers", {**CUSTOMERS.columns, **_DELETED_AT})

# Soft deletes: members deleted at the source but kept in the dimension, as facts reference them.
RETIRED_CUSTOMERS = Table(
    "retired_customers",
    {"source_system": "string", "customer_id": "bigint", **_DELETED_AT},
    keys=CUSTOMERS.keys,
)

# Keys missing from the latest extract, if it exceeded MAX_MISSING_PERCENT.
HELD_DELETES = Table(
    "held_deletes",
    {"entity": "string", "source_system": "string", "business_id": "bigint"},
)


@job
def delete_vanished_rows(
    source: str, warehouse: Warehouse, load_time: datetime
) -> LoadRecord:
    """Archive the shop's orders and customers that are missing from its extracts.

    Customers still referenced by remaining facts are retired (soft-deleted) instead. If more than
    ``MAX_MISSING_PERCENT`` of either table is missing, all deletes are held and none is applied.
    The load record contains the shop's row count per outcome. No watermark is advanced.
    """
    extracts = read_all_checked(warehouse.spark, source, [shop.ORDERS, shop.CUSTOMERS])
    load = warehouse.begin("shop_deletes")
    (orders, n_missing_orders, n_orders), (
        customers,
        n_missing_customers,
        n_customers,
    ) = run_concurrently(
        load.spark,
        lambda: _find_missing_rows(load, FACTS, extracts[0]),
        lambda: _find_missing_rows(load, CUSTOMERS, extracts[1]),
    )
    missing_rows = _union_by_entity(orders, customers)
    n_missing = n_missing_orders + n_missing_customers
    counts = {
        "kept": n_orders + n_customers - n_missing,
        "archived": 0,
        "retired": 0,
        "held": 0,
    }
    table_counts = ((n_missing_orders, n_orders), (n_missing_customers, n_customers))
    if any(
        100 * missing > MAX_MISSING_PERCENT * total for missing, total in table_counts
    ):
        load.replace(HELD_DELETES, missing_rows)
        return load.publish(action="deletes", **counts | {"held": n_missing})

    if load.previous.details.get("held"):
        load.replace(HELD_DELETES, missing_rows.limit(0))
    if n_missing_orders:
        _archive(load, FACTS, ORDER_ARCHIVE, orders, load_time)
        if load.exists(MONTHLY_TOTALS):
            refresh_monthly_totals(load, orders, partitions_of(shop.NAME))
    n_retired = _retire_or_archive(load, customers, load_time)
    counts |= {"archived": n_missing - n_retired, "retired": n_retired}
    return load.publish(action="deletes", **counts)


def _find_missing_rows(
    load: Load, table: Table, extract: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return stored shop rows missing from the extract, their count, and the shop's total count.

    Only IDs are shuffled for the comparison.
    """
    business_key = table.keys[-1]
    stored = load.read(table, partitions_of(shop.NAME))
    extract_ids = extract.select(business_key).distinct()
    missing_ids = materialize(
        stored.select(business_key).join(extract_ids, business_key, "left_anti")
    )
    return (
        materialize(filter_by_keys(stored, missing_ids, [business_key])),
        missing_ids.count(),
        stored.count(),
    )


def _retire_or_archive(load: Load, missing: DataFrame, load_time: datetime) -> int:
    """Retire missing customers that facts reference, archive the rest, and return the retired count.

    A customer who reappears in the extract is no longer retired.
    """
    facts_by_join_key = {
        "customer_key": load.read(FACTS),
        "customer_id": load.read(FACTS, partitions_of(shop.NAME)),
    }
    unreferenced = missing
    for join_key, facts in facts_by_join_key.items():
        referenced_keys = filter_by_keys(
            facts.select(join_key), missing.select(join_key), [join_key]
        )
        unreferenced = unreferenced.join(
            referenced_keys.distinct(), join_key, "left_anti"
        )
    unreferenced = materialize(unreferenced)
    if not unreferenced.isEmpty():
        _archive(load, CUSTOMERS, CUSTOMER_ARCHIVE, unreferenced, load_time)
    keys = list(CUSTOMERS.keys)
    already_retired = load.read(RETIRED_CUSTOMERS)
    referenced = missing.join(unreferenced, keys, "left_anti").join(
        already_retired, keys, "left"
    )
    deleted_at = coalesce("deleted_at", moment(load_time))
    load.replace(RETIRED_CUSTOMERS, referenced.withColumn("deleted_at", deleted_at))
    return load.read(RETIRED_CUSTOMERS).count()


def _archive(
    load: Load, table: Table, archive: Table, rows: DataFrame, deleted_at: datetime
) -> None:
    run_concurrently(
        load.spark,
        lambda: load.append(archive, rows.withColumn("deleted_at", moment(deleted_at))),
        lambda: replace_rows(load, table, rows, None),
    )


def _union_by_entity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    entities = {
        "order": orders.withColumnRenamed("order_id", "business_id"),
        "customer": customers.withColumnRenamed("customer_id", "business_id"),
    }
    return union_with_label(entities, "entity")


def deletion_outcomes(warehouse: Warehouse) -> DataFrame:
    """Label each order and customer ever stored as 'kept', 'archived', 'retired' or 'held'."""
    keys = list(HELD_DELETES.columns)
    retired = warehouse.read(RETIRED_CUSTOMERS).selectExpr(
        "'customer' AS entity",
        "source_system",
        "customer_id AS business_id",
        "deleted_at",
    )
    flagged = union_with_label(
        {"retired": retired, "held": warehouse.read(HELD_DELETES)}, "outcome"
    )
    # A customer who is already retired stays retired when a later extract's deletes are held.
    statuses = flagged.groupBy(keys).agg(
        F.max("outcome").alias("outcome"), F.max("deleted_at").alias("deleted_at")
    )
    stored, archived = (
        _union_by_entity(*map(warehouse.read, tables))
        for tables in ((FACTS, CUSTOMERS), (ORDER_ARCHIVE, CUSTOMER_ARCHIVE))
    )
    outcomes = [
        stored.join(statuses, keys, "left").fillna({"outcome": "kept"}),
        archived.withColumn("outcome", lit("archived")),
    ]
    return union_by_name(outcomes).select(*keys, "outcome", "deleted_at")


def apply_source_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletes from the shop's current extracts; return the outcome per order and customer."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    delete_vanished_rows(data_dir, warehouse, TRIAL_LOAD_TIME)
    return deletion_outcomes(warehouse)
