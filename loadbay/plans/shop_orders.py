"""Incrementally load the shop's facts using a high watermark."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from loadbay.functions.times import month_of
from loadbay.increments.deliveries import SourceFileTracker
from loadbay.operators.changes import get_high_watermark, filter_since_watermark
from loadbay.operators.reshape import union_by_name
from loadbay.parallel import run_concurrently
from loadbay.plans.monthly_totals import (
    MONTHLY_TOTALS,
    REFRESHED_TOTALS,
    build_monthly_totals,
    refresh_monthly_totals,
)
from loadbay.sources import shop
from loadbay.warehouse import Load, LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.maintenance import adopt_table
from loadbay.warehouse.merge import UpsertResult, apply_changes, is_newer
from loadbay.warehouse.model import FACTS
from loadbay.warehouse.partitions import row_in_partitions
from loadbay.warehouse.star import SourceStarWriter
from loadbay.warehouse.versions import changed_rows, rewritten_partitions


@job
def load_shop_orders(
    source: str, warehouse: Warehouse, lookback: timedelta = shop.LOOKBACK
) -> LoadRecord:
    """Upsert the shop's orders that are new or have a strictly newer version.

    Only rows changed since the watermark minus ``lookback`` are read. The lookback window catches
    changes that the shop committed after a later one had already been loaded. Nothing is deleted.
    """
    load = begin_shop_load(warehouse)
    return load.publish(**_write_increment(load, source, lookback))


def _write_increment(load: Load, source: str, lookback: timedelta) -> dict[str, int]:
    tracker = SourceFileTracker(load, source, shop.ORDERS, terms=lookback)
    recent_orders = filter_since_watermark(
        tracker.read(), "updated_at", load.mark, lookback
    )
    tracker.finish()
    cached_count = (
        None if load.changed_since_last_run(FACTS) else load.previous.stored_rows
    )
    existing_facts = SourceStarWriter(load, shop.NAME).read(FACTS)
    result, count_before = run_concurrently(
        load.spark,
        lambda: apply_shop_orders(load, recent_orders),
        lambda: existing_facts.count() if cached_count is None else cached_count,
    )
    load.advance_mark(get_high_watermark(result.changes, "updated_at"))
    return result.counts | {"stored_rows": count_before + result.inserted}


def begin_shop_load(warehouse: Warehouse) -> Load:
    """Start a shop order load, deriving the watermark from the stored facts if none is recorded."""
    load = warehouse.begin(shop.ORDERS.name)
    if load.previous.version == 0:
        load.advance_mark(
            get_high_watermark(
                SourceStarWriter(load, shop.NAME).read(FACTS), "updated_at"
            )
        )
    return load


def apply_shop_orders(
    load: Load, orders: DataFrame, due: Column | None = None
) -> UpsertResult:
    """Upsert the latest row per order into the fact table, and keep the monthly totals in sync.

    Args:
        due: Predicate selecting the orders to write, evaluated on the incoming row and its
            ``stored`` values and updated_at. Defaults to orders that are new or strictly newer.
    """
    writer = SourceStarWriter(load, shop.NAME)
    stored_columns = ("customer_id", "order_date") if due is None else shop.ORDER_VALUES
    latest = shop.current_orders(orders)
    joined = writer.with_stored(
        FACTS, latest, [*stored_columns, "updated_at"], ids_from=orders
    )
    changes = joined.filter(is_newer("updated_at") if due is None else due)
    result = apply_changes(load, FACTS, writer.with_keys(changes, ids_from=orders))
    if load.exists(MONTHLY_TOTALS) and result.partitions:
        refresh_monthly_totals(
            load, union_by_name([result.changes, result.replaced]), result.partitions
        )
    return result


def compare_partitions(
    warehouse: Warehouse, old_version: int, new_version: int
) -> DataFrame:
    """Read two versions of the fact table and compare them by partition.

    Returns:
        source_system, order_month, rows_before, rows_after, amount_after, and rewritten, which
        indicates whether the partition's files changed.
    """
    before = warehouse.read(FACTS, old_version).withColumn("is_after", lit(False))
    after = warehouse.read(FACTS, new_version).withColumn("is_after", lit(True))
    is_after = col("is_after")
    return (
        before.unionByName(after)
        .groupBy("source_system", month_of("order_date").alias("order_date"))
        .agg(
            count_if(~is_after).alias("rows_before"),
            count_if(is_after).alias("rows_after"),
            F.sum(when(is_after, col("amount"))).alias("amount_after"),
        )
        .withColumn(
            "rewritten",
            row_in_partitions(
                FACTS, rewritten_partitions(warehouse, FACTS, old_version, new_version)
            ),
        )
        .withColumnRenamed("order_date", "order_month")
    )


def load_orders_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one shop load with the default lookback window and return the fact table."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    load_shop_orders(data_dir, warehouse)
    return warehouse.read(FACTS)


def export_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts inserted or updated by one shop load, as a change feed for replicas."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    version = load_shop_orders(data_dir, warehouse).version
    return changed_rows(warehouse, FACTS, version - 1, version)


def refresh_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals recomputed by a load with no lookback; others are unchanged."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    build_monthly_totals(warehouse)
    load_shop_orders(data_dir, warehouse, lookback=timedelta(0))
    return warehouse.read(REFRESHED_TOTALS)


def write_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with no lookback, compact the affected partitions, and return a per-partition comparison.

    Compacting within the load suits a table that other tools read as plain directories.
    """
    warehouse = trial_warehouse(spark, inherited=data_dir)
    initial_record = adopt_table(warehouse, FACTS)
    load = begin_shop_load(warehouse)
    counts = _write_increment(load, data_dir, lookback=timedelta(0))
    load.compact(FACTS, small_bytes=0)
    return compare_partitions(
        warehouse, initial_record.version, load.publish(**counts).version
    )
