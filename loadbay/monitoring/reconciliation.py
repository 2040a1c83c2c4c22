"""Reconciliation of the warehouse against the shop's full extract."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from loadbay.functions.parsing import MONEY_SUM_TYPE
from loadbay.functions.times import moment
from loadbay.increments.comparison import shop_extract_and_facts
from loadbay.operators.changes import (
    differing_columns,
    get_high_watermark,
    join_for_comparison,
)
from loadbay.sources import shop
from loadbay.warehouse import Warehouse


def reconcile_daily_totals(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each side's order count, total amount and unmatched order count per order date.

    Both sides must be unique on order_id. Ids are compared as well as totals, because a missing
    order and an extra one can cancel out. An order whose date changed counts on both dates.
    """
    columns = ["order_id", "order_date", "amount"]
    orders = join_for_comparison(
        source.select(columns), stored.select(columns), ["order_id"]
    )
    entries = (
        orders.selectExpr(
            "NOT source.order_date <=> stored.order_date AS alone",
            "source",
            "stored AS warehouse",
        )
        .unpivot("alone", ["source", "warehouse"], "side", "entry")
        .filter(isnotnull("entry"))
    )
    side_filters = {side: col("side") == side for side in ("source", "warehouse")}

    def sum_amount(is_side: Column) -> Column:
        total = F.sum(when(is_side, col("entry.amount")))
        return coalesce(total, lit(0)).cast(MONEY_SUM_TYPE)

    balanced_sql = (
        "source_amount = warehouse_amount AND source_only = 0 AND warehouse_only = 0"
    )
    return (
        entries.groupBy("entry.order_date")
        .agg(
            *(
                count_if(is_side).alias(f"{side}_orders")
                for side, is_side in side_filters.items()
            ),
            *(
                sum_amount(is_side).alias(f"{side}_amount")
                for side, is_side in side_filters.items()
            ),
            *(
                count_if(is_side & col("alone")).alias(f"{side}_only")
                for side, is_side in side_filters.items()
            ),
        )
        .withColumn("balanced", expr(balanced_sql))
    )


def reconcile_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile daily order counts and amounts between the shop and the warehouse."""
    extract, facts = shop_extract_and_facts(spark, data_dir, warehouse)
    return reconcile_daily_totals(shop.current_orders(extract), facts)


def find_permanent_discrepancies(
    source: DataFrame, stored: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the orders that loading changes since ``cutoff`` will never fix, with the reason.

    The reasons are 'never_loaded' and 'missed_update' for changes before the cutoff,
    'silent_change' for different values with the same timestamp, 'source_older', and 'purged'.
    """
    columns = ["order_id", *shop.ORDER_VALUES, "updated_at"]
    source_time = col("source.updated_at")
    stored_time = col("stored.updated_at")
    is_before_cutoff = source_time < moment(cutoff)
    values_differ = isnotnull(differing_columns(shop.ORDER_VALUES))
    reason = (
        when(isnull("source"), "purged")
        .when(isnull("stored") & is_before_cutoff, "never_loaded")
        .when((source_time > stored_time) & is_before_cutoff, "missed_update")
        .when((source_time == stored_time) & values_differ, "silent_change")
        .when(source_time < stored_time, "source_older")
    )
    return (
        join_for_comparison(
            source.select(columns), stored.select(columns), ["order_id"]
        )
        .select(
            "order_id",
            reason.alias("reason"),
            source_time.alias("source_updated_at"),
            stored_time.alias("stored_updated_at"),
        )
        .filter(isnotnull("reason"))
    )


def find_missed_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    lookback: timedelta = shop.LOOKBACK,
) -> DataFrame:
    """Return the shop orders that need a backfill because no load with this lookback fixes them."""
    extract, facts = shop_extract_and_facts(spark, data_dir, warehouse)
    watermark = get_high_watermark(facts, "updated_at")
    # Without a watermark, the next load is a full load.
    cutoff = watermark - lookback if watermark else datetime.min
    return find_permanent_discrepancies(shop.current_orders(extract), facts, cutoff)
