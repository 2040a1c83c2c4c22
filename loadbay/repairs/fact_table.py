"""Fact table repair jobs. None of them changes a source's watermark."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from loadbay.functions.keys import UNKNOWN_KEY
from loadbay.functions.times import moment
from loadbay.matching.merges import resolve_merge_chains
from loadbay.operators.key_filter import filter_by_keys
from loadbay.operators.lookup import lookup
from loadbay.plans.shop_orders import apply_shop_orders, begin_shop_load
from loadbay.scratch import materialize
from loadbay.sources import shop
from loadbay.sources.reader import read_checked
from loadbay.warehouse import Load, Warehouse, trial_warehouse
from loadbay.warehouse.merge import (
    UpsertResult,
    apply_changes,
    with_self_as_stored,
    is_different,
    is_newer,
)
from loadbay.warehouse.model import (
    CUSTOMERS,
    FACTS,
    SURVIVORS,
    filter_by_source,
    partitions_of,
)
from loadbay.warehouse.star import build_surrogate_key_lookup


def rekey_facts(warehouse: Warehouse) -> UpsertResult:
    """Replace the unknown customer key on facts whose late-arriving dimension row now exists.

    Facts with a resolved surrogate key are left unchanged, even if the dimension has another key.
    """
    load = warehouse.begin(FACTS.name)
    customer_keys = build_surrogate_key_lookup(load, CUSTOMERS)
    unresolved_df = with_self_as_stored(load.read(FACTS), FACTS).filter(
        col("customer_key") == UNKNOWN_KEY
    )
    resolved_df = lookup(
        unresolved_df.drop("customer_key"), customer_keys, CUSTOMERS.keys, "inner"
    )
    result = apply_changes(load, FACTS, resolved_df)
    load.publish(action="rekey", **result.counts)
    return result


def repoint_merged_accounts(source: str, warehouse: Warehouse) -> UpsertResult:
    """Assign the surviving account's surrogate key to the facts of merged shop accounts.

    The source customer_id is preserved, so facts still reconcile with the shop's extract. Facts
    keep their key if the merge chain has no survivor or the survivor is not yet in the dimension.
    The survivor mapping is persisted so later loads and repairs assign the same keys. If a merge
    has been reverted since the last run, its facts are reassigned to the original account.
    """
    customers = read_checked(warehouse.spark, source, shop.CUSTOMERS)
    load = warehouse.begin(FACTS.name)
    shop_partitions = partitions_of(shop.NAME)
    unmerged_keys = build_surrogate_key_lookup(
        load, CUSTOMERS, shop_partitions, merged=False
    )
    survivor_keys = unmerged_keys.withColumnRenamed("customer_id", "survivor_id")
    previous_survivors = load.read(SURVIVORS, shop_partitions)
    merges = resolve_merge_chains(customers).select("customer_id", "survivor_id")
    load.replace(
        SURVIVORS,
        lookup(merges, survivor_keys, ["survivor_id"], "inner"),
        shop_partitions,
    )

    accounts = previous_survivors.union(load.read(SURVIVORS, shop_partitions))
    customer_keys = build_surrogate_key_lookup(load, CUSTOMERS, shop_partitions).join(
        accounts, "customer_id", "left_semi"
    )
    facts = with_self_as_stored(
        load.read(FACTS, shop_partitions), FACTS, ["customer_key"]
    ).drop("customer_key")
    rekeyed_df = lookup(facts, materialize(customer_keys), CUSTOMERS.keys, "inner")
    result = apply_changes(load, FACTS, rekeyed_df.filter(is_different("customer_key")))
    load.publish(action="repoint", **result.counts)
    return result


def backfill_shop_orders(
    source: str, warehouse: Warehouse, first: date, last: date
) -> UpsertResult:
    """Reload shop orders dated ``first`` to ``last`` inclusive, even if the source data is older.

    An order is included if its source or warehouse date is in the range, so an order whose date
    moved across the boundary is neither dropped nor duplicated.
    """
    if first > last:
        raise ValueError(f"The range starts after it ends: {first} to {last}")
    orders = read_checked(warehouse.spark, source, shop.ORDERS)
    load = begin_shop_load(warehouse)
    source_in_range, stored_in_range = (
        col(column).between(first, last)
        for column in ("order_date", "stored.order_date")
    )
    order_ids = materialize(order_ids_in_date_range(load, orders, first, last))
    order_versions = materialize(filter_by_keys(orders, order_ids, ["order_id"]))
    result = apply_shop_orders(
        load, order_versions, due=source_in_range | stored_in_range
    )
    load.publish(action="backfill", **result.counts)
    return result


def order_ids_in_date_range(
    load: Load, orders: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the ids of shop orders with any source row or stored fact in the date range."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    partitions = {
        (shop.NAME, date(month // 12, month % 12 + 1, 1).isoformat())
        for month in months
    }
    source_ids, warehouse_ids = (
        df.filter(col("order_date").between(first, last)).select("order_id")
        for df in (orders, load.read(FACTS, partitions))
    )
    return source_ids.union(warehouse_ids).distinct()


def resync_shop_orders(
    source: str, warehouse: Warehouse, lookback: timedelta = shop.LOOKBACK
) -> UpsertResult:
    """Load the shop changes that incremental loads with this lookback window would miss.

    These are late-committed versions and values changed without a new updated_at. Orders that are
    missing or older in the extract are left unchanged, because the extract itself may be wrong.
    """
    orders = read_checked(warehouse.spark, source, shop.ORDERS)
    load = begin_shop_load(warehouse)
    lookback_start = load.mark - lookback if load.mark else None
    is_late_arrival = is_newer("updated_at") & (
        col("updated_at") < moment(lookback_start)
    )
    is_silent_update = expr("updated_at = stored.updated_at") & is_different(
        *shop.ORDER_VALUES
    )
    result = apply_shop_orders(load, orders, due=is_late_arrival | is_silent_update)
    load.publish(action="resync", **result.counts)
    return result


def rekey_unknown_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts after rekeying, flagging those whose customer key was resolved."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    result = rekey_facts(warehouse)
    return _flag_changed(warehouse.read(FACTS), result, "rekeyed").select(
        *FACTS.keys, "customer_id", "customer_key", "amount", "updated_at", "rekeyed"
    )


def repoint_merged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's facts, flagging those reassigned to a surviving account."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    result = repoint_merged_accounts(data_dir, warehouse)
    facts = _flag_changed(
        filter_by_source(warehouse.read(FACTS), shop.NAME), result, "repointed"
    )
    return facts.select("order_id", "customer_id", "customer_key", "repointed")


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 3, 1),
    last: date = date(2024, 3, 31),
) -> DataFrame:
    """Return the shop's facts after a backfill, flagging the reloaded rows."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    result = backfill_shop_orders(data_dir, warehouse, first, last)
    facts = _flag_changed(
        filter_by_source(warehouse.read(FACTS), shop.NAME), result, "reloaded"
    )
    return facts.select("order_id", *shop.ORDER_VALUES, "updated_at", "reloaded")


def repair_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's facts after loading missed changes, flagging the repaired rows."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    result = resync_shop_orders(data_dir, warehouse)
    facts = _flag_changed(
        filter_by_source(warehouse.read(FACTS), shop.NAME), result, "repaired"
    )
    return facts.select("order_id", *shop.ORDER_VALUES, "updated_at", "repaired")


def _flag_changed(facts: DataFrame, result: UpsertResult, flag_col: str) -> DataFrame:
    changed_keys = result.changes.select(*FACTS.keys, lit(True).alias(flag_col))
    return facts.join(changed_keys, list(FACTS.keys), "left").withColumn(
        flag_col, isnotnull(flag_col)
    )
