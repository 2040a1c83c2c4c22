"""Rollback of a single partner buyer load, preserving later loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from loadbay.increments.logs import BACKFILL_CUTOFFS
from loadbay.operators.lookup import semi_join_null_safe
from loadbay.plans.partner_buyers import (
    BUYER_JOURNAL,
    CURRENT_BUYERS,
    load_partner_buyers,
)
from loadbay.sources import partner
from loadbay.warehouse import LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.merge import replace_rows

ROLLBACK = "withdrawal"


@job
def withdraw_buyer_load(warehouse: Warehouse, batch_id: int) -> LoadRecord:
    """Publish a new version of the buyers table with one batch rolled back.

    Restoring the version before that batch would also discard later batches. Instead, each buyer
    whose current row came from it reverts to the latest journal entry from a batch that has not
    been rolled back, or is deleted if there is none. The watermark is unchanged, so the
    rolled-back rows are not loaded again.
    """
    load = warehouse.begin(CURRENT_BUYERS.name)
    if not 1 <= batch_id < load.batch_id:
        raise ValueError(f"{CURRENT_BUYERS.name} has no load {batch_id}")
    is_rolled_back = col("batch_id").isin(batch_id, *_rolled_back_batch_ids(warehouse))
    affected_df = load.read(CURRENT_BUYERS).filter(is_rolled_back)
    retained_changes = load.read(BUYER_JOURNAL).filter(~is_rolled_back)
    fallback_changes = semi_join_null_safe(
        retained_changes, affected_df.select("buyer_id")
    )
    replace_rows(
        load, CURRENT_BUYERS, affected_df, partner.current_buyers(fallback_changes)
    )
    return load.publish(
        action=ROLLBACK, withdrawn_batch_id=batch_id, affected=affected_df.count()
    )


def _rolled_back_batch_ids(warehouse: Warehouse) -> list[int]:
    rollbacks = warehouse.control.read().filter(
        (col("target") == CURRENT_BUYERS.name) & (col("action") == ROLLBACK)
    )
    return [
        batch_id
        for (batch_id,) in rollbacks.select("details.withdrawn_batch_id").collect()
    ]


def classify_rollback_effects(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Classify each buyer as 'kept', 'reverted' or 'removed' between two table versions."""
    effect = (
        when(isnull("change_after"), "removed")
        .when(expr("change_after = change_before"), "kept")
        .otherwise("reverted")
    )
    buyers_after = after_df.selectExpr(
        "buyer_id", "change_id AS change_after", "full_name", "town"
    )
    return (
        before_df.selectExpr("buyer_id", "change_id AS change_before")
        .join(buyers_after, "buyer_id", "left")
        .withColumn("effect", effect)
    )


def withdraw_bad_load(
    spark: SparkSession, data_dir: str, batch_id: int = 2
) -> DataFrame:
    """Roll back a backfill batch (by default the middle one) and report the effect per buyer."""
    warehouse = trial_warehouse(spark)
    for cutoff in BACKFILL_CUTOFFS:
        load_partner_buyers(data_dir, warehouse, cutoff)
    version = withdraw_buyer_load(warehouse, batch_id).version
    return classify_rollback_effects(
        warehouse.read(CURRENT_BUYERS, version - 1),
        warehouse.read(CURRENT_BUYERS, version),
    )
