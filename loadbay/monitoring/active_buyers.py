"""Incrementally maintained distinct buyer counts that do not rescan earlier loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
)

from loadbay.functions.times import month_of
from loadbay.increments.logs import BACKFILL_CUTOFFS, read_increment
from loadbay.profiling.sketches import SKETCH_BITS
from loadbay.sources import partner
from loadbay.tables import Table
from loadbay.warehouse import LoadRecord, Warehouse, job, trial_warehouse

# One HyperLogLog sketch of at most 17 kB per month.
BUYER_SKETCHES = Table(
    "partner_buyer_sketches",
    {"change_month": "date", "buyers": "binary"},
    keys=("change_month",),
)


@job
def load_buyer_sketches(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Merge the buyers from newly exported order changes into the monthly sketches.

    Adding a buyer to a sketch is idempotent, so duplicate rows and reruns are safe.
    """
    load = warehouse.begin(BUYER_SKETCHES.name)
    new_sketches = (
        read_increment(load, source, partner.ORDERS, until)
        .filter(isnotnull("buyer_id"))
        .groupBy(month_of("changed_at").alias("change_month"))
        .agg(hll_sketch_agg("buyer_id", SKETCH_BITS).alias("buyers"))
    )
    merged_sketches = (
        new_sketches.unionByName(load.read(BUYER_SKETCHES))
        .groupBy("change_month")
        .agg(hll_union_agg("buyers").alias("buyers"))
    )
    load.replace(BUYER_SKETCHES, merged_sketches)
    return load.publish()


def count_active_buyers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct buyers per month (month_buyers) and cumulatively (buyers_to_date)."""
    # The unpartitioned window holds only one row per month, regardless of the number of buyers.
    cumulative_sketch = hll_union_agg("buyers").over(Window.orderBy("change_month"))
    return warehouse.read(BUYER_SKETCHES).select(
        "change_month",
        hll_sketch_estimate("buyers").alias("month_buyers"),
        hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date"),
    )


def approx_refresh_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sketches and return the partner's monthly and cumulative buyer counts."""
    warehouse = trial_warehouse(spark)
    for until in BACKFILL_CUTOFFS:
        load_buyer_sketches(data_dir, warehouse, until)
    return count_active_buyers(warehouse)
