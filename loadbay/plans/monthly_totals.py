"""Shop order aggregates by customer and month.

After the initial build, any load that changes the shop's facts refreshes them in the same step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loadbay.functions.parsing import MONEY_SUM_TYPE
from loadbay.functions.times import month_of
from loadbay.operators.changes import recompute_aggregates
from loadbay.sources import shop
from loadbay.tables import Table
from loadbay.warehouse import Load, LoadRecord, Warehouse, job
from loadbay.warehouse.merge import replace_groups
from loadbay.warehouse.model import FACTS, filter_by_source
from loadbay.warehouse.partitions import Partitions

MONTHLY_TOTALS = Table(
    "shop_monthly_totals",
    {
        "customer_id": "bigint",
        "order_month": "date",
        "order_count": "bigint",
        "amount_sum": MONEY_SUM_TYPE,
    },
    keys=("customer_id", "order_month"),
    partition_by={"order_month": "order_month"},
)

# Groups recomputed by the latest refresh, for downstream consumers that replicate the totals.
# Groups with no remaining orders are included with a count of 0.
REFRESHED_TOTALS = Table(
    "shop_refreshed_totals", MONTHLY_TOTALS.columns, MONTHLY_TOTALS.keys
)


@job
def build_monthly_totals(warehouse: Warehouse) -> LoadRecord:
    """Compute the shop's totals per customer and month from all of its facts."""
    load = warehouse.begin(MONTHLY_TOTALS.name)
    facts_df = _with_month(filter_by_source(load.read(FACTS), shop.NAME))
    load.replace(
        MONTHLY_TOTALS, facts_df.groupBy(*MONTHLY_TOTALS.keys).agg(*_measures())
    )
    return load.publish()


def refresh_monthly_totals(
    load: Load, changed_orders_df: DataFrame, partitions: Partitions
) -> None:
    """Recompute the changed orders' old and new groups, reading only the given ``partitions``."""
    affected_keys_df = _with_month(changed_orders_df).select(*MONTHLY_TOTALS.keys)
    facts_df = _with_month(load.read(FACTS, partitions))
    load.replace(
        REFRESHED_TOTALS, recompute_aggregates(facts_df, affected_keys_df, *_measures())
    )
    month_partitions = {partition[1:] for partition in partitions}
    refreshed_df = load.read(REFRESHED_TOTALS)
    group_keys_df = refreshed_df.select(*MONTHLY_TOTALS.keys)
    replace_groups(
        load,
        MONTHLY_TOTALS,
        group_keys_df,
        refreshed_df.filter("order_count > 0"),
        month_partitions,
    )


def _with_month(facts_df: DataFrame) -> DataFrame:
    return facts_df.withColumn("order_month", month_of("order_date"))


def _measures() -> list[Column]:
    return [count("order_id").alias("order_count"), F.sum("amount").alias("amount_sum")]
