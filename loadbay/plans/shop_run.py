"""End-to-end periodic shop load: customers, then facts, then totals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from loadbay.functions.parsing import MONEY_SUM_TYPE
from loadbay.parallel import run_concurrently
from loadbay.plans.shop_customers import TRIAL_LOAD_TIME, apply_shop_customers
from loadbay.plans.shop_orders import apply_shop_orders
from loadbay.sources import shop
from loadbay.sources.reader import read_all_checked
from loadbay.tables import Table
from loadbay.warehouse import Load, LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.model import CUSTOMERS, FACTS, PRODUCTS, filter_by_source
from loadbay.warehouse.star import add_unknown_member

CUSTOMER_TOTALS = Table(
    "shop_customer_totals",
    {
        "customer_id": "bigint",
        "name": "string",
        "city": "string",
        "order_count": "bigint",
        "amount_sum": MONEY_SUM_TYPE,
        "last_change": "timestamp_ntz",
    },
    keys=("customer_id",),
)


@job
def run_shop_load(
    source: str, warehouse: Warehouse, load_time: datetime
) -> list[LoadRecord]:
    """Load the shop's three tables in dependency order, committing each as it completes.

    Customers load first so that a new customer's orders resolve to a surrogate key. Orders are
    compared in full, so late-arriving changes are never missed. If the previous run stopped before
    writing its totals, this call resumes it from the first incomplete table.

    Returns:
        The load records of the tables loaded by this call.
    """
    customers, orders = read_all_checked(
        warehouse.spark, source, [shop.CUSTOMERS, shop.ORDERS]
    )
    steps = [
        (CUSTOMERS, lambda load: _write_members(load, customers, load_time)),
        (FACTS, lambda load: apply_shop_orders(load, orders).counts),
        (CUSTOMER_TOTALS, _write_totals),
    ]
    batch_id = warehouse.begin(_target_name(CUSTOMER_TOTALS)).batch_id
    records = []
    for table, write in steps:
        load = warehouse.begin(_target_name(table))
        if load.batch_id == batch_id:
            records.append(load.publish(**write(load)))
    return records


def customer_totals(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate one source's facts per customer, grouping unmatched facts into one null-key row.

    Facts are pre-aggregated before the dimension join to avoid skew from high-volume customers.
    """
    totals_by_id = facts.groupBy(col("customer_id").alias("ordered_by")).agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("amount_sum"),
        F.max("updated_at").alias("last_change"),
    )
    return (
        totals_by_id.join(customers, expr("ordered_by = customer_id"), "left")
        .groupBy("customer_id", "name", "city")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("amount_sum").cast(MONEY_SUM_TYPE).alias("amount_sum"),
            F.max("last_change").alias("last_change"),
        )
    )


def _write_members(
    load: Load, customers: DataFrame, load_time: datetime
) -> dict[str, int]:
    def write_customers() -> dict[str, int]:
        add_unknown_member(load, CUSTOMERS)
        return apply_shop_customers(load, customers, load_time)

    return run_concurrently(
        load.spark, write_customers, lambda: add_unknown_member(load, PRODUCTS)
    )[0]


def _write_totals(load: Load) -> dict[str, int]:
    facts, customers = (
        filter_by_source(load.read(table), shop.NAME) for table in (FACTS, CUSTOMERS)
    )
    load.replace(CUSTOMER_TOTALS, customer_totals(facts, customers))
    return {"stored_rows": load.read(CUSTOMER_TOTALS).count()}


def _target_name(table: Table) -> str:
    return f"shop_run.{table.name}"


def run_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one end-to-end shop load and return the totals per customer."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    run_shop_load(data_dir, warehouse, TRIAL_LOAD_TIME)
    return warehouse.read(CUSTOMER_TOTALS)
