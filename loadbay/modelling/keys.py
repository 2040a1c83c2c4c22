"""Surrogate keys: stateless hash keys and stateful sequential keys."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadbay.functions.keys import hash_key
from loadbay.functions.times import moment
from loadbay.operators.ordered import SlicedWindow, row_number
from loadbay.scratch import materialize
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.tables import Table
from loadbay.warehouse import LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.model import CUSTOMERS

SURROGATE_KEY_MAP = Table(
    "customer_numbers",
    {
        "source_system": "string",
        "customer_id": "bigint",
        "member_no": "bigint",
        "load_no": "int",
    },
    keys=("source_system", "customer_id"),
)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a stable hash key for each raw (order_no, article) pair in the partner's log."""
    pairs = (
        read_table(spark, data_dir, partner.ORDERS)
        .select("order_no", "article")
        .distinct()
    )
    return pairs.withColumn(
        "line_key", hash_key(lit(partner.NAME), "order_no", "article")
    )


@job
def number_members(warehouse: Warehouse, members: DataFrame) -> LoadRecord:
    """Assign the next sequential keys to ``members`` (source_system, customer_id) that lack one.

    Keys are assigned in business key order, have no gaps and never change. Rows with a null
    business key are ignored.
    """
    keys = list(SURROGATE_KEY_MAP.keys)
    load = warehouse.begin(SURROGATE_KEY_MAP.name)
    max_member_no = load.previous.stored_rows or 0
    new_members = materialize(
        members.select(keys)
        .dropna()
        .distinct()
        .join(load.read(SURROGATE_KEY_MAP), keys, "left_anti")
    )
    new_mappings = (
        SlicedWindow(new_members, [], keys)
        .apply(new_members, position=row_number())
        .withColumn("member_no", col("position") + max_member_no)
        .withColumn("load_no", lit(load.batch_id))
    )
    inserted_count = load.append(SURROGATE_KEY_MAP, new_mappings).count()
    return load.publish(
        loaded_rows=inserted_count, stored_rows=max_member_no + inserted_count
    )


@job
def number_customers(warehouse: Warehouse) -> LoadRecord:
    """Assign sequential keys to customer dimension members that do not have one yet."""
    return number_members(warehouse, warehouse.read(CUSTOMERS))


def assign_sequential_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key map after three loads: existing customers, Q1 buyers and all buyers."""
    existing = read_table(spark, data_dir, CUSTOMERS).filter(
        col("source_system") != partner.NAME
    )
    buyers = partner.conform_buyers(read_table(spark, data_dir, partner.BUYERS))
    q1_buyers = buyers.filter(col("exported_at") < moment(datetime(2024, 4, 1)))
    warehouse = trial_warehouse(spark)
    for members in (existing, q1_buyers, buyers):
        number_members(warehouse, members)
    return warehouse.read(SURROGATE_KEY_MAP)
