"""Resolution of account merges made within a source system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from loadbay.operators.graph import find_roots
from loadbay.operators.lookup import lookup
from loadbay.sources import shop
from loadbay.sources.reader import read_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import FACTS, filter_by_source


def resolve_merge_chains(customers: DataFrame) -> DataFrame:
    """Resolve each merged account to its surviving account through any number of merges.

    Returns:
        customer_id, status, survivor_id and hops. The status is 'ok', 'dangling' if the chain
        reaches an unknown ID, or 'loop' for a cycle. survivor_id and hops are set only for 'ok'.
    """
    edges = customers.filter(isnotnull("merged_into"))
    roots = find_roots(edges.selectExpr("customer_id AS node", "merged_into AS target"))
    unmerged_accounts = customers.filter(isnull("merged_into")).selectExpr(
        "customer_id AS chain_end", "customer_id AS survivor_id"
    )
    has_survivor = isnotnull("survivor_id")
    status = (
        when(has_survivor, "ok").when(isnull("chain_end"), "loop").otherwise("dangling")
    )
    return lookup(roots, unmerged_accounts, ["chain_end"]).select(
        col("node").alias("customer_id"),
        status.alias("status"),
        "survivor_id",
        when(has_survivor, col("hops")).cast("int").alias("hops"),
    )


def surviving_accounts(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Extend :func:`resolve_merge_chains` to all accounts, mapping unmerged ones to themselves.

    facts_to_move counts the facts of a merged account that should be reassigned to its survivor.
    """
    facts_to_move = coalesce(when(col("status") == "ok", col("count")), lit(0))
    merged = (
        resolve_merge_chains(customers)
        .join(facts.groupBy("customer_id").count(), "customer_id", "left")
        .withColumn("facts_to_move", facts_to_move)
        .drop("count")
    )
    unmerged = customers.filter(isnull("merged_into")).selectExpr(
        "customer_id",
        "'ok' AS status",
        "customer_id AS survivor_id",
        "0 AS hops",
        "0L AS facts_to_move",
    )
    return merged.unionByName(unmerged)


def resolve_merged_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the surviving account for each shop customer."""
    facts = filter_by_source(read_stored(spark, data_dir, FACTS, warehouse), shop.NAME)
    return surviving_accounts(read_table(spark, data_dir, shop.CUSTOMERS), facts)
