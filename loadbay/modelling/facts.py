"""Fact tables built from a relational source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from loadbay.functions.keys import member_key, key_or_unknown
from loadbay.operators.lookup import lookup
from loadbay.operators.member_keys import with_member_key
from loadbay.sources import wholesale
from loadbay.sources.reader import read_table

UNKNOWN_DATE_KEY = -1


def line_facts(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    parts: DataFrame,
    suppliers: DataFrame,
) -> DataFrame:
    """Build one fact row per order line, with customer, part, supplier and date keys.

    Null or unmatched IDs map to the unknown member, so no line is dropped. The customer key is
    looked up once per order, before the one-to-many join to order lines.
    """
    date_key = expr(
        "year(o_orderdate) * 10000 + month(o_orderdate) * 100 + day(o_orderdate)"
    )
    headers = with_member_key(
        orders, _keys(customers, "customer", "o_custkey"), "customer"
    ).select(
        col("o_orderkey").alias("l_orderkey"),
        "customer_key",
        date_key.alias("date_key"),
    )
    facts = lookup(lines, headers, ["l_orderkey"])
    facts = with_member_key(facts, _keys(parts, "part", "l_partkey"), "part", lines)
    facts = with_member_key(
        facts, _keys(suppliers, "supplier", "l_suppkey"), "supplier", lines
    )
    return facts.select(
        "l_orderkey",
        "l_linenumber",
        key_or_unknown("customer_key").alias("customer_key"),
        "part_key",
        "supplier_key",
        coalesce("date_key", lit(UNKNOWN_DATE_KEY)).alias("date_key"),
        "l_quantity",
        "l_extendedprice",
    )


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table from the wholesale source."""
    return line_facts(
        *(read_table(spark, data_dir, table) for table in wholesale.TABLES)
    )


def _keys(members: DataFrame, dimension: str, foreign_key: str) -> DataFrame:
    """Map business keys (the first column, aliased as ``foreign_key``) to surrogate keys."""
    business_key = members.columns[0]
    return members.select(
        col(business_key).alias(foreign_key),
        member_key(dimension, business_key).alias(f"{dimension}_key"),
    )
