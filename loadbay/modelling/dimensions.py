"""Dimension and bridge tables derived from the sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from loadbay.functions.keys import hash_key, member_key, key_or_unknown
from loadbay.functions.text import clean
from loadbay.operators.graph import find_ancestors
from loadbay.operators.groups import most_frequent
from loadbay.operators.lookup import lookup
from loadbay.operators.reshape import union_by_name
from loadbay.operators.sizing import materialize_if_large
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.tables import literal_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import PRODUCTS


def build_conformed_dimension(
    sources: Mapping[str, DataFrame], attribute: str
) -> DataFrame:
    """Build a conformed dimension for a text ``attribute`` whose spelling varies across sources.

    Values that differ only in padding or case map to one member, named by its most frequent
    spelling. Rows with a missing value count towards the unknown member, which is always included.

    Returns:
        ``<attribute>_key``, ``<attribute>_code``, ``<attribute>_name``, and ``<source>_rows``
        for each source.
    """
    values = union_by_name(
        df.select(clean(attribute).alias("spelling"), lit(source).alias("source"))
        for source, df in sources.items()
    )
    counts = {f"{source}_rows": count_if(col("source") == source) for source in sources}
    unknown_member = literal_table(
        values.sparkSession, {"spelling": "string"}, [(None,)]
    )
    spellings = (
        union_by_name([values, unknown_member])
        .groupBy("spelling")
        .agg(
            F.count("*").alias("uses"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    code_column = f"{attribute}_code"
    members = spellings.groupBy(lower("spelling").alias(code_column)).agg(
        most_frequent("spelling", "uses").alias(f"{attribute}_name"),
        *(F.sum(name).alias(name) for name in counts),
    )
    key = key_or_unknown(when(isnotnull(code_column), hash_key(code_column)))
    return members.select(key.alias(f"{attribute}_key"), "*")


def build_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the conformed brand dimension from warehouse products and partner listings."""
    sources = {
        "warehouse": read_stored(spark, data_dir, PRODUCTS, warehouse),
        "partner": read_table(spark, data_dir, partner.PRODUCTS),
    }
    return build_conformed_dimension(sources, "brand")


def find_inferred_members(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Find buyers that needed an inferred member because an order arrived before their record.

    The key depends only on the ID, so facts need no update when the record arrives. These buyers
    are identified by comparing their first order export with their first buyer export, and
    changes are then counted only for them.

    Returns:
        buyer_id, customer_key, inferred_at, completed_at (null while the record is missing),
        early_changes (the number of order changes exported before the record) and full_name.
    """
    buyer_records = buyers.groupBy("buyer_id").agg(
        F.min("exported_at").alias("completed_at"),
        max_by("full_name", struct(*partner.CHANGE_ORDERING)).alias("full_name"),
    )
    changes = orders.filter(isnotnull("buyer_id")).select(
        "buyer_id", "change_id", "exported_at"
    )
    inferred_members = materialize_if_large(
        changes.groupBy("buyer_id")
        .agg(F.min("exported_at").alias("inferred_at"))
        .join(buyer_records, "buyer_id", "left")
        .filter("completed_at IS NULL OR inferred_at < completed_at")
    )
    return (
        lookup(changes, inferred_members, ["buyer_id"], "inner")
        .filter("completed_at IS NULL OR exported_at < completed_at")
        .groupBy(*inferred_members.columns)
        .agg(count_distinct("change_id").alias("early_changes"))
        .select(
            "buyer_id",
            member_key(partner.NAME, "buyer_id").alias("customer_key"),
            "inferred_at",
            "completed_at",
            "early_changes",
            "full_name",
        )
    )


def infer_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner buyers whose first order was exported before their first buyer record."""
    return find_inferred_members(
        read_table(spark, data_dir, partner.ORDERS),
        read_table(spark, data_dir, partner.BUYERS),
    )


def category_bridge(categories: DataFrame) -> DataFrame:
    """Pair each category with itself and all its ancestors, so facts roll up with one join.

    A missing parent ends the path, and a cycle is traversed only once.

    Returns:
        category_id, ancestor_id, distance, ancestor_name and ancestor_is_root.
    """
    edges = categories.selectExpr("category_id AS node", "parent_id AS target")
    self_pairs = edges.selectExpr("node", "node AS ancestor", "0 AS distance")
    paths = self_pairs.unionByName(find_ancestors(edges)).toDF(
        "category_id", "ancestor_id", "distance"
    )
    ancestor_attributes = categories.selectExpr(
        "category_id AS ancestor_id",
        "name AS ancestor_name",
        "parent_id IS NULL AS ancestor_is_root",
    )
    return lookup(paths, ancestor_attributes, ["ancestor_id"], "inner")


def build_category_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table for the partner's category hierarchy."""
    return category_bridge(read_table(spark, data_dir, partner.CATEGORIES))
