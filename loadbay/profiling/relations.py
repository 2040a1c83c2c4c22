"""Key uniqueness and referential integrity checks for source tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from loadbay.functions.text import clean
from loadbay.operators.lookup import lookup
from loadbay.operators.reshape import union_by_name, union_with_label
from loadbay.operators.sizing import fits_broadcast
from loadbay.scratch import materialize
from loadbay.sources import partner
from loadbay.sources.reader import read_table


def check_candidate_key(
    df: DataFrame, id_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Check whether ``key_cols`` uniquely identify the rows and return a one-row summary.

    Rows with the same ``id_col`` are treated as duplicates. A key is repeated if it appears on
    several rows, and conflicting only if those rows have different ids. A candidate key is usable
    if it has no nulls and no conflicts.
    """
    key_not_null = expr(" AND ".join(f"`{column}` IS NOT NULL" for column in key_cols))
    row_count = col("_rows")
    return (
        df.groupBy(*key_cols)
        .agg(
            count("*").alias("_rows"),
            (F.min(id_col) != F.max(id_col)).alias("_conflicts"),
        )
        .agg(
            lit(",".join(key_cols)).alias("candidate"),
            coalesce(F.sum(when(~key_not_null, row_count)), lit(0)).alias("null_rows"),
            count_if(key_not_null).alias("distinct_keys"),
            count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
            count_if(key_not_null & col("_conflicts")).alias("conflicting_keys"),
            coalesce(F.max(when(key_not_null, row_count)), lit(0)).alias("max_rows"),
        )
        .withColumn("usable", expr("null_rows = 0 AND conflicting_keys = 0"))
    )


def check_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check four candidate keys of the partner's order log for uniqueness."""
    candidate_keys = [
        ["change_id"],
        ["order_no"],
        ["order_no", "changed_at"],
        ["buyer_id", "article", "changed_at"],
    ]
    orders = read_table(spark, data_dir, partner.ORDERS)
    return union_by_name(
        check_candidate_key(orders, "change_id", key) for key in candidate_keys
    )


def profile_join_fanout(
    orders: DataFrame, lookup_df: DataFrame, join_key: Column
) -> DataFrame:
    """Find the ``join_key`` values for which joining ``lookup_df`` would duplicate order rows.

    Fan-out is computed from each side's per-key counts, without running the row-level join.

    Returns:
        key_value (cast to string), order_rows, lookup_rows and extra_rows.
    """
    order_counts, lookup_counts = (
        df.groupBy(join_key.alias("key_value")).agg(count("*").alias(count_col))
        for df, count_col in ((orders, "order_rows"), (lookup_df, "lookup_rows"))
    )
    return order_counts.join(
        lookup_counts.filter("lookup_rows > 1"), "key_value"
    ).selectExpr(
        "string(key_value) AS key_value",
        "order_rows",
        "lookup_rows",
        "order_rows * (lookup_rows - 1) AS extra_rows",
    )


def check_lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fan-out from joining orders to the partner's raw buyer and product tables."""
    tables = (partner.ORDERS, partner.BUYERS, partner.PRODUCTS)
    orders, buyers, products = (read_table(spark, data_dir, table) for table in tables)
    fanouts = {
        "buyer": profile_join_fanout(orders, buyers, col("buyer_id")),
        "article": profile_join_fanout(orders, products, clean("article")),
    }
    return union_with_label(fanouts, "lookup")


def orphan_references(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Return foreign keys missing from ``parent_df`` as missing_value (string) and row_count.

    Null foreign keys are treated as intentional, not as orphans. If ``parent_df`` is too large to
    broadcast, only the distinct keys are checked, to avoid shuffling the child rows.

    Args:
        child_df: Two columns: a row id shared by duplicate rows, and the foreign key.
        parent_df: One column, of the same type as the foreign key.
    """
    child_df = child_df.toDF("row_id", "value").filter(isnotnull("value"))
    parent_df = parent_df.toDF("value").distinct()
    if fits_broadcast(parent_df):
        orphans = lookup(child_df, parent_df, ["value"], "left_anti")
    else:
        missing_keys = (
            child_df.select("value").distinct().join(parent_df, "value", "left_anti")
        )
        orphans = lookup(child_df, materialize(missing_keys), ["value"], "left_semi")
    return orphans.groupBy(col("value").cast("string").alias("missing_value")).agg(
        count_distinct("row_id").alias("row_count")
    )


def find_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partner's orphaned buyer, article, category and parent category references."""
    orders, buyers, products, categories = (
        read_table(spark, data_dir, table) for table in partner.TABLES
    )
    article = clean("article")
    category_ids = categories.select("category_id")
    relations = {
        "order_buyer": (
            orders.select("change_id", "buyer_id"),
            buyers.select("buyer_id"),
        ),
        "order_article": (
            orders.select("change_id", article),
            products.select(article),
        ),
        "product_category": (
            products.select("listing_id", "category_id"),
            category_ids,
        ),
        "category_parent": (
            categories.select("category_id", "parent_id"),
            category_ids,
        ),
    }
    orphans = {name: orphan_references(*dfs) for name, dfs in relations.items()}
    return union_with_label(orphans, "relation")
