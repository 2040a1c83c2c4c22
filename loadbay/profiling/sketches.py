"""Approximate profiling of very large sources using fixed-size sketches.

Each task builds sketches for its own partition, and only the sketches are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from loadbay.functions.text import normalize_text
from loadbay.operators.reshape import union_by_name
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import CUSTOMER_FIELDS, CUSTOMERS

# Sketches of 2^14 entries have a relative standard error of about 0.8%.
SKETCH_BITS = 14

# Per-task sketches are merged into this many groups before the final single-task merge.
MERGE_GROUPS = 256


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return the exact value_count and a HyperLogLog distinct_estimate for each column."""
    # Hash the values first: the sketch supports few input types and ignores empty strings.
    hashes = [when(isnotnull(name), xxhash64(name)) for name in df.columns]
    partial_sketches = df.groupBy(_merge_group()).agg(
        *(
            struct(
                count(name).alias("values"),
                hll_sketch_agg(value, SKETCH_BITS).alias("sketch"),
            ).alias(name)
            for name, value in zip(df.columns, hashes)
        )
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            coalesce(F.sum(f"{name}.values"), lit(0)).alias("value_count"),
            hll_sketch_estimate(hll_union_agg(f"{name}.sketch")).alias(
                "distinct_estimate"
            ),
        )
        for name in df.columns
    ]
    return partial_sketches.agg(array(*column_stats).alias("figures")).select(
        inline("figures")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the partner's order log."""
    return estimate_distinct(read_table(spark, data_dir, partner.ORDERS))


def estimate_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values of ``columns`` in at least ``min_share`` of the rows, with a row_estimate.

    The frequent-items sketch tracks enough values to keep its error well below 25% of
    ``min_share``. A reporting threshold of 75% of ``min_share`` therefore misses no hot key and
    returns no value below 50% of it.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)

    def build_sketch(name: str) -> Column:
        sketch_sql = f"approx_top_k_accumulate(string(`{name}`), {max_tracked})"
        return expr(f"{sketch_sql} FILTER (WHERE `{name}` IS NOT NULL)").alias(name)

    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        df.groupBy(_merge_group())
        .agg(count("*").alias("all_rows"), *map(build_sketch, columns))
        .unpivot("all_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("all_rows").alias("all_rows"), top_items.alias("top"))
        .select("all_rows", "column_name", inline("top"))
        .filter(col("count") >= col("all_rows") * (0.75 * min_share))
        .selectExpr("column_name", "item AS key_value", "count AS row_estimate")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which orders, buyers and articles make up 1% or more of the partner's order log."""
    orders = read_table(spark, data_dir, partner.ORDERS)
    return estimate_hot_keys(orders, ["order_no", "buyer_id", "article"])


def estimate_overlap(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Estimate distinct and shared value counts for each source/warehouse string column pair.

    Padding and case are ignored. Theta sketches are used because they support intersection.
    """
    values_df = union_by_name(
        df.select(
            *(normalize_text(name).alias(f"{prefix}_{name}") for name in df.columns)
        )
        for prefix, df in (("source", source), ("warehouse", warehouse))
    )
    sketches = (
        values_df.groupBy(_merge_group())
        .agg(
            *(
                theta_sketch_agg(name, SKETCH_BITS).alias(name)
                for name in values_df.columns
            )
        )
        .agg(
            *(
                theta_union_agg(name, SKETCH_BITS).alias(name)
                for name in values_df.columns
            )
        )
    )

    def build_overlap_stats(source_col: str, warehouse_col: str) -> Column:
        left = f"source_{source_col}"
        right = f"warehouse_{warehouse_col}"
        return struct(
            lit(source_col).alias("source_column"),
            lit(warehouse_col).alias("warehouse_column"),
            theta_sketch_estimate(left).alias("source_values"),
            theta_sketch_estimate(right).alias("warehouse_values"),
            theta_sketch_estimate(theta_intersection(left, right)).alias(
                "shared_values"
            ),
        )

    stats = [
        build_overlap_stats(left, right)
        for left in source.columns
        for right in warehouse.columns
    ]
    return sketches.select(inline(array(*stats)))


def approx_source_overlap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the value overlap between partner buyer columns and warehouse customer columns."""
    buyers = read_table(spark, data_dir, partner.BUYERS).select(*partner.BUYER_FIELDS)
    customers = read_stored(spark, data_dir, CUSTOMERS, warehouse).select(
        *CUSTOMER_FIELDS
    )
    return estimate_overlap(buyers, customers)


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
