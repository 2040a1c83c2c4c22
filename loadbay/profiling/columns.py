"""Column-level profiling of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    length,
    sha2,
)

from loadbay.functions.text import normalize_text, value_format
from loadbay.functions.times import month_of
from loadbay.operators.groups import top_n_per_group_sliced, most_frequent
from loadbay.operators.id_sets import count_distinct_ids
from loadbay.operators.lookup import lookup
from loadbay.operators.reshape import union_by_name
from loadbay.operators.sizing import materialize_if_large
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.tables import literal_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import FACTS


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value, including null, in all ``columns`` in one scan.

    Counts are partially aggregated before the shuffle, so skewed values add no extra cost.

    Returns:
        column_name, value (cast to string) and count.
    """
    strings_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted_df = strings_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").count()


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null, blank and distinct counts, min/max length and the mode per column."""
    zero_counts = literal_table(
        df.sparkSession,
        {"column_name": "string", "count": "bigint"},
        [(name, 0) for name in columns],
    )
    return (
        union_by_name([value_counts(df, columns), zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(value IS NULL, count, 0))").alias("null_count"),
            expr("sum(if(trim(value) = '', count, 0))").alias("blank_count"),
            count("value").alias("distinct_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            expr("max(count) FILTER (WHERE value IS NOT NULL)").alias("top_count"),
        )
    )


def profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the business columns of the partner's order log."""
    columns = [
        "order_no",
        "buyer_id",
        "article",
        "placed_on",
        "state",
        "qty",
        "total",
        "remark",
    ]
    return profile_columns(read_table(spark, data_dir, partner.ORDERS), columns)


def value_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's format patterns, such as '99.99.9999', with row_count and an example."""
    return (
        value_counts(df, columns)
        .groupBy("column_name", value_format("value").alias("value_format"))
        .agg(F.sum("count").alias("row_count"), F.min("value").alias("example"))
    )


def profile_value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of the partner's dates, amounts, article codes and phone numbers."""
    orders = read_table(spark, data_dir, partner.ORDERS)
    buyers = read_table(spark, data_dir, partner.BUYERS)
    return value_formats(orders, ["placed_on", "total", "article"]).unionByName(
        value_formats(buyers, ["phone"])
    )


def unknown_codes(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Summarize the normalized states in the partner's ``orders`` that match no fact status."""
    known_codes = materialize_if_large(
        facts.select(col("status").alias("code")).distinct()
    )
    order_codes = orders.select(
        normalize_text("state").alias("code"),
        "state",
        "change_id",
        "order_no",
        "exported_at",
    ).filter(isnotnull("code"))
    return (
        lookup(order_codes, known_codes, ["code"], "left_anti")
        .groupBy("code")
        .agg(
            count_distinct("change_id").alias("change_count"),
            count_distinct("order_no").alias("order_count"),
            count_distinct("state").alias("spellings"),
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("last_seen"),
        )
    )


def find_unknown_codes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the partner's unmapped status codes with their counts and first/last seen times."""
    orders = read_table(spark, data_dir, partner.ORDERS)
    return unknown_codes(orders, read_stored(spark, data_dir, FACTS, warehouse))


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, size: int
) -> DataFrame:
    """Sample the ``size`` rows per stratum with the lowest SHA-256 id hash, adding stratum_size.

    Rows with the same integer ``id_col`` must be exact duplicates and are counted once. The sample
    is deterministic across runs and independent of partitioning.
    """
    id_hash = sha2(col(id_col).cast("string"), 256)
    stratum_sizes = count_distinct_ids(df, [stratum_col], id_col, "stratum_size")
    sample = top_n_per_group_sliced(
        df.distinct().withColumn("_draw", id_hash), [stratum_col], ["_draw"], size
    )
    return sample.join(stratum_sizes, stratum_col).select(*df.columns, "stratum_size")


def sample_for_review(
    spark: SparkSession, data_dir: str, per_month: int = 100
) -> DataFrame:
    """Deterministically sample each month's order changes to check against the partner's system."""
    changes = read_table(spark, data_dir, partner.ORDERS).select(
        "change_id", month_of("exported_at").alias("export_month"), "order_no", "total"
    )
    return stratified_sample(changes, "export_month", "change_id", per_month)
