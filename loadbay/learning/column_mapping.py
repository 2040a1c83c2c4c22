"""Schema matching: suggest a target warehouse column for each column of a new source.

Each column is profiled by its value distribution in three feature groups: format, token and
length. All three are derived from whole values cast to strings, so the column's data type does not
matter. Content similarity is the overlap between two columns' distributions (the Bhattacharyya
coefficient, from 0 to 1). Name similarity resolves cases where content is ambiguous, such as which
of two integer columns identifies the customer.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from loadbay.functions.text import normalize_text
from loadbay.operators.groups import top_n_per_group
from loadbay.operators.reshape import union_by_name
from loadbay.parallel import run_concurrently
from loadbay.scratch import materialize
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.tables import literal_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import CUSTOMERS, FACTS, PRODUCTS

NAME_WEIGHT = 0.15
MIN_SCORE = 0.45

# Approximate cap on text per task, since each task keeps a count for every feature of its values.
CHARACTERS_PER_TASK = 8_000_000

# Common synonyms in column names, keyed by canonical term.
SYNONYMS = {
    "amount": ("sum", "total"),
    "city": ("town",),
    "customer": ("buyer", "client", "user"),
    "id": ("key", "no", "number"),
    "product": ("article", "item", "sku"),
    "quantity": ("count", "qty"),
    "status": ("state",),
    "updated": ("changed", "modified"),
}

_FEATURE_GROUPS = ("format", "token", "length")
_SOURCE_COLUMNS = ("source_table", "source_column")
_TARGET_COLUMNS = ("warehouse_table", "warehouse_column")
_SCORE_COLUMNS = ("score", "content_similarity", "name_similarity")


def propose_mapping(
    source: Mapping[str, DataFrame], warehouse: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per source column with its target warehouse column, or nulls if unmatched.

    For each pair of tables, keep the best source column per warehouse column, then the best
    remaining match per source column. Each source table maps to the warehouse table with the
    highest total score. needs_cast flags differing data types. Ranking uses one row per column
    pair, regardless of table size.
    """
    spark = next(iter(source.values())).sparkSession
    source_columns = _build_column_metadata(spark, source, "source")
    similarities = (
        _content_similarities(spark, source, warehouse)
        .join(source_columns, "source_no")
        .join(_build_column_metadata(spark, warehouse, "warehouse"), "warehouse_no")
    )
    # A column name has the same meaning throughout the warehouse, so use its best match in any table.
    same_name_window = Window.partitionBy(*_SOURCE_COLUMNS, "warehouse_column")
    score = (1 - NAME_WEIGHT) * col("content_similarity") + NAME_WEIGHT * col(
        "name_similarity"
    )
    candidates = (
        similarities.repartition("source_table")
        .withColumn(
            "content_similarity", F.max("content_similarity").over(same_name_window)
        )
        .withColumn("name_similarity", F.round(_name_similarity(), 4))
        .withColumn("score", F.round(score, 4))
        .filter(col("score") >= MIN_SCORE)
    )
    table_keys = ["source_table", "warehouse_table"]
    order_by = [desc("score"), "source_column", "warehouse_column"]
    for column in ("warehouse_column", "source_column"):
        candidates = top_n_per_group(candidates, [*table_keys, column], order_by)
    best_table = max_by("warehouse_table", struct("fit", "warehouse_table"))
    best_matches = (
        candidates.withColumn(
            "fit", F.round(F.sum("score").over(Window.partitionBy(*table_keys)), 4)
        )
        .withColumn("best_table", best_table.over(Window.partitionBy("source_table")))
        .filter("warehouse_table = best_table")
        .selectExpr(
            "source_no",
            *_TARGET_COLUMNS,
            *_SCORE_COLUMNS,
            "source_type != warehouse_type AS needs_cast",
        )
    )
    return source_columns.join(best_matches, "source_no", "left").drop(
        "source_no", "source_type"
    )


def suggest_column_mapping(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return a draft mapping from the partner's orders, buyers and listings to the star schema."""
    source = {
        table.name: read_table(spark, data_dir, table)
        for table in (partner.ORDERS, partner.BUYERS, partner.PRODUCTS)
    }
    facts, customers, products = (
        read_stored(spark, data_dir, table, warehouse).drop(
            "source_system", "customer_key"
        )
        for table in (FACTS, CUSTOMERS, PRODUCTS)
    )
    # Keys are derived at load time. For a fact's product_key, the source supplies the SKU.
    skus = products.selectExpr("sku AS product_key")
    targets = {
        FACTS.name: union_by_name([facts.drop("product_key"), skus]),
        CUSTOMERS.name: customers,
        PRODUCTS.name: products.drop("product_key"),
    }
    return propose_mapping(source, targets)


def _content_similarities(
    spark: SparkSession,
    source: Mapping[str, DataFrame],
    warehouse: Mapping[str, DataFrame],
) -> DataFrame:
    """Return source_no, warehouse_no and content_similarity for columns that share a feature.

    The join yields at most one row per column pair and shared feature, so the rows per join key
    are bounded by the size of the two schemas.
    """
    source_frequencies, warehouse_frequencies = run_concurrently(
        spark,
        lambda: _feature_frequencies(source, "source"),
        lambda: _feature_frequencies(warehouse, "warehouse"),
    )
    overlap = F.sum(sqrt(col("source_share") * col("warehouse_share"))) / len(
        _FEATURE_GROUPS
    )
    return (
        source_frequencies.join(warehouse_frequencies, ["view", "feature"])
        .groupBy("source_no", "warehouse_no")
        .agg(F.round(overlap, 4).alias("content_similarity"))
    )


def _feature_frequencies(tables: Mapping[str, DataFrame], side: str) -> DataFrame:
    """Compute each feature's relative frequency per column and feature group (``view``)."""
    counts = materialize(_feature_counts(_value_counts(tables)))
    # Small enough to broadcast: one row per column and feature group.
    totals = counts.groupBy("column_no", "view").agg(F.sum("count").alias("total"))
    return counts.join(broadcast(totals), ["column_no", "view"]).selectExpr(
        "view", "feature", f"column_no AS {side}_no", f"count / total AS {side}_share"
    )


def _value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return column_no, value (as a string) and count, in partitions sized by text volume.

    Values are counted in their native types so that only distinct values are cast to strings.
    They are then repartitioned, because adaptive query execution sizes partitions by compressed
    bytes and would leave millions of ids or timestamps in each.
    """
    spark = next(iter(tables.values())).sparkSession
    stack_args = defaultdict(list)
    for column_no, table, name, data_type in _enumerate_columns(tables):
        stack_args[table, data_type] += [lit(column_no), col(name)]
    stacked_by_type = defaultdict(list)
    for (table, data_type), args in stack_args.items():
        stacked = stack(lit(len(args) // 2), *args).alias("column_no", "value")
        stacked_by_type[data_type].append(tables[table].select(stacked))
    counts_by_type = (
        union_by_name(dfs)
        .groupBy("column_no", "value")
        .count()
        .withColumn("value", col("value").cast("string"))
        for dfs in stacked_by_type.values()
    )
    value_counts = union_by_name(
        run_concurrently(spark, *(partial(materialize, df) for df in counts_by_type))
    )
    total_chars = value_counts.agg(F.sum(length("value"))).first()[0] or 0
    num_partitions = max(
        total_chars // CHARACTERS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    return value_counts.repartition(num_partitions, "value").withColumn(
        "value", normalize_text(col("value"))
    )


def _feature_counts(value_counts: DataFrame) -> DataFrame:
    """Count feature occurrences per column and feature group. Nulls produce no features."""
    letters_masked = regexp_replace("value", r"[\p{L}\p{M}]+", "a")
    features = {
        "format": array(regexp_replace(letters_masked, "[0-9]+", "9")),
        "token": regexp_extract_all("value", lit(r"[\p{L}\p{M}]+|[0-9]+"), 0),
        "length": array(length("value").cast("string")),
    }
    return (
        value_counts.withColumns(features)
        .unpivot(["column_no", "count"], list(_FEATURE_GROUPS), "view", "features")
        .withColumn("feature", explode("features"))
        .filter(isnotnull("feature"))
        .groupBy("column_no", "view", xxhash64("feature").alias("feature"))
        .agg(F.sum("count").alias("count"))
    )


def _name_similarity() -> Column:
    """Return the fraction of words shared by the two column names, after resolving synonyms."""

    def canonicalize(word: Column) -> Column:
        replacements = [
            when(word.isin(*synonyms), canonical)
            for canonical, synonyms in SYNONYMS.items()
        ]
        return coalesce(*replacements, word)

    source_words, target_words = (
        transform(split(lower(name), "_"), canonicalize)
        for name in ("source_column", "warehouse_column")
    )
    return size(array_intersect(source_words, target_words)) / greatest(
        size(source_words), size(target_words)
    )


def _enumerate_columns(
    tables: Mapping[str, DataFrame],
) -> list[tuple[int, str, str, str]]:
    """Return (number, table, name, type) for each column, numbered across all tables."""
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    return [(column_no, *column) for column_no, column in enumerate(columns)]


def _build_column_metadata(
    spark: SparkSession, tables: Mapping[str, DataFrame], side: str
) -> DataFrame:
    string_fields = {
        f"{side}_{suffix}": "string" for suffix in ("table", "column", "type")
    }
    return literal_table(
        spark, {f"{side}_no": "int", **string_fields}, _enumerate_columns(tables)
    )
