"""Detect changes by comparing all keys, which requires a full scan but catches every change."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.changes import label_changes, filter_new_keys, upsert_rows
from loadbay.sources import shop
from loadbay.sources.reader import read_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import FACTS, filter_by_source


def shop_extract_and_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> tuple[DataFrame, DataFrame]:
    """Read the shop's order extract and its fact rows in the warehouse."""
    facts_df = filter_by_source(
        read_stored(spark, data_dir, FACTS, warehouse), shop.NAME
    )
    return read_table(spark, data_dir, shop.ORDERS), facts_df


def insert_new(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the latest version of each shop order not in the warehouse, regardless of age."""
    source_df, facts_df = shop_extract_and_facts(spark, data_dir, warehouse)
    return filter_new_keys(source_df, facts_df, ["order_id"], ["updated_at"])


def classify_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify shop orders as 'insert', 'update', 'unchanged' or 'missing', and list the changes.

    Update timestamps are ignored, so this also detects changes made without a new timestamp.
    """
    source_df, facts_df = shop_extract_and_facts(spark, data_dir, warehouse)
    return label_changes(
        shop.current_orders(source_df), facts_df, ["order_id"], shop.ORDER_VALUES
    )


def upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the result of upserting the full extract into the stored shop orders."""
    columns = ["order_id", *shop.ORDER_VALUES, "updated_at"]
    source_df, facts_df = shop_extract_and_facts(spark, data_dir, warehouse)
    return upsert_rows(
        facts_df.select(columns),
        source_df.select(columns),
        ["order_id"],
        ["updated_at"],
    )
