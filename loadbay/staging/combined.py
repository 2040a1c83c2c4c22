"""Staging tables that combine multiple source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadbay.functions.text import clean, clean_text_columns
from loadbay.operators.lookup import lookup
from loadbay.operators.reshape import union_by_name
from loadbay.operators.sizing import materialize_if_large
from loadbay.sources import partner, shop
from loadbay.sources.reader import read_checked, read_table


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all shop and partner customer rows into one schema, tagged with source_system.

    Columns missing from one source are filled with nulls. A type mismatch in a shared column
    raises an error.
    """
    customers = read_checked(spark, data_dir, shop.CUSTOMERS)
    buyers = read_checked(spark, data_dir, partner.BUYERS)
    sources = [
        customers.select(lit(shop.NAME).alias("source_system"), "*"),
        partner.conform_buyers(buyers).drop("change_id", "exported_at"),
    ]
    return clean_text_columns(union_by_name(sources))


def flatten_orders(
    orders: DataFrame, buyers: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Enrich each distinct order change with the current buyer record and article listing.

    Both lookup tables are deduplicated on the join key first to avoid fan-out. Unmatched changes
    are kept, with nulls in the lookup columns.
    """
    changes = orders.select(
        "change_id", "order_no", "buyer_id", clean("article").alias("article")
    )
    latest_buyers = partner.current_buyers(buyers).select(
        "buyer_id", "full_name", "town"
    )
    listings = materialize_if_large(partner.current_listings(products, categories))
    changes_with_buyer = lookup(
        changes.distinct(),
        clean_text_columns(latest_buyers),
        ["buyer_id"],
        keys_like=changes,
    )
    return lookup(changes_with_buyer, listings, ["article"], keys_like=changes)


def join_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four partner tables into one wide row per order change."""
    return flatten_orders(
        *(read_table(spark, data_dir, table) for table in partner.TABLES)
    )
