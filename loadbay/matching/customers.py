"""Matching of partner buyers to warehouse customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    length,
    min_by,
    struct,
    when,
)

from loadbay.functions.text import normalize_text
from loadbay.matching.contacts import extract_contacts, extract_personal_contacts
from loadbay.operators.edit_distance import find_pairs_within_distance
from loadbay.operators.lookup import lookup
from loadbay.scratch import materialize
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import CUSTOMERS

MAX_EDIT_DISTANCE = 2

# Shorter names are within two edits of too many others to match reliably.
MIN_NAME_LENGTH = 8


def match_by_contact(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the number of customers sharing a contact with each buyer, and the best match.

    A match on 'both' ranks highest, then 'email', then 'phone', since households share phones.
    Ties are broken by the lowest customer_key. ``buyers`` must have one row per buyer_id.
    """
    customer_contacts = extract_personal_contacts(customers, "customer_key").drop(
        "kind"
    )
    candidates = lookup(
        extract_contacts(buyers, "buyer_id"), customer_contacts, ["contact"], "inner"
    )
    match_score = F.sum(when(col("kind") == "email", 2).otherwise(1))
    best_matches = (
        candidates.repartition("buyer_id")
        .groupBy("buyer_id", "customer_key")
        .agg(match_score.alias("strength"))
        .groupBy("buyer_id")
        .agg(
            count("*").alias("candidate_count"),
            expr("min_by(customer_key, struct(-strength, customer_key))").alias(
                "customer_key"
            ),
            expr("elt(int(max(strength)), 'phone', 'email', 'both')").alias(
                "matched_on"
            ),
        )
    )
    return (
        buyers.select("buyer_id")
        .join(best_matches, "buyer_id", "left")
        .fillna({"candidate_count": 0})
    )


def match_customers_by_contact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match partner buyers to warehouse customers by email address or phone number."""
    buyers = partner.current_buyers(read_table(spark, data_dir, partner.BUYERS))
    return match_by_contact(buyers, read_stored(spark, data_dir, CUSTOMERS, warehouse))


def match_by_name(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Fuzzy-match each buyer to the customer with the closest name in the same city.

    Unmatched buyers are omitted, and ties are broken by the lowest customer_key. Names are
    deduplicated per city before matching, and no candidate is missed. ``buyers`` must have one
    row per buyer_id.
    """
    buyer_names = materialize(
        _block_names_by_location(buyers, "buyer_id", "full_name", "town")
    )
    customer_names = materialize(
        _block_names_by_location(customers, "customer_key", "name", "city")
        .groupBy("block", "text")
        .agg(F.min("customer_key").alias("customer_key"), count("*").alias("customers"))
    )
    join_keys = ["block", "text"]
    pairs = materialize(
        find_pairs_within_distance(
            buyer_names.select(join_keys).distinct(),
            customer_names.select(join_keys),
            MAX_EDIT_DISTANCE,
        )
    )
    best_matches = (
        lookup(
            pairs.withColumnRenamed("right_text", "text"),
            customer_names,
            join_keys,
            "inner",
        )
        .groupBy("block", col("left_text").alias("text"))
        .agg(
            min_by("customer_key", struct("distance", "customer_key")).alias(
                "customer_key"
            ),
            F.min("distance").alias("distance"),
            F.sum("customers").alias("candidate_count"),
        )
    )
    return lookup(buyer_names, best_matches, join_keys, "inner").drop(*join_keys)


def match_customers_by_name(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match partner buyers to customers in the same city whose names are within two edits."""
    buyers = partner.current_buyers(read_table(spark, data_dir, partner.BUYERS))
    return match_by_name(buyers, read_stored(spark, data_dir, CUSTOMERS, warehouse))


def _block_names_by_location(
    records: DataFrame, id_column: str, name_column: str, city_column: str
) -> DataFrame:
    normalized = records.select(
        id_column,
        normalize_text(city_column).alias("block"),
        normalize_text(name_column).alias("text"),
    )
    return normalized.filter(isnotnull("block") & (length("text") >= MIN_NAME_LENGTH))
