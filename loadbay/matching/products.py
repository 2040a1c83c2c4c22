"""Matching of partner listings to warehouse products."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count

from loadbay.functions.text import ascii_word_set
from loadbay.operators.lookup import lookup
from loadbay.operators.set_similarity import find_similar_sets
from loadbay.operators.sizing import materialize_if_large, repartition_for_parsing
from loadbay.scratch import materialize
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import PRODUCTS

PRODUCTS_PER_SALT_BUCKET = 1_000


def match_by_title(
    listings: DataFrame, products: DataFrame, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Return all (listing_id, product_key) pairs with title token overlap of at least ``threshold``.

    Token sets are deduplicated before matching, and the matches are then joined back to their rows.
    """
    listing_tokens = _tokenize_titles(listings, "listing_id")
    product_tokens = _tokenize_titles(products, "product_key")
    title_pairs = find_similar_sets(
        *(df.select("words").distinct() for df in (listing_tokens, product_tokens)),
        threshold,
    )
    return _expand_title_pairs(
        materialize(title_pairs),
        listing_tokens.withColumnRenamed("words", "left_words"),
        product_tokens.withColumnRenamed("words", "right_words"),
    )


def match_products_by_title(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find likely matches between partner listings and warehouse products by title similarity."""
    listings = read_table(spark, data_dir, partner.PRODUCTS)
    return match_by_title(listings, read_stored(spark, data_dir, PRODUCTS, warehouse))


def _tokenize_titles(df: DataFrame, id_column: str) -> DataFrame:
    valid_titles = df.filter(col("title").rlike("[A-Za-z0-9]"))
    words = ascii_word_set("title").alias("words")
    return materialize_if_large(
        repartition_for_parsing(valid_titles).select(id_column, words)
    )


def _expand_title_pairs(
    title_pairs: DataFrame, listings: DataFrame, products: DataFrame
) -> DataFrame:
    """Expand title pairs into listing-product pairs, handling skew on either side.

    ``lookup`` distributes the listings of a frequent title, and salting distributes its products.
    """
    bucket_counts = materialize_if_large(
        lookup(
            products,
            title_pairs.select("right_words").distinct(),
            ["right_words"],
            "left_semi",
        )
        .groupBy("right_words")
        .agg(ceil(count("*") / PRODUCTS_PER_SALT_BUCKET).alias("portions"))
    )
    salted_products = lookup(
        products, bucket_counts, ["right_words"], "inner"
    ).selectExpr(
        "product_key", "right_words", "pmod(xxhash64(product_key), portions) AS portion"
    )
    matched = lookup(listings, title_pairs, ["left_words"], "inner")
    replicated_listings = lookup(
        matched, bucket_counts, ["right_words"], "inner"
    ).selectExpr(
        "listing_id",
        "right_words",
        "similarity",
        "explode(sequence(0, portions - 1)) AS portion",
    )
    pairs = lookup(
        replicated_listings,
        materialize_if_large(salted_products),
        ["right_words", "portion"],
        "inner",
    )
    return pairs.select("listing_id", "product_key", "similarity")
