"""Classify products into the warehouse's categories by title and brand.

Each word votes for the categories in which it occurs more often than chance, weighted by the square
of its excess share. A discriminative word like 'kettle' thus outweighs any number of colours and
sizes, which occur in every category and would mislead naive Bayes on a small training set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    isnotnull,
    lit,
)

from loadbay.functions.text import words
from loadbay.operators.groups import most_frequent
from loadbay.operators.lookup import lookup
from loadbay.operators.sizing import materialize_if_large, repartition_for_parsing
from loadbay.scratch import materialize
from loadbay.sources import partner, shop
from loadbay.sources.reader import read_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import PRODUCTS

# Votes are scaled to integers so that their sums do not depend on the order of addition.
VOTE_SCALE = 1_000_000


class CategoryModel:
    """A weighted word-voting classifier trained on ``examples`` (title, brand, category).

    Attributes:
        votes: Rows of (word, category, vote), kept distributed as they grow with the vocabulary.
        default: The most frequent category, used for products with no discriminative word; None
            if there are no training examples.
    """

    def __init__(self, examples: DataFrame):
        labelled = examples.filter(isnotnull("category"))
        category_sizes = materialize_if_large(
            labelled.groupBy("category").agg(count("*").alias("size"))
        )
        num_examples, self.default = category_sizes.agg(
            F.sum("size"), most_frequent("category", "size")
        ).first()

        occurrences = labelled.select(
            "category", explode(_product_words()).alias("word")
        )
        word_category_counts = occurrences.groupBy("word", "category").agg(
            count("*").alias("in_category")
        )
        word_totals = word_category_counts.groupBy("word").agg(
            F.sum("in_category").alias("overall")
        )
        expected_count = col("overall") * (col("size") / (num_examples or 1))
        excess_share = (col("in_category") - expected_count) / (col("overall") + 1)
        self.votes = materialize(
            lookup(
                word_category_counts.join(word_totals, "word"),
                category_sizes,
                ["category"],
                keys_like=labelled,
            )
            .filter(excess_share > 0)
            .select(
                "word",
                "category",
                ceil(excess_share * excess_share * VOTE_SCALE).alias("vote"),
            )
        )

    def predict(self, products: DataFrame, keys: list[str]) -> DataFrame:
        """Return each product's identifying ``keys`` and its predicted_category."""
        word = explode_outer(_product_words()).alias("word")
        occurrences = repartition_for_parsing(products).select(*keys, word)
        prediction = coalesce(most_frequent("category", "votes"), lit(self.default))
        return (
            lookup(occurrences, self.votes, ["word"])
            .groupBy(*keys, "category")
            .agg(F.sum("vote").alias("votes"))
            .groupBy(*keys)
            .agg(prediction.alias("predicted_category"))
        )


def learn_product_category(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train on the shop's categorised products; classify the rest and the partner's listings."""
    products = read_stored(spark, data_dir, PRODUCTS, warehouse)
    is_training_row = (col("source_system") == shop.NAME) & isnotnull("category")
    remaining_products = products.filter(~is_training_row).selectExpr(
        "'warehouse' AS origin", "product_key AS product_ref", "title", "brand"
    )
    listings = read_table(spark, data_dir, partner.PRODUCTS).selectExpr(
        "'partner' AS origin", "string(listing_id) AS product_ref", "title", "brand"
    )
    model = CategoryModel(products.filter(is_training_row))
    return model.predict(
        remaining_products.unionByName(listings), ["origin", "product_ref"]
    )


def _product_words() -> Column:
    return array_distinct(words(concat_ws(" ", "title", "brand")))
