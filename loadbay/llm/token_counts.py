"""Token counting without storing the tokens."""

from pyspark.sql import Column, DataFrame

from loadbay.functions import ColumnOrName
from loadbay.llm.arrays import batched_text_udf
from loadbay.llm.encoders import Encoder


def token_count(text_col: ColumnOrName, encoder: Encoder) -> Column:
    """Return the token count of the full text as a bigint, or 0 for a null or empty text.

    Long texts are split at safe boundaries and encoded in batches of similar byte size, so memory
    stays bounded even when text lengths are skewed. Only the counts are returned to Spark.
    """
    return batched_text_udf(encoder.count, "bigint")(text_col)


def with_token_counts(
    docs: DataFrame, encoder: Encoder, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the n_tokens column, keeping all rows, including duplicates."""
    return docs.withColumn("n_tokens", token_count(text_col, encoder))
