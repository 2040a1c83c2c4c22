"""Surrogate key lookup: resolve source IDs to dimension member keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from loadbay.functions.keys import member_key, key_or_unknown
from loadbay.operators.lookup import lookup
from loadbay.operators.sizing import fits_broadcast
from loadbay.scratch import materialize


def with_member_key(
    df: DataFrame,
    dimension_df: DataFrame,
    source_system: str,
    ids_from: DataFrame | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key to each row, or '-1' if the ID is null or unmatched.

    A small dimension is broadcast. Joining a large one would shuffle every row once per
    dimension. Since nearly all keys can be derived from their IDs, only the distinct IDs are
    joined to the dimension, and ``df`` is joined to those whose key differs from the derived one.

    Args:
        dimension_df: Two columns: the unique natural key, named as in ``df``, and the surrogate key.
        ids_from: A DataFrame that is cheaper to read and contains at least all the IDs in ``df``.
    """
    id_col, key_col = dimension_df.columns
    if fits_broadcast(dimension_df):
        return lookup(df, dimension_df, [id_col]).withColumn(
            key_col, key_or_unknown(key_col)
        )

    derived_key = when(isnotnull(id_col), member_key(source_system, id_col))
    ids_df = (df if ids_from is None else ids_from).select(id_col)
    overrides_df = materialize(
        ids_df.distinct()
        .join(dimension_df, id_col, "left")
        .withColumn(key_col, key_or_unknown(key_col))
        .filter(col(key_col) != derived_key)
    )
    joined_df = lookup(df, overrides_df, [id_col], keys_like=ids_df)
    return joined_df.withColumn(key_col, key_or_unknown(coalesce(key_col, derived_key)))
