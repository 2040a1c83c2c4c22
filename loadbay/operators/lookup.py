"""Skew-aware joins for data where a few keys, such as a guest account or null, may dominate."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from loadbay.operators.sizing import fits_broadcast, shuffle_partitions
from loadbay.scratch import materialize
from loadbay.tables import literal_table

SAMPLE_FRACTION = 0.01

# Hot keys are split so that this many splits fit in an average-sized task.
SPLITS_PER_TASK = 4

# Keys with at most this many sampled rows are too small to be worth salting.
MIN_SAMPLED_ROWS = 10

# Caps the number of hot keys that are collected to the driver and broadcast.
MAX_SPLITS = 20_000

ROWS_PER_SALT = 1_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, handling skewed join keys.

    ``lookup_df`` is broadcast if it fits the session's broadcast threshold. Otherwise, hot keys
    in ``df`` are detected by sampling and salted across several tasks, and their lookup rows are
    replicated for each salt. Sampling affects only execution; the result matches a regular join.

    Adaptive query execution does not cover this case: it skips skew join optimization when one
    side comes directly from an aggregation on the join key, as a deduplicated dimension does.

    Args:
        on: Join keys, with the same names and types on both sides.
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        null_safe: Whether to compare keys with null-safe equality.
        keys_like: A DataFrame to sample instead of ``df``. It should be cheaper to compute and
            have a similar key distribution.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if fits_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), on, how, null_safe)

    key_types = dict(df.dtypes)
    key_hash = xxhash64(*(col(key).cast(key_types[key]) for key in on)).alias("_hash")
    hot_keys = _find_hot_keys((df if keys_like is None else keys_like).select(key_hash))
    if not hot_keys:
        return _join(df, lookup_df, on, how, null_safe)
    salt_counts_df = literal_table(
        df.sparkSession, {"_hash": "bigint", "_salts": "int"}, hot_keys.items()
    )
    salt_count = coalesce("_salts", lit(1))

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return side_df.select("*", key_hash).join(
            broadcast(salt_counts_df), "_hash", "left"
        )

    # Use a hash rather than a random number so the salt is deterministic across task retries.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), salt_count)
    exploded_salt = explode(sequence(lit(0), salt_count - 1))
    salted_df = with_salt_count(df).select(*df.columns, salt.alias("_salt"))
    replicated_df = with_salt_count(lookup_df).select(
        *lookup_df.columns, exploded_salt.alias("_salt")
    )
    return _join(salted_df, replicated_df, [*on, "_salt"], how, null_safe).drop("_salt")


def semi_join_null_safe(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on all its columns, with nulls equal."""
    return lookup(df, keys_df, keys_df.columns, "left_semi", null_safe=True)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be heavily skewed on both sides.

    Each key's right rows are hashed into buckets, and its left rows are replicated per bucket.
    ``lookup`` then salts the left side, so each pair is produced once, in a block of bounded size.
    """
    bucket_counts_df = right.groupBy(*on).agg(
        ceil(F.count("*") / ROWS_PER_SALT).alias("_portions")
    )
    hot_keys_df = materialize(bucket_counts_df.filter("_portions > 1"))
    # Spark's size estimate ignores rows added by explode, so it might broadcast this side.
    left = left.hint("merge")
    if hot_keys_df.isEmpty():
        return lookup(left, right, on, "inner")
    bucket_count = coalesce("_portions", lit(1))
    bucket = pmod(xxhash64(*right.columns), bucket_count).alias("_portion")
    exploded_bucket = explode(sequence(lit(0), bucket_count - 1)).alias("_portion")
    bucketed_df = lookup(right, hot_keys_df, on).select(*right.columns, bucket)
    replicated_df = (
        lookup(left, hot_keys_df, on)
        .select(*left.columns, exploded_bucket)
        .hint("merge")
    )
    return lookup(replicated_df, bucketed_df, [*on, "_portion"], "inner").drop(
        "_portion"
    )


def _find_hot_keys(hashes_df: DataFrame) -> dict[int, int]:
    """Map the hash of each key that exceeds the split size to its number of splits."""
    num_splits = min(SPLITS_PER_TASK * shuffle_partitions(hashes_df), MAX_SPLITS)
    counts_df = hashes_df.sample(SAMPLE_FRACTION, seed=0).rollup("_hash").count()
    top_counts = dict(
        counts_df.filter(col("count") > MIN_SAMPLED_ROWS)
        .orderBy(desc("count"))
        .take(num_splits)
    )
    split_size = max(top_counts.pop(None, 0) / num_splits, MIN_SAMPLED_ROWS)
    return {
        key: math.ceil(count / split_size)
        for key, count in top_counts.items()
        if count > split_size
    }


def _join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in on}
    equality_op = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(f"`{key}` {equality_op} `{key_aliases[key]}`" for key in on)
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
