"""Top-N selection and deduplication for groups of any size.

These operators filter on a row number. Spark rewrites that as a limit which each task applies
before the shuffle (a partial ``WindowGroupLimit``), so a task shuffles only a few rows per group,
regardless of the group's size. This applies to limits up to
``spark.sql.optimizer.windowGroupLimitThreshold``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    min_by,
    negative,
    struct,
    when,
)

from loadbay.operators.ordered import SlicedWindow, row_number

_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group_sliced(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Keep the smallest ``n`` rows per group, slicing groups if ``n`` exceeds Spark's threshold."""
    if n <= int(df.sparkSession.conf.get(_LIMIT_SETTING)):
        return top_n_per_group(df, keys, order_by, n)
    ranked = SlicedWindow(df, keys, order_by).apply(df, _rank=row_number())
    return ranked.filter(col("_rank") <= n).drop("_rank")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Keep the first ``n`` rows per group, sorted by ``order_by``. Intended for small ``n``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by ``order_by``, preserving all its values, including nulls.

    Rows that tie on ``order_by`` must be exact duplicates, or the result is nondeterministic.
    """
    return top_n_per_group(df, keys, [desc(name) for name in order_by])


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on ``id_column`` alone, assuming that rows with the same id are identical."""
    return top_n_per_group(df, [id_column], [id_column])


def keep_small_groups(df: DataFrame, keys: Sequence[str], max_size: int) -> DataFrame:
    """Keep all rows of the groups that have at most ``max_size`` rows.

    ``max_size + 1`` rows are enough to detect an oversized group, so no more are shuffled.
    """
    group_size = count("*").over(Window.partitionBy(*keys))
    return (
        top_n_per_group(df, keys, keys, max_size + 1)
        .withColumn("_size", group_size)
        .filter(col("_size") <= max_size)
        .drop("_size")
    )


def most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    return min_by(
        value_column,
        when(isnotnull(value_column), struct(negative(count_column), value_column)),
    )
