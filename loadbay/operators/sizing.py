"""DataFrame size estimates for broadcast, materialization and partitioning decisions."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.scratch import materialize

# Spark's default minimum number of input bytes per scan task.
SCAN_BYTES_PER_TASK = 4 * 1024 * 1024

# Parsing this much compressed text takes long enough to justify a separate task.
PARSE_BYTES_PER_TASK = 384 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which Spark derives from file sizes.

    The estimate ignores rows removed by filters or aggregations and rows added by ``explode``.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its input is so small that recomputing it is cheaper.

    A materialized result is computed once and can still be broadcast if it turns out to be small.
    """
    return df if fits_broadcast(df) else materialize(df)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a small scan to use cores that would otherwise be idle.

    A scan with enough files for all cores is returned unchanged to avoid shuffling large inputs.
    """
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        size_bytes // PARSE_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > max(1, size_bytes // SCAN_BYTES_PER_TASK)
        else df
    )
