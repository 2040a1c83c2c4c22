"""Bucketing of values by a sorted list of constant boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, shiftleft

from loadbay.functions.arrays import array_literal


def with_bucket(
    df: DataFrame, output_column: str, value: Column, bounds: Sequence
) -> DataFrame:
    """Add ``output_column`` with the bucket index: the number of ascending ``bounds`` <= ``value``.

    This is a binary search unrolled into one projection per step, each holding only the bounds it
    can probe. Unlike a search with a higher-order function, it supports whole-stage codegen.
    """
    if not bounds:
        return df.withColumn(output_column, lit(0))
    df = df.withColumns({output_column: lit(0), "_sought": value})
    bound_type = df.schema["_sought"].dataType.simpleString()
    for bit in reversed(range(len(bounds).bit_length())):
        stride = 1 << bit
        pivots = array_literal(bounds[stride - 1 :: 2 * stride], bound_type)
        in_upper_half = (get(pivots, output_column) <= col("_sought")).eqNullSafe(True)
        df = df.withColumn(
            output_column, shiftleft(output_column, 1) + in_upper_half.cast("int")
        )
    return df.drop("_sought")
