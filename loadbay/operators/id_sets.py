"""Exact sets of integer ids, stored as bitmaps of 64 consecutive ids each.

A log's sequence numbers are dense and roughly sorted within its files. Each task therefore
aggregates its rows into a few bitmaps, shuffling up to 64 times fewer rows than ``distinct``.
Sparse ids take one bitmap each, which is no worse than ``distinct``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bit_count,
    col,
    expr,
    inline,
    isnotnull,
)

from loadbay.operators.ordered import SlicedWindow, previous
from loadbay.scratch import materialize


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Count the distinct non-null ids per group of ``keys``, as ``output_column``."""
    bitmaps = _build_bitmaps(df, keys, id_column)
    return bitmaps.groupBy(*keys).agg(F.sum(bit_count("_bits")).alias(output_column))


def find_id_gaps(df: DataFrame, id_column: str) -> DataFrame:
    """Return the ids on either side of each gap in the sequence, as ``below`` and ``above``.

    Each id is compared only with its predecessor, so the cost is independent of gap size.
    """
    bitmaps = materialize(_build_bitmaps(df, [], id_column))
    max_id = expr("_base + (length(bin(_bits)) - 1)")
    with_previous_id = SlicedWindow(bitmaps, [], ["_base"]).apply(
        bitmaps, _before=previous(max_id)
    )
    ids = expr(
        "filter(sequence(_base, _base + 63), (id, bit) -> getbit(_bits, bit) = 1)"
    )
    return (
        with_previous_id.filter("_bits != -1 OR _before + 1 < _base")
        .select("_before", ids.alias("above"))
        .withColumn("below", array_prepend("above", col("_before")))
        .select(inline(arrays_zip("below", "above")))
        .filter("try_add(below, 1) < above")
    )


def _build_bitmaps(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return ``keys``, _base and _bits, where bit n is set if the id _base + n is present."""
    return (
        df.filter(isnotnull(id_column))
        .groupBy(*keys, expr(f"bigint(`{id_column}`) & -64").alias("_base"))
        .agg(expr(f"bit_or(shiftleft(1L, int(`{id_column}` & 63)))").alias("_bits"))
    )
