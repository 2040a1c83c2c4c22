"""Filtering a wide table by a small set of keys without shuffling the whole table.

A Bloom filter of bounded size discards most rows before the shuffle, and only the rest are joined.
The false positive rate grows with the number of keys, but the result is always exact.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    some,
    xxhash64,
)

from loadbay.operators.lookup import lookup
from loadbay.operators.sizing import fits_broadcast

# Maximum number of 64-bit words in the broadcast Bloom filter table.
MAX_WORDS = 1 << 20
KEYS_PER_WORD = 4
BITS_PER_KEY = 3


def filter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that match one of ``keys``, using a null-safe semi join.

    ``keys`` is read several times, so materialize it first. A range filter on the last key column
    lets the scan skip files of older ids.
    """
    last_key = col(on[-1])
    min_key, max_key, has_null = keys.agg(
        F.min(last_key), F.max(last_key), some(last_key.isNull())
    ).first()
    in_range = last_key.between(min_key, max_key)
    df = df.filter(in_range | last_key.isNull() if has_null else in_range)
    if not fits_broadcast(keys):
        df, _ = split_by_bloom_filter(df, keys, on)
    return lookup(df, keys, on, "left_semi", null_safe=True, keys_like=keys)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose ``on`` columns may match ``keys``, and those that definitely do not."""
    num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    key_types = dict(df.dtypes)
    key_hash = xxhash64(*(col(key).cast(key_types[key]) for key in on))
    word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
    bit_positions = (
        shiftright(key_hash, 6 * bit).bitwiseAND(63) for bit in range(BITS_PER_KEY)
    )
    key_mask = reduce(Column.bitwiseOR, map(_bit_mask, bit_positions))
    bloom = keys.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(key_mask).alias("_filter_bits")
    )
    probed = df.join(broadcast(bloom), word_index == bloom["_filter_word"], "left")
    might_match = bloom["_filter_bits"].bitwiseAND(key_mask).eqNullSafe(key_mask)
    bloom_columns = [bloom[name] for name in bloom.columns]
    return probed.filter(might_match).drop(*bloom_columns), probed.filter(
        ~might_match
    ).drop(*bloom_columns)


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), place.cast("int"))
