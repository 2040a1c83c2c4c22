"""Jaccard similarity join on word sets, without a cross join.

Two small sets are similar if and only if they share a large enough subset, so they are joined on
their subsets and every joined pair is a match. Large sets have too many subsets to enumerate, so
they use locality-sensitive hashing (LSH) on MinHash signature bands instead. This finds all
identical sets and misses at most about one in a million of the other similar pairs. All returned
similarity scores are exact.
"""

import math
from fractions import Fraction
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    broadcast,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    transform,
    xxhash64,
)

from loadbay.operators.lookup import lookup, join_many_to_many
from loadbay.scratch import materialize
from loadbay.tables import literal_table

# Limits for the subset join: the maximum set size and the most words a match may omit.
MAX_SMALL_SET = 12
MAX_OMITTED_WORDS = 2

# LSH targets for a pair at the threshold: the minimum probability of matching on a given band,
# and the maximum probability of matching on none.
BAND_MATCH_PROBABILITY = 0.2
FALSE_NEGATIVE_RATE = 1e-6


def find_similar_sets(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the pairs of word sets whose Jaccard similarity is at least ``threshold``.

    Args:
        left: Distinct rows with one column, ``words``: a non-empty sorted array of distinct words.
        right: Same format as ``left``.
        threshold: Minimum similarity, in the range (0, 1].

    Returns:
        A DataFrame with columns left_words, right_words and similarity.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    max_small_size = max(
        size
        for size in range(1, MAX_SMALL_SET + 1)
        if size - math.ceil(size * threshold) <= MAX_OMITTED_WORDS
    )
    candidates_df = _pairs_by_subset(
        left, right, threshold, max_small_size
    ).unionByName(_lsh_candidate_pairs(left, right, threshold, max_small_size))
    intersection_size = F.size(array_intersect("left_words", "right_words"))
    union_size = F.size("left_words") + F.size("right_words") - intersection_size
    return (
        candidates_df.filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .distinct()
        .withColumn("similarity", intersection_size / union_size)
    )


def _pairs_by_subset(
    left: DataFrame, right: DataFrame, threshold: Fraction, small: int
) -> DataFrame:
    """Return the similar pairs in which both sets have at most ``small`` words."""
    min_overlaps = {
        sizes: overlap
        for sizes in product(range(1, small + 1), repeat=2)
        if (overlap := math.ceil(sum(sizes) * threshold / (1 + threshold)))
        <= min(sizes)
    }

    def generate_subsets(sets_df: DataFrame, side: int, output_col: str) -> DataFrame:
        combinations_df = literal_table(
            sets_df.sparkSession,
            {"size": "int", "sizes": "array<int>", "kept": "array<int>"},
            (
                (sizes[side], sizes, indices)
                for sizes, overlap in min_overlaps.items()
                for indices in combinations(range(sizes[side]), overlap)
            ),
        )
        subset = transform("kept", lambda index: get("words", index))
        return (
            sets_df.withColumn("size", F.size("words"))
            .join(broadcast(combinations_df), "size")
            .select(
                col("words").alias(output_col),
                xxhash64("sizes", subset).alias("subset"),
            )
        )

    pairs_df = lookup(
        generate_subsets(left, 0, "left_words"),
        generate_subsets(right, 1, "right_words"),
        ["subset"],
        "inner",
    )
    return pairs_df.drop("subset")


def _lsh_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction, small: int
) -> DataFrame:
    """Return distinct candidate pairs in which at least one set has more than ``small`` words."""
    meets_min_size = F.size("words") >= math.ceil((small + 1) * threshold)
    sets_by_side = {
        side: df.filter(meets_min_size).select(
            xxhash64("words").alias(f"{side}_id"), col("words").alias(f"{side}_words")
        )
        for side, df in (("left", left), ("right", right))
    }
    if sets_by_side["left"].isEmpty() or sets_by_side["right"].isEmpty():
        schema = {"left_words": "array<string>", "right_words": "array<string>"}
        return literal_table(left.sparkSession, schema)

    def explode_bands(side: str) -> DataFrame:
        words_col = f"{side}_words"
        band = explode(_band_hashes(words_col, threshold)).alias("band")
        size = F.size(words_col).alias(f"{side}_size")
        return materialize(sets_by_side[side].select(f"{side}_id", size, band))

    min_size, max_size = (func("left_size", "right_size") for func in (least, greatest))
    size_filter = min_size * threshold.denominator >= max_size * threshold.numerator
    band_matches_df = join_many_to_many(
        *map(explode_bands, sets_by_side), ["band"]
    ).filter(size_filter & (max_size > small))
    pairs_df = candidates_df = materialize(
        band_matches_df.select("left_id", "right_id").distinct()
    )
    for side, sets_df in sets_by_side.items():
        pairs_df = lookup(
            pairs_df, sets_df, [f"{side}_id"], "inner", keys_like=candidates_df
        )
    return pairs_df.select("left_words", "right_words")


def _band_hashes(words_col: str, threshold: Fraction) -> Column:
    """Return an array with one hash per band of the set's MinHash signature."""
    if threshold == 1:
        return array(xxhash64(words_col))
    rows_per_band = max(
        1, math.floor(math.log(BAND_MATCH_PROBABILITY) / math.log(threshold))
    )
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log(1 - threshold**rows_per_band)
    )

    def hash_band(band: Column) -> Column:
        def compute_minhash(row: Column) -> Column:
            return array_min(
                transform(words_col, lambda word: xxhash64(band, row, word))
            )

        return xxhash64(transform(lit(list(range(rows_per_band))), compute_minhash))

    return transform(lit(list(range(num_bands))), hash_band)
