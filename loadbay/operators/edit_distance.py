"""An exact Levenshtein similarity join that avoids comparing all pairs in a block.

If a string is split into k + 1 segments, any string within k edits contains one of the segments
unchanged, near the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are
therefore joined on their segments, and the distance is computed only for those candidate pairs.

A frequent segment, such as a popular first name, produces an oversized bucket. Two strings that
share the segment have all their edits in the remainder, so the bucket is treated as a new block
and the remainders are joined recursively. The bucket's common prefix and suffix contain no edits
either, and are stripped first. If splitting would still not reduce the number of pairs, as with
names that differ only in a short number, the bucket is joined as is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    length,
    levenshtein,
    reverse,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from loadbay.operators.lookup import lookup, join_many_to_many
from loadbay.operators.reshape import union_by_name
from loadbay.scratch import materialize


def find_pairs_within_distance(
    left: DataFrame, right: DataFrame, max_distance: int, crowd: int = 100
) -> DataFrame:
    """Find all pairs of strings in the same block that are at most ``max_distance`` edits apart.

    Args:
        left: Distinct rows (block, text) without nulls. Edits are counted in code points.
        right: Same schema and requirements as ``left``.
        crowd: The number of right-side strings in a bucket above which it is split further.
            Affects performance only.

    Returns:
        block, left_text, right_text and distance.
    """
    distance = levenshtein("left_text", "right_text", max_distance)
    # Depending on the count stops Spark from computing a pair's distance once per shared bucket.
    return (
        _candidate_pairs(left, right, max_distance, crowd)
        .groupBy("block", "left_text", "right_text")
        .agg(when(count("*") > 0, distance).alias("distance"))
        .filter("distance >= 0")
    )


def _candidate_pairs(
    left: DataFrame, right: DataFrame, max_distance: int, crowd: int
) -> DataFrame:
    """Return candidate pairs (block, left_text, right_text), once for each bucket they share."""
    sides = [
        left.selectExpr("*", "true AS _is_left"),
        right.selectExpr("*", "false AS _is_left"),
    ]
    texts = union_by_name(sides).withColumns(
        {"_cell": xxhash64("block"), "_rest": col("text")}
    )
    segments = _split_buckets(texts, max_distance)
    finalized = []
    while not (
        oversized := materialize(_bucket_sizes(segments).filter(col("rights") > crowd))
    ).isEmpty():
        oversized_ids = oversized.select("_cell")
        finalized.append(lookup(segments, oversized_ids, ["_cell"], "left_anti"))
        texts = materialize(
            lookup(segments, oversized_ids, ["_cell"], "left_semi").distinct()
        )
        segments = _split_buckets(
            materialize(_strip_common_affixes(texts)), max_distance
        )
        pairs_after_split = (
            _bucket_sizes(segments)
            .groupBy("_parent")
            .sum("pairs")
            .toDF("_cell", "after")
        )
        irreducible = materialize(
            oversized.join(pairs_after_split, "_cell")
            .filter("after >= pairs")
            .select("_cell")
        )
        finalized.append(lookup(texts, irreducible, ["_cell"], "left_semi"))
        segments = lookup(
            segments, irreducible.toDF("_parent"), ["_parent"], "left_anti"
        )
    bucketed = union_by_name([*finalized, segments])
    left_texts = bucketed.filter("_is_left").selectExpr(
        "block", "_cell", "text AS left_text"
    )
    right_texts = bucketed.filter("NOT _is_left").selectExpr(
        "block", "_cell", "text AS right_text"
    )
    return join_many_to_many(left_texts, right_texts, ["block", "_cell"]).drop("_cell")


def _bucket_sizes(segments: DataFrame) -> DataFrame:
    """Count the right-side strings and candidate pairs in each bucket with at least one pair."""
    right_count = count_if(~col("_is_left"))
    pair_count = right_count * count_if("_is_left")
    sizes = segments.groupBy("_parent", "_cell").agg(
        right_count.alias("rights"), pair_count.alias("pairs")
    )
    return sizes.filter("pairs > 0")


def _strip_common_affixes(texts: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all ``_rest`` values in each bucket."""

    def common_prefix_length(text: Column) -> Column:
        # A prefix shared by the lexicographic min and max is shared by every string between them.
        min_chars, max_chars = (
            split(agg_func(text), "") for agg_func in (F.min, F.max)
        )
        char_matches = zip_with(min_chars, max_chars, lambda x, y: x.eqNullSafe(y))
        return array_position(array_append(char_matches, False), False).cast("int") - 1

    remainder = col("_rest")
    affix_lengths = texts.groupBy("_cell").agg(
        common_prefix_length(remainder).alias("_start"),
        common_prefix_length(reverse(remainder)).alias("_end"),
    )
    stripped = expr("substr(_rest, _start + 1, length(_rest) - _start - _end)")
    return (
        lookup(texts, affix_lengths, ["_cell"])
        .withColumn("_rest", stripped)
        .select(*texts.columns)
    )


def _split_buckets(texts: DataFrame, max_distance: int) -> DataFrame:
    """Assign each string to its sub-buckets, recording the previous bucket as ``_parent``."""
    texts = texts.withColumn("_parent", col("_cell"))
    probes = _probes(texts.filter("_is_left"), max_distance)
    return probes.union(_segments(texts.filter("NOT _is_left"), max_distance))


def _segments(texts: DataFrame, max_distance: int) -> DataFrame:
    """Split each string into ``max_distance + 1`` hashed segments."""
    return _hash_segments(
        texts, [(segment, 0, 0) for segment in range(max_distance + 1)], max_distance
    )


def _probes(texts: DataFrame, max_distance: int) -> DataFrame:
    """Generate the substrings that could match a segment of a string within ``max_distance``.

    There is always an unchanged segment preceded by no more edits than segments, and likewise
    after it. This bounds how far it can have shifted relative to either end.
    """
    offsets = range(-max_distance, max_distance + 1)
    segment_specs = [
        (segment, length_diff, shift)
        for segment in range(max_distance + 1)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    return _hash_segments(texts, segment_specs, max_distance)


def _hash_segments(
    texts: DataFrame, segment_specs: list[tuple[int, int, int]], max_distance: int
) -> DataFrame:
    """For each segment spec, remove its substring from ``_rest`` and hash it into ``_cell``.

    A spec holds the segment index, this string's length minus that of the segmented string, and
    the shift in the segment's position.
    """
    specs_sql = ", ".join(
        f"struct({segment} AS _segment, {length_diff} AS _growth, {shift} AS _shift)"
        for segment, length_diff, shift in segment_specs
    )
    remainder = col("_rest")
    segment = col("_segment")
    segmented_length = length(remainder) - col("_growth")

    def segment_start(index: Column) -> Column:
        return floor(index * segmented_length / (max_distance + 1)).cast("int") + col(
            "_shift"
        )

    start = segment_start(segment)
    end = segment_start(segment + 1)
    substring = substr(remainder, start + 1, end - start)
    return (
        texts.selectExpr("*", f"inline(array({specs_sql}))")
        .filter((segmented_length >= 0) & (start >= 0) & (end <= length(remainder)))
        .withColumns(
            {
                "_cell": xxhash64("_cell", segmented_length, segment, substring),
                "_rest": concat(F.left(remainder, start), substr(remainder, end + 1)),
            }
        )
        .select(*texts.columns)
    )
