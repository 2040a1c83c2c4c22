"""Near-duplicate detection: MinHash LSH finds candidates, which are verified on full shingle sets.

Candidate pairs are never materialised, and bucket sizes are not capped:

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents them in the remaining steps.
2. All buckets with the same smallest id form a candidate group (the ``circle`` column). A group
   that fits in one block is compared in a single task, which emits at most one edge per document.
3. Members of an oversized group are randomly assigned to blocks twice, which connects a cluster of
   near-duplicates of any size with linear work.
4. Step 3 may miss edges between components of an oversized group. Such an edge can rely only on
   shingles that occur in multiple components, which rules out documents that merely share a
   passage. The few remaining candidates outside the group's largest component are compared with
   the whole group, block by block.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loadbay.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    find_local_components,
)
from loadbay.llm.minhash import CirculantMinHash
from loadbay.operators.groups import top_n_per_group
from loadbay.operators.key_filter import filter_by_keys, split_by_bloom_filter
from loadbay.operators.lookup import lookup
from loadbay.scratch import materialize

# Approximate documents per block. A block holds fewer if their shingles would exceed BLOCK_SHINGLES.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1 << 20

# Shingles per matrix multiplication when computing a block's intersection sizes.
TILE_WIDTH = 8192


def find_near_duplicates(
    docs: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    threshold: Fraction = Fraction(4, 5),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) into connected components by Jaccard similarity >= ``threshold``.

    Texts are compared in full. A text that is null or has no words has no shingles and matches
    nothing. Rows with the same id are deduplicated, keeping the text with the lowest hash.
    Rows with a null id and all other columns are ignored.

    Args:
        block_documents: Target number of documents per block. Affects performance only.

    Returns:
        One row per document: doc_id, n_shingles and component_id, the smallest id in its component.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    texts = docs.select(col("doc_id").cast("bigint"), "text").where(isnotnull("doc_id"))
    sketches = _compute_per_document(texts, minhash.sketch("text"))
    non_empty = sketches.where("n_shingles > 0")
    candidate_groups = _build_candidate_groups(non_empty)
    candidates = filter_by_keys(texts, candidate_groups.select("doc_id"), ["doc_id"])
    sets = _compute_per_document(
        candidates, struct(minhash.full_set("text").alias("shingles"))
    )

    # Fraction of a block's capacity used by each document.
    load = greatest(lit(1 / block_documents), col("n_shingles") / BLOCK_SHINGLES)
    candidate_groups = candidate_groups.withColumn("load", least(load, lit(0.5)))
    oversized_groups = candidate_groups.groupBy("circle").agg(
        ceil(F.sum("load")).alias("blocks")
    )
    oversized_groups = materialize(oversized_groups.where("blocks > 1"))
    members = lookup(candidate_groups, oversized_groups, ["circle"])
    block_ids = array_distinct(
        array(_random_block("blocks", 0), _random_block("blocks", 1))
    )
    assigned = members.withColumn("block", explode(block_ids))
    components = find_connected_components(
        _exact_duplicate_edges(non_empty).union(_block_links(assigned, sets, threshold))
    )

    if not oversized_groups.isEmpty():
        unresolved = _find_unresolved_members(
            members.where("blocks > 1"), sets, components, threshold
        )
        if not unresolved.isEmpty():
            missed_edges = _block_links(
                _build_cross_component_blocks(unresolved), sets, threshold
            )
            components = find_connected_components(components.union(missed_edges))
    return _with_component(sketches.select("doc_id", "n_shingles"), components)


def remove_near_duplicates(
    docs: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest doc_id per :func:`find_near_duplicates` component.

    All columns are preserved. Rows with no words or a null id are retained. Rows with the same id
    are reduced to the one whose text was compared. Only rows that might be removed are shuffled.
    """
    components = find_near_duplicates(docs, minhash, threshold)
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    ids_to_drop = components.where("doc_id != component_id").select(
        "doc_id", lit(True).alias("goes")
    )
    duplicate_ids = (
        rows.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    )
    affected_ids = materialize(
        ids_to_drop.union(duplicate_ids.select("doc_id", lit(False)))
    )
    candidates, unaffected = split_by_bloom_filter(
        rows.where(isnotnull("doc_id")), affected_ids, ["doc_id"]
    )
    deduplicated = top_n_per_group(candidates, ["doc_id"], [xxhash64("row.text")])
    retained = deduplicated.join(affected_ids.where("goes"), "doc_id", "left_anti")
    return (
        unaffected.union(retained).union(rows.where(isnull("doc_id"))).select("row.*")
    )


def _compute_per_document(texts: DataFrame, fields: Column) -> DataFrame:
    computed = texts.select(
        "doc_id", xxhash64("text").alias("hash"), fields.alias("fields")
    )
    return materialize(
        top_n_per_group(computed, ["doc_id"], ["hash"]).select("doc_id", "fields.*")
    )


def _aggregate_duplicate_keys(rows: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Aggregate by ``key``, keeping only keys that occur in more than one row."""
    return (
        rows.groupBy(key).agg(agg_expr, count("*").alias("n")).where("n > 1").drop("n")
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    digests = sketches.select(col("doc_id").alias("node"), "digest")
    representatives = _aggregate_duplicate_keys(
        digests, "digest", F.min("node").alias("neighbour")
    )
    return lookup(digests, representatives, ["digest"], "inner").select(
        "node", "neighbour"
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return circle (the group id), doc_id and n_shingles for each distinct set that shares a bucket."""

    def explode_buckets(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", "n_shingles", explode("buckets").alias("bucket"))

    doc_buckets = explode_buckets(top_n_per_group(sketches, ["digest"], ["doc_id"]))
    shared_buckets = materialize(
        _aggregate_duplicate_keys(
            doc_buckets, "bucket", F.min("doc_id").alias("circle")
        )
    )
    members = lookup(
        doc_buckets,
        shared_buckets,
        ["bucket"],
        "inner",
        keys_like=explode_buckets(sketches),
    )
    return materialize(members.drop("bucket").distinct())


def _find_unresolved_members(
    members: DataFrame, sets: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return members that could match another component; ``reach`` is the maximum set size of a match."""
    doc_components = materialize(
        _with_component(members.select("doc_id").distinct(), components)
    )
    shingles = (
        filter_by_keys(sets, doc_components.select("doc_id"), ["doc_id"])
        .join(doc_components, "doc_id")
        .select("doc_id", "component_id", explode("shingles").alias("shingle"))
    )
    spans_components = F.min("component_id") != F.max("component_id")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(spans_components.alias("common"))
        .where("common")
    )
    overlaps = (
        lookup(
            shingles,
            materialize(shared_shingles.select("shingle")),
            ["shingle"],
            "left_semi",
        )
        .groupBy("doc_id", "component_id")
        .agg(count("*").alias("overlap"))
    )
    # Sets of sizes a and b match if their overlap is at least (a + b) * threshold / (1 + threshold).
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"overlap * {numerator + denominator} DIV {numerator} - n_shingles"
    )
    return materialize(
        members.join(overlaps, "doc_id")
        .where(col("overlap") * denominator >= col("n_shingles") * numerator)
        .select(
            "circle",
            "doc_id",
            "component_id",
            "n_shingles",
            "load",
            max_match_size.alias("reach"),
        )
    )


def _build_cross_component_blocks(unresolved: DataFrame) -> DataFrame:
    """Assign blocks so each member outside its group's largest component is compared with all others."""
    group_stats = (
        unresolved.groupBy("circle", "component_id")
        .agg(F.sum("load").alias("load"), F.min("n_shingles").alias("smallest"))
        .groupBy("circle")
        .agg(
            F.max(struct("load", "component_id"))["component_id"].alias("main"),
            F.min("smallest").alias("smallest"),
            ceil(F.sum("load")).alias("columns"),
        )
    )
    is_outside_main = expr("component_id != main AND reach >= smallest")
    members = materialize(
        lookup(unresolved, group_stats, ["circle"]).withColumn(
            "outside", is_outside_main
        )
    )
    grid_rows = (
        members.where("outside")
        .groupBy("circle")
        .agg(ceil(F.sum("load")).alias("rows"))
    )
    members = lookup(members, materialize(grid_rows), ["circle"], "inner")
    row_start = _random_block("rows", 0) * col("columns")
    column_index = _random_block("columns", 1)
    row_blocks = sequence(row_start, row_start + col("columns") - 1)
    column_blocks = sequence(
        column_index, col("rows") * col("columns") - 1, col("columns")
    )
    block_ids = when(col("outside"), array_union(row_blocks, column_blocks)).otherwise(
        column_blocks
    )
    return members.withColumn("block", explode(block_ids))


def _random_block(num_blocks_column: str, seed: int) -> Column:
    return pmod(
        xxhash64(lit(seed), "circle", "doc_id"), coalesce(num_blocks_column, lit(1))
    )


def _block_links(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare full shingle sets per block, linking each document to its local component's smallest id."""

    def find_edges(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        shingles = block["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        intersection_sizes = _intersection_sizes(shingles.flatten().to_numpy(), sizes)
        union_sizes = sizes[:, None] + sizes - intersection_sizes
        left, right = np.nonzero(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        return find_local_components(ids[left[left < right]], ids[right[left < right]])

    # Force a sort-merge join: Spark's size estimate assumes one block per member, so it might broadcast.
    assignments = members.select("circle", "block", "doc_id").hint("merge")
    return (
        assignments.join(sets, "doc_id")
        .groupBy("circle", "block")
        .applyInArrow(find_edges, EDGE_SCHEMA)
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of the concatenated sets. Only off-diagonal entries are valid."""
    codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    width = is_shared.sum()
    for start in range(0, width, TILE_WIDTH):
        in_tile = (columns >= start) & (columns < start + TILE_WIDTH)
        incidence_matrix = np.zeros(
            (len(sizes), min(TILE_WIDTH, width - start)), np.float32
        )
        incidence_matrix[rows[in_tile], columns[in_tile] - start] = 1
        overlaps += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    return overlaps


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.select(
        *rows.columns, coalesce("neighbour", "doc_id").alias("component_id")
    )
