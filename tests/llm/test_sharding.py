import re
import zlib
from collections import Counter

import pytest

from loadbay.llm.queries import shard_documents
from loadbay.llm.sharding import Shard, assign_shards, build_uniform_tree, shard_for_key
from loadbay.llm.tables import DOCUMENTS
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, documents, generate_text
from tests.support import get_query_plan, read_records

NUM_KEYS = 60_000
TREE = build_uniform_tree(8, shards_per_rack=2, racks_per_region=2)


def compute_moved_key_fractions(spark, new_tree, pinned_weights=None):
    """Return the fraction of all keys moved per (old, new) shard pair from ``TREE`` to ``new_tree``."""
    shard_cols = shard_for_key("id", TREE, pinned_weights).alias("old"), shard_for_key(
        "id", new_tree, pinned_weights
    ).alias("new")
    counts = spark.range(NUM_KEYS).groupBy(*shard_cols).count().collect()
    return {(old, new): count / NUM_KEYS for old, new, count in counts if old != new}


def test_rows_are_distributed_in_proportion_to_shard_weights(spark):
    shard_specs = [
        ("eu", "a", 1),
        ("eu", "a", 3),
        ("eu", "b", 2),
        ("us", "a", 4),
        ("us", "c", 0),
    ]
    tree = [
        Shard(region, rack, 10 + n, weight)
        for n, (region, rack, weight) in enumerate(shard_specs)
    ]
    counts = dict(
        spark.range(NUM_KEYS).groupBy(shard_for_key("id", tree)).count().collect()
    )
    assert counts == pytest.approx(
        {10: 6000, 11: 18_000, 12: 12_000, 13: 24_000}, rel=0.04
    )


def test_adding_region_moves_only_its_proportional_share_of_keys(spark):
    moved_fractions = compute_moved_key_fractions(
        spark, build_uniform_tree(9, 2, 2)[::-1]
    )
    assert moved_fractions == pytest.approx(
        {(old, 8): 1 / 72 for old in range(8)}, rel=0.15
    )


def test_reweighting_within_rack_moves_keys_only_within_that_rack(spark):
    new_tree = [TREE[0]._replace(weight=1.5), TREE[1]._replace(weight=0.5), *TREE[2:]]
    assert compute_moved_key_fractions(spark, new_tree) == pytest.approx(
        {(1, 0): 1 / 16}, rel=0.1
    )


def test_keys_move_only_to_subtrees_with_increased_weight(spark):
    expanded_tree = [*TREE, Shard("region-1", "rack-3", 8)]
    for old, new in compute_moved_key_fractions(spark, expanded_tree):
        assert new == 8 or old < 4 <= new or old < 6 <= new
    pinned_weights = {("region-1",): 4, ("region-1", "rack-3"): 2}
    assert set(compute_moved_key_fractions(spark, expanded_tree, pinned_weights)) == {
        (6, 8),
        (7, 8),
    }


def test_assigns_contiguous_slots_without_python_udfs(spark, sample_dir, source):
    texts = [doc["text"] for doc in read_records(sample_dir, DOCUMENTS)]
    texts += [*EDGE_CASE_TEXTS, generate_text(200_000, 1)]
    source.deliver(DOCUMENTS, list(enumerate(texts)))
    sharded_df = shard_documents(spark, source.path)
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition", get_query_plan(sharded_df)
    )
    rows_by_id = collect_by_key(sharded_df)
    shard_counts = Counter()
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        data = (text or "").encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(data) + 1,
            zlib.crc32(data),
            "key",
        )
        assert row.slot == shard_counts[row.shard] and row.grown_shard in (row.shard, 8)
        shard_counts[row.shard] += 1
    assert sorted(shard_counts) == list(range(8))


def test_colocates_null_and_duplicate_keys_and_preserves_other_columns(spark):
    texts = [(None, "a"), (None, None), (1, "b"), (1, "b")]
    docs = documents(spark, texts, slot="old", key="own", row="own", _slice="own")
    sharded_df = assign_shards(docs, TREE)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "key",
        "row",
        "_slice",
        "shard",
        "slot",
    ]
    sharded_rows = sharded_df.collect()
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 2
    assert len({(row.shard, row.slot) for row in sharded_rows}) == 4


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert shard_documents(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("tree", [[], [TREE[0]._replace(weight=0)], [TREE[0], TREE[0]]])
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError, match="A tree needs"):
        shard_for_key("id", tree)
