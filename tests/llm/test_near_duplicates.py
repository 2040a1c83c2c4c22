import random
import re
from importlib.resources import files
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from loadbay.llm import near_duplicates
from loadbay.llm.components import find_connected_components
from loadbay.llm.minhash import PERMUTATION_SIZE, CirculantMinHash
from loadbay.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from loadbay.llm.queries import group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import assert_equals_sql, to_multiset, frame, rows


def shingles_of(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicate_groups(texts):
    shingle_sets, group_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 5 * len(left & right) >= 4 * len(left | right):
            merged_ids = {group_ids[i], group_ids[j]}
            group_ids = [
                min(merged_ids) if group_id in merged_ids else group_id
                for group_id in group_ids
            ]
    return to_multiset(*zip(range(len(texts)), map(len, shingle_sets), group_ids))


def test_signature_is_minimum_per_circular_shift_and_estimates_jaccard():
    minhash = CirculantMinHash(bands=128)
    text = generate_text(3000, 1)
    texts = [text, replace_random_words(text, 200, 2)]
    initial_perm, circulant_perm = minhash.permutations()
    shingle_sets = list(minhash.shingle_sets(pa.array(texts)))
    left_sig, right_sig = (
        minhash.signature(s, initial_perm, sliding_window_view(circulant_perm, 512))
        for s in shingle_sets
    )
    for shift in (0, 1, 511):
        assert (
            left_sig[shift]
            == np.roll(circulant_perm[:PERMUTATION_SIZE], -shift)[
                initial_perm[shingle_sets[0] % PERMUTATION_SIZE]
            ].min()
        )
    left, right = map(shingles_of, texts)
    jaccard = len(left & right) / len(left | right)
    assert np.mean(left_sig == right_sig) == pytest.approx(jaccard, abs=0.07)


def test_sample_corpus_groups_match_sql_reference(spark, sample_dir):
    sql = files("loadbay.llm").joinpath("sql/group_near_duplicates.sql").read_text()
    assert_equals_sql(group_near_duplicates(spark, sample_dir), sample_dir, sql)


def test_handles_edge_case_texts_transitive_matches_and_exact_threshold(spark):
    words = generate_text(400, 1).split()
    long_text = generate_text(120_000, 2)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    threshold_words = generate_text(104, 3).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two THREE",
        "one two",
        *reversed(chain),
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:84]),
        " ".join(threshold_words[21:]),
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 500, 4),
        long_text[: len(long_text) // 2],
    ]
    assert rows(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_duplicate_groups(texts)


def test_skewed_buckets_keep_all_matches_with_linear_work(
    spark, no_broadcast, monkeypatch
):
    original = generate_text(300, 1)
    passage = generate_text(150, 2)
    boilerplate = generate_text(100, 3)
    texts = [replace_random_words(original, 1 + seed % 9, seed) for seed in range(240)]
    texts += [original] * 100 + [
        f"{passage} {generate_text(45, 10 + seed)}" for seed in range(200)
    ]
    # Each text has exactly one near-duplicate, and their overlap is mostly the common boilerplate.
    for seed in range(1000, 1120):
        texts += [
            f"{boilerplate} {generate_text(3, seed)} {generate_text(11, seed * factor)}"
            for factor in (7, 11)
        ]
    random.Random(1).shuffle(texts)

    block_sizes = []
    original_block_links = near_duplicates._block_links

    def record_block_sizes(members, *args):
        block_sizes.append(
            [
                row["count"]
                for row in members.groupBy("circle", "block").count().collect()
            ]
        )
        return original_block_links(members, *args)

    monkeypatch.setattr(near_duplicates, "_block_links", record_block_sizes)
    result_df = find_near_duplicates(documents(spark, texts), block_documents=16)
    assert rows(result_df) == brute_force_duplicate_groups(texts)
    first_pass, second_pass = block_sizes
    assert sum(first_pass) < 16 * len(texts) and max(first_pass + second_pass) < 64


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(100, 1)
    other = generate_text(100, 2)
    similar = replace_random_words(text, 1, 1)
    texts = [
        (5, text),
        (5, text),
        (7, similar),
        (7, similar),
        (3, other),
        (1, None),
        (2, None),
        (4, ""),
    ]
    docs = documents(
        spark, [*texts, (None, text), (None, text)], component_id="own", row="own"
    )
    expected = [
        (5, text),
        (3, other),
        (1, None),
        (2, None),
        (4, ""),
        (None, text),
        (None, text),
    ]
    assert rows(remove_near_duplicates(docs)) == to_multiset(
        *((*row, "own", "own") for row in expected)
    )


def test_deduplication_keeps_compared_text_when_ids_conflict(spark):
    originals = [(doc_id, generate_text(50, doc_id)) for doc_id in range(8)]
    duplicates = [(10 + doc_id, text) for doc_id, text in originals]
    conflicts = [(doc_id, generate_text(50, doc_id)) for doc_id, _ in duplicates]
    deduplicated = remove_near_duplicates(
        documents(spark, originals + duplicates + conflicts)
    ).collect()
    assert set(originals) < set(map(tuple, deduplicated)) <= {*originals, *conflicts}


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_connected_components_match_in_single_task_and_distributed_modes(
    spark, links_per_task
):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), (50, 50), (61, 60), (60, 61), (62, 61)]
    edges_df = frame(spark, edges, node="bigint", neighbour="bigint")
    components_df = find_connected_components(edges_df, links_per_task)
    assert rows(components_df) == to_multiset(
        *((node, -20) for node in range(-19, 20)), (61, 60), (62, 60)
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert group_near_duplicates(spark, empty_corpus).collect() == []
