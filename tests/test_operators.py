"""Compare each operator with a naive, non-scalable reference implementation."""

import random
from bisect import bisect_right
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, last, when, zeroifnull

from loadbay.functions.keys import member_key
from loadbay.operators import graph, set_similarity
from loadbay.operators.buckets import with_bucket
from loadbay.operators.changes import label_changes, filter_new_keys, upsert_rows
from loadbay.operators.edit_distance import find_pairs_within_distance
from loadbay.operators.groups import (
    top_n_per_group,
    top_n_per_group_sliced,
    keep_small_groups,
)
from loadbay.operators.id_sets import count_distinct_ids, find_id_gaps
from loadbay.operators.key_filter import filter_by_keys, split_by_bloom_filter
from loadbay.operators.lookup import lookup, join_many_to_many
from loadbay.operators.member_keys import with_member_key
from loadbay.operators.ordered import (
    SlicedWindow,
    lead,
    previous,
    row_number,
    sum_preceding,
)
from loadbay.operators.reshape import union_by_name
from loadbay.operators.set_similarity import find_similar_sets
from loadbay.operators.validation import split_by_rules
from tests.brute_force import edit_distance
from tests.support import to_multiset, frame, get_query_plan, rows, settings


def make_skewed_df(spark, num_rows):
    """Build a skewed DataFrame where a third of the rows have key 1 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 = 1 THEN NULL ELSE id % 997 END AS key"
    )
    return spark.range(num_rows).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_equals_plain_join(spark, no_broadcast, how, null_safe):
    facts_df = make_skewed_df(spark, 20_000)
    lookup_rows = [(1, "a"), (1, "b"), (None, "c"), (2, None), (5_000, "d")]
    lookup_df = frame(spark, lookup_rows, key="bigint", name="string")
    condition = expr("key <=> other" if null_safe else "key = other")
    expected_df = facts_df.join(lookup_df.toDF("other", "name"), condition, how).drop(
        "other"
    )
    assert rows(lookup(facts_df, lookup_df, ["key"], how, null_safe=null_safe)) == rows(
        expected_df
    )


def test_skewed_many_to_many_join_returns_each_pair_once(spark):
    left_df = make_skewed_df(spark, 60)
    right_df = make_skewed_df(spark, 9_000).withColumnRenamed("id", "other")
    actual_df = join_many_to_many(left_df, right_df, ["key"])
    expected_df = left_df.join(right_df, "key")
    assert rows(actual_df, "id", "other") == rows(expected_df, "id", "other")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcast
):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 50)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["id"])
    assert 50_000 - unmatched_df.count() == candidates_df.count() < 2_000
    assert rows(filter_by_keys(df, keys_df, ["id"])) == rows(keys_df)


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError):
        lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_large_dimension_lookup_returns_stored_keys_without_shuffle(spark):
    stored_key = when(col("id") == 2, "inherited").otherwise(member_key("shop", "id"))
    dimension_df = spark.range(50_000).withColumn("key", stored_key)
    orders_df = frame(spark, zip([None, -5, 1, 1, 2]), id="bigint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100kb"}):
        keyed_df = with_member_key(orders_df, dimension_df, "shop")
        assert "hashpartitioning" not in get_query_plan(keyed_df)
    derived_key = sha256(b"4:shop1:1").hexdigest()
    assert rows(keyed_df) == to_multiset(
        (None, "-1"), (-5, "-1"), *[(1, derived_key)] * 2, (2, "inherited")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_equals_plain_window(spark, keys):
    events_df = make_skewed_df(spark, 5_000).withColumn(
        "value", expr("if(id % 700 < 2, id, NULL)")
    )
    window = Window.partitionBy(*keys).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events_df.select(
        "*",
        F.row_number().over(window),
        last("value", ignorenulls=True).over(preceding_window),
        F.lead("id").over(window),
        zeroifnull(F.sum("value").over(preceding_window)),
    )
    actual_df = SlicedWindow(events_df, keys, ["id"]).apply(
        events_df,
        position=row_number(),
        before=previous("value"),
        after=lead("id"),
        total=sum_preceding("value"),
    )
    assert rows(actual_df) == rows(expected_df)


@pytest.mark.parametrize("bounds", [[], [3], [1, 3, 3, 7], [0, 2, 4, 5, 6, 8, 9]])
def test_buckets_match_bisect_right(spark, bounds):
    bucketed_df = with_bucket(spark.range(-1, 11), "bucket", col("id"), bounds)
    assert dict(bucketed_df.collect()) == {
        value: bisect_right(bounds, value) for value in range(-1, 11)
    }


def test_id_sets_are_exact_over_full_bigint_range(spark):
    random_ids = random.Random(1).choices(range(-3_000, 3_000), k=4_000)
    ids = [-(2**63), 2**63 - 1, *range(6_400, 6_528), *range(6_592, 6_656), *random_ids]
    ids_df = frame(spark, zip([*ids, None]), id="bigint")
    expected = [(a, b) for a, b in pairwise(sorted(set(ids))) if a + 1 < b]
    assert rows(find_id_gaps(ids_df, "id")) == Counter(expected)
    assert count_distinct_ids(ids_df, [], "id", "ids").first().ids == len(set(ids))


def test_keeps_all_rows_of_groups_within_size_limit(spark):
    df = frame(spark, zip([1] * 3 + [2] * 4 + [3] * 500 + [None]), key="int")
    assert rows(keep_small_groups(df, ["key"], 3)) == to_multiset(
        (1,), (1,), (1,), (None,)
    )


def test_sliced_top_n_equals_plain_top_n_for_large_n(spark):
    events_df = make_skewed_df(spark, 20_000)
    expected_df = top_n_per_group(events_df, ["key"], ["id"], 5_000)
    assert rows(top_n_per_group_sliced(events_df, ["key"], ["id"], 5_000)) == rows(
        expected_df
    )


def test_validation_reports_first_failed_rule_and_treats_null_as_failure(spark):
    df = frame(spark, zip([None, -1, 5, 5, 50]), n="int")
    accepted_df, rejected_df = split_by_rules(
        df, {"low": expr("n > 0"), "high": expr("n < 9")}
    )
    assert rows(accepted_df) == to_multiset((5,), (5,))
    assert rows(rejected_df) == to_multiset((None, "low"), (-1, "low"), (50, "high"))


def test_union_by_name_aligns_columns_and_rejects_type_mismatch(spark):
    df = frame(spark, [(1, "a")], n="int", s="string")
    assert rows(union_by_name([df, frame(spark, [("b",)], s="string")])) == to_multiset(
        (1, "a"), (None, "b")
    )
    with pytest.raises(TypeError):
        union_by_name([df, frame(spark, [("2",)], n="string")])


def test_batched_upserts_equal_full_load(spark):
    rng = random.Random(2)
    changes = [
        (rng.randrange(30), version, rng.choice([None, "a"])) for version in range(200)
    ]
    expected = Counter({change[0]: change for change in changes}.values())
    rng.shuffle(changes)
    schema = {"key": "int", "version": "int", "value": "string"}
    target_df = frame(spark, [], **schema)
    for batch in (changes[:70], [], changes[50:], changes[:70]):
        target_df = upsert_rows(
            target_df, frame(spark, batch, **schema), ["key"], ["version"]
        )
    assert rows(target_df) == expected


def test_detects_changes_to_and_from_null(spark):
    target_df = frame(
        spark, [(1, None), (2, 1), (3, None), (4, None)], key="int", n="int"
    )
    source_df = frame(
        spark, [(1, 1), (2, None), (3, None), (5, None)], key="int", n="int"
    )
    assert rows(label_changes(source_df, target_df, ["key"], ["n"])) == to_multiset(
        (1, "update", "n"),
        (2, "update", "n"),
        (3, "unchanged", None),
        (4, "missing", None),
        (5, "insert", None),
    )
    assert rows(filter_new_keys(source_df, target_df, ["key"], ["n"])) == to_multiset(
        (5, None)
    )


def make_links_with_cycles():
    """Build a graph with a long chain, a star, cycles of 1, 2 and 5 nodes, and a path into a cycle."""
    links = {node: node + 1 for node in range(70)} | dict.fromkeys(range(100, 150), 3)
    links |= {200: 200, 210: 211, 211: 210, 230: 231, 231: 222}
    return links | {220 + step: 220 + (step + 1) % 5 for step in range(5)}


def trace_path(node, links):
    path = [node]
    while path[-1] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


def test_finds_roots_and_ancestors_at_any_depth(spark):
    links = make_links_with_cycles()
    paths = [trace_path(node, links) for node in links]
    edges_df = frame(spark, links.items(), node="bigint", target="bigint")
    assert rows(graph.find_roots(edges_df)) == Counter(
        (
            (path[0], None, None)
            if path[-1] in links
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    )
    assert rows(graph.find_ancestors(edges_df)) == Counter(
        (path[0], node, distance)
        for path in paths
        for distance, node in enumerate(path[1:], 1)
    )


def test_connected_components_handle_chains_stars_and_cycles(spark):
    edges_df = frame(
        spark, make_links_with_cycles().items(), node="bigint", neighbour="bigint"
    )
    components_df = (
        graph.connected_components(edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == [
        [*range(71), *range(100, 150)],
        [210, 211],
        [*range(220, 225), 230, 231],
    ]


@pytest.mark.parametrize("crowd", [1_000, 12])
def test_edit_distance_join_matches_brute_force(spark, crowd):
    rng = random.Random(3)

    def make_random_texts():
        return {
            (rng.choice("xxxy"), "".join(rng.choices("aaб😀", k=rng.randrange(10))))
            for _ in range(220)
        }

    left = make_random_texts()
    right = make_random_texts()
    expected = Counter(
        (left_block, a, b, distance)
        for (left_block, a), (right_block, b) in product(left, right)
        if left_block == right_block and (distance := edit_distance(a, b)) <= 2
    )
    dfs = (frame(spark, side, block="string", text="string") for side in (left, right))
    assert (
        rows(find_pairs_within_distance(*dfs, max_distance=2, crowd=crowd)) == expected
    )


def test_edit_distance_is_computed_once_for_names_with_long_common_prefix(spark):
    prefix = "the partner's guest checkout account of branch number " * 4
    suffixes = [f"{number:03}" for number in range(150)]
    names_df = frame(
        spark,
        [("town", prefix[:177] + n) for n in suffixes],
        block="string",
        text="string",
    )
    pairs_df = find_pairs_within_distance(names_df, names_df, max_distance=2)
    actual = Counter(
        (a[177:], b[177:], distance) for _, a, b, distance in pairs_df.collect()
    )
    assert actual == Counter(
        (a, b, distance)
        for a, b in product(suffixes, repeat=2)
        if (distance := edit_distance(a, b)) <= 2
    )
    plan_above_agg, _, plan_below_agg = get_query_plan(pairs_df).partition(
        "partial_count"
    )
    assert "levenshtein" in plan_below_agg and "levenshtein" not in plan_above_agg


def test_lsh_yields_few_false_positives_for_large_word_sets(spark):
    rng = random.Random(5)
    vocabulary = [f"w{number}" for number in range(300)]
    left = [rng.sample(vocabulary, 13) for _ in range(1_000)]
    right = left[:100] + [[*words[1:], "new"] for words in left[100:300]]
    right += [rng.sample(vocabulary, 13) for _ in range(700)]
    dfs = [
        frame(spark, zip(map(sorted, side)), words="array<string>")
        for side in (left, right)
    ]
    assert (
        set_similarity._lsh_candidate_pairs(*dfs, Fraction(3, 4), small=11).count()
        < 400
    )
    assert rows(find_similar_sets(*dfs, Fraction(3, 4)), "similarity") == {
        (1,): 100,
        (12 / 14,): 200,
    }


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(1)])
def test_set_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(4)
    left, right = (
        {
            frozenset(rng.sample("abcdefghijklmnopqr", rng.randrange(1, 19)))
            for _ in range(120)
        }
        for _ in range(2)
    )
    expected = Counter(
        (a, b, len(a & b) / len(a | b))
        for a, b in product(left, right)
        if Fraction(len(a & b), len(a | b)) >= threshold
    )
    dfs = (
        frame(spark, zip(map(sorted, side)), words="array<string>")
        for side in (left, right)
    )
    actual = find_similar_sets(*dfs, threshold).collect()
    assert (
        Counter((frozenset(a), frozenset(b), similarity) for a, b, similarity in actual)
        == expected
    )
