"""Tests for the query plan and partitioning properties required at scale."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from loadbay.increments.logs import read_increment
from loadbay.increments.marks import extract_delta
from loadbay.learning import column_mapping
from loadbay.matching.identities import build_golden_customers
from loadbay.matching.products import match_by_title
from loadbay.monitoring.reconciliation import reconcile_totals
from loadbay.operators.edit_distance import find_pairs_within_distance
from loadbay.operators.lookup import lookup
from loadbay.operators.ordered import SlicedWindow, row_number
from loadbay.operators.sizing import repartition_for_parsing
from loadbay.profiling.columns import sample_for_review
from loadbay.sources import partner
from loadbay.sources.reader import table_path
from loadbay.staging.combined import join_source_tables, union_sources
from loadbay.staging.order_feed import conform_source, dedup_latest
from tests.support import day, make_order_change, get_query_plan, settings

NUM_ROWS = 300_000


@pytest.fixture
def hot_rows(spark):
    """Yield skewed rows (a third share one key), using 64 shuffle partitions and no coalescing."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield spark.range(NUM_ROWS).selectExpr("id", "if(id % 3 = 0, 1, id) AS key")


def get_max_task_row_fraction(df, column):
    partition_counts = df.groupBy(spark_partition_id()).agg(F.count(column)).collect()
    assert sum(count for _, count in partition_counts) == NUM_ROWS
    return max(count for _, count in partition_counts) / NUM_ROWS


def test_lookup_distributes_skewed_key(spark, hot_rows, no_broadcast):
    lookup_df = (
        spark.range(NUM_ROWS)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("found"))
    )
    assert (
        get_max_task_row_fraction(hot_rows.join(lookup_df, "key", "left"), "found")
        > 0.33
    )
    assert (
        get_max_task_row_fraction(lookup(hot_rows, lookup_df, ["key"]), "found") < 0.05
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_distributes_skewed_group(hot_rows, keys):
    numbered_df = SlicedWindow(hot_rows, keys, ["id"]).apply(
        hot_rows, position=row_number()
    )
    assert (
        get_max_task_row_fraction(numbered_df.filter("position > 0"), "position") < 0.05
    )


def test_product_matching_distributes_skewed_title(spark, hot_rows, no_broadcast):
    products_df = hot_rows.selectExpr(
        "string(id) AS product_key", "'grey kettle' AS title"
    )
    listings_df = spark.range(1).selectExpr(
        "id AS listing_id", "'Kettle, grey' AS title"
    )
    assert (
        get_max_task_row_fraction(
            match_by_title(listings_df, products_df), "product_key"
        )
        < 0.05
    )


def test_column_mapping_bounds_partition_size_as_input_grows(spark, monkeypatch):
    ids_per_task, digits = 1_000, 8
    monkeypatch.setattr(
        column_mapping, "CHARACTERS_PER_TASK", ids_per_task * digits, raising=False
    )
    for tasks_per_core in (2, 8):
        num_ids = tasks_per_core * spark.sparkContext.defaultParallelism * ids_per_task
        ids_df = spark.range(10**digits - num_ids, 10**digits)
        value_counts_df = column_mapping._value_counts({"ids": ids_df.union(ids_df)})
        stats_df = value_counts_df.groupBy(spark_partition_id()).agg(
            F.count("value"), F.sum("count")
        )
        _, distinct_counts, total_counts = zip(*stats_df.collect())
        assert (sum(distinct_counts), sum(total_counts)) == (num_ids, 2 * num_ids)
        assert max(distinct_counts) < 1.2 * ids_per_task


def test_lookup_broadcasts_only_tables_within_threshold(spark):
    df = spark.range(2_000_000)
    assert "BroadcastHashJoin" in get_query_plan(
        lookup(df, spark.range(10), ["id"], "left_anti")
    )
    assert "Broadcast" not in get_query_plan(
        lookup(df, spark.range(10**9), ["id"], "left_anti")
    )


def test_edit_distance_join_does_not_broadcast_exploded_segments(spark):
    small_df, large_df = (
        spark.range(count).selectExpr("'town' AS block", "md5(string(id)) AS text")
        for count in (50, 5_000)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"}):
        assert "Broadcast" not in get_query_plan(
            find_pairs_within_distance(small_df, large_df, max_distance=2)
        )


def test_large_scans_are_not_shuffled_for_parsing(spark):
    assert "Exchange" not in get_query_plan(
        repartition_for_parsing(spark.range(10**12))
    )


@pytest.mark.parametrize(
    "query",
    [dedup_latest, join_source_tables, sample_for_review, build_golden_customers],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    assert "WindowGroupLimit" in plan and "SinglePartition" not in plan
    assert plan.count(", Partial\n") == plan.count(", Final\n")


def test_sample_size_can_exceed_window_group_limit_threshold(spark, sample_dir):
    sample_df = sample_for_review(spark, sample_dir, per_month=2_000)
    stratum_counts = sample_df.groupBy("export_month", "stratum_size").count().collect()
    assert {count for _, size, count in stratum_counts if size >= 2_000} == {2_000}
    assert all(count == size for _, size, count in stratum_counts if size < 2_000)


@pytest.mark.parametrize("query", [conform_source, union_sources])
def test_row_wise_transformations_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_query_plan(query(spark, sample_dir))


def test_watermark_filter_is_pushed_down_to_both_scans(spark, sample_dir):
    plan = get_query_plan(extract_delta(spark, sample_dir))
    assert plan.count("GreaterThanOrEqual(updated_at,") == 2
    assert "EqualTo(source_system,shop)" in plan


def test_incremental_read_skips_older_files(source, warehouse):
    for month in (1, 2):
        source.deliver(partner.ORDERS, [make_order_change(month, month, day(month))])
    old_file = Path(table_path(source.path, partner.ORDERS)) / "delivery-0.parquet"
    os.utime(old_file, (0, 0))
    load = warehouse.begin("orders")
    load.advance_mark(day(1, 15))
    increment_df = read_increment(load, source.path, partner.ORDERS, until=None)
    # Corrupt the old file so that any attempt to read it fails the test.
    old_file.write_bytes(bytes(old_file.stat().st_size))
    assert [row.change_id for row in increment_df.collect()] == [2]


def test_unused_columns_are_pruned(spark, sample_dir):
    assert "remark" not in get_query_plan(join_source_tables(spark, sample_dir))
    assert "sku" not in get_query_plan(reconcile_totals(spark, sample_dir))
