"""Incremental extraction based on a high watermark."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by

from loadbay.functions.times import moment
from loadbay.increments.comparison import shop_extract_and_facts
from loadbay.operators.changes import (
    get_high_watermark,
    filter_since_watermark,
    find_unloaded_versions,
)
from loadbay.operators.reshape import union_by_name
from loadbay.sources import partner, shop
from loadbay.tables import literal_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import FACTS


def get_source_watermarks(
    facts: DataFrame, expected_sources: Sequence[str] = ()
) -> DataFrame:
    """Return loaded_through, loaded_rows and rows_at_mark (rows at the watermark) per source.

    An expected source with no facts gets a null watermark and counts of 0.
    """
    counts_by_timestamp = facts.groupBy("source_system", "updated_at").count()
    expected = literal_table(
        facts.sparkSession,
        {"source_system": "string", "count": "bigint"},
        [(source_system, 0) for source_system in expected_sources],
    )
    return (
        union_by_name([counts_by_timestamp, expected])
        .groupBy("source_system")
        .agg(
            F.max("updated_at").alias("loaded_through"),
            F.sum("count").alias("loaded_rows"),
            coalesce(max_by("count", "updated_at"), lit(0)).alias("rows_at_mark"),
        )
    )


def load_watermark(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the watermark of each source, including the partner, which is yet to be onboarded."""
    return get_source_watermarks(
        read_stored(spark, data_dir, FACTS, warehouse), [partner.NAME]
    )


def extract_delta(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the shop's unloaded order versions at or after the watermark.

    ``at_mark`` flags the rows that a load reading strictly after the watermark would miss.
    """
    extract, facts = shop_extract_and_facts(spark, data_dir, warehouse)
    watermark = get_high_watermark(facts, "updated_at")
    delta = find_unloaded_versions(
        extract, facts, ["order_id"], "updated_at", watermark
    )
    return delta.withColumn("at_mark", col("updated_at").eqNullSafe(moment(watermark)))


def extract_delta_with_lookback(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    lookback: timedelta = shop.LOOKBACK,
) -> DataFrame:
    """Return the shop's unloaded order versions at or after the watermark minus ``lookback``.

    Versions older than the stored one are excluded because no load applies them. ``before_mark``
    therefore flags the rows that would be missed without the lookback window.
    """
    extract, facts = shop_extract_and_facts(spark, data_dir, warehouse)
    watermark = get_high_watermark(facts, "updated_at")
    recent_extract, recent_facts = (
        filter_since_watermark(df, "updated_at", watermark, lookback)
        for df in (extract, facts)
    )
    loaded_versions = recent_facts.selectExpr(
        "order_id AS held_id", "updated_at AS held_at"
    )
    is_loaded_or_stale = expr("order_id = held_id AND updated_at <= held_at")
    delta = recent_extract.distinct().join(
        loaded_versions, is_loaded_or_stale, "left_anti"
    )
    return delta.withColumn(
        "before_mark", (col("updated_at") < moment(watermark)).eqNullSafe(True)
    )
