"""Completeness checks for the partner's order log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from loadbay.functions.times import day_of
from loadbay.operators.id_sets import count_distinct_ids, find_id_gaps
from loadbay.operators.lookup import lookup
from loadbay.scratch import materialize
from loadbay.sources import partner
from loadbay.sources.reader import read_table

# A day is flagged when its volume falls outside these multiples of its baseline.
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5


def sequence_gaps(change_log: DataFrame) -> DataFrame:
    """Return the ranges of missing change ids, with the change timestamps on either side.

    Gaps are detected from the ids alone. Only the changes adjacent to a gap are then looked up.
    """
    gaps = materialize(find_id_gaps(change_log, "change_id"))
    boundary_ids = gaps.withColumn("change_id", explode(array("below", "above")))
    return (
        lookup(
            change_log.select("change_id", "changed_at"),
            boundary_ids,
            ["change_id"],
            "inner",
        )
        .groupBy("below", "above")
        .agg(
            min_by("changed_at", "change_id").alias("changed_before"),
            max_by("changed_at", "change_id").alias("changed_after"),
        )
        .selectExpr(
            "below + 1 AS first_missing",
            "above - 1 AS last_missing",
            "try_subtract(above - 1, below) AS missing_count",
            "changed_before",
            "changed_after",
        )
    )


def find_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of sequence numbers that the partner needs to resend."""
    return sequence_gaps(read_table(spark, data_dir, partner.ORDERS))


def daily_volume(change_log: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Count exported changes per calendar day and flag each day with :func:`flag_volumes`."""
    exports = change_log.select(day_of("exported_at").alias("day"), "change_id")
    counts = materialize(count_distinct_ids(exports, ["day"], "change_id", "changes"))
    return flag_volumes(counts, baseline_days)


def flag_volumes(counts: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Flag each day in the date range of ``counts`` (day, changes) as 'low', 'ok' or 'high'.

    The baseline is the median of the preceding days, so it is robust to a single sale or outage.
    Days without exports count as 0. The first ``baseline_days`` days have no baseline or flag.
    """
    date_spine = (
        counts.selectExpr(
            "min(day) AS first_day", "datediff(max(day), min(day)) AS span"
        )
        .selectExpr("first_day", "explode(sequence(0, span)) AS n")
        .selectExpr("date_add(first_day, n) AS day", "0L AS changes")
    )
    filled_counts = (
        counts.unionByName(date_spine)
        .groupBy("day")
        .agg(F.sum("changes").alias("changes"))
    )
    # Replicate each day's count to every day whose baseline window includes it.
    day_offset = explode(sequence(lit(0), lit(baseline_days)))
    median = expr("median(changes) FILTER (WHERE age > 0)")
    count = col("change_count")
    baseline = col("baseline")
    flag = (
        when(count < baseline * LOW_VOLUME_RATIO, "low")
        .when(count > baseline * HIGH_VOLUME_RATIO, "high")
        .when(baseline.isNotNull(), "ok")
    )
    return (
        filled_counts.withColumn("age", day_offset)
        .groupBy(date_add("day", col("age")).alias("export_date"))
        .agg(
            expr("max(changes) FILTER (WHERE age = 0)").alias("change_count"),
            when(F.max("age") == baseline_days, median).alias("baseline"),
        )
        .filter(count.isNotNull())
        .withColumn("flag", flag)
    )


def check_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner's daily change volume, with unusually low or high days flagged."""
    return daily_volume(read_table(spark, data_dir, partner.ORDERS))
