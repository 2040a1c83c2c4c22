"""Metrics on the partner's late-arriving changes, for sizing the lookback window."""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
)

from loadbay.functions.arrays import array_literal
from loadbay.functions.times import day_of, month_of, seconds_between
from loadbay.operators.buckets import with_bucket
from loadbay.operators.id_sets import count_distinct_ids
from loadbay.operators.reshape import union_by_name
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.tables import literal_table

# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 10_000


def delay_quantiles(
    change_log: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return approximate quantiles of the change-to-export delay in seconds, per export month."""
    delays = change_log.select(
        "change_id",
        month_of("exported_at").alias("export_month"),
        seconds_between("changed_at", "exported_at").alias("delay"),
    )
    fractions = [permille / 1000 for permille in permilles]
    quantiles = percentile_approx("delay", fractions, QUANTILE_ACCURACY)
    delay_by_permille = map_from_arrays(lit(list(permilles)), "quantiles")
    return (
        delays.distinct()
        .groupBy("export_month")
        .agg(count("*").alias("change_count"), quantiles.alias("quantiles"))
        .select("*", explode(delay_by_permille).alias("permille", "delay_seconds"))
        .select("export_month", "permille", "change_count", "delay_seconds")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly median and tail quantiles of the partner's export delay."""
    return delay_quantiles(read_table(spark, data_dir, partner.ORDERS))


def lookback_loss(
    change_log: DataFrame, lookback_days: Sequence[int] = (0, 1, 3, 7, 14, 30)
) -> DataFrame:
    """Count the changes that daily incremental loads would miss or reread, for each lookback.

    One load is simulated per day with exports. It reads from its cutoff onwards: the watermark
    (the latest changed_at of earlier days) minus the lookback. Cutoffs never decrease, so a change
    is read by consecutive loads, from its export day to the last with a cutoff at or before it.
    Changes can therefore be bucketed by cutoff and counted instead of joined with the loads.
    """
    # Collects only one row per day with exports, regardless of the log's size.
    daily_maxima = sorted(
        change_log.groupBy(day_of("exported_at")).agg(F.max("changed_at")).collect()
    )
    watermarks = list(accumulate((latest for _, latest in daily_maxima[:-1]), max))
    cutoffs_by_lookback = {
        days: [watermark - timedelta(days=days) for watermark in watermarks]
        for days in lookback_days
    }
    all_cutoffs = sorted(set().union(*cutoffs_by_lookback.values()))
    bucketed = with_bucket(change_log, "reached", col("changed_at"), all_cutoffs)
    bucket_counts = count_distinct_ids(
        bucketed.withColumn("day", day_of("exported_at")),
        ["day", "reached"],
        "change_id",
        "changes",
    )

    # Loads are indexed from 0. The first has no watermark and reads everything available.
    load_indices = [(day, index) for index, (day, _) in enumerate(daily_maxima)]
    loads = literal_table(
        change_log.sparkSession, {"day": "date", "own_load": "int"}, load_indices
    )
    scenarios = array_literal(
        (
            {
                "lookback_days": days,
                "last_load": [
                    0,
                    *(bisect_right(cutoffs, cutoff) for cutoff in all_cutoffs),
                ],
            }
            for days, cutoffs in cutoffs_by_lookback.items()
        ),
        "struct<lookback_days:int,last_load:array<int>>",
    )
    read_counts = (
        bucket_counts.join(loads, "day")
        .select("*", inline(scenarios))
        .selectExpr(
            "lookback_days", "changes", "last_load[reached] - own_load AS later_reads"
        )
    )
    zero_counts = literal_table(
        change_log.sparkSession,
        {"lookback_days": "int", "changes": "bigint", "later_reads": "int"},
        [(days, 0, 0) for days in cutoffs_by_lookback],
    )
    return (
        union_by_name([read_counts, zero_counts])
        .groupBy("lookback_days")
        .agg(
            F.sum("changes").alias("change_count"),
            expr("sum(if(later_reads < 0, changes, 0))").alias("missed"),
            expr("sum(changes * greatest(later_reads, 0))").alias("reread"),
        )
    )


def measure_lookback_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the partner's missed and reread change counts for lookbacks of 0 to 30 days."""
    return lookback_loss(read_table(spark, data_dir, partner.ORDERS))
