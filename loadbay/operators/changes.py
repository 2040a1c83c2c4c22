"""Change detection and upserts for incremental loads."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from loadbay.functions.times import moment
from loadbay.operators.groups import latest_per_key
from loadbay.operators.lookup import semi_join_null_safe


def get_high_watermark(df: DataFrame, time_column: str) -> datetime | None:
    """Return the maximum of ``time_column``, or None if there are no rows."""
    return df.agg(F.max(time_column)).first()[0]


def filter_since_watermark(
    df: DataFrame,
    time_column: str,
    watermark: datetime | None,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Return the rows at or after ``watermark - lookback``, or all rows if there is no watermark.

    The bound is inclusive because more rows may since have been written with the same timestamp.
    It is also a literal, so older rows are filtered out at the scan, before any shuffle.
    """
    return (
        df
        if watermark is None
        else df.filter(col(time_column) >= moment(watermark - lookback))
    )


def find_unloaded_versions(
    source: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    time_column: str,
    watermark: datetime | None,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Return distinct source rows since the watermark whose (key, timestamp) is not yet stored."""
    loaded = filter_since_watermark(stored, time_column, watermark, lookback).select(
        *keys, time_column
    )
    recent = filter_since_watermark(source, time_column, watermark, lookback).distinct()
    return recent.join(loaded, [*keys, time_column], "left_anti").select(
        *source.columns
    )


def filter_new_keys(
    source: DataFrame, stored: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest source row for each key that is not yet stored. Keys must not be null."""
    latest = latest_per_key(source, keys, order_by)
    return latest.join(stored, list(keys), "left_anti").select(*source.columns)


def upsert_rows(
    stored: DataFrame, delta: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``delta``: insert new keys and replace strictly older rows, without deleting any."""
    combined = stored.withColumn("_is_stored", lit(True)).unionByName(
        delta.withColumn("_is_stored", lit(False))
    )
    return latest_per_key(combined, keys, [*order_by, "_is_stored"]).drop("_is_stored")


def join_for_comparison(
    source: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, with each side's values in structs ``source`` and ``stored``.

    A struct is null where its side lacks the key. Both sides must be unique on the key.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        value_columns = [name for name in df.columns if name not in keys]
        return df.select(*keys, struct(*value_columns).alias(side))

    return pack_values(source, "source").join(
        pack_values(stored, "stored"), list(keys), "full"
    )


def differing_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated columns that differ in a row from :func:`join_for_comparison`.

    The comparison is null-safe. The result is null if nothing differs or a side lacks the key.
    """
    changed_names = [
        when(expr(f"NOT source.`{name}` <=> stored.`{name}`"), name) for name in columns
    ]
    is_matched = isnotnull("source") & isnotnull("stored")
    return when(is_matched, nullif(concat_ws(",", *changed_names), lit("")))


def label_changes(
    source: DataFrame, stored: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Label each key 'insert', 'update', 'unchanged' or 'missing', using null-safe comparison.

    Returns:
        ``keys``, change_type and changed_columns, which is set only for updates.
    """
    joined = join_for_comparison(
        source.select(*keys, *columns), stored.select(*keys, *columns), keys
    )
    change_type = (
        when(isnull("stored"), "insert")
        .when(isnull("source"), "missing")
        .when(isnull("changed_columns"), "unchanged")
        .otherwise("update")
    )
    joined = joined.withColumn("changed_columns", differing_columns(columns))
    return joined.select(*keys, change_type.alias("change_type"), "changed_columns")


def recompute_aggregates(
    df: DataFrame, affected_groups: DataFrame, *measures: Column
) -> DataFrame:
    """Recompute ``measures`` for only the ``affected_groups``, over all their rows in ``df``.

    Unlike adding a delta to stored aggregates, recomputing stays correct when rows are updated or
    move between groups. A group that has no rows left appears with the aggregates of one
    all-null row, so count a column rather than ``*``.
    """
    affected_groups = affected_groups.distinct()
    affected_rows = semi_join_null_safe(df, affected_groups).unionByName(
        affected_groups, allowMissingColumns=True
    )
    return affected_rows.groupBy(*affected_groups.columns).agg(*measures)
