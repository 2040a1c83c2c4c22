"""Incremental reads of the log entries that arrived since the last run.

A log's watermark tracks arrival time rather than event time: an entry that arrives weeks late is
still past the watermark, so no lookback window is needed.

Files fully processed by earlier runs are not opened. Within the remaining files, Spark cannot skip
data on a ``timestamp_ntz`` column. An initial scan of only the timestamps and ids therefore derives
bounds that do support data skipping: the rows' id range and their files' modification times.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_millis, when

from loadbay.functions import ColumnOrName
from loadbay.functions.times import moment
from loadbay.increments.deliveries import SourceFileTracker
from loadbay.operators.groups import deduplicate_by_id
from loadbay.operators.sizing import estimated_bytes
from loadbay.tables import Log, Table, literal_table
from loadbay.warehouse import Load

# Arrival-time cutoffs for a trial load's backfill runs; the last run reads all remaining rows.
BACKFILL_CUTOFFS = (datetime(2024, 3, 1), datetime(2024, 5, 1), None)


def read_increment(
    load: Load, source: str, log: Log, until: datetime | None
) -> DataFrame:
    """Read rows that arrived at or after the watermark and before ``until``; advance the watermark.

    A new file may contain more rows at the watermark itself, or rows with a null arrival time,
    which are read by runs without ``until``. Consumers must ignore entries they already loaded.
    """
    file_tracker = SourceFileTracker(load, source, log)
    df = _filter_from_watermark(file_tracker.read(), log, load.mark)
    if not file_tracker.unfinished:
        return df
    in_batch = (
        lit(True)
        if until is None
        else (col(log.arrival) < moment(until)).eqNullSafe(True)
    )
    file_mtime = unix_millis("_metadata.file_modification_time")
    pruning_columns = [file_mtime, col(log.row_id)] if log.row_id else [file_mtime]
    min_pending_mtime, new_watermark, *ranges = df.agg(
        F.min(when(~in_batch, file_mtime)),
        F.max(when(in_batch, col(log.arrival))),
        *(_min_max(when(in_batch, column)) for column in pruning_columns),
    ).first()
    load.advance_mark(new_watermark)
    file_tracker.finish(before=min_pending_mtime)
    for column, bounds in zip(pruning_columns, ranges):
        in_batch &= column.between(*bounds)
    return df.filter(in_batch)


def filter_new_entries(
    load: Load, log: Log, table: Table, incoming: DataFrame
) -> DataFrame:
    """Deduplicate the entries from :func:`read_increment` and drop those already in ``table``.

    Only entries at the previous watermark or with a null arrival time can already be loaded, so
    only those are checked.
    """
    existing = _filter_from_watermark(
        load.read(table), log, load.previous.loaded_through
    )
    if log.row_id is None:
        return incoming.subtract(existing.select(*incoming.columns))
    return deduplicate_by_id(incoming, log.row_id).join(
        existing, log.row_id, "left_anti"
    )


def append_new_entries(
    load: Load, log: Log, table: Table, incoming: DataFrame
) -> DataFrame:
    """Append the rows from :func:`filter_new_entries` to ``table`` and return them as read back.

    Nothing is written if the run had no files to read.
    """
    if estimated_bytes(incoming) == 0:
        return literal_table(load.spark, table.columns)
    new_entries = filter_new_entries(load, log, table, incoming)
    return load.append(table, new_entries.withColumn("batch_id", lit(load.batch_id)))


def find_duplicate_candidates(
    existing: DataFrame, log: Log, entries: DataFrame
) -> DataFrame:
    """Return the existing rows that ``entries``, which may arrive out of order, could duplicate.

    A duplicate has the same id and arrival time as the original entry.
    """
    time_range, id_range = entries.agg(
        _min_max(log.arrival), _min_max(log.row_id)
    ).first()
    in_time_range = col(log.arrival).between(*map(moment, time_range))
    return existing.filter(in_time_range & col(log.row_id).between(*id_range))


def _filter_from_watermark(
    df: DataFrame, log: Log, watermark: datetime | None
) -> DataFrame:
    arrival_time = col(log.arrival)
    return (
        df
        if watermark is None
        else df.filter(arrival_time.isNull() | (arrival_time >= moment(watermark)))
    )


def _min_max(column: ColumnOrName) -> Column:
    return struct(F.min(column).alias("least"), F.max(column).alias("greatest"))
