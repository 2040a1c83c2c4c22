"""Streaming validation of partner orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, every, expr, lit
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.times import day_of
from loadbay.increments.logs import find_duplicate_candidates
from loadbay.operators.validation import split_by_rules, union_with_verdicts
from loadbay.parallel import run_concurrently
from loadbay.sources import partner
from loadbay.streaming.batches import AVAILABLE_NOW, Pace, start_table_stream
from loadbay.tables import Table, quarantine_for
from loadbay.warehouse import Load, Warehouse

ACCEPTED = Table("stream_accepted_orders", partner.ORDERS.columns)
QUARANTINE = quarantine_for(partner.ORDERS, "stream_rejected_orders")

# Counts of all rows, distinct changes and late changes (exported more than 24 hours after
# changed_at).
_COUNTS = ("row_count", "change_count", "late_count")

DAILY_VERDICTS = Table(
    "stream_daily_verdicts",
    {"export_date": "date", "verdict": "string", **dict.fromkeys(_COUNTS, "bigint")},
    keys=("export_date", "verdict"),
)


def start_order_validation(
    source: str, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Route incoming partner orders to the accepted or quarantine table and update daily counts.

    The three tables are published atomically, so they stay consistent if the stream stops.
    """
    tables = [partner.ORDERS]
    return start_table_stream(
        source, tables, warehouse, DAILY_VERDICTS.name, _route_and_count, pace
    )


def _route_and_count(load: Load, rows: DataFrame) -> dict[str, int]:
    stored = union_with_verdicts(load.read(ACCEPTED), load.read(QUARANTINE))
    valid, invalid = split_by_rules(rows, partner.order_rules())
    accepted, rejected, duplicate_candidates, row_count = run_concurrently(
        rows.sparkSession,
        lambda: load.append(ACCEPTED, valid),
        lambda: load.append(QUARANTINE, invalid),
        lambda: find_duplicate_candidates(stored, partner.ORDERS, rows),
        rows.count,
    )
    daily_counts = (
        _daily_count_deltas(
            union_with_verdicts(accepted, rejected), duplicate_candidates
        )
        .unionByName(load.read(DAILY_VERDICTS))
        .groupBy(*DAILY_VERDICTS.keys)
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )
    load.replace(DAILY_VERDICTS, daily_counts)
    return {"loaded_rows": row_count}


def _daily_count_deltas(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return daily count deltas per change. Changes already in ``stored`` only add to row_count."""
    is_late = expr("exported_at - changed_at > INTERVAL 24 HOURS").alias("is_late")
    return (
        incoming.withColumn("is_new", lit(True))
        .unionByName(stored.withColumn("is_new", lit(False)))
        .groupBy(
            day_of("exported_at").alias("export_date"), "verdict", "change_id", is_late
        )
        .agg(count_if("is_new").alias("row_count"), every("is_new").alias("is_first"))
        .selectExpr(
            *DAILY_VERDICTS.keys,
            "row_count",
            "bigint(is_first) AS change_count",
            "bigint(is_first AND is_late) AS late_count",
        )
    )
