"""Maintain the partner's current buyers table using loads that can be rolled back."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from loadbay.increments.logs import append_new_entries, read_increment
from loadbay.sources import partner
from loadbay.tables import Table, journal_for
from loadbay.warehouse import Load, LoadRecord, Warehouse, job
from loadbay.warehouse.merge import UpsertResult, apply_changes, is_newer, with_stored
from loadbay.warehouse.partitions import by_id_block

# Records every change and the load that ingested it, even if it is superseded or has no buyer ID.
BUYER_JOURNAL = journal_for(partner.BUYERS, "partner_buyer_journal")

CURRENT_BUYERS = Table(
    "partner_current_buyers",
    BUYER_JOURNAL.columns,
    keys=("buyer_id",),
    partition_by=by_id_block("buyer_id"),
)


@job
def load_partner_buyers(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Append newly exported buyer changes to the journal and upsert the latest for each buyer."""
    load = warehouse.begin(CURRENT_BUYERS.name)
    exports_df = read_increment(load, source, partner.BUYERS, until)
    new_changes_df = append_new_entries(load, partner.BUYERS, BUYER_JOURNAL, exports_df)
    return load.publish(
        **apply_buyer_changes(load, CURRENT_BUYERS, new_changes_df).counts
    )


def apply_buyer_changes(
    load: Load, table: Table, changes_df: DataFrame, preimage_cols: Sequence[str] = ()
) -> UpsertResult:
    """Upsert the latest change for each buyer, ignoring stale or replayed changes.

    The result also includes the previous values of ``preimage_cols`` for each updated row.
    """
    version_cols = partner.CHANGE_ORDERING
    joined_df = with_stored(
        load, table, partner.current_buyers(changes_df), [*version_cols, *preimage_cols]
    )
    return apply_changes(load, table, joined_df.filter(is_newer(*version_cols)))
