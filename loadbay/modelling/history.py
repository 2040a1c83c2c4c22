"""SCD Type 2 history of partner buyers, and point-in-time buyer lookups for orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from loadbay.functions.text import clean_text_columns
from loadbay.increments.logs import BACKFILL_CUTOFFS, append_new_entries, read_increment
from loadbay.operators.lookup import semi_join_null_safe
from loadbay.operators.temporal import join_as_of, build_version_history
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.tables import Table, journal_for
from loadbay.warehouse import LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.merge import replace_groups
from loadbay.warehouse.partitions import by_id_block

BUYER_HISTORY = Table(
    "partner_buyer_history",
    {
        "buyer_id": "bigint",
        "version_no": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        **dict.fromkeys(partner.BUYER_FIELDS, "string"),
    },
    keys=("buyer_id", "version_no"),
    partition_by=by_id_block("buyer_id"),
)

# Keep the full change log, as versions alone are not enough to apply late-arriving changes: a
# no-op change becomes a new version if a different change is later inserted before it.
HISTORY_CHANGES = journal_for(partner.BUYERS, "partner_buyer_history_changes")


@job
def load_buyer_history(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Merge newly exported buyer changes into the SCD Type 2 history table.

    Only buyers with new changes are rebuilt, each from their full change log, so late-arriving
    changes are ordered correctly and the result matches a single full load.
    """
    load = warehouse.begin(BUYER_HISTORY.name)
    exports = read_increment(load, source, partner.BUYERS, until).filter(
        isnotnull("buyer_id")
    )
    new_changes = append_new_entries(load, partner.BUYERS, HISTORY_CHANGES, exports)
    if loaded_rows := new_changes.count():
        affected_ids = new_changes.select("buyer_id").distinct()
        changes = clean_text_columns(
            semi_join_null_safe(load.read(HISTORY_CHANGES), affected_ids)
        )
        versions = build_version_history(
            changes, ["buyer_id"], "changed_at", "change_id", partner.BUYER_FIELDS
        )
        replace_groups(load, BUYER_HISTORY, affected_ids, versions)
    return load.publish(loaded_rows=loaded_rows)


def build_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the buyer history and return every version with its validity period."""
    warehouse = trial_warehouse(spark)
    for cutoff in BACKFILL_CUTOFFS:
        load_buyer_history(data_dir, warehouse, cutoff)
    return warehouse.read(BUYER_HISTORY)


def lookup_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order change to the buyer record as of that time, never to a later version."""
    orders = read_table(spark, data_dir, partner.ORDERS).select(
        "change_id", "order_no", "buyer_id", "changed_at"
    )
    buyers = read_table(spark, data_dir, partner.BUYERS).select(
        "buyer_id", *partner.CHANGE_ORDERING, "full_name", "town"
    )
    return join_as_of(
        orders, buyers, ["buyer_id"], "changed_at", "change_id", "buyer"
    ).select(
        *orders.columns,
        col("buyer.change_id").alias("buyer_change_id"),
        "buyer.full_name",
        "buyer.town",
    )
