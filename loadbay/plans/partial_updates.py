"""Upsert partial buyer updates, where an empty field means "not provided" rather than "cleared"."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, max_by, struct, when

from loadbay.functions.text import clean_text_columns
from loadbay.increments.logs import BACKFILL_CUTOFFS, read_increment
from loadbay.sources import partner
from loadbay.tables import Table
from loadbay.warehouse import LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.merge import apply_changes, is_different, with_stored
from loadbay.warehouse.partitions import by_id_block

# Track which change last set each field, so late-arriving changes can be compared against it.
_SENT_BY_COLUMNS = {field: f"{field}_sent_by" for field in partner.BUYER_FIELDS}

BUYER_PROFILES = Table(
    "partner_buyer_profiles",
    {
        "buyer_id": "bigint",
        **dict.fromkeys(partner.BUYER_FIELDS, "string"),
        "updated_at": "timestamp_ntz",
        **dict.fromkeys(
            _SENT_BY_COLUMNS.values(),
            "struct<changed_at:timestamp_ntz,change_id:bigint>",
        ),
    },
    keys=("buyer_id",),
    partition_by=by_id_block("buyer_id"),
)


@job
def load_buyer_profiles(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Merge newly exported changes, keeping the latest non-empty value for each field.

    A late-arriving change updates only the fields that no newer change has set.
    """
    load = warehouse.begin(BUYER_PROFILES.name)
    incoming_df = _collapse_partial_updates(
        read_increment(load, source, partner.BUYERS, until)
    )
    merge_exprs = {"updated_at": greatest("updated_at", "stored.updated_at")}
    for field, version_col in _SENT_BY_COLUMNS.items():
        merge_exprs[version_col] = greatest(version_col, f"stored.{version_col}")
        incoming_is_latest = col(version_col) == merge_exprs[version_col]
        merge_exprs[field] = when(incoming_is_latest, col(field)).otherwise(
            col(f"stored.{field}")
        )
    changes_df = (
        with_stored(load, BUYER_PROFILES, incoming_df, list(merge_exprs))
        .withColumns(merge_exprs)
        .filter(is_different(*merge_exprs))
    )
    return load.publish(**apply_changes(load, BUYER_PROFILES, changes_df).counts)


def _collapse_partial_updates(changes_df: DataFrame) -> DataFrame:
    """Aggregate changes into one row per buyer, matching the ``BUYER_PROFILES`` schema."""
    agg_exprs = [F.max("changed_at").alias("updated_at")]
    for field, version_col in _SENT_BY_COLUMNS.items():
        version = when(isnotnull(field), struct(*partner.CHANGE_ORDERING))
        agg_exprs += [
            max_by(field, version).alias(field),
            F.max(version).alias(version_col),
        ]
    valid_df = changes_df.filter(isnotnull("buyer_id"))
    return clean_text_columns(valid_df).groupBy("buyer_id").agg(*agg_exprs)


def upsert_partial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and return each buyer's latest known name, email address, phone and town."""
    warehouse = trial_warehouse(spark)
    for until in BACKFILL_CUTOFFS:
        load_buyer_profiles(data_dir, warehouse, until)
    return warehouse.read(BUYER_PROFILES).drop(*_SENT_BY_COLUMNS.values())
