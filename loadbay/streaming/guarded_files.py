"""Load outlet files as they arrive, skipping duplicate files and rejecting malformed ones.

Later files correct earlier ones. An old file redelivered under a new name would therefore revert
all subsequent corrections, so duplicates must be detected before loading.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.parsing import MONEY_SUM_TYPE
from loadbay.operators.lookup import lookup
from loadbay.parallel import run_concurrently
from loadbay.plans.outlet_receipts import RECEIPTS, load_receipt_files
from loadbay.profiling.deliveries import file_fingerprints
from loadbay.scratch import materialize
from loadbay.sources import outlets
from loadbay.streaming.batches import AVAILABLE_NOW, Pace, start_table_stream
from loadbay.tables import Table, quarantine_for
from loadbay.warehouse import Load, Warehouse

GUARDED_RECEIPTS = replace(RECEIPTS, name="guarded_receipts")
QUARANTINE = quarantine_for(outlets.FILES, "guarded_rejected_lines")

# Status of every file received: 'loaded', 'refused' (invalid header) or 'resent' (duplicate).
SEEN_FILES = Table(
    "guarded_files",
    {
        "file_name": "string",
        "status": "string",
        "original": "string",
        "fingerprint": "array<bigint>",
    },
    keys=("file_name",),
)


def start_guarded_files(
    source: str, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert receipts from deliveries of complete files, deduplicating files by content.

    Duplicates are detected by a fingerprint of their lines, regardless of the original's age.
    """
    return start_table_stream(
        source,
        [outlets.FILES],
        warehouse,
        SEEN_FILES.name,
        _deduplicate_and_load_files,
        pace,
    )


def _deduplicate_and_load_files(load: Load, batch: DataFrame) -> dict[str, int]:
    lines = materialize(batch.select(*outlets.FILES.columns))
    seen_files = load.read(SEEN_FILES)
    new_files, headers = run_concurrently(
        load.spark,
        lambda: materialize(
            file_fingerprints(lines).join(seen_files, "file_name", "left_anti")
        ),
        lambda: materialize(outlets.parse_file_headers(lines)),
    )
    matched_files = lookup(
        seen_files,
        new_files.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )
    originals = (
        matched_files.selectExpr("fingerprint", "original", "false AS is_new")
        .union(new_files.selectExpr("fingerprint", "file_name", "true"))
        .groupBy("fingerprint")
        .agg(F.min(struct("is_new", "original"))["original"].alias("original"))
    )
    status = when(expr("original != file_name"), "resent").when(
        ~col("accepted"), "refused"
    )
    files = lookup(new_files, originals, ["fingerprint"]).join(headers, "file_name")
    recorded = load.append(
        SEEN_FILES, files.withColumn("status", status.otherwise("loaded"))
    )
    original_headers = headers.join(
        recorded.filter("status != 'resent'"), "file_name", "left_semi"
    )
    return load_receipt_files(
        load, lines, original_headers, GUARDED_RECEIPTS, QUARANTINE
    )


def account_for_files(warehouse: Warehouse) -> DataFrame:
    """Return each file's status, rejected line count, and current receipt count and amount."""
    total_amount = F.sum("amount").cast(MONEY_SUM_TYPE)
    invalid_lines = warehouse.read(QUARANTINE).filter("reason != 'refused_file'")
    rejected_counts = invalid_lines.groupBy("file_name").agg(
        count("*").alias("rejected_lines")
    )
    receipt_totals = (
        warehouse.read(GUARDED_RECEIPTS)
        .groupBy("file_name")
        .agg(count("*").alias("kept_receipts"), total_amount.alias("kept_amount"))
    )
    files = warehouse.read(SEEN_FILES).select("file_name", "status")
    return (
        files.join(rejected_counts, "file_name", "left")
        .join(receipt_totals, "file_name", "left")
        .fillna(0)
    )
