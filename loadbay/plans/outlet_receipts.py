"""Load the outlets' CSV files as receipt facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from loadbay.functions.parsing import MONEY_TYPE
from loadbay.operators.groups import latest_per_key
from loadbay.operators.sizing import repartition_for_parsing
from loadbay.operators.validation import OK
from loadbay.parallel import run_concurrently
from loadbay.scratch import materialize
from loadbay.sources import outlets, shop
from loadbay.sources.reader import read_checked
from loadbay.tables import Table, quarantine_for
from loadbay.warehouse import Load, LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.merge import UpsertResult, apply_changes, is_newer, with_stored
from loadbay.warehouse.model import BY_ORDER_MONTH, PRODUCTS
from loadbay.warehouse.star import SourceStarWriter

RECEIPTS = Table(
    "outlet_receipts",
    {
        "receipt": "string",
        "order_date": "date",
        "product_key": "string",
        "quantity": "int",
        "amount": MONEY_TYPE,
        "file_name": "string",
        "line_no": "int",
    },
    keys=("receipt",),
    partition_by=BY_ORDER_MONTH,
)

LOADED_FILES = Table(
    "outlet_loaded_files",
    {
        "file_name": "string",
        "batch_id": "int",
        "accepted": "boolean",
        "line_count": "bigint",
        "header_line_no": "int",
        "header": "array<string>",
    },
    keys=("file_name",),
)

QUARANTINE = quarantine_for(outlets.FILES, "outlet_rejected_lines")

# File names start with the delivery date, so later lines in this order supersede earlier ones.
_POSITION = ("file_name", "line_no")


@job
def load_outlet_files(source: str, warehouse: Warehouse) -> LoadRecord:
    """Load unprocessed outlet files from the source table of raw lines."""
    lines_df = read_checked(warehouse.spark, source, outlets.FILES)
    load = warehouse.begin(RECEIPTS.name)
    if load.exists(LOADED_FILES):
        # New file names sort close together, so a range filter lets scans skip most older files.
        file_names_df = lines_df.select("file_name").distinct()
        new_files_df = file_names_df.join(
            load.read(LOADED_FILES), "file_name", "left_anti"
        )
        min_name, max_name = new_files_df.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        lines_df = lines_df.filter(col("file_name").between(min_name, max_name))
    return load.publish(**apply_outlet_lines(load, lines_df))


def apply_outlet_lines(load: Load, lines_df: DataFrame) -> dict[str, int]:
    """Load the unprocessed files in ``lines_df``, keeping the latest valid line per receipt.

    Invalid lines and all lines from files with a rejected header are quarantined. The loaded
    files, quarantine and receipts tables are published together.

    Returns:
        Counts of inserted receipts, updated receipts and rejected lines, for the control table.
    """
    new_files_df = outlets.parse_file_headers(lines_df).join(
        load.read(LOADED_FILES), "file_name", "left_anti"
    )
    headers_df = load.append(
        LOADED_FILES, new_files_df.withColumn("batch_id", lit(load.batch_id))
    )
    return load_receipt_files(load, lines_df, headers_df, RECEIPTS, QUARANTINE)


def load_receipt_files(
    load: Load,
    lines_df: DataFrame,
    headers_df: DataFrame,
    receipts_table: Table,
    quarantine_table: Table,
) -> dict[str, int]:
    """Parse the files in ``headers_df``, upsert valid receipts and quarantine invalid lines."""
    is_valid = col("verdict") == OK
    records_df = outlets.parse_receipts(repartition_for_parsing(lines_df), headers_df)
    parsed_df = materialize(records_df.withColumn("line", when(~is_valid, col("line"))))
    rejected_df = parsed_df.filter(~is_valid).withColumnRenamed("verdict", "reason")
    upsert_result, rejected_count = run_concurrently(
        load.spark,
        lambda: _upsert_receipts(load, receipts_table, parsed_df.filter(is_valid)),
        lambda: load.append(quarantine_table, rejected_df).count(),
    )
    return upsert_result.counts | {"rejected": rejected_count}


def _upsert_receipts(load: Load, table: Table, valid_df: DataFrame) -> UpsertResult:
    latest_df = latest_per_key(valid_df, table.keys, _POSITION)
    joined_df = with_stored(load, table, latest_df, _POSITION, ids_from=valid_df)
    changes_df = joined_df.filter(is_newer(*_POSITION))
    keyed_df = SourceStarWriter(load, shop.NAME).with_key(
        changes_df, PRODUCTS, ids_from=valid_df
    )
    return apply_changes(load, table, keyed_df)


def add_csv_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts from all outlet files, with corrections applied."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    load_outlet_files(data_dir, warehouse)
    return warehouse.read(RECEIPTS)
