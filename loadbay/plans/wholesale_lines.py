"""Load the wholesale system's order lines using only a declarative source config."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from loadbay.increments.declared import (
    SourceConfig,
    ReferenceTable,
    load_declared,
    write_source_increment,
)
from loadbay.operators.validation import Rules
from loadbay.sources import wholesale
from loadbay.tables import Table, quarantine_for
from loadbay.warehouse import Warehouse, trial_warehouse
from loadbay.warehouse.partitions import by_id_block

CURRENT_LINES = Table(
    "wholesale_lines",
    {
        "source_system": "string",
        "order_id": "bigint",
        "line_no": "int",
        "customer_id": "bigint",
        "part_id": "bigint",
        "quantity": "double",
        "amount": "double",
        "shipped_at": "timestamp_ntz",
        "first_run": "int",
        "last_run": "int",
    },
    keys=("line_no", "order_id"),
    partition_by=by_id_block("order_id"),
    compression="zstd",
)

QUARANTINE = quarantine_for(wholesale.LINES, "wholesale_rejected_lines")


def line_rules() -> Rules:
    """Return the validation rules an order line must pass to be loaded."""
    return {
        "no_line_no": isnotnull("l_linenumber"),
        "no_ship_date": isnotnull("l_shipdate"),
        "bad_quantity": expr("l_quantity > 0 AND l_quantity < double('Infinity')"),
        "unknown_order": isnotnull("o_orderkey"),
    }


def conform_lines(lines: DataFrame) -> DataFrame:
    """Map order lines and their order's customer to the warehouse schema."""
    return lines.selectExpr(
        "'wholesale' AS source_system",
        "l_orderkey AS order_id",
        "l_linenumber AS line_no",
        "o_custkey AS customer_id",
        "l_partkey AS part_id",
        "l_quantity AS quantity",
        "l_extendedprice AS amount",
        "l_shipdate AS shipped_at",
    )


WHOLESALE_LINES = SourceConfig(
    log=wholesale.LINES,
    references=[
        ReferenceTable(
            wholesale.ORDERS,
            on={"l_orderkey": "o_orderkey"},
            columns=("o_orderkey", "o_custkey"),
        )
    ],
    rules=line_rules,
    mapping=conform_lines,
    target=CURRENT_LINES,
    version=("shipped_at", "part_id", "quantity", "amount"),
    quarantine=QUARANTINE,
)


def load_declared_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines in three runs and return them with their insert and last-update run IDs.

    The second run simulates a failure after writing its data but before committing. The warehouse
    is then reopened and the run is retried.
    """
    first_cutoff = datetime(1998, 1, 1)
    second_cutoff = datetime(2000, 1, 1)
    warehouse = trial_warehouse(spark)
    load_declared(WHOLESALE_LINES, data_dir, warehouse, first_cutoff)
    write_source_increment(
        WHOLESALE_LINES, data_dir, warehouse.begin(WHOLESALE_LINES.name), second_cutoff
    )

    reopened_warehouse = Warehouse(spark, warehouse.folder.location)
    for until in (second_cutoff, None):
        load_declared(WHOLESALE_LINES, data_dir, reopened_warehouse, until)
    return reopened_warehouse.read(CURRENT_LINES)
