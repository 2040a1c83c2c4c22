"""Maintenance jobs that change a table's storage layout without changing its data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, flatten, lit, map_values

from loadbay.tables import Table
from loadbay.warehouse.control import LoadRecord
from loadbay.warehouse.partitions import INHERITED
from loadbay.warehouse.store import SMALL_FOLDER_BYTES, Warehouse


def adopt_table(warehouse: Warehouse, table: Table) -> LoadRecord:
    """Copy a legacy table into the partitioned layout so that loads can prune partitions."""
    load = warehouse.begin(_target(table))
    load.adopt(table)
    return load.publish(action="adoption")


def compact_table(
    warehouse: Warehouse, table: Table, small_bytes: int = SMALL_FOLDER_BYTES
) -> LoadRecord:
    """Drop a table's superseded rows and merge the small folders left by frequent loads."""
    load = warehouse.begin(_target(table))
    return load.publish(
        action="compaction", merged_folders=load.compact(table, small_bytes)
    )


def expired_folders(warehouse: Warehouse, version: int) -> DataFrame:
    """Return the folders referenced only before ``version``, with the last_version that used each.

    An operator can delete them once those versions have no more readers. Each path ends in a
    slash so that it cannot match another folder when used as a prefix.
    """
    if version > warehouse.control.latest().version:
        raise ValueError(f"The warehouse has no version {version}")
    folder = explode(flatten(map_values("folders")))
    path = concat(lit(warehouse.folder.path("")), "folder", lit("/"))
    return (
        warehouse.control.read()
        .select("version", folder.alias("folder"))
        .filter(~col("folder").endswith(f"/{INHERITED}"))
        .groupBy(path.alias("folder"))
        .agg(F.max("version").alias("last_version"))
        .filter(col("last_version") < version)
    )


def _target(table: Table) -> str:
    return f"maintenance.{table.name}"
