"""Compute table changes by comparing the folders referenced by two versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, first, isnotnull, isnull, struct, when

from loadbay.operators.changes import differing_columns
from loadbay.operators.key_filter import filter_by_keys
from loadbay.operators.reshape import union_by_name
from loadbay.tables import Table
from loadbay.warehouse.partitions import (
    INHERITED,
    OUTDATED,
    WRITE,
    Partition,
    filter_folders_by_kind,
    partition_of_folder,
)
from loadbay.warehouse.store import Warehouse


def rewritten_partitions(
    warehouse: Warehouse, table: Table, old: int, new: int
) -> set[Partition]:
    """Return the partitions whose files differ between two versions."""
    before, after = _folders(warehouse, table, old, new)
    return set(map(partition_of_folder, before ^ after))


def diff_versions(
    warehouse: Warehouse, table: Table, old: int, new: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows removed from the old version and the rows added in the new version.

    Folders shared by both versions contribute only rows whose key was marked as outdated. A row
    that was only moved by compaction appears in both results.
    """
    before, after = _folders(warehouse, table, old, new)

    def get_scan_folders(folders: set[str], version_folders: set[str]) -> list[str]:
        data_folders = filter_folders_by_kind(folders, WRITE, INHERITED)
        return (
            sorted(data_folders + filter_folders_by_kind(version_folders, OUTDATED))
            if data_folders
            else []
        )

    removed_df = warehouse.scan(table, get_scan_folders(before - after, before))
    if outdated_key_folders := filter_folders_by_kind(after - before, OUTDATED):
        partitions = set(map(partition_of_folder, outdated_key_folders))
        shared_df = warehouse.scan(
            table, get_scan_folders(before & after, before), partitions
        )
        keys_df = warehouse.outdated_keys(table, outdated_key_folders).select(
            *table.keys
        )
        removed_df = removed_df.unionByName(
            filter_by_keys(shared_df, keys_df, table.keys)
        )
    return removed_df, warehouse.scan(table, get_scan_folders(after - before, after))


def changed_rows(warehouse: Warehouse, table: Table, old: int, new: int) -> DataFrame:
    """Return the rows that differ between two versions, comparing only rows written by loads.

    Returns:
        The table's columns with their new values (old values for deleted rows); change_type, which
        is 'insert', 'update' or 'delete'; and, for updates, changed_columns.

    Raises:
        ValueError: If the table has no key columns, or ``old`` is later than ``new``.
    """
    if not table.keys:
        raise ValueError(f"{table.name} has no keys")
    if old > new:
        raise ValueError(f"Version {old} is later than version {new}")
    value_columns = [name for name in table.columns if name not in table.keys]
    value_struct = struct(*value_columns)
    dfs_by_side = dict(
        zip(("stored", "source"), diff_versions(warehouse, table, old, new))
    )
    change_type = (
        when(isnull("stored"), "insert")
        .when(isnull("source"), "delete")
        .when(isnotnull("changed_columns"), "update")
    )
    return (
        union_by_name(
            df.select(*table.keys, value_struct.alias(side))
            for side, df in dfs_by_side.items()
        )
        .groupBy(*table.keys)
        .agg(*(first(side, ignorenulls=True).alias(side) for side in dfs_by_side))
        .withColumn("changed_columns", differing_columns(value_columns))
        .withColumns({"change_type": change_type, "row": coalesce("source", "stored")})
        .filter(isnotnull("change_type"))
        .select(*table.keys, "row.*", "change_type", "changed_columns")
    )


def _folders(warehouse: Warehouse, table: Table, *versions: int) -> list[set[str]]:
    return [
        set(warehouse.folders(table, warehouse.control.record(version)))
        for version in versions
    ]
