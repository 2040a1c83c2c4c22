"""Partitioning schemes, and partition identifiers for matching rows to folders.

A partition is identified by a tuple of its partition values as strings, such as
``("shop", "2024-03-01")``. A shorter tuple matches all partitions with that prefix.
"""

from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, expr, lit

from loadbay.tables import Table

Partition = tuple[str, ...]
Partitions = Collection[Partition]

WHOLE_TABLE: Partitions = ((),)

# Folder kinds: data rows, tombstones (the keys of superseded rows), and a placeholder for the
# legacy table's files.
WRITE = "write"
OUTDATED = "outdated"
INHERITED = "inherited"

ID_BLOCK_BITS = 20
ID_BLOCK_COUNT = 256

# Spark's folder name for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SEPARATOR = "\x1f"


def by_month(name: str, column: str) -> dict[str, str]:
    """Partition by the month of a date or timestamp. Suits tables whose old rows rarely change."""
    return {name: f"trunc(CAST({column} AS date), 'month')"}


def by_id_block(column: str) -> dict[str, str]:
    """Assign blocks of about a million consecutive IDs round-robin to 256 partitions.

    New IDs fall into few partitions, and the partition count is bounded for any ID range.
    """
    block = f"shiftright(coalesce({column}, 0), {ID_BLOCK_BITS})"
    return {"id_block": f"pmod({block}, {ID_BLOCK_COUNT})"}


def with_partition_columns(df: DataFrame, table: Table) -> DataFrame:
    """Derive the table's partition columns."""
    return df.withColumns({name: expr(sql) for name, sql in table.partition_by.items()})


def partition_of_row(table: Table) -> Column:
    """Return a row's partition values as an array column."""
    return array(*_partition_values_as_strings(table)).cast("array<string>")


def filter_folders_by_kind(folders: Iterable[str], *kinds: str) -> list[str]:
    """Return the folders that match any of the given kinds."""
    return [
        folder for folder in folders if folder.split("/")[1].partition("=")[0] in kinds
    ]


def id_of_folder(folder: str) -> str:
    """Parse the write ID from ``<table>/<kind>=<id>/...``."""
    return folder.split("/")[1].partition("=")[2]


def partition_of_folder(folder: str) -> Partition:
    """Parse the partition values from ``<table>/<kind>=<id>/<column>=<value>/...``."""
    values = (unquote(part.partition("=")[2]) for part in folder.split("/")[2:])
    return tuple("" if value == _NULL_PARTITION_VALUE else value for value in values)


def folder_in_partitions(folder: str, partitions: Partitions) -> bool:
    """Return whether a folder belongs to any of the given partitions."""
    partition = partition_of_folder(folder)
    return any(partition[:length] in partitions for length in range(len(partition) + 1))


def row_in_partitions(table: Table, partitions: Partitions) -> Column:
    """Build a predicate that matches rows in any of the given partitions."""
    values = _partition_values_as_strings(table)
    condition = lit(False)
    for length in {len(partition) for partition in partitions}:
        prefixes = [
            _SEPARATOR.join(partition)
            for partition in partitions
            if len(partition) == length
        ]
        condition |= concat_ws(_SEPARATOR, *values[:length]).isin(prefixes)
    return condition


def filter_by_partitions(
    df: DataFrame, table: Table, partitions: Partitions
) -> DataFrame:
    """Filter rows read from unpartitioned files to the given partitions."""
    if () in partitions:
        return df
    first_column = next(iter(table.partition_by), None)
    if table.columns.get(first_column) == "string":
        # Unlike the full predicate, this filter can be pushed down to the file scan.
        df = df.filter(
            col(first_column).isin({partition[0] for partition in partitions})
        )
    return df.filter(row_in_partitions(table, partitions))


def _partition_values_as_strings(table: Table) -> list[Column]:
    return [expr(f"coalesce(string({sql}), '')") for sql in table.partition_by.values()]
