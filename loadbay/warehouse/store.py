"""Read warehouse tables and commit loads atomically.

Plain Parquet has no transactions, and Spark cannot overwrite a folder that it is reading. A load
therefore writes only to new folders, which become visible once its control record lists them::

    <location>/control/000000000007.json
    <location>/dw_orders/write=<id>/source_system=shop/order_month=2024-03-01/*.parquet
    <location>/dw_orders/outdated=<id>/source_system=shop/order_month=2024-02-01/*.parquet

Upserts are merge-on-read: they write only the changed rows, plus tombstones (``outdated``) with
the keys of the rows they replace. Write IDs increase over time, and reads exclude rows that have
a later tombstone. Compaction rewrites the data with the tombstones applied.

A load that fails before committing leaves only unreferenced folders and is safe to retry. Files
are never modified or deleted, so earlier versions stay readable.
"""

import inspect
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial, wraps
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from loadbay.files import Folder
from loadbay.operators.key_filter import split_by_bloom_filter
from loadbay.operators.reshape import union_by_name
from loadbay.operators.sizing import estimated_bytes, fits_broadcast
from loadbay.parallel import run_concurrently
from loadbay.scratch import scratch_path, temporary_work
from loadbay.sources.reader import read_table
from loadbay.tables import Table, literal_table, to_ddl
from loadbay.warehouse.control import ConcurrentLoadError, ControlTable, LoadRecord
from loadbay.warehouse.partitions import (
    INHERITED,
    OUTDATED,
    WHOLE_TABLE,
    WRITE,
    Partitions,
    folder_in_partitions,
    filter_folders_by_kind,
    id_of_folder,
    partition_of_folder,
    row_in_partitions,
    filter_by_partitions,
    with_partition_columns,
)

# Salting spreads a partition's new rows over up to this many tasks before AQE splits them further.
WRITE_SALTS = 8

# A target compacts the tables it appends to once in this many runs. This bounds the number of
# small folders, and therefore the size of a control record.
RUNS_PER_COMPACTION = 32
SMALL_FOLDER_BYTES = 128 * 1024 * 1024

# Maximum on-disk size of tombstones to broadcast. Kept low because they can be a hundred times
# larger in memory.
BROADCAST_KEY_BYTES = 1024 * 1024

logger = logging.getLogger(__name__)


class Warehouse:
    """A set of versioned tables stored at one location.

    Args:
        location: A folder accessible to all executors.
        inherited: The location of a legacy warehouse's tables, stored as ``<table>.parquet``.
            Each is read in place until it is adopted or compacted; the original is never
            modified. This location is persisted in the control table from the first load on.
    """

    def __init__(
        self, spark: SparkSession, location: str, inherited: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.control = ControlTable(spark, self.folder.location)
        self.inherited = inherited or self.control.latest().inherited

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read a table as of ``version`` (default: latest). A missing table reads as empty."""
        record = (
            self.control.latest() if version is None else self.control.record(version)
        )
        return self.scan(table, self.folders(table, record))

    def begin(self, target: str) -> "Load":
        """Start the next load of a target."""
        return Load(self, target)

    def inherits(self, table: Table) -> bool:
        """Return whether the table exists in the legacy warehouse."""
        if self.inherited is None:
            return False
        return Folder(self.spark, self.inherited).exists(f"{table.name}.parquet")

    def folders(self, table: Table, record: LoadRecord) -> list[str]:
        """Return the table's folders as of the given control record."""
        if table.name in record.folders:
            return record.folders[table.name]
        return [f"{table.name}/{INHERITED}"] if self.inherits(table) else []

    def scan(
        self, table: Table, folders: Sequence[str], partitions: Partitions = WHOLE_TABLE
    ) -> DataFrame:
        """Read the given table folders, restricted to ``partitions`` and with tombstones applied."""
        selected_folders = [
            folder for folder in folders if folder_in_partitions(folder, partitions)
        ]
        rows = self._read_folders(table, selected_folders, WRITE, list(table.columns))
        if filter_folders_by_kind(folders, INHERITED):
            legacy_df = filter_by_partitions(
                read_table(self.spark, self.inherited, table), table, partitions
            )
            rows = legacy_df.withColumn(WRITE, lit("")).unionByName(rows)
        if tombstone_folders := filter_folders_by_kind(selected_folders, OUTDATED):
            last_tombstone_id = max(map(id_of_folder, tombstone_folders))
            rows = _exclude_superseded_rows(
                rows,
                self.outdated_keys(table, selected_folders),
                table.keys,
                last_tombstone_id,
            )
        return rows.drop(WRITE)

    def outdated_keys(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the tombstone keys in the given folders, each with its write ID."""
        return self._read_folders(table, folders, OUTDATED, table.keys)

    def _read_folders(
        self,
        table: Table,
        folders: Sequence[str],
        kind: str,
        column_names: Sequence[str],
    ) -> DataFrame:
        columns = {name: table.columns[name] for name in column_names} | {
            kind: "string"
        }
        paths = [
            self.folder.path(folder) for folder in filter_folders_by_kind(folders, kind)
        ]
        if not paths:
            return literal_table(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns))
        rows = reader.option("basePath", self.folder.path(table.name)).parquet(*paths)
        # Spark reads empty-string partition values back as null.
        string_partition_columns = [
            name for name in table.partition_by if name in columns
        ]
        return rows.select(*columns).fillna("", subset=string_partition_columns)


class Load:
    """A transaction that atomically commits one run's writes to any number of tables.

    A load reads a snapshot of the warehouse taken when it began, plus its own writes. Different
    tables may be written from different threads.

    Attributes:
        previous: The target's latest record; its version is 0 if there is none.
        batch_id: This run's number.
        mark: The watermark to commit, initialized from the previous record.
        finished_files: Per source table, a checkpoint of the files already processed, initialized
            from the previous record.
        seen_version: The warehouse version of this load's snapshot.
    """

    def __init__(self, warehouse: Warehouse, target: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.target = target
        self._start = warehouse.control.latest()
        self.previous = self.latest_of(target)
        self.batch_id = self.previous.batch_id + 1
        self.mark = self.previous.loaded_through
        self.finished_files = dict(self.previous.finished_files)
        self.seen_version = self._start.version
        self._written: dict[str, list[str]] = {}
        self._relied_on: set[str] = set()
        self._write_numbers = count()

    def latest_of(self, target: str) -> LoadRecord:
        """Return the given target's latest record as of the start of this load."""
        return self.warehouse.control.record(self._start.last_versions.get(target, 0))

    def advance_mark(self, watermark: datetime | None) -> None:
        """Advance the watermark. An earlier value, or None from an empty delta, has no effect."""
        self.mark = max(filter(None, (self.mark, watermark)), default=None)

    def exists(self, table: Table) -> bool:
        """Return whether the table was ever written or exists in the legacy warehouse."""
        return (
            bool(self._folders(table))
            or table.name in self._start.folders | self._written
        )

    def changed_since_last_run(self, table: Table) -> bool:
        """Return whether the table was written between the target's previous run and this one."""
        previous_folders, current_folders = (
            self.warehouse.folders(table, record)
            for record in (self.previous, self._start)
        )
        return previous_folders != current_folders

    def read(self, table: Table, partitions: Partitions = WHOLE_TABLE) -> DataFrame:
        """Read the table, or only the given partitions without listing the others."""
        return self.warehouse.scan(table, self._folders(table), partitions)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them as read back from storage."""
        return self.warehouse.scan(table, self.patch(table, rows, None))

    def patch(
        self, table: Table, rows: DataFrame | None, tombstones_df: DataFrame | None
    ) -> list[str]:
        """Append ``rows`` and write tombstones for earlier rows, without modifying existing files.

        Args:
            tombstones_df: The keys of the rows to delete, each with its ``partition`` array.

        Returns:
            The new folders.
        """
        if self.batch_id and self.batch_id % RUNS_PER_COMPACTION == 0:
            self.compact(table)
        write = partial(self._write_folders, table, self._next_id())
        writes = []
        if rows is not None:
            partitioned_df = with_partition_columns(
                _rebalance_for_write(rows, table), table
            )
            writes.append(partial(write, WRITE, partitioned_df))
        if tombstones_df is not None:
            writes.append(
                partial(write, OUTDATED, _rebalance_keys(tombstones_df, table))
            )
        new_folders = [
            folder
            for folders in run_concurrently(self.spark, *writes)
            for folder in folders
        ]
        self._written[table.name] = self._folders(table) + new_folders
        return new_folders

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Partitions = WHOLE_TABLE,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite a table, or the given partitions, with ``rows``.

        Files in other partitions are unchanged. ``kept`` holds rows to retain from the overwritten
        partitions; they are already grouped by partition and are written without a shuffle.
        """
        output_df = _rebalance_for_write(rows, table)
        if kept is not None:
            output_df = output_df.unionByName(kept)
        retained_folders = [
            name
            for name in self._folders(table)
            if not folder_in_partitions(name, partitions)
        ]
        legacy_folders = filter_folders_by_kind(retained_folders, INHERITED)
        if (
            legacy_folders
            and not self.warehouse.scan(table, legacy_folders, partitions).isEmpty()
        ):
            legacy_df = self.warehouse.scan(
                table,
                legacy_folders + filter_folders_by_kind(retained_folders, OUTDATED),
            )
            output_df = output_df.unionByName(
                legacy_df.filter(~row_in_partitions(table, partitions))
            )
            retained_folders.remove(*legacy_folders)
        self._written[table.name] = retained_folders + self._write(table, output_df)

    def adopt(self, table: Table) -> None:
        """Copy a legacy table into this warehouse's partitioned layout, unless already migrated."""
        if filter_folders_by_kind(self._folders(table), INHERITED):
            self._written[table.name] = self._write(table, self.read(table))

    def compact(self, table: Table, small_bytes: int = SMALL_FOLDER_BYTES) -> int:
        """Rewrite the partitions that have tombstones, and merge small folders in the others.

        Returns:
            The number of folders that were merged.
        """
        folders = self._folders(table)
        stale_partitions = set(
            map(partition_of_folder, filter_folders_by_kind(folders, OUTDATED))
        )
        if stale_partitions and filter_folders_by_kind(folders, INHERITED):
            stale_partitions = WHOLE_TABLE
        stale_folders = [
            folder
            for folder in folders
            if folder_in_partitions(folder, stale_partitions)
        ]
        small_folders = [
            folder
            for folder in filter_folders_by_kind(folders, WRITE)
            if not folder_in_partitions(folder, stale_partitions)
            and self.warehouse.folder.size(folder) < small_bytes
        ]
        folder_counts = Counter(map(partition_of_folder, small_folders))
        small_folders = [
            folder
            for folder in small_folders
            if folder_counts[partition_of_folder(folder)] > 1
        ]
        if merged_folders := {*stale_folders, *small_folders}:
            compacted_df = with_partition_columns(
                self.warehouse.scan(table, small_folders), table
            )
            compacted_df = compacted_df.hint("rebalance", *table.partition_by).select(
                *table.columns
            )
            new_folders = self._write(
                table,
                self.warehouse.scan(table, stale_folders).unionByName(compacted_df),
            )
            self._written[table.name] = [
                name for name in folders if name not in merged_folders
            ] + new_folders
        return len(merged_folders)

    def publish(
        self,
        action: str = "load",
        loaded_rows: int | None = None,
        stored_rows: int | None = None,
        **details: int,
    ) -> LoadRecord:
        """Commit the load to the control table, making its writes and watermark visible.

        Raises:
            ConcurrentLoadError: If another load has committed to this target, or changed a table
                that this load read or wrote, since this load began.
        """
        while True:
            current = self.warehouse.control.latest()
            self._check_not_overtaken(current)
            version = current.version + 1
            record = LoadRecord(
                version=version,
                target=self.target,
                batch_id=self.batch_id,
                action=action,
                loaded_through=self.mark,
                loaded_rows=loaded_rows,
                stored_rows=stored_rows,
                details=details,
                written_tables=sorted(self._written),
                recorded_at=datetime.now(UTC).replace(tzinfo=None),
                inherited=self.warehouse.inherited or current.inherited,
                finished_files=self.finished_files,
                folders=current.folders | self._written,
                last_versions=current.last_versions | {self.target: version},
            )
            if self.warehouse.control.add(record):
                logger.info("%s", record)
                return record

    def _check_not_overtaken(self, current: LoadRecord) -> None:
        if current.last_versions.get(self.target, 0) != self.previous.version:
            raise ConcurrentLoadError(f"Another load of {self.target} finished first")
        for name in self._relied_on:
            if current.folders.get(name) != self._start.folders.get(name):
                raise ConcurrentLoadError(
                    f"Another load changed {name} in the meantime"
                )

    def _folders(self, table: Table) -> list[str]:
        self._relied_on.add(table.name)
        if table.name in self._written:
            return self._written[table.name]
        return self.warehouse.folders(table, self._start)

    def _next_id(self) -> str:
        """Generate a write ID that sorts after every write visible to this load."""
        return f"v{self.seen_version:012d}-{next(self._write_numbers):04d}-{uuid.uuid4().hex}"

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        partitioned_df = with_partition_columns(rows, table)
        return self._write_folders(table, self._next_id(), WRITE, partitioned_df)

    def _write_folders(
        self, table: Table, write_id: str, kind: str, rows: DataFrame
    ) -> list[str]:
        folder = f"{table.name}/{kind}={write_id}"
        logger.info("Run %d of %s writes %s", self.batch_id, self.target, folder)
        writer = rows.write.partitionBy(*table.partition_by)
        writer.parquet(
            self.warehouse.folder.path(folder), compression=table.compression
        )
        return self.warehouse.folder.glob(folder + "/*=*" * len(table.partition_by))


def job(function: Callable) -> Callable:
    """Decorate a job so that its temporary data is cleaned up when it finishes.

    The function must take a ``warehouse`` argument and must not return a DataFrame.
    """
    signature = inspect.signature(function)

    @wraps(function)
    def wrapper(*args, **kwargs):
        with temporary_work(
            signature.bind(*args, **kwargs).arguments["warehouse"].spark
        ):
            return function(*args, **kwargs)

    return wrapper


def trial_warehouse(spark: SparkSession, inherited: str | None = None) -> Warehouse:
    """Create a temporary warehouse in the shared scratch folder for dry runs."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), inherited)


def read_stored(
    spark: SparkSession, data_dir: str, table: Table, warehouse: Warehouse | None
) -> DataFrame:
    """Read a table from ``warehouse``, or from ``data_dir`` if no warehouse is given."""
    return warehouse.read(table) if warehouse else read_table(spark, data_dir, table)


def _exclude_superseded_rows(
    rows: DataFrame,
    tombstones_df: DataFrame,
    keys: Sequence[str],
    last_tombstone_id: str,
) -> DataFrame:
    """Drop rows whose key has a tombstone from a later write.

    If the tombstones are too large to broadcast, two sets of rows still avoid the shuffle: those
    written at or after ``last_tombstone_id``, the latest write with tombstones, and those ruled
    out by a Bloom filter on the tombstone keys.
    """
    key_conditions = [f"`{key}` <=> `_outdated_{key}`" for key in keys]
    is_superseded = expr(" AND ".join([*key_conditions, f"`{WRITE}` < `{OUTDATED}`"]))
    renamed_df = tombstones_df.withColumnsRenamed(
        {key: f"_outdated_{key}" for key in keys}
    )
    if (
        fits_broadcast(tombstones_df)
        and estimated_bytes(tombstones_df) <= BROADCAST_KEY_BYTES
    ):
        return rows.join(renamed_df, is_superseded, "left_anti")
    is_earlier_write = col(WRITE) < last_tombstone_id
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows.filter(is_earlier_write), tombstones_df, keys
    )
    retained_df = candidates_df.join(
        renamed_df.hint("merge"), is_superseded, "left_anti"
    )
    return union_by_name([retained_df, unmatched_df, rows.filter(~is_earlier_write)])


def _rebalance_for_write(rows: DataFrame, table: Table) -> DataFrame:
    """Select and type-check the table's columns; rebalance for few, well-sized files per partition.

    Unlike ``repartition``, a rebalance splits a large partition over as many tasks as it needs.
    """
    rows = rows.select(*table.columns)
    mismatched_types = {
        name: dtype for name, dtype in rows.dtypes if dtype != table.columns[name]
    }
    if mismatched_types:
        raise TypeError(
            f"Rows for {table.name} differ from its declared types: {mismatched_types}"
        )
    if not table.partition_by:
        return rows
    salt = pmod(xxhash64(*(table.keys or table.columns)), WRITE_SALTS)
    salted_df = with_partition_columns(rows, table).withColumn("_salt", salt)
    return salted_df.hint("rebalance", *table.partition_by, "_salt").select(
        *table.columns
    )


def _rebalance_keys(tombstones_df: DataFrame, table: Table) -> DataFrame:
    partition_values = {
        name: col("partition")[index] for index, name in enumerate(table.partition_by)
    }
    keys_df = (
        tombstones_df.select(*table.keys, "partition")
        .withColumns(partition_values)
        .drop("partition")
    )
    return keys_df.hint("rebalance", *table.partition_by)
