"""Upserts that write only the changed rows, regardless of how many partitions they span.

An upsert is split into three steps so that each job can supply its own merge condition::

    joined_df = with_stored(load, table, incoming_df, ["updated_at"])
    changes_df = joined_df.where(is_newer("updated_at"))
    result = apply_changes(load, table, changes_df)
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loadbay.operators.groups import latest_per_key
from loadbay.operators.lookup import semi_join_null_safe
from loadbay.operators.sizing import fits_broadcast
from loadbay.scratch import materialize
from loadbay.tables import Table
from loadbay.warehouse.partitions import WHOLE_TABLE, Partitions, partition_of_row
from loadbay.warehouse.store import Load


@dataclass(frozen=True)
class UpsertResult:
    """The changed rows, affected partitions and row counts of an upsert.

    Attributes:
        changes: The written rows, each with its previous values in ``stored``.
        partitions: The partitions that gained or lost rows.
        inserted: The number of new keys.
        updated: The number of replaced rows.
    """

    changes: DataFrame
    partitions: Partitions
    inserted: int
    updated: int

    @property
    def counts(self) -> dict[str, int]:
        """The row counts to record in the control table."""
        loaded = self.inserted + self.updated
        return {
            "loaded_rows": loaded,
            "inserted": self.inserted,
            "updated": self.updated,
        }

    @property
    def replaced(self) -> DataFrame:
        """The ``stored`` values of the rows that were replaced."""
        return self.changes.filter(isnotnull("stored")).select("stored.*")


def with_stored(
    load: Load,
    table: Table,
    incoming_df: DataFrame,
    columns: Sequence[str],
    partitions: Partitions = WHOLE_TABLE,
    ids_from: DataFrame | None = None,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add a ``stored`` struct with ``columns`` of the matching stored row, or null for a new key.

    ``incoming_df`` must be unique on the table's keys, which must not be null, so the join has no
    hot key. Only the keys and ``columns`` are read, and only from ``partitions``.

    Args:
        ids_from: A cheap-to-compute DataFrame with all incoming values of the last key column.
            A large table is filtered to their range, which skips files containing only old IDs.
        tie_breakers: The subset of ``columns`` used only to break ties on the first column, whose
            incoming values must then also be in ``ids_from``. To shuffle less of a large table,
            they are set to null on stored rows that are older than every incoming row.
    """
    keys = list(table.keys)
    stored_df = with_self_as_stored(
        load.read(table, partitions), table, columns
    ).select(*keys, "stored")
    if fits_broadcast(stored_df):
        return incoming_df.join(stored_df, keys, "left")

    id_column = keys[-1]
    id_source_df = incoming_df if ids_from is None else ids_from
    ids_df = id_source_df.select(id_column)
    if ids_from is not None:
        min_id, max_id = ids_df.agg(F.min(id_column), F.max(id_column)).first()
        stored_df = stored_df.filter(col(id_column).between(min_id, max_id))
    if fits_broadcast(ids_df):
        # Pre-filter: a left join cannot broadcast its left side and would shuffle every stored key.
        stored_df = stored_df.join(broadcast(ids_df.distinct()), id_column, "left_semi")
    if tie_breakers:
        stored_df = _prune_tie_breakers(
            stored_df, id_source_df, columns[0], tie_breakers
        )
    return incoming_df.join(stored_df, keys, "left")


def with_self_as_stored(
    rows: DataFrame, table: Table, columns: Sequence[str] = ()
) -> DataFrame:
    """Add the ``stored`` struct to the table's own rows so they can be updated without a join."""
    return rows.withColumn(
        "stored", struct(*columns, partition_of_row(table).alias("partition"))
    )


def is_newer(*version: str) -> Column:
    """Match rows from :func:`with_stored` that have a new key or a strictly greater version."""
    stored_version = struct(*(f"stored.{name}" for name in version))
    return isnull("stored") | (struct(*version) > stored_version)


def is_different(*columns: str) -> Column:
    """Match rows from :func:`with_stored` that have a new key or a changed column (null-safe)."""
    stored_values = struct(*(f"stored.{name}" for name in columns))
    return isnull("stored") | (struct(*columns) != stored_values)


def apply_changes(load: Load, table: Table, changes_df: DataFrame) -> UpsertResult:
    """Upsert rows from :func:`with_stored`, inserting new keys and replacing existing rows.

    A row whose partition changes is removed from the old one. Empty input writes no data.
    """
    if not load.exists(table):
        written_df = load.append(table, changes_df)
        null_struct = lit(None).cast(changes_df.schema["stored"].dataType)
        return UpsertResult(
            written_df.withColumn("stored", null_struct),
            WHOLE_TABLE,
            written_df.count(),
            0,
        )

    changes_df = materialize(
        changes_df.select(*table.columns, "stored"), table.compression
    )
    is_update = isnotnull("stored.partition")
    count, updated, new_partitions, old_partitions = changes_df.agg(
        F.count("*"),
        count_if(is_update),
        collect_set(partition_of_row(table)),
        collect_set("stored.partition"),
    ).first()
    if count:
        tombstones_df = changes_df.filter(is_update).select(
            *table.keys, "stored.partition"
        )
        load.patch(table, changes_df, tombstones_df if updated else None)
    return UpsertResult(
        changes_df,
        set(map(tuple, new_partitions + old_partitions)),
        count - updated,
        updated,
    )


def upsert_versions(
    load: Load,
    table: Table,
    rows: DataFrame,
    version: Sequence[str],
    reported: Sequence[str] = (),
    partitions: Partitions = WHOLE_TABLE,
) -> UpsertResult:
    """Upsert the latest ``version`` of each key, ignoring late or replayed older versions.

    If the table has first_run and last_run columns, they record the runs that inserted the key
    and last wrote its row. The result also includes the ``reported`` columns of each replaced row.
    """
    run_id = lit(load.batch_id)
    has_first_run = "first_run" in table.columns
    stored_columns = [*version, *reported, *["first_run"] * has_first_run]
    first_run = coalesce("stored.first_run", run_id) if has_first_run else run_id
    latest_df = latest_per_key(rows, table.keys, version)
    changes_df = (
        with_stored(
            load,
            table,
            latest_df,
            stored_columns,
            partitions,
            ids_from=rows,
            tie_breakers=version[1:],
        )
        .filter(is_newer(*version))
        .withColumns({"first_run": first_run, "last_run": run_id})
    )
    return apply_changes(load, table, changes_df)


def replace_rows(
    load: Load, table: Table, stored_df: DataFrame, rows: DataFrame | None
) -> None:
    """Delete the existing rows in ``stored_df`` from the table and insert ``rows``, if given."""
    tombstones_df = stored_df.select(
        *table.keys, partition_of_row(table).alias("partition")
    )
    load.patch(table, rows, tombstones_df if load.exists(table) else None)


def replace_groups(
    load: Load,
    table: Table,
    groups_df: DataFrame,
    rows: DataFrame,
    partitions: Partitions = WHOLE_TABLE,
) -> None:
    """Replace the stored rows that match ``groups_df`` with ``rows``.

    All matching rows must be within ``partitions``. A group with no new rows is deleted.
    """
    replace_rows(
        load, table, semi_join_null_safe(load.read(table, partitions), groups_df), rows
    )


def _prune_tie_breakers(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    version_column: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    stored = col("stored")
    may_tie = ~(
        stored[version_column] < incoming_df.agg(F.min(version_column)).scalar()
    ).eqNullSafe(True)
    pruned = stored
    for name in tie_breakers:
        pruned = pruned.withField(name, when(may_tie, stored[name]))
    return stored_df.withColumn("stored", pruned)
