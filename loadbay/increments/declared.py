"""Generic, config-driven incremental load for any source."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadbay.increments.logs import append_new_entries, read_increment
from loadbay.operators.key_filter import filter_by_keys
from loadbay.operators.lookup import lookup
from loadbay.operators.sizing import fits_broadcast
from loadbay.operators.validation import OK, Rules, verdict
from loadbay.parallel import run_concurrently
from loadbay.scratch import materialize
from loadbay.sources.reader import read_checked
from loadbay.tables import Log, Table
from loadbay.warehouse import Load, LoadRecord, Warehouse, job
from loadbay.warehouse.merge import upsert_versions
from loadbay.warehouse.star import SourceStarWriter

# Pre-filtering a reference table only pays off if it has at least this many rows per incoming row.
MIN_ROWS_PER_ARRIVAL = 4


@dataclass(frozen=True)
class ReferenceTable:
    """A source lookup table, with no watermark, used to enrich each incoming row.

    ``on`` maps the incoming row's columns to the table's key columns. Unmatched rows get nulls.
    ``columns`` optionally limits the lookup to the columns that the load needs.
    """

    table: Table
    on: Mapping[str, str]
    columns: Sequence[str] = ()


@dataclass(frozen=True, kw_only=True)
class SourceConfig:
    """Source-specific configuration for an incremental load.

    Attributes:
        log: The source table. Its ``arrival`` column is the watermark column.
        references: Lookup tables needed by the rules and the mapping.
        rules: Returns the row validation rules.
        mapping: Maps valid rows one-to-one to the target schema.
        target: The table to upsert into, with its keys.
        source_system: The source's name, if the target is part of the star schema. The load then
            adds this name and the surrogate keys, which facts resolve by customer_id and sku.
        version: The target columns that order the versions of a key; nulls sort first.
        quarantine: The table for invalid rows, with the log's columns and the rejection reason.
        gate: Optional quality gate. Receives the batch with a ``reason`` column ('ok' if valid) and
            returns the rows that pass. It holds the rest in its own tables, published with the run.
    """

    log: Log
    references: Sequence[ReferenceTable] = ()
    rules: Callable[[], Rules]
    mapping: Callable[[DataFrame], DataFrame]
    target: Table
    source_system: str | None = None
    version: Sequence[str]
    quarantine: Table
    gate: Callable[[Load, DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        """The name under which the load's runs and watermark are recorded."""
        return ".".join(filter(None, (self.source_system, self.target.name)))


@job
def load_declared(
    declaration: SourceConfig,
    source: str,
    warehouse: Warehouse,
    until: datetime | None = None,
) -> LoadRecord:
    """Load source rows that arrived since the last run; the first run loads the full history.

    All schemas are validated before the first write. ``until`` is an exclusive upper bound on
    arrival time, for backfilling a long history in batches. An interrupted run is safe to retry.
    """
    load = warehouse.begin(declaration.name)
    return load.publish(**write_source_increment(declaration, source, load, until))


def write_source_increment(
    declaration: SourceConfig, source: str, load: Load, until: datetime | None
) -> dict[str, int]:
    """Write one run's data without publishing it, and return its row counts."""
    log = declaration.log
    batch_df = read_increment(load, source, log, until)
    for reference in declaration.references:
        lookup_df = read_checked(load.spark, source, reference.table)
        batch_df = _join_reference(
            batch_df, lookup_df, reference, declaration.target.compression
        )
    validated_df = batch_df.withColumn("reason", verdict(declaration.rules()))
    if declaration.gate:
        validated_df = declaration.gate(load, validated_df)
    is_valid = col("reason") == OK
    mapped_df = declaration.mapping(validated_df.filter(is_valid).drop("reason"))
    rejected_df = validated_df.filter(~is_valid).select(*log.columns, "reason")
    upsert = partial(upsert_versions, load)
    if declaration.source_system:
        upsert = SourceStarWriter(load, declaration.source_system).upsert_versions
    upsert_result, rejected_count = run_concurrently(
        load.spark,
        lambda: upsert(declaration.target, mapped_df, declaration.version),
        lambda: append_new_entries(
            load, log, declaration.quarantine, rejected_df
        ).count(),
    )
    return upsert_result.counts | {"rejected": rejected_count}


def _join_reference(
    rows: DataFrame,
    table: DataFrame,
    reference: ReferenceTable,
    compression: str | None,
) -> DataFrame:
    """Join a reference table. For small batches, pre-filter it by key to reduce the shuffle."""
    join_keys = list(reference.on)
    table = table.withColumns({alias: col(key) for alias, key in reference.on.items()})
    if reference.columns:
        table = table.select(*dict.fromkeys([*reference.columns, *join_keys]))
    if fits_broadcast(table):
        return lookup(rows, table, join_keys)
    if rows.count() * MIN_ROWS_PER_ARRIVAL <= table.count():
        batch_keys_df = materialize(rows.select(*join_keys).distinct())
        table = materialize(filter_by_keys(table, batch_keys_df, join_keys))
    return materialize(lookup(rows, table, join_keys), compression)
