"""Table definitions and helpers for building small DataFrames from literals."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from loadbay.functions.arrays import array_literal


@dataclass(frozen=True)
class Table:
    """A source or warehouse table.

    Attributes:
        name: The table name, also used as its directory name.
        columns: Column names and their Spark SQL types, in order.
        keys: The primary key columns, if any.
        partition_by: Warehouse partition columns, mapped to the SQL expressions that derive
            them. String partition columns must not be null.
        optional: Columns that may be missing from a source file and are then read as null.
        compression: The Parquet compression codec for writes. Defaults to the session's codec.
    """

    name: str
    columns: Mapping[str, str]
    keys: Sequence[str] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict)
    optional: Sequence[str] = ()
    compression: str | None = field(default=None, kw_only=True)

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return to_ddl(self.columns)


@dataclass(frozen=True, kw_only=True)
class Log(Table):
    """An append-only source table.

    Attributes:
        arrival: The timestamp column that records when an entry first became available.
        row_id: The column that identifies an entry, if any. A redelivered entry is an exact
            duplicate.
    """

    arrival: str
    row_id: str | None = None


def quarantine_for(source_table: Table, name: str) -> Table:
    """Define a quarantine table with all raw source columns and the rejection reason."""
    return Table(name, {**source_table.columns, "reason": "string"})


def journal_for(log: Log, name: str) -> Table:
    """Define a table of raw log entries, each with the ID of the batch that first ingested it."""
    return Table(name, {**log.columns, "batch_id": "int"}, keys=(log.row_id,))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Unlike ``createDataFrame`` on a list, this embeds the rows in the query plan: reading them needs
    no Python worker, and the optimizer knows that the DataFrame is small or empty.
    """
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    records_array = array_literal(records, f"struct<{to_ddl(columns)}>")
    df = spark.range(1, numPartitions=1).select(inline(records_array))
    return df if records else df.limit(0)
