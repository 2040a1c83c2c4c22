"""Read source tables with their declared schemas.

A location is a directory in which each table is a Parquet file, or a directory of Parquet files,
named ``<table>.parquet``.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from loadbay.parallel import run_concurrently
from loadbay.tables import Table, literal_table, to_ddl

# Sentinel value for each type, chosen to be unlikely in real data.
_SENTINEL_VALUES = {
    "string": "\U0010fffd",
    "binary": "\U0010fffd",
    "smallint": "-32767",
    "int": "-2147483647",
    "bigint": "-9223372036854775807",
    "float": "-3.3e38",
    "double": "-1.7e308",
    "date": "9876-05-04",
    "timestamp": "9876-05-04",
    "timestamp_ntz": "9876-05-04",
}


class SchemaMismatchError(Exception):
    """Raised when a declared column is missing from a source or has a different type."""


class ColumnCheck(NamedTuple):
    """Result of comparing one source column with the expected schema."""

    column_name: str
    expected_type: str | None
    actual_type: str | None

    @property
    def status(self) -> str:
        """One of 'ok', 'missing', 'extra' or 'type_differs'."""
        if self.actual_type is None:
            return "missing"
        if self.expected_type is None:
            return "extra"
        return "ok" if self.expected_type == self.actual_type else "type_differs"


def table_path(location: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{location.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, regardless of each file's own schema.

    Columns match by name, regardless of case and position. Declared columns missing from a file
    are read as null, and undeclared columns are ignored.
    """
    return spark.read.schema(table.schema).parquet(table_path(location, table))


def read_checked(
    spark: SparkSession, location: str, table: Table, files: Sequence[str] | None = None
) -> DataFrame:
    """Validate each file's schema, then read the table as :func:`read_table` does.

    Without validation, a renamed column would load as nulls and a type change would fail a load
    partway through. Extra columns are allowed. ``files`` restricts both the validation and the
    read to the given paths.

    Raises:
        SchemaMismatchError: If a file is missing a required column or has a type mismatch.
    """
    if files is not None and not files:
        return literal_table(spark, table.columns)
    paths = (
        [table_path(location, table)]
        if files is None
        else list(map(_escape_glob, files))
    )
    _check_footers(spark, paths, table, table.name)
    df = spark.read.schema(table.schema).parquet(*paths)
    if len(files or df.inputFiles()) > 1:
        for (uri,) in _find_suspect_files(spark, paths, table).toLocalIterator():
            _check_footers(spark, [_escape_glob(unquote(uri))], table, unquote(uri))
    return df


def read_all_checked(
    spark: SparkSession, location: str, tables: Sequence[Table]
) -> list[DataFrame]:
    """Run :func:`read_checked` concurrently on a load's input tables, before its first write."""
    return run_concurrently(
        spark, *(partial(read_checked, spark, location, table) for table in tables)
    )


def compare_schema(
    spark: SparkSession, paths: Sequence[str], expected_columns: Mapping[str, str]
) -> list[ColumnCheck]:
    """Compare the merged schema of the files at ``paths`` with ``expected_columns``.

    Reads every file footer but no data; Spark raises an error if the schemas cannot be merged.
    Names are compared in lower case, and nullability is ignored.
    """
    expected = _types_by_name(StructType.fromDDL(to_ddl(expected_columns)))
    actual = _types_by_name(
        spark.read.option("mergeSchema", True).parquet(*paths).schema
    )
    return [
        ColumnCheck(name, expected.get(name), actual.get(name))
        for name in expected | actual
    ]


def _check_footers(
    spark: SparkSession, paths: Sequence[str], table: Table, label: str
) -> None:
    try:
        checks = compare_schema(spark, paths, table.columns)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatchError(
            f"{label}: its files differ in the type of a column"
        ) from error
    optional_columns = {name.lower() for name in table.optional}
    mismatches = [
        f"{check.column_name} is {check.actual_type or 'missing'}, expected {check.expected_type}"
        for check in checks
        if check.status == "type_differs"
        or (check.status == "missing" and check.column_name not in optional_columns)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{label}: {'; '.join(mismatches)}")


def _find_suspect_files(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> DataFrame:
    """Return the paths of files that may be missing a required column.

    The scan runs on the executors, with missing columns defaulting to a sentinel value. Predicate
    pushdown skips valid files, whose statistics rule out the sentinels. Spark cannot do this for
    timestamps, so those columns are checked in a separate, column-pruned scan.
    """
    fields = []
    timestamp_filters = ["false"]
    other_filters = ["false"]
    for field in StructType.fromDDL(table.schema):
        if field.name not in table.optional:
            sentinel = _sentinel_sql(field.dataType)
            fields.append(
                StructField(
                    field.name, field.dataType, True, {"EXISTS_DEFAULT": sentinel}
                )
            )
            filters = (
                timestamp_filters
                if field.dataType.simpleString().startswith("timestamp")
                else other_filters
            )
            filters.append(f"`{field.name}` <=> {sentinel}")
    df = spark.read.schema(StructType(fields)).parquet(*paths)
    timestamp_matches, other_matches = (
        df.filter(" OR ".join(filters)).select("_metadata.file_path")
        for filters in (timestamp_filters, other_filters)
    )
    return timestamp_matches.union(other_matches).distinct()


def _sentinel_sql(data_type: DataType) -> str:
    """Return the type's sentinel value as a SQL expression, or NULL if it has none."""
    literal = _SENTINEL_VALUES.get(data_type.simpleString())
    if isinstance(data_type, DecimalType):
        literal = f"-{'8' * data_type.precision}e-{data_type.scale}"
    return f"CAST('{literal}' AS {data_type.simpleString()})" if literal else "NULL"


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
