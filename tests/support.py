"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from threading import Lock
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadbay.warehouse.control import ControlTable

# Spark config per test dataset. The "awkward" dataset disables automatic broadcast joins to
# mimic a large cluster, and uses a different session time zone.
INPUT_SETTINGS = {
    "sample": {},
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {},
}

_STDOUT_LOCK = Lock()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


class SourceLocation:
    """A test source directory. Each delivery adds one Parquet file to a table's directory."""

    def __init__(self, root_dir):
        self.path = str(root_dir)

    def deliver(self, table, records, columns=None):
        table_dir = Path(self.path) / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(_to_arrow_table(columns or table.columns, records), file)


def frame(spark, records, **columns):
    """Create a DataFrame from tuples, with the schema given as ``name=type`` keyword arguments."""
    return spark.createDataFrame(_to_arrow_table(columns, records))


def rows(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only some columns."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def to_multiset(*records):
    return Counter(records)


def read_records(data_dir, table):
    """Read a table's rows as dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a SQL statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_equals_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    actual_rows, expected_rows = map(_to_comparable_rows, (actual, expected))
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        actual_rows == expected_rows
    ), f"In {data_dir}, surplus: {extra[:3]}, missing: {missing[:3]}"


def get_query_plan(df):
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return total


def data_files(warehouse, table):
    """Return the data files in the current version of a table."""
    return set(warehouse.read(table).inputFiles())


def count_written_rows(warehouse, table, version):
    """Count the rows in all files that one load added to a table, including superseded keys."""
    load_records = map(warehouse.control.record, (version - 1, version))
    before, after = (warehouse.folders(table, record) for record in load_records)
    added_dirs = (
        Path(warehouse.folder.path(folder)) for folder in set(after) - set(before)
    )
    files = (file for folder in added_dirs for file in folder.glob("part-*"))
    return sum(pq.read_metadata(file).num_rows for file in files)


def corrupt_data_files(root_dir):
    """Zero out all data files under a directory, so that reading one fails the test."""
    for file in Path(root_dir).rglob("part-*"):
        file.write_bytes(bytes(file.stat().st_size))


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stop_at_record(target=None, recorded=False):
    """Interrupt a load just before its control table commit, or just after if ``recorded``."""
    original_add = ControlTable.add

    def add_or_interrupt(control, record):
        if target not in (None, record.target):
            return original_add(control, record)
        if recorded:
            original_add(control, record)
        raise InterruptedError("stopped by the test")

    with mock.patch.object(ControlTable, "add", add_or_interrupt):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def day(month, day_of_month=1):
    return datetime(2024, month, day_of_month)


def make_order_change(change_id, order_no, changed_at, exported_at=None, **values):
    """Build a valid row for the partner's order change log."""
    return {
        "change_id": change_id,
        "order_no": order_no,
        "buyer_id": 1,
        "article": "P-1",
        "placed_on": "2024-01-05",
        "state": "new",
        "qty": 1,
        "total": "10.00",
        "changed_at": changed_at,
        "exported_at": exported_at or changed_at,
    } | values


def make_buyer_change(change_id, buyer_id, changed_at, exported_at=None, **values):
    """Build a row for the partner's buyer change log."""
    timestamps = {"changed_at": changed_at, "exported_at": exported_at or changed_at}
    return {"change_id": change_id, "buyer_id": buyer_id} | timestamps | values


def make_shop_order(order_id, updated_at, **values):
    """Build an order usable as either a shop extract row or a fact table row."""
    return {
        "source_system": "shop",
        "order_id": order_id,
        "customer_id": 1,
        "customer_key": "-1",
        "sku": "S-1",
        "product_key": "-1",
        "order_date": date(2024, 1, 5),
        "status": "new",
        "quantity": 1,
        "amount": Decimal(10),
        "updated_at": updated_at,
    } | values


def customer(customer_id, **values):
    """Build a customer usable as either a shop extract row or a dimension table row."""
    return {
        "source_system": "shop",
        "customer_id": customer_id,
        "customer_key": f"key-{customer_id}",
        "updated_at": day(1),
    } | values


def _to_comparable_rows(table):
    """Convert an Arrow table to a multiset of rows in which NaN values compare equal."""
    columns = (
        ["NaN" if cell != cell else cell for cell in c]
        for c in table.to_pydict().values()
    )
    return Counter(zip(*columns))


def _to_arrow_table(columns, records):
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)
