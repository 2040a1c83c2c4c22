"""The control table: a commit log with one small JSON file per completed load.

Each record stores the load's watermark, row counts and the resulting folders of every table.
Writing the record commits the load atomically, so data and watermark always stay consistent.
"""

import json
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay.files import Folder
from loadbay.tables import Table, literal_table

CONTROL = Table(
    "control",
    {
        "version": "bigint",
        "target": "string",
        "batch_id": "bigint",
        "action": "string",
        "loaded_through": "timestamp_ntz",
        "loaded_rows": "bigint",
        "stored_rows": "bigint",
        "details": "map<string,bigint>",
        "written_tables": "array<string>",
        "recorded_at": "timestamp_ntz",
        "folders": "map<string,array<string>>",
    },
)


class ConcurrentLoadError(Exception):
    """A concurrent load conflicted with this one. Nothing was committed; retry the load."""


@dataclass(frozen=True)
class LoadRecord:
    """Commit metadata for a completed load. The defaults describe an empty warehouse.

    Attributes:
        version: The warehouse version after the load, counted from 1 across all targets.
        target: The load target. Each target has its own run numbers and watermark.
        batch_id: The target's run number, or the streaming batch ID.
        action: 'load', or the type of repair.
        loaded_through: The target's watermark.
        loaded_rows: The number of rows loaded.
        stored_rows: The target's row count after the load, if computed.
        details: Additional metrics, such as inserted and updated row counts.
        written_tables: The tables that the load changed.
        recorded_at: The commit time, in UTC.
        inherited: The location of the legacy warehouse's tables.
        finished_files: Per source table, the cutoff time before which the target has loaded every
            file, and a digest of those files.
        folders: The current folders of every table.
        last_versions: The version of every target's latest load.
    """

    version: int = 0
    target: str = ""
    batch_id: int = 0
    action: str = ""
    loaded_through: datetime | None = None
    loaded_rows: int | None = None
    stored_rows: int | None = None
    details: dict[str, int] = field(default_factory=dict)
    written_tables: list[str] = field(default_factory=list)
    recorded_at: datetime | None = None
    inherited: str | None = field(default=None, repr=False)
    finished_files: dict[str, tuple[int, str]] = field(default_factory=dict, repr=False)
    folders: dict[str, list[str]] = field(default_factory=dict, repr=False)
    last_versions: dict[str, int] = field(default_factory=dict, repr=False)

    def __str__(self) -> str:
        counts = {
            "loaded_rows": self.loaded_rows,
            "stored_rows": self.stored_rows,
            **self.details,
        }
        metrics = {"run": self.batch_id, "mark": self.loaded_through, **counts}
        summary = ", ".join(
            f"{name} {value}" for name, value in metrics.items() if value is not None
        )
        return f"Version {self.version}, {self.action} of {self.target}: {summary}"


class ControlTable:
    """Reads and appends a warehouse's control records."""

    def __init__(self, spark: SparkSession, warehouse_location: str):
        self._spark = spark
        self._folder = Folder(spark, f"{warehouse_location}/{CONTROL.name}")
        self._known_version = 0

    def record(self, version: int) -> LoadRecord:
        """Return the record for a version; version 0 is the empty warehouse."""
        if version == 0:
            return LoadRecord()
        values = json.loads(self._folder.read_text(_file_name(version)))
        for name in ("loaded_through", "recorded_at"):
            values[name] = values[name] and datetime.fromisoformat(values[name])
        return LoadRecord(**values)

    def latest(self) -> LoadRecord:
        """Return the latest record, using exponential search to avoid listing all files."""
        version, step = self._known_version, 1
        while step:
            if self._folder.exists(_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return self.record(version)

    def add(self, record: LoadRecord) -> bool:
        """Write a record. Return False if another load has already committed that version."""
        payload = json.dumps(asdict(record), default=datetime.isoformat)
        return self._folder.create(_file_name(record.version), payload + "\n")

    def read(self) -> DataFrame:
        """Return all records as a DataFrame."""
        if not self._folder.exists(_file_name(1)):
            return literal_table(self._spark, CONTROL.columns)
        return self._spark.read.schema(CONTROL.schema).json(self._folder.location)


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
