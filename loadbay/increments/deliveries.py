"""Skip source files that earlier runs have fully processed.

For each source table, a target stores a modification-time watermark and a digest of the processed
files before it. If one of those files changes, or a file with an older timestamp is added, the
digest no longer matches and all files are reread. This keeps the state small without missing files.
"""

import hashlib

from pyspark.sql import DataFrame

from loadbay.files import Folder
from loadbay.sources.reader import read_checked
from loadbay.tables import Table
from loadbay.warehouse import Load


class SourceFileTracker:
    """Snapshot a source table's file listing and track which files still need processing.

    Args:
        terms: Settings that determine which rows are loaded. Changing them reprocesses all files.

    Attributes:
        unfinished: Paths of the files that still need to be read.
        changed: Whether the file listing differs from what the last run fully processed.
    """

    def __init__(self, load: Load, source: str, table: Table, terms: object = None):
        self._load = load
        self._source = source
        self._table = table
        self._terms = terms
        self._files = sorted(
            Folder(load.spark, source).data_files(f"{table.name}.parquet")
        )
        watermark, stored_digest = load.finished_files.get(table.name, (0, None))
        digest_ok = stored_digest == self._digest(watermark)
        self.unfinished = [
            file.path
            for file in self._files
            if not digest_ok or file.written >= watermark
        ]
        self.changed = bool(self.unfinished) or not digest_ok

    def read(self) -> DataFrame:
        """Validate the schemas of the unprocessed files and read their rows."""
        paths = self.unfinished if len(self.unfinished) < len(self._files) else None
        return read_checked(self._load.spark, self._source, self._table, paths)

    def finish(self, before: int | None = None) -> None:
        """Mark all files as processed in the load, or only those modified ``before`` a cutoff."""
        if before is None:
            before = max((file.written for file in self._files), default=0) + 1
        self._load.finished_files[self._table.name] = (before, self._digest(before))

    def _digest(self, before: int) -> str:
        files = [tuple(file) for file in self._files if file.written < before]
        return hashlib.sha256(repr((self._terms, files)).encode()).hexdigest()
