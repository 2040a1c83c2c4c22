"""Warehouse storage: Parquet directories and a control table that tracks which are current."""

from loadbay.warehouse.control import ConcurrentLoadError, LoadRecord
from loadbay.warehouse.store import Load, Warehouse, job, read_stored, trial_warehouse

__all__ = [
    "ConcurrentLoadError",
    "Load",
    "LoadRecord",
    "Warehouse",
    "job",
    "read_stored",
    "trial_warehouse",
]
