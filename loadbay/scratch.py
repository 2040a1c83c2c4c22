"""Intermediate data, stored in the cluster's shared folder so that it survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loadbay.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_working_folder: ContextVar[str] = ContextVar("working_folder", default="work")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def working_path(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`scratch_path` that an enclosing :func:`temporary_work` deletes on exit."""
    return scratch_path(spark, f"{_working_folder.get()}/{prefix}")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet, and return a scan of the result.

    Besides truncating lineage, this gives the optimizer accurate size statistics. A checkpoint
    would keep the original plan's size estimate, which multiplies with every join.
    """
    path = working_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`materialize` to a temporary folder that is deleted when the block exits.

    DataFrames created inside the block must not be used after it.
    """
    scratch_folder = Folder(spark, _application_folder(spark))
    temp_folder = f"work-{uuid.uuid4().hex}"
    token = _working_folder.set(temp_folder)
    try:
        yield
    finally:
        _working_folder.reset(token)
        scratch_folder.file_system.delete(scratch_folder.hadoop_path(temp_folder), True)


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
        shared_folder = sc.getCheckpointDir()
    return f"{shared_folder.rstrip('/')}/loadbay-{sc.applicationId}"
