"""Publish each micro-batch of a file stream as one warehouse load."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from loadbay.operators.reshape import union_by_name
from loadbay.scratch import temporary_work
from loadbay.sources.reader import read_checked, table_path
from loadbay.tables import Table
from loadbay.warehouse import ConcurrentLoadError, Load, Warehouse

# Writes one micro-batch to a load and returns metrics for the control table.
BatchWriter = Callable[[Load, DataFrame], Mapping[str, int]]

# Maximum attempts per batch when concurrent loads modify the tables it depends on.
MAX_BATCH_ATTEMPTS = 3

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size limit for a file stream.

    Attributes:
        interval: How often to poll for new files, such as '5 minutes'. If unset, the stream
            processes the available files and stops.
        max_files: Maximum files per micro-batch, so that a backlog is published incrementally.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def file_reader(spark: SparkSession, trigger: Pace) -> DataStreamReader:
    """Create a stream reader that processes every file once, regardless of age."""
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", trigger.max_files)
        if trigger.max_files
        else reader
    )


def start_table_stream(
    source: str,
    tables: Sequence[Table],
    warehouse: Warehouse,
    target: str,
    write_batch: BatchWriter,
    trigger: Pace,
) -> StreamingQuery:
    """Run :func:`start_stream_load` on Parquet files arriving in the directories of ``tables``.

    All tables are unioned into one stream, with each row's table name in source_table. Each batch's
    files are first validated against their declared schema. An invalid file stops the stream before
    any write, and the stream can resume once that file is replaced with a valid one.
    """
    spark = warehouse.spark

    def read_stream(table: Table) -> DataFrame:
        reader = (
            file_reader(spark, trigger)
            .schema(table.schema)
            .option("recursiveFileLookup", True)
        )
        lineage_columns = {
            "source_table": lit(table.name),
            "_file": col("_metadata.file_path"),
        }
        return reader.parquet(table_path(source, table)).withColumns(lineage_columns)

    def validate_and_write(load: Load, batch: DataFrame) -> Mapping[str, int]:
        # Safe to collect: one row per file in the batch, all of which Spark has already listed.
        files = batch.select("source_table", "_file").distinct().collect()
        for table in tables:
            paths = [unquote(uri) for name, uri in files if name == table.name]
            read_checked(spark, source, table, paths)
        return write_batch(load, batch.drop("_file"))

    return start_stream_load(
        union_by_name(map(read_stream, tables)),
        warehouse,
        target,
        validate_and_write,
        trigger,
    )


def start_stream_load(
    stream: DataFrame,
    warehouse: Warehouse,
    target: str,
    write_batch: BatchWriter,
    trigger: Pace,
) -> StreamingQuery:
    """Publish each micro-batch of ``stream`` as a load of ``target``, resuming from the checkpoint.

    Spark replays a batch if it stopped before committing the checkpoint. The control table records
    the last published batch ID, so batches that are already published are skipped.

    Raises:
        RuntimeError: If batches were published but the checkpoint is missing. Spark would restart
            batch IDs at 0, and new batches would be mistaken for replays.
    """
    checkpoint = f"progress/{target}"
    if warehouse.begin(target).previous.version and not warehouse.folder.exists(
        checkpoint
    ):
        raise RuntimeError(
            f"{target} has lost its progress in {warehouse.folder.path(checkpoint)}"
        )

    def load_batch(batch: DataFrame, batch_id: int, attempt: int = 1) -> None:
        load = warehouse.begin(target)
        if load.previous.version and batch_id <= load.previous.batch_id:
            logger.info("Batch %d of %s is already published", batch_id, target)
            return
        load.batch_id = batch_id
        try:
            with temporary_work(warehouse.spark):
                load.publish(**write_batch(load, batch))
        except ConcurrentLoadError:
            if attempt == MAX_BATCH_ATTEMPTS:
                raise
            load_batch(batch, batch_id, attempt + 1)

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", warehouse.folder.path(checkpoint))
        .trigger(**trigger_options)
        .start()
    )
