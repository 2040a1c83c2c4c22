"""Stream outlet CSV files directly from their landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from loadbay.operators.ordered import SlicedWindow, row_number
from loadbay.plans.outlet_receipts import apply_outlet_lines
from loadbay.scratch import materialize
from loadbay.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    file_reader,
    start_stream_load,
)
from loadbay.warehouse import Load, Warehouse


def start_outlet_files(
    source: str, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Load receipts from each CSV file that arrives in the source directory.

    Files are read as plain text, since each has its own header. Large files are split into blocks
    and read in parallel.
    """
    text_stream = file_reader(warehouse.spark, pace).text(
        source, pathGlobFilter="*.csv"
    )
    # The file name is URI-encoded; escape literal plus signs so they are not decoded as spaces.
    lines = text_stream.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )
    return start_stream_load(
        lines, warehouse, "outlet_files_stream", _number_and_load_lines, pace
    )


def _number_and_load_lines(load: Load, batch: DataFrame) -> dict[str, int]:
    # Each block is read sequentially by one task, so these IDs preserve line order within a block.
    lines = materialize(batch.withColumn("read_order", monotonically_increasing_id()))
    file_window = SlicedWindow(lines, ["file_name"], ["block", "read_order"])
    numbered_lines = file_window.apply(lines, line_no=row_number())
    return apply_outlet_lines(
        load,
        materialize(
            numbered_lines.select("file_name", col("line_no").cast("int"), "line")
        ),
    )
