"""Pre-load validation of incoming CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    get,
    lit,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from loadbay.functions.csv_text import header_names, split_csv_record
from loadbay.operators.lookup import lookup
from loadbay.operators.ordered import SlicedWindow, row_number
from loadbay.operators.sizing import repartition_for_parsing
from loadbay.scratch import materialize
from loadbay.sources import outlets
from loadbay.sources.reader import read_table


def audit_files(lines: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Compare each file's header with ``expected_columns`` and count its malformed lines.

    Lines are aggregated by field count before being compared with the header, so one scan is
    enough and a large file is never shuffled into a single task.
    """
    field_count = when(col("line") == "", 0).otherwise(
        array_size(split_csv_record("line"))
    )
    file_stats = (
        repartition_for_parsing(lines)
        .groupBy("file_name", field_count.alias("width"))
        .agg(count("*").alias("lines"), F.min(struct("line_no", "line")).alias("first"))
        .groupBy("file_name")
        .agg(
            header_names(F.min("first")["line"]).alias("names"),
            min_by("width", "first").alias("width_of_header"),
            collect_list(struct("width", "lines")).alias("widths"),
            (F.sum("lines") - 1).alias("records"),
        )
    )

    def count_records(num_fields: Column) -> Column:
        line_count = get(F.filter("widths", lambda x: x["width"] == num_fields), 0)[
            "lines"
        ]
        header_count = col("width_of_header").eqNullSafe(num_fields).cast("int")
        return coalesce(line_count, lit(0)) - header_count

    def format_names(names: Column) -> Column:
        return array_join(sort_array(array_distinct(names)), ",")

    expected_names = lit(list(expected_columns))
    duplicate_names = F.filter(
        "names", lambda name, i: array_position("names", name) <= i
    )
    empty_count = count_records(lit(0))
    valid_count = count_records(size("names"))
    return file_stats.select(
        "file_name",
        format_names(array_except(expected_names, "names")).alias("missing_columns"),
        format_names(array_except("names", expected_names)).alias("extra_columns"),
        format_names(duplicate_names).alias("repeated_columns"),
        empty_count.alias("empty_lines"),
        valid_count.alias("good_lines"),
        (col("records") - empty_count - valid_count).alias("bad_lines"),
    )


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header mismatches and malformed line counts for each outlet file."""
    return audit_files(
        read_table(spark, data_dir, outlets.FILES), outlets.EXPECTED_COLUMNS
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each file's line_count and an order-sensitive fingerprint of its lines.

    Each line is hashed with its position, and the SHA-256 hashes are combined with XOR, which
    allows partial aggregation in any order. The fingerprint is truncated to 240 bits.
    """
    numbered_df = SlicedWindow(lines, ["file_name"], ["line_no"]).apply(
        lines, position=row_number()
    )
    digest = sha2(concat_ws(":", "position", "line"), 256)
    hex_digits = 15
    chunks = [
        conv(substring("digest", 1 + i * hex_digits, hex_digits), 16, 10).cast("bigint")
        for i in range(4)
    ]
    return (
        numbered_df.select("file_name", digest.alias("digest"))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            array(*map(bit_xor, chunks)).alias("fingerprint"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to its original: the first file by name with identical content."""
    fingerprints = materialize(file_fingerprints(lines))
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("file_name").alias("original")
    )
    return lookup(fingerprints, originals, ["fingerprint"]).selectExpr(
        "file_name", "line_count", "original", "original != file_name AS is_resent"
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlet files that were already delivered under another name."""
    return find_duplicate_files(read_table(spark, data_dir, outlets.FILES))
