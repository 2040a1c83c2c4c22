"""Outlet source: receipts sent as CSV files. Each file has its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    forall,
    get,
    isnotnull,
    lit,
    min_by,
    size,
)

from loadbay.functions.csv_text import field_value, header_names, split_csv_record
from loadbay.functions.parsing import parse_amount, parse_count, parse_date
from loadbay.operators.lookup import lookup
from loadbay.operators.validation import verdict
from loadbay.tables import Table

# One row per line, so that a large file can be read by many tasks in parallel.
FILES = Table(
    "outlet_files", {"file_name": "string", "line_no": "int", "line": "string"}
)

REQUIRED_COLUMNS = ("receipt", "sold_on", "sku", "qty", "amount")
EXPECTED_COLUMNS = (*REQUIRED_COLUMNS, "note")


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header, which is its lowest-numbered line.

    Returns:
        file_name, line_count, header_line_no, header (the column names) and accepted, which
        is true if every required column occurs exactly once.
    """

    def occurs_once(required_name: Column) -> Column:
        return size(F.filter("header", lambda name: name == required_name)) == 1

    return (
        lines.groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            F.min("line_no").alias("header_line_no"),
            header_names(min_by("line", "line_no")).alias("header"),
        )
        .withColumn("accepted", forall(lit(list(REQUIRED_COLUMNS)), occurs_once))
    )


def parse_receipts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse and validate the lines of the files in ``headers``, using each file's own header.

    The header line of an accepted file is dropped. A rejected file keeps all its lines, with the
    verdict 'refused_file'.

    Returns:
        file_name, line_no, line, receipt, order_date, sku, quantity, amount and verdict.
    """
    records = (
        lookup(lines, headers, ["file_name"], "inner")
        .filter("NOT accepted OR line_no != header_line_no")
        .withColumn("fields", split_csv_record("line"))
        .withColumns({name: field_value(_field(name)) for name in REQUIRED_COLUMNS})
        .withColumns(
            {
                "order_date": parse_date(col("sold_on")),
                "quantity": parse_count(col("qty")),
                "amount": parse_amount(col("amount")),
            }
        )
    )
    rules = {
        "refused_file": col("accepted"),
        "empty_line": col("line") != "",
        "bad_quoting": isnotnull("fields"),
        "wrong_field_count": size("fields") == size("header"),
        "no_receipt": col("receipt") != "",
        "bad_date": isnotnull("order_date"),
        "bad_quantity": isnotnull("quantity"),
        "bad_amount": isnotnull("amount"),
    }
    value_cols = ("receipt", "order_date", "sku", "quantity", "amount")
    return records.select(*FILES.columns, *value_cols, verdict(rules).alias("verdict"))


def _field(name: str) -> Column:
    return get("fields", (array_position("header", name) - 1).cast("int"))
