"""Loads of CSV files and JSON messages. The damaged lines and bodies are made up for the tests."""

from collections import Counter

from loadbay.plans import app_orders, outlet_receipts
from loadbay.plans.outlet_receipts import LOADED_FILES, RECEIPTS, load_outlet_files
from loadbay.sources import app, outlets
from loadbay.streaming.outlets import start_outlet_files
from tests import brute_force
from tests.support import to_multiset, day, read_records, rows, settings

HEADER = "receipt,sold_on,sku,qty,amount"


def make_csv_line_rows(file_name, *lines):
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]


def test_files_load_once_and_later_file_names_take_precedence(source, warehouse):
    initial = make_csv_line_rows(
        "b.csv", HEADER, "R-1,2024-01-05,S,1,10", "R-2,2024-01-05,S,1,20", '"open'
    )
    source.deliver(
        outlets.FILES, initial + make_csv_line_rows("x.csv", "receipt", "R-9")
    )
    load_outlet_files(source.path, warehouse)
    outdated = make_csv_line_rows("a.csv", HEADER, "R-1,2024-01-05,S,1,99")
    correction = make_csv_line_rows(
        "c.csv", "AMOUNT,receipt,sold_on,sku,qty", "21,R-2,2024-02-05,S,1"
    )
    source.deliver(outlets.FILES, outdated + correction)
    assert load_outlet_files(source.path, warehouse).loaded_rows == 1
    receipts = rows(warehouse.read(RECEIPTS), "receipt", "amount", "file_name")
    assert receipts == to_multiset(("R-1", 10, "b.csv"), ("R-2", 21, "c.csv"))
    assert rows(
        warehouse.read(LOADED_FILES), "file_name", "batch_id", "accepted"
    ) == to_multiset(
        ("b.csv", 1, True), ("x.csv", 1, False), ("a.csv", 2, True), ("c.csv", 2, True)
    )
    assert rows(
        warehouse.read(outlet_receipts.QUARANTINE), "line", "reason"
    ) == to_multiset(
        ('"open', "bad_quoting"), ("receipt", "refused_file"), ("R-9", "refused_file")
    )


def test_line_numbers_are_preserved_across_file_splits(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    lines = [
        HEADER,
        *(f"R-{line_no},2024-01-05,S,{line_no},1" for line_no in range(2, 600)),
        "",
    ]
    (inbox / "day 1+2%.csv").write_bytes("\r\n".join([*lines, ""]).encode("utf-8-sig"))
    (inbox / "notes.txt").write_text("no delivery")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        start_outlet_files(str(inbox), warehouse).awaitTermination()
    assert rows(
        warehouse.read(RECEIPTS), "file_name", "line_no", "quantity"
    ) == Counter(("day 1+2%.csv", line_no, line_no) for line_no in range(2, 600))
    rejected_df = warehouse.read(outlet_receipts.QUARANTINE)
    assert rows(rejected_df, "line_no", "reason") == to_multiset((600, "empty_line"))


def test_incremental_message_loads_match_brute_force(awkward_dir, warehouse):
    for cutoff in (day(3), day(5), None, None):
        app_orders.load_app_orders(awkward_dir, warehouse, cutoff)
    messages = read_records(awkward_dir, app.MESSAGES)
    lines_df = warehouse.read(app_orders.ORDER_LINES).drop("received_at")
    assert rows(lines_df) == brute_force.order_lines(messages, products=[])
    invalid_messages = {
        (message["message_id"], message["body"])
        for message in messages
        if not brute_force.is_order(brute_force.parse_json(message["body"]))
    }
    assert rows(warehouse.read(app_orders.QUARANTINE), "message_id", "body") == Counter(
        invalid_messages
    )
