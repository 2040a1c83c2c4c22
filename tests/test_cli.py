import pytest

from loadbay.cli import COMMANDS, main
from loadbay.sources import partner, shop
from loadbay.streaming.landing import RAW_ORDERS
from loadbay.warehouse.model import FACTS
from tests.support import (
    to_multiset,
    data_files,
    day,
    make_order_change,
    rows,
    make_shop_order,
)


@pytest.fixture
def places(source, warehouse):
    return ["--source", source.path, "--warehouse", warehouse.folder.location]


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(command.__name__.replace("_", "-") in help_words for command in COMMANDS)


def test_report_reflects_previously_loaded_data(
    spark, source, places, tmp_path, caplog
):
    source.deliver(FACTS, [make_shop_order(1, day(6))])
    source.deliver(
        shop.ORDERS, [make_shop_order(2, day(5, 31)), make_shop_order(3, day(5, 30))]
    )
    main(["load-shop-orders", *places, "--inherited", source.path, "--lookback", "1"])
    assert "loaded_rows 1, stored_rows 2" in caplog.text
    main(["insert-new", *places, "--output", str(tmp_path / "report")])
    assert rows(
        spark.read.parquet(str(tmp_path / "report")), "order_id"
    ) == to_multiset((3,))


def test_stream_processes_backlog_and_output_can_be_compacted(
    source, warehouse, places, capsys
):
    for i in range(2):
        source.deliver(partner.ORDERS, [make_order_change(i, i, day(1))])
    main(["start-raw-orders", *places, "--max-files", "1"])
    main(["compact-table", *places[2:], "--table", RAW_ORDERS.name])
    assert (
        warehouse.read(RAW_ORDERS).count(),
        len(data_files(warehouse, RAW_ORDERS)),
    ) == (2, 1)
    capsys.readouterr()
    main(["show-loads", *places[2:], "--rows", "1"])
    assert "compaction" in capsys.readouterr().out
