import pytest

from loadbay.tables import Table
from loadbay.warehouse import ConcurrentLoadError, Warehouse, store
from loadbay.warehouse.maintenance import compact_table, expired_folders
from loadbay.warehouse.merge import (
    apply_changes,
    replace_rows,
    is_newer,
    upsert_versions,
    with_stored,
)
from loadbay.warehouse.versions import changed_rows, rewritten_partitions
from tests.support import (
    to_multiset,
    data_files,
    day,
    frame,
    get_query_plan,
    rows,
    count_shuffled_rows,
    count_written_rows,
)

ITEMS = Table(
    "items",
    {"item": "int", "shelf": "string", "revision": "int"},
    keys=("item",),
    partition_by={"shelf": "shelf"},
)
NOTES = Table("notes", ITEMS.columns)


@pytest.fixture
def items(spark):
    return lambda *records: frame(spark, records, **ITEMS.columns)


@pytest.fixture
def upsert(warehouse, items):
    def upsert(*records):
        load = warehouse.begin("items")
        joined_df = with_stored(load, ITEMS, items(*records), ["revision"])
        return load.publish(
            **apply_changes(load, ITEMS, joined_df.filter(is_newer("revision"))).counts
        )

    return upsert


def test_load_is_published_atomically(spark, warehouse, items):
    load = warehouse.begin("both")
    load.append(ITEMS, items((1, "a", 1)))
    load.append(NOTES, items((2, "a", 1)))
    load.advance_mark(day(2))
    reader = Warehouse(spark, warehouse.folder.location)
    assert reader.read(ITEMS).isEmpty() and reader.begin("both").mark is None
    load.publish()
    assert reader.read(ITEMS).count() == reader.read(NOTES).count() == 1
    assert reader.begin("both").mark == day(2)


def test_watermarks_are_monotonic_and_tracked_per_target(warehouse):
    for watermark in (day(3), day(2), None):
        load = warehouse.begin("a")
        load.advance_mark(watermark)
        assert load.publish().loaded_through == day(3)
    other_record = warehouse.begin("b").publish()
    assert (
        other_record.version,
        other_record.batch_id,
        other_record.loaded_through,
    ) == (4, 1, None)


def test_conflicting_concurrent_load_is_rejected(warehouse, items):
    first_load, same_target_load, same_table_load, unrelated_load = map(
        warehouse.begin, "aabc"
    )
    first_load.append(ITEMS, items((1, "a", 1)))
    same_table_load.append(ITEMS, items((2, "a", 1)))
    unrelated_load.append(NOTES, items((3, "a", 1)))
    first_load.publish()
    for conflicting_load in (same_target_load, same_table_load):
        with pytest.raises(ConcurrentLoadError):
            conflicting_load.publish()
    unrelated_load.publish()
    assert rows(
        warehouse.read(ITEMS).union(warehouse.read(NOTES)), "item"
    ) == to_multiset((1,), (3,))


def test_append_rejects_mismatched_column_types(warehouse, items):
    mismatched_df = items((1, "a", 1)).selectExpr(
        "string(item) AS item", "shelf", "revision"
    )
    with pytest.raises(TypeError, match="item"):
        warehouse.begin("items").append(ITEMS, mismatched_df)


def test_upsert_preserves_files_and_compaction_rewrites_those_with_deletes(
    warehouse, upsert
):
    upsert((1, "emptied", 1), (2, "grown", 1), (3, "untouched", 5))
    original_files = data_files(warehouse, ITEMS)
    record = upsert((1, "grown", 2), (3, "grown", 4), (4, "new", 1))
    assert record.details == {"inserted": 1, "updated": 1}
    assert rows(warehouse.read(ITEMS)) == to_multiset(
        (1, "grown", 2), (2, "grown", 1), (3, "untouched", 5), (4, "new", 1)
    )
    assert original_files < data_files(warehouse, ITEMS)
    assert rewritten_partitions(warehouse, ITEMS, 1, 2) == {
        ("emptied",),
        ("grown",),
        ("new",),
    }
    assert (1, "emptied", 1) in rows(warehouse.read(ITEMS, version=1))
    assert upsert((1, "grown", 2)).written_tables == []
    compact_table(warehouse, ITEMS, small_bytes=0)
    assert rows(warehouse.read(ITEMS)) == rows(warehouse.read(ITEMS, version=2))
    assert original_files - data_files(warehouse, ITEMS) == {
        f for f in original_files if "shelf=emptied" in f
    }
    assert "Join" not in get_query_plan(warehouse.read(ITEMS))


def test_deleted_key_can_be_reinserted_and_repeated_loads_auto_compact(
    warehouse, upsert, monkeypatch
):
    monkeypatch.setattr(store, "RUNS_PER_COMPACTION", 5)
    upsert((1, "a", 1), (2, "a", 1))
    upsert((1, "b", 2))
    load = warehouse.begin("items")
    replace_rows(load, ITEMS, load.read(ITEMS), None)
    assert warehouse.read(ITEMS, load.publish().version).isEmpty()
    assert len(upsert((1, "a", 1)).folders[ITEMS.name]) == 6
    assert len(upsert((3, "a", 1)).folders[ITEMS.name]) == 2
    assert rows(warehouse.read(ITEMS)) == to_multiset((1, "a", 1), (3, "a", 1))


def test_load_is_rejected_on_read_write_conflict(warehouse, upsert):
    copy_load = warehouse.begin("copy")
    copy_load.replace(NOTES, copy_load.read(ITEMS))
    upsert((1, "a", 1))
    with pytest.raises(ConcurrentLoadError, match=ITEMS.name):
        copy_load.publish()


def test_incoming_id_range_is_pushed_down_to_large_table_scan(
    warehouse, upsert, items, no_broadcast
):
    upsert((1, "a", 1), (7, "a", 1), (9, "a", 1))
    incoming_df = items((7, "a", 2), (8, "a", 2), (9, "a", 2))
    joined_df = with_stored(
        warehouse.begin("items"), ITEMS, incoming_df, ["revision"], ids_from=incoming_df
    )
    assert "GreaterThanOrEqual(item,7)" in get_query_plan(joined_df)
    assert rows(joined_df, "item", "stored.revision") == to_multiset(
        (7, 1), (8, None), (9, 1)
    )


def test_large_table_read_shuffles_only_replaced_rows(upsert, warehouse, no_broadcast):
    upsert(*((item, "a", 1) for item in range(5_000)))
    upsert(*((item, "b", 2) for item in range(0, 5_000, 50)))
    upsert((0, "a", 3))
    assert count_shuffled_rows(warehouse.read(ITEMS)) < 500
    expected_rows = [
        (item, "a", 1) if item % 50 else (item, "b", 2) for item in range(1, 5_000)
    ]
    assert rows(warehouse.read(ITEMS)) == to_multiset((0, "a", 3), *expected_rows)


def test_superseded_keys_over_size_limit_are_not_broadcast_despite_small_files(
    upsert, warehouse, monkeypatch
):
    upsert((1, "a", 1), (2, "a", 1))
    upsert((1, "a", 2))
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(warehouse.read(ITEMS))
    monkeypatch.setattr(store, "BROADCAST_KEY_BYTES", 1)
    assert "BroadcastHashJoin LeftAnti" not in get_query_plan(warehouse.read(ITEMS))
    assert rows(warehouse.read(ITEMS)) == to_multiset((1, "a", 2), (2, "a", 1))


def test_tie_breakers_are_fetched_only_for_possible_ties(
    spark, warehouse, no_broadcast
):
    columns = dict.fromkeys(["item", "revision", "rank", "price"], "int")
    prices = Table("prices", columns, keys=("item",))
    stored = [
        (1, 1, 9, 10),
        (2, 2, 9, 20),
        (3, 2, 1, 30),
        (4, None, 9, 40),
        (5, 1, 1, 50),
    ]
    incoming = [
        (1, 2, 5, 0),
        (2, 2, 5, 0),
        (3, 2, 5, 0),
        (4, None, 5, 0),
        (5, None, 5, 0),
    ]
    load = warehouse.begin("prices")
    load.append(prices, frame(spark, stored, **columns))
    result = upsert_versions(
        load, prices, frame(spark, incoming, **columns), ["revision", "rank"], ["price"]
    )
    assert rows(load.read(prices)) == to_multiset(
        incoming[0], stored[1], incoming[2], *stored[3:]
    )
    assert rows(result.replaced, "revision", "rank", "price") == to_multiset(
        (1, None, 10), (2, 1, 30)
    )


def test_partition_values_support_arbitrary_strings(warehouse, upsert):
    partition_values = [
        "",
        " a",
        "A",
        "a",
        "007",
        "a/b=c",
        "100%",
        "a%20b",
        "*?[{x}]",
        "полка",
        "a+b",
        "_",
    ]
    for revision in (1, 2):
        records = [
            (item, shelf, revision) for item, shelf in enumerate(partition_values)
        ]
        upsert(*records)
        assert rows(warehouse.read(ITEMS)) == to_multiset(*records)


def test_inherited_table_is_adopted_without_modifying_original(
    warehouse, source, upsert, items
):
    source.deliver(ITEMS, [(1, "a", 1), (2, "a", 1), (3, "b", 1)])
    upsert((1, "c", 2))
    assert rows(warehouse.read(ITEMS)) == to_multiset(
        (1, "c", 2), (2, "a", 1), (3, "b", 1)
    )
    assert rows(warehouse.read(ITEMS, version=0)) == to_multiset(
        (1, "a", 1), (2, "a", 1), (3, "b", 1)
    )
    assert count_written_rows(warehouse, ITEMS, 1) == 2
    load = warehouse.begin("items")
    load.replace(ITEMS, items((4, "b", 1)), {("b",)})
    assert rows(load.read(ITEMS)) == to_multiset((1, "c", 2), (2, "a", 1), (4, "b", 1))


def test_inherited_location_is_persisted(spark, warehouse, source):
    source.deliver(ITEMS, [(1, "a", 1)])
    warehouse.begin("something else").publish()
    assert rows(Warehouse(spark, warehouse.folder.location).read(ITEMS)) == to_multiset(
        (1, "a", 1)
    )


def test_version_diff_skips_unchanged_folders(warehouse, upsert, items):
    upsert((1, "a", 1), (2, "a", 1), (3, "a", 1), (9, "shared", 1))
    load = warehouse.begin("items")
    load.replace(ITEMS, items((1, "a", 1), (2, "a", None), (4, "a", 1)), {("a",)})
    changes_df = changed_rows(warehouse, ITEMS, 1, load.publish().version)
    assert rows(changes_df) == to_multiset(
        (2, "a", None, "update", "revision"),
        (3, "a", 1, "delete", None),
        (4, "a", 1, "insert", None),
    )
    assert not any("shelf=shared" in file for file in changes_df.inputFiles())
    with pytest.raises(ValueError, match="no keys"):
        changed_rows(warehouse, NOTES, 1, 2)


def test_compaction_merges_small_folders_and_preserves_rows(warehouse, upsert):
    upsert((1, "a", 1), (2, "alone", 1))
    upsert((3, "a", 1))
    expected_rows = rows(warehouse.read(ITEMS))
    assert compact_table(warehouse, ITEMS, small_bytes=1).written_tables == []
    record = compact_table(warehouse, ITEMS)
    assert record.details == {"merged_folders": 2}
    assert (
        rows(warehouse.read(ITEMS)) == expected_rows
        and len(data_files(warehouse, ITEMS)) == 2
    )
    expired = [
        row.folder for row in expired_folders(warehouse, record.version).collect()
    ]
    assert len(expired) == 2
    assert not any(
        folder in file for folder in expired for file in data_files(warehouse, ITEMS)
    )
    assert expired_folders(warehouse, record.version - 1).isEmpty()
    with pytest.raises(ValueError):
        expired_folders(warehouse, record.version + 1)
