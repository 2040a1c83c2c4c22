import base64
import hashlib
import struct
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
import zstandard

from loadbay.llm.queries import archive_pages
from loadbay.llm.seekable import DamagedArchiveError, FrameReader
from loadbay.llm.tables import PAGES
from loadbay.llm.warc import read_archive, read_index, write_archive
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, generate_text
from tests.support import to_multiset, frame, read_records, rows

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)
BODIES = [
    f"<p>{generate_text(60, seed)}</p>\r\n\r\nWARC/1.1\r\n" for seed in range(120)
]


def pages(spark, records):
    columns = {
        "record_id": "string",
        "url": "string",
        "payload": "string",
        "precedence": "bigint",
    }
    return (
        frame(spark, records, **columns).selectExpr("*", "'own' AS content").coalesce(2)
    )


@pytest.fixture
def archive(spark, tmp_path):
    records = [
        (f"urn:t:{n}", f"http://example.com/{n}", body, n)
        for n, body in enumerate(BODIES)
    ]
    archive_dir = tmp_path / "an archive"
    size_options = {"frame_bytes": 4000, "bundle_bytes": 8000}
    write_archive(pages(spark, records), str(archive_dir), CAPTURED_AT, **size_options)
    return archive_dir


def test_every_page_round_trips_as_response_or_revisit(
    spark, sample_dir, source, no_broadcast
):
    htmls = [page["html"] for page in read_records(sample_dir, PAGES)]
    htmls += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(300_000, 1),
        *[htmls[7]] * 2000,
    ]
    html_by_id = {100 - i: html for i, html in enumerate(htmls)}
    source.deliver(
        PAGES, [(page_id, None, html) for page_id, html in html_by_id.items()]
    )
    expected, first_seen = [], {}
    for page_id in sorted(html_by_id):
        payload = (html_by_id[page_id] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", first_seen[payload])
            if payload in first_seen
            else ("response", None)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
        first_seen.setdefault(payload, page_id)
    assert rows(archive_pages(spark, source.path)) == to_multiset(*expected)


def test_bundles_are_valid_zstandard_with_seek_table(spark, archive):
    index = read_index(spark, str(archive)).collect()
    assert (
        len(index)
        > len({row[1:3] for row in index})
        > len({row.bundle for row in index})
        > 2
    )
    for row in index:
        data = (archive / "bundles" / row.bundle).read_bytes()
        frame_count, _, magic = struct.unpack("<IBI", data[-9:])
        seek_table = list(struct.iter_unpack("<III", data[-9 - 12 * frame_count : -9]))
        assert magic == 0x8F92EAB1
        assert (
            sum(entry[0] for entry in seek_table) == len(data) - 12 * frame_count - 17
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        start = sum(entry[1] for entry in seek_table[: row.frame]) + row.offset
        record = decompressed[start : start + row.length].decode()
        header = (
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{row.record_id}>\r\n"
        )
        assert record.startswith(f"{header}WARC-Date: 2024-05-06T07:08:09Z\r\n")
        assert record.endswith(BODIES[int(row.record_id[6:])] + "\r\n\r\n")


def test_reads_only_required_frame_and_ignores_orphaned_bundles(spark, archive):
    index_df = read_index(spark, str(archive))
    target_entry = index_df.filter("frame = 2 AND offset > 0").first()
    bundle = archive / "bundles" / target_entry.bundle
    (archive / "bundles" / "from-a-lost-task.warc.zst").write_bytes(bundle.read_bytes())
    assert read_archive(spark, str(archive)).count() == len(BODIES)

    # Deliberately corrupt the bundle's first frame.
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    requested_df = frame(
        spark, [(target_entry.record_id,), ("urn:t:none",)], record_id="string"
    )
    (record,) = read_archive(spark, str(archive), requested_df).collect()
    assert record.payload.decode() == BODIES[int(target_entry.record_id[6:])]
    with pytest.raises(DamagedArchiveError, match="Frame 0"):
        FrameReader(pa.BufferReader(bundle.read_bytes())).read(0)
    with pytest.raises(DamagedArchiveError, match="seek table"):
        FrameReader(pa.BufferReader(bundle.read_bytes()[:-1]))


def test_writes_all_edge_case_rows(spark, tmp_path):
    records = [
        ("urn:t:a", "http://x/a b\r\nWARC-Type: forged", "long enough", None),
        ("urn:t:c", "http://x/é", "long enough", 1),
        ("urn:t:b", None, "long enough", 1),
        ("urn:t:d", "", "tiny", 2),
        (None, "http://x/", "tiny", 3),
    ]
    write_archive(
        pages(spark, records * 2), str(tmp_path), CAPTURED_AT, revisit_from_bytes=5
    )
    archive_df = read_archive(spark, str(tmp_path))
    assert archive_df.count() == 10
    rows_by_url = collect_by_key(archive_df.distinct(), "url")
    assert {url: (row.refers_to, row.payload) for url, row in rows_by_url.items()} == {
        "http://x/a%20b%0D%0AWARC-Type:%20forged": ("urn:t:b", None),
        "http://x/é": ("urn:t:b", None),
        "about:blank": (None, b"long enough"),
        "": (None, b"tiny"),
        "http://x/": (None, b"tiny"),
    }
    assert rows_by_url["http://x/"].record_id.startswith("urn:sha256:")


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert archive_pages(spark, empty_corpus).collect() == []


def test_timezone_aware_timestamp_is_written_in_utc(spark, tmp_path):
    captured_at = CAPTURED_AT.replace(tzinfo=timezone(timedelta(hours=9)))
    write_archive(
        pages(spark, [("urn:t:1", None, "body", 1)]), str(tmp_path), captured_at
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    assert b"WARC-Date: 2024-05-05T22:08:09Z" in zstandard.decompress(
        bundle.read_bytes()
    )
