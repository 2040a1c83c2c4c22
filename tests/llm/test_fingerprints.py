import statistics

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest

from loadbay.llm.fingerprints import (
    LENGTH_MASK,
    ChunkingConfig,
    compare_texts,
    containment,
    fingerprint,
    with_fingerprint,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import frame

GEAR_TABLE = [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)]


def chunk_byte_by_byte(text, sizes=ChunkingConfig()):
    data = text.encode()
    chunks = []
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (rolling_hash * 2 + GEAR_TABLE[byte]) % 2**16
        boundary_prob = (
            1 / (4 * sizes.target) if end - start < sizes.target else 4 / sizes.target
        )
        at_boundary = end - start >= sizes.smallest and rolling_hash < round(
            boundary_prob * 2**16
        )
        if at_boundary or end - start == sizes.largest or end == len(data):
            chunks.append(data[start:end])
            start = end
    return chunks


def compute_containment(part, whole):
    part = set(chunk_byte_by_byte(part))
    whole = set(chunk_byte_by_byte(whole))
    return (
        sum(map(len, part & whole)) / sum(map(len, part)) if part else float(not whole)
    )


@pytest.mark.parametrize("sizes", [ChunkingConfig(), ChunkingConfig(128, 512, 2048)])
def test_batch_chunking_matches_bytewise_reference(sizes):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(20_000, 1),
        generate_text(30, 2),
    ]
    chunked = sizes.chunk(pa.array(["left out", *texts])[1:]).to_pylist()
    for text, chunks in zip(texts, chunked, strict=True):
        expected = chunk_byte_by_byte(text, sizes)
        assert [chunk & LENGTH_MASK for chunk in chunks] == list(map(len, expected))
        assert len(set(chunks)) == len(set(expected))
    lengths = [chunk & LENGTH_MASK for chunk in chunked[-2]]
    assert statistics.mean(lengths) == pytest.approx(sizes.target, rel=0.25)
    assert statistics.stdev(lengths) < sizes.target / 2


def test_containment_is_shift_resistant_and_asymmetric(spark):
    passage = generate_text(1000, 1)
    pair = (passage, f"x{generate_text(1000, 2)} {passage} {generate_text(2000, 3)}")
    texts_df = frame(spark, [pair], passage="string", book="string")
    fingerprints_df = texts_df.select(
        *(fingerprint(name).alias(name) for name in texts_df.columns)
    )
    passage_in_book, book_in_passage = fingerprints_df.select(
        containment("passage", "book"), containment("book", "passage")
    ).first()
    assert passage_in_book > 0.93 and book_in_passage == pytest.approx(0.25, abs=0.02)


def test_comparison_matches_reference_for_edge_cases_and_duplicates(spark):
    long_text = generate_text(60_000, 1)
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        ("one", "one"),
    ]
    pairs.append((long_text, long_text[len(long_text) // 2 :]))
    texts_df = frame(spark, pairs, text="string", later="string").withColumn(
        "in_later", lit("old")
    )
    results = compare_texts(texts_df.coalesce(2), ["later"]).collect()
    fingerprints = {}
    assert len(results) == len(pairs)
    for row in results:
        text, later = row.text or "", row.later or ""
        assert row.in_later == pytest.approx(compute_containment(text, later))
        assert fingerprints.setdefault(text, row.fingerprint) == row.fingerprint
        assert (
            fingerprints.setdefault(later, row.later_fingerprint)
            == row.later_fingerprint
        )


def test_fingerprint_handles_null_text_empty_text_and_empty_input(spark):
    result_df = with_fingerprint(
        documents(spark, [(None, None), (None, "")], fingerprint="old")
    )
    assert [row.fingerprint for row in result_df.collect()] == [[], []]
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError, match="must ascend"):
        ChunkingConfig(smallest=8)
