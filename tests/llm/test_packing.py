import struct
import zlib
from collections import Counter, defaultdict, deque
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from loadbay.llm.encoders import load_encoder, tokenizer_path
from loadbay.llm.packing import assemble_sequences, pack_mixture
from loadbay.llm.queries import BYTE_LEVEL_MODEL, pack_documents
from loadbay.llm.tables import DOCUMENTS
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_token_counts import library
from tests.support import frame, read_records


@pytest.fixture(scope="module")
def encoder(spark):
    return load_encoder(spark, tokenizer_path(BYTE_LEVEL_MODEL))


def encode_text(text):
    return [*library(BYTE_LEVEL_MODEL)(text or ""), 0]


def unpack_token_ids(packed_ids):
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


def deficit_round_robin(queues, quanta, packet_size):
    """Schedule packets with a sequential reference implementation of deficit round robin."""
    deficits, scheduled = dict.fromkeys(queues, 0), []
    while any(queues.values()):
        for source, queue in queues.items():
            deficits[source] += quanta[source]
            while queue and deficits[source] >= packet_size:
                deficits[source] -= packet_size
                scheduled += [
                    queue.popleft() for _ in range(min(packet_size, len(queue)))
                ]
    return scheduled


@pytest.mark.parametrize("packet, partitions", [(1, 1), (24, 5)])
def test_packed_sequences_match_sequential_reference(
    spark, encoder, packet, partitions
):
    weights = {None: 1, "books": 61, "code": 150, "web": 300}
    sources = [None, "books", "code", "web", "web", "web"]
    records = [(n, generate_text(n % 37, n), sources[n % 6]) for n in range(400)]
    docs = frame(spark, records, doc_id="bigint", text="string", source="string")
    queues = {source: deque() for source in weights}
    for _, text, source in docs.orderBy(xxhash64(lit(0), "doc_id")).collect():
        queues[source] += encode_text(text)
    quanta = {source: Fraction(64 * weight, 512) for source, weight in weights.items()}
    expected = deficit_round_robin(queues, quanta, packet)

    pieces = pack_mixture(
        docs.repartition(partitions),
        encoder,
        window=64,
        end_id=0,
        weights=weights,
        packet=packet,
    )
    sequences = sorted(assemble_sequences(pieces, 64, pad_id=70_000).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    padding = [70_000] * (-len(expected) % 64)
    assert [
        token_id for row in sequences for token_id in unpack_token_ids(row.ids)
    ] == expected + padding


def test_packs_each_token_once_and_preserves_source_mixture_per_sequence(
    spark, sample_dir
):
    docs = read_records(sample_dir, DOCUMENTS)
    tokens_by_doc = {doc["doc_id"]: encode_text(doc["text"]) for doc in docs}
    packed_counts = Counter()
    sequence_lengths = Counter()
    counts_by_source = defaultdict(Counter)
    for piece in (
        pack_documents(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert (piece.start, piece.offset) == (
            packed_counts[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *token_ids)
        )
        assert piece.length > 0 and piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        packed_counts[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
        counts_by_source[piece.source][piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    full_sequences = range(packed_counts.total() // 1024)
    assert all(sequence_lengths[sequence] == 1024 for sequence in full_sequences)
    for token_counts in counts_by_source.values():
        expected_count = 1024 * token_counts.total() / packed_counts.total()
        assert all(
            abs(token_counts[sequence] - expected_count) < len(counts_by_source)
            for sequence in full_sequences
        )


def test_packs_all_edge_case_rows(spark, encoder):
    texts = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id"), (None, "none")]
    texts.append((50, generate_text(90_000, 1)))
    docs = documents(spark, texts, source=None, ids="own", offset="own")
    pieces = pack_mixture(docs, encoder, window=1024, end_id=0).collect()
    expected = Counter(
        (doc_id, token_id) for doc_id, text in texts for token_id in encode_text(text)
    )
    assert (
        Counter(
            (row.doc_id, token_id)
            for row in pieces
            for token_id in unpack_token_ids(row.ids)
        )
        == expected
    )
    spans = sorted((1024 * row.sequence_id + row.offset, row.length) for row in pieces)
    assert [0, *map(sum, spans[:-1])] == [start for start, _ in spans]


def test_unweighted_source_is_packed_last(spark, encoder):
    records = [
        (1, generate_text(100, 1), "left out"),
        (2, generate_text(100, 2), "wanted"),
    ]
    docs = frame(spark, records, doc_id="bigint", text="string", source="string")
    pieces = pack_mixture(docs, encoder, window=128, end_id=0, weights={"wanted": 1})
    doc_ids = [row.doc_id for row in pieces.orderBy("sequence_id", "offset").collect()]
    assert (
        doc_ids == sorted(doc_ids, reverse=True)
        and set(doc_ids) == {1, 2}
        and len(doc_ids) < 10
    )


def test_unweighted_sources_are_not_interleaved(spark, encoder):
    records = [
        (n, generate_text(100, n), source)
        for n, source in enumerate(["a", None, "b", "wanted"])
    ]
    docs = frame(spark, records, doc_id="bigint", text="string", source="string")
    weights = {"wanted": 1, "b": 0, "absent": 5}
    pieces = pack_mixture(
        docs, encoder, window=4096, end_id=0, weights=weights
    ).collect()
    assert sorted((row.doc_id, row.length) for row in pieces) == [
        (n, len(encode_text(text))) for n, text, _ in records
    ]


def test_many_small_sources_get_their_combined_share(spark, encoder):
    records = [
        (n, generate_text(2, n), f"host {n}" if n % 3 else "web") for n in range(18_000)
    ]
    docs = frame(spark, records, doc_id="bigint", text="string", source="string")
    pieces = pack_mixture(docs, encoder, window=512, end_id=0, own_queues=1)
    packed_tokens = defaultdict(list)
    web_counts = Counter()
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        packed_tokens[piece.doc_id, piece.source] += unpack_token_ids(piece.ids)
        web_counts[piece.sequence_id] += piece.length * (piece.source == "web")
    assert packed_tokens == {
        (n, source): encode_text(text) for n, text, source in records
    }
    total_tokens = sum(map(len, packed_tokens.values()))
    expected_count = 512 * web_counts.total() / total_tokens
    assert all(
        abs(web_counts[sequence] - expected_count) < 2
        for sequence in range(total_tokens // 512)
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert pack_documents(spark, empty_corpus).collect() == []
