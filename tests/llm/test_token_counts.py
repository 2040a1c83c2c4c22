from dataclasses import replace
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadbay.llm.encoders import load_encoder, tokenizer_path
from loadbay.llm.queries import BYTE_LEVEL_MODEL, PIECE_MODEL, count_tokens
from loadbay.llm.tables import DOCUMENTS
from loadbay.llm.token_counts import with_token_counts
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset, read_records, rows

FRAGMENTS = [*" \n\r\t.▁'s1_Σ。漢é́ ", "  ", "the", "ing", "<s>", "<|endoftext|>", "😀"]


@cache
def library(name):
    """Return a reference function that encodes a full text with the tokenizer's own library."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders(spark):
    return cache(lambda name: load_encoder(spark, tokenizer_path(name)))


@pytest.mark.parametrize("name", [PIECE_MODEL, BYTE_LEVEL_MODEL, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_splitting_at_every_safe_boundary_preserves_token_ids(encoders, name, texts):
    encoder = replace(encoders(name), part_chars=1, batch_bytes=20)
    assert list(encoder.split("one two\nthree")) == ["one", " two", "\nthree"]
    ids, counts = encoder.encode(pa.array(texts))
    expected = list(map(library(name), texts))
    assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )


def test_rank_based_bpe_matches_reference_for_all_printable_characters(encoders):
    printable = [
        character for character in map(chr, range(0x110000)) if character.isprintable()
    ]
    texts = [
        "".join(
            f"a{character}'s 1{character}."
            for character in printable[start : start + 200]
        )
        for start in range(0, len(printable), 200)
    ]
    ids, _ = encoders(BYTE_LEVEL_MODEL).encode(pa.array(texts))
    assert ids.tolist() == [
        id_ for text in texts for id_ in library(BYTE_LEVEL_MODEL)(text)
    ]


def test_batches_are_balanced_by_bytes(encoders):
    batch_sizes = []

    def spy_encode_batch(texts):
        batch_sizes.append(sum(len(text.encode()) for text in texts))
        return encoders(PIECE_MODEL).encode_batch(texts)

    texts = [generate_text(50_000, 1), *["é b"] * 20_000, "漢字 " * 30_000]
    replace(
        encoders(PIECE_MODEL), encode_batch=spy_encode_batch, batch_bytes=50_000
    ).count(pa.array(texts))
    assert (
        all(40_000 <= size <= 50_000 for size in batch_sizes[1:-1])
        and len(batch_sizes) > 10
    )


def test_token_counts_match_reference_for_every_document(spark, sample_dir):
    expected = []
    for doc in read_records(sample_dir, DOCUMENTS):
        token_count = len(library(PIECE_MODEL)(doc["text"]))
        expected.append(
            (doc["doc_id"], len(doc["text"].encode()), token_count, token_count > 4096)
        )
    assert rows(count_tokens(spark, sample_dir)) == to_multiset(*expected)


@pytest.mark.parametrize("name", [PIECE_MODEL, BYTE_LEVEL_MODEL])
def test_token_counts_match_reference_for_edge_cases(spark, encoders, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(100_000, 1),
        " " * 200_000,
        "ab" * 100_000,
    ]
    docs = documents(spark, [(None, text) for text in texts], n_tokens="old")
    expected = [(None, text, len(library(name)(text or ""))) for text in texts]
    assert rows(with_token_counts(docs, encoders(name))) == to_multiset(*expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert count_tokens(spark, empty_corpus).collect() == []
