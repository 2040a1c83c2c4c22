import heapq
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm.encoders import tokenizer_path
from loadbay.llm.lattice import best_segmentations, load_vocabulary
from loadbay.llm.queries import N_BEST, PIECE_MODEL, segment_n_best
from loadbay.llm.segmentation import decoded, segment_documents
from loadbay.llm.tables import DOCUMENTS
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_records


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def best_scores(vocabulary):
    """Return a reference scorer that tracks the n best scores at each position of the full text."""
    model = vocabulary.processor
    scores = {
        model.id_to_piece(id_): model.get_score(id_) for id_ in range(259, len(model))
    }
    unknown_score = min(scores.values()) - 10

    def compute_best_scores(text, n_best):
        text, best = model.normalize(text), [[0.0]]
        for end in range(1, len(text) + 1):
            candidates = []
            for start in range(max(0, end - 16), end):
                score = scores.get(
                    text[start:end], unknown_score if end - start == 1 else None
                )
                candidates += (
                    []
                    if score is None
                    else [prefix_score + score for prefix_score in best[start]]
                )
            best.append(heapq.nlargest(n_best, candidates))
        return best[-1]

    return compute_best_scores


def check_batch(texts, n_best, vocabulary, best_scores):
    model = vocabulary.processor
    segmentations = best_segmentations(pa.array(texts), vocabulary, n_best).to_pylist()
    for text, paths in zip(texts, segmentations, strict=True):
        assert [path["score"] for path in paths] == best_scores(text, n_best)
        assert len({tuple(path["ids"]) for path in paths}) == len(paths)
        for path in paths:
            assert model.decode(path["ids"]) == text.replace("▁", " ")
            if not any(map(model.is_byte, path["ids"])):
                assert sum(map(model.get_score, path["ids"])) == path["score"]
        assert best_segmentations(pa.array([text]), vocabulary, n_best).to_pylist() == [
            paths
        ]


@pytest.mark.parametrize("n_best", [1, 2, 5, 40])
def test_n_best_paths_match_reference_for_edge_cases(vocabulary, best_scores, n_best):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(200, 1),
        "same same same same",
    ]
    check_batch(texts, n_best, vocabulary, best_scores)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("theinrs  ▁\n.é😀\U0001fae9", max_size=25), min_size=1, max_size=4)
)
def test_n_best_paths_match_reference_for_random_texts(vocabulary, best_scores, texts):
    check_batch(texts, 6, vocabulary, best_scores)


def test_unigram_segmentation_matches_sentencepiece(tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto()
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    for rank, piece in enumerate("▁ a b c ab bc ▁a abc ca ▁ab".split(), 2):
        model.pieces.add(piece=piece, score=-(rank**0.37))
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    unigram = load_vocabulary(str(tmp_path / "unigram.model"))
    text = "  abca   cb"
    (paths,) = best_segmentations(pa.array([text]), unigram, 6).to_pylist()
    assert [path["ids"] for path in paths] == unigram.processor.nbest_encode(
        text, nbest_size=6
    )


def test_returns_ranked_segmentations_for_every_document(spark, small_dir, best_scores):
    ranked_scores = defaultdict(list)
    for row in segment_n_best(spark, small_dir).collect():
        assert row.round_trip and row.n_pieces == len(row.ids)
        ranked_scores[row.doc_id].append((row.rank, row.score))
    for doc in read_records(small_dir, DOCUMENTS):
        assert ranked_scores[doc["doc_id"]] == list(
            enumerate(best_scores(doc["text"], N_BEST), 1)
        )


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, generate_text(400_000, 1)),
    ]
    segmented_df = segment_documents(
        documents(spark, texts, ids="old", note="own"), vocabulary, 2
    )
    assert segmented_df.columns == ["doc_id", "text", "note", "rank", "score", "ids"]
    decoded_rows = segmented_df.select(
        "doc_id", "text", decoded("ids", vocabulary)
    ).collect()
    assert all(decoded_text == (text or "") for _, text, decoded_text in decoded_rows)
    counts = [
        sum(row.doc_id == doc_id for row in decoded_rows) for doc_id in (0, 1, None, 99)
    ]
    assert counts == [1, 1, 4, 2]


def test_decoding_matches_sentencepiece_for_special_and_malformed_sequences(
    spark, vocabulary
):
    model = vocabulary.processor
    word_ids = model.encode("  two words")
    lead_byte_id = model.piece_to_id("<0xE2>")
    sequences = [
        word_ids,
        [1, *word_ids, 2],
        [0, *word_ids],
        [lead_byte_id, *word_ids],
        [35, 35],
        [],
        None,
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array(sequences, pa.list_(pa.int32()))})
    )
    texts = [
        text
        for (text,) in ids_df.coalesce(1).select(decoded("ids", vocabulary)).collect()
    ]
    assert texts == [model.decode(ids or []) for ids in sequences]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert segment_n_best(spark, empty_corpus).collect() == []
