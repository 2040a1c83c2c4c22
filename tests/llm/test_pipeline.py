"""The credential and the insult "blarg" in this file are made up for the tests."""

import struct
from collections import defaultdict

import pytest

import corpus_pipeline
from loadbay.llm.queries import BYTE_LEVEL_MODEL
from loadbay.llm.secret_scan import REDACTED
from loadbay.llm.tables import DOCUMENTS, LABELS
from loadbay.scratch import materialize
from loadbay.sources.reader import read_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, replace_random_words
from tests.llm.test_token_counts import library
from tests.support import to_multiset, rows


@pytest.fixture(autouse=True)
def one_forest(monkeypatch, starter_model):
    monkeypatch.setattr(corpus_pipeline, "secret_model", lambda _: starter_model)


def test_each_stage_transforms_corpus_and_preserves_clean_edge_cases(spark, source):
    clean = dict(
        enumerate([*(generate_text(80, seed) for seed in range(40)), *EDGE_CASE_TEXTS])
    )
    clean |= {None: "no id", 60: generate_text(100_000, 60)}
    toxic = {
        n: f"{generate_text(80, n)} blarg, {'blarg ' * (n % 4)}"
        for n in range(100, 120)
    }
    duplicates = {200: clean[0], 201: replace_random_words(clean[1], 1, 1)}
    secret_template = generate_text(30, 300) + ' token = "{}"'
    with_secret = {300: secret_template.format("7c1e9b04d2af63585be1c07d94a2f6e3")}
    redacted = clean | {300: secret_template.format(REDACTED)}

    def to_records(*text_maps):
        pairs = [pair for text_by_id in text_maps for pair in text_by_id.items()]
        return [
            (n, text, None, "web" if n else None, len(text or "")) for n, text in pairs
        ]

    source.deliver(
        DOCUMENTS, to_records(clean, {5: clean[5]}, toxic, duplicates, with_secret)
    )
    source.deliver(LABELS, [(n, None, int(n in toxic)) for n in (*range(40), *toxic)])
    conflicting_cols = [
        f"'own' AS {name}" for name in ("grade", "component_id", "findings", "ids")
    ]
    docs = read_table(spark, source.path, DOCUMENTS).selectExpr("*", *conflicting_cols)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    retained = [
        to_records(clean, {5: clean[5]}, duplicates, with_secret),
        to_records(clean, with_secret),
    ]
    for (_, stage), expected in zip(
        filter_stages, [*retained, to_records(redacted)], strict=True
    ):
        docs = materialize(stage(spark, docs, source.path))
        assert rows(docs) == to_multiset(
            *((*record, *["own"] * 4) for record in expected)
        )

    packed_ids = defaultdict(list)
    for chunk in sorted(
        pack(spark, docs, source.path).collect(), key=lambda chunk: chunk.start
    ):
        packed_ids[chunk.doc_id] += struct.unpack(f"<{chunk.length}I", chunk.ids)
    encode = library(BYTE_LEVEL_MODEL)
    assert packed_ids == {
        doc_id: [*encode(text or ""), 0] for doc_id, text in redacted.items()
    }


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_interrupted_run_resumes_unless_corpus_changed(
    spark, source, tmp_path, monkeypatch
):
    started_stages = []

    def run(last_stage_expr):
        def make_stage(name, text_expr):
            def transform(_, docs, __):
                started_stages.append(name)
                return docs.selectExpr("doc_id", f"{text_expr} AS text")

            return name, transform

        stages = [
            make_stage("first", "upper(text)"),
            make_stage("last", last_stage_expr),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        started_stages.clear()
        return rows(corpus_pipeline.run(spark, source.path, str(tmp_path / "work")))

    source.deliver(DOCUMENTS, [(1, "one")])
    source.deliver(LABELS, [])
    with pytest.raises(Exception, match="stopped"):
        run("string(raise_error('stopped'))")
    assert (run("text"), started_stages) == (to_multiset((1, "ONE")), ["last"])
    assert (run("text"), started_stages) == (to_multiset((1, "ONE")), [])
    source.deliver(DOCUMENTS, [(2, "two")])
    assert (run("text"), started_stages) == (
        to_multiset((1, "ONE"), (2, "TWO")),
        ["first", "last"],
    )
