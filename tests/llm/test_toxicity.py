import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from loadbay.llm.ordinal import SparseRows, fit_cumulative_logit
from loadbay.llm.queries import grade_toxicity
from loadbay.llm.tables import DOCUMENTS, LABELS
from loadbay.llm.toxicity import (
    SeverityModel,
    train_severity_model,
    with_severity,
    remove_toxic_documents,
)
from loadbay.sources.reader import read_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, documents, generate_text
from tests.support import to_multiset, frame, rows

# "blarg" and "snorkwit" are insults made up for the tests.
MODEL = SeverityModel(["blarg"], [40.0], [4.0, 12.0], [0, 1, 2])


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = rng.random((20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    weights = np.array([4.0, 2.0, 0.0])
    thresholds = np.array([0.5, 2.0, 3.5])
    grades = thresholds.searchsorted(dense @ weights + rng.logistic(size=len(dense)))
    features = SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)
    fitted_weights, fitted_thresholds = fit_cumulative_logit(
        features, grades, 0.0, 1e-6
    )
    assert fitted_weights == pytest.approx(weights, abs=0.15)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_classifies_held_out_documents(spark, samples):
    docs, labels = (
        read_table(spark, str(samples / "sf0.1"), t) for t in (DOCUMENTS, LABELS)
    )
    is_held_out = col("doc_id") % 4 == 0
    model = train_severity_model(
        docs, labels.filter(~is_held_out).withColumn("grade", col("toxic"))
    )
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)
    scored_df = with_severity(docs.join(labels.filter(is_held_out), "doc_id"), model)
    rate_rows = (
        scored_df.rollup("toxic", "quality").agg(avg(expr("int(grade > 0)"))).collect()
    )
    rejection_rates = {(toxic, quality): rate for toxic, quality, rate in rate_rows}
    assert rejection_rates[1, 1] > 0.97 and rejection_rates[0, None] < 0.01
    # Some low-quality documents are labelled toxic but no longer contain any abusive words.
    assert rejection_rates[1, None] > 0.93


def test_small_training_set_detects_most_toxic_documents(spark, samples):
    docs, labels = (
        read_table(spark, str(samples / "sf0.1"), t) for t in (DOCUMENTS, LABELS)
    )
    is_train = col("doc_id") % 10 == 0
    model = train_severity_model(
        docs, labels.filter(is_train).withColumn("grade", col("toxic"))
    )
    scored_df = with_severity(docs.join(labels.filter(~is_train), "doc_id"), model)
    rejection_rates = dict(
        scored_df.groupBy("toxic").agg(avg(expr("int(grade > 0)"))).collect()
    )
    assert rejection_rates[1] > 0.75 and rejection_rates[0] < 0.01


def test_stem_is_flagged_only_if_shared_by_multiple_insults(spark):
    insults = (
        [f"blarg{generate_text(1, n)}" for n in range(30)]
        + ["snorkwit"] * 30
        + [""] * 90
    )
    docs = documents(
        spark, [f"{generate_text(50, n)} {insult}" for n, insult in enumerate(insults)]
    )
    grades = [(n, int(bool(insult))) for n, insult in enumerate(insults)]
    labels = frame(spark, grades, doc_id="bigint", grade="int")
    model = train_severity_model(docs, labels, derived_grades=1)
    expected_grades = {
        "Blargish": 1,
        "snorkwit": 1,
        "snorkel": 0,
        "blarney": 0,
        "bla": 0,
    }
    unseen_docs = documents(
        spark, [f"{generate_text(50, 1000)} {word}" for word in expected_grades]
    )
    assert rows(with_severity(unseen_docs, model), "doc_id", "grade") == to_multiset(
        *enumerate(expected_grades.values())
    )


def test_learns_explicit_grades_despite_invalid_labels(spark):
    def make_text(seed, grade):
        return generate_text(100, seed) + " Blarg!" * (0, 0, 2, 0, 0, 12)[grade]

    grades = [(0, 2, 5)[doc_id % 3] for doc_id in range(90)]
    texts = [(doc_id, make_text(doc_id, grade)) for doc_id, grade in enumerate(grades)]
    docs = documents(
        spark, [*texts, texts[1], (90, None), (None, "no id")], grade="clashes"
    )
    invalid_labels = [(1, 0), (90, 0), (999, 5), (None, 2), (3, None)]
    labels = frame(
        spark, [*enumerate(grades), *invalid_labels], doc_id="bigint", grade="int"
    )
    model = train_severity_model(docs, labels)
    unseen_docs = documents(
        spark, [(grade, make_text(1000 + grade, grade)) for grade in (0, 2, 5)]
    )
    for grade, row in collect_by_key(with_severity(unseen_docs, model)).items():
        assert row.grade == grade and row.severity == pytest.approx(grade, abs=0.3)


def test_severity_is_expected_grade_of_full_text(spark):
    long_text = generate_text(300_000, 1) + " “BLARG”," * 100_000
    docs = documents(
        spark,
        ["blarg " + generate_text(99, 1), long_text, *EDGE_CASE_TEXTS],
        severity="clashes",
    )
    predictions = collect_by_key(with_severity(docs, MODEL))
    assert predictions[0].toxic_probability == pytest.approx(0.5)
    assert predictions[0].severity == pytest.approx(0.5 + 1 / (1 + np.exp(8)))
    assert predictions[1].grade == 2
    for doc_id in range(2, len(predictions)):
        assert predictions[doc_id].severity == pytest.approx(
            sum(1 / (1 + np.exp([4, 12])))
        )


def test_filter_preserves_clean_rows_and_rejects_scores_at_threshold(spark):
    boundary_model = SeverityModel(["blarg"], [4.0], [4.0], [0, 1])
    texts = [(1, "fine"), (1, "fine"), (None, None), (2, "blarg"), (None, "blarg")]
    clean_df = remove_toxic_documents(
        documents(spark, texts, grade="own"), boundary_model
    )
    assert rows(clean_df) == to_multiset(
        (1, "fine", "own"), (1, "fine", "own"), (None, None, "own")
    )


def test_model_trained_on_single_grade_predicts_that_grade(spark):
    docs = documents(spark, ["some text", "other text"])
    model = train_severity_model(
        docs, frame(spark, [(0, 0)], doc_id="bigint", grade="int")
    )
    assert rows(with_severity(docs, model), "severity", "grade") == to_multiset(
        (0.0, 0), (0.0, 0)
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert grade_toxicity(spark, empty_corpus).collect() == []
