"""Toxicity severity scoring using ordinal regression on term frequencies.

Terms are whole words plus their stems, which let the model recognise variants of an insult that
are absent from the training data. Each feature is the square root of the term's count divided by
the text's word count, so scores are comparable across text lengths.

Weights are non-negative: benign words can lower an insult's relative frequency, but not offset it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from loadbay.llm.arrays import (
    BATCH_BYTES,
    slice_by_size,
    binary_array,
    unpack_binary_array,
    dictionary_encode_words,
    list_array,
    batched_text_udf,
)
from loadbay.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_cumulative_logit,
)
from loadbay.operators.groups import top_n_per_group
from loadbay.scratch import materialize, temporary_work

# Regularisation strengths: L1 on the sum of the weights, L2 on half the sum of their squares.
L1_PENALTY = 1e-3
L2_PENALTY = 1e-4

# Minimum ratio of a term's frequency in toxic examples to its frequency in clean ones. In a large
# sample, common stems would otherwise qualify on small differences and make the features dense.
MIN_LIFT = 3

# A stem is a prefix followed by STEM_MARKER. It matches every word that starts with that prefix.
STEM_LENGTHS = range(4, 9)
STEM_MARKER = "*"

SEVERITY_SCHEMA = "struct<severity: double, grade: int, toxic_probability: double>"

_ASCII_PUNCTUATION_TO_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Non-ASCII quotation marks, dashes and sentence punctuation to trim from words.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚¡¿…–—。，、！？"


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with term weights and thresholds between adjacent, ascending ``grades``."""

    terms: list[str]
    weights: list[float]
    thresholds: list[float]
    grades: list[int]

    def grade(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's expected grade, median grade and probability of a grade above 0."""
        scores = _extract_features(texts, self.terms).times(np.array(self.weights))
        exceedance_probs = exceedance_probabilities(scores, np.array(self.thresholds))
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)
        grades = np.array(self.grades, np.int32)
        return pa.StructArray.from_arrays(
            [
                grade_probs @ grades,
                grades[(exceedance_probs >= 0.5).sum(axis=1)],
                grade_probs @ (grades > 0),
            ],
            ["severity", "grade", "toxic_probability"],
        )


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_terms: int = 2048,
    derived_grades: int = 3,
) -> SeverityModel:
    """Fit the model on the full texts of a bounded sample of labelled documents.

    Term counting and feature selection run in Spark. Only the selected features are collected to
    the driver, which is at most ``max_examples`` times ``max_terms`` values.

    Labels with a null id, a null grade or no matching document are ignored. Texts are deduplicated,
    keeping the highest grade. With fewer than two distinct grades, the model always predicts the
    only observed grade, or 0 if there is none.

    Args:
        docs: Documents with doc_id and text columns.
        labels: Labels with doc_id and an integer grade (0 is clean, higher is more severe).
        max_examples: Maximum size of the training sample, which is selected by a hash of doc_id.
        max_terms: Maximum number of words and stems to use as features.
        derived_grades: For binary (0/1) labels, the number of quantile-based grades to split the
            toxic examples into, using the abusive-term density score from an initial fit.
    """
    labels_by_doc = labels.select("doc_id", "grade").dropna().groupBy("doc_id")
    sample = labels_by_doc.agg(F.max("grade").alias("grade")).orderBy(
        xxhash64("doc_id")
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(sample.limit(max_examples)), "doc_id"
    )
    with temporary_work(docs.sparkSession):
        hashed = labelled.withColumn("digest", xxhash64("text"))
        examples = materialize(top_n_per_group(hashed, ["digest"], [desc("grade")]))
        terms = _select_toxic_terms(examples, max_terms)
        features, observed_grades = _collect_features(examples, terms)
    levels, grades = np.unique(observed_grades, return_inverse=True)
    if len(levels) < 2:
        return SeverityModel([], [], [], levels.tolist() or [0])
    weights, thresholds = fit_cumulative_logit(features, grades, L1_PENALTY, L2_PENALTY)
    if levels.tolist() == [0, 1] and derived_grades > 1:
        scores = features.times(weights)
        cutoffs = np.quantile(
            scores[grades == 1], np.arange(1, derived_grades) / derived_grades
        )
        levels, grades = np.unique(
            grades * (1 + cutoffs.searchsorted(scores)), return_inverse=True
        )
        weights, thresholds = fit_cumulative_logit(
            features, grades, L1_PENALTY, L2_PENALTY
        )
    nonzero = np.flatnonzero(weights)
    return SeverityModel(
        [terms[i] for i in nonzero],
        weights[nonzero].tolist(),
        thresholds.tolist(),
        levels.tolist(),
    )


def with_severity(
    docs: DataFrame, model: SeverityModel, text_col: str = "text"
) -> DataFrame:
    """Add severity (the expected grade), grade (the median) and toxic_probability to each row.

    Full texts are scored without a shuffle. A null or empty text scores the same as one with no
    abusive terms. Duplicate rows get identical scores, and output columns overwrite existing
    columns of the same name.
    """
    prediction = batched_text_udf(model.grade, SEVERITY_SCHEMA)(text_col)
    output_cols = ("severity", "grade", "toxic_probability")
    return docs.withColumns({name: prediction[name] for name in output_cols})


def remove_toxic_documents(
    docs: DataFrame,
    model: SeverityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose toxic_probability is strictly below ``threshold``, unchanged."""
    return docs.filter(
        batched_text_udf(model.grade, SEVERITY_SCHEMA)(text_col)["toxic_probability"]
        < threshold
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select terms that are significantly overrepresented in toxic examples, using a G-test.

    Larger samples have more terms that could pass by chance, so the significance threshold grows
    with the sample size.
    """
    total, toxic_total = examples.select(count("*"), count_if(col("grade") > 0)).first()
    term_counts = (
        examples.select("text", "grade")
        .mapInArrow(
            _count_document_frequencies, "term string, holders long, toxic long"
        )
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
    )

    def g_component(observed: Column, expected: Column) -> Column:
        return 2 * observed * zeroifnull(log(try_divide(observed, expected)))

    # A pseudocount of one clean example keeps the test defined when all examples are toxic.
    doc_freq = col("holders")
    toxic_freq = col("toxic")
    expected_toxic = doc_freq * toxic_total / (total + 1)
    g_statistic = g_component(toxic_freq, expected_toxic) + g_component(
        doc_freq - toxic_freq, doc_freq - expected_toxic
    )
    exceeds_min_lift = (
        toxic_freq * (total + 1 - toxic_total)
        > (doc_freq - toxic_freq) * toxic_total * MIN_LIFT
    )
    significant_terms = term_counts.filter(
        exceeds_min_lift & (g_statistic > 2 * math.log(total + 1))
    )
    most_specific_first = (
        col("term").endswith(STEM_MARKER),
        F.length("term").desc(),
        "term",
    )
    ranked = significant_terms.orderBy(g_statistic.desc(), *most_specific_first)
    top_terms = [row.term for row in ranked.take(max_terms * (1 + len(STEM_LENGTHS)))]
    return list(_drop_redundant_stems(top_terms))[:max_terms]


def _drop_redundant_stems(ranked_terms: list[str]) -> Iterator[str]:
    """Drop stems that rank below a more specific term with the same prefix.

    A stem derived from a single insult would only cause false positives on benign words that share
    the prefix.
    """
    redundant_stems = set()
    for term in ranked_terms:
        if term not in redundant_stems:
            yield term
        redundant_stems.update(term[:length] + STEM_MARKER for length in STEM_LENGTHS)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies for each term, overall and in toxic examples.

    Each distinct word counts once per example, so one example can count several times for a stem.
    """
    for batch in batches:
        texts, is_toxic = batch["text"].fill_null(""), batch["grade"].to_numpy() > 0
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
            words, row_ids, word_ids = _words(texts[row_slice])
            row_ids, word_ids, _ = _count_pairs(row_ids << 32 | word_ids)
            encoded_terms = _terms(words).dictionary_encode()
            row_ids, term_ids, counts = _count_terms(
                row_ids, word_ids, encoded_terms.indices
            )
            doc_freq, toxic_freq = (
                np.bincount(term_ids, weights).astype(np.int64)
                for weights in (counts, counts * is_toxic[row_slice][row_ids])
            )
            yield pa.record_batch(
                {
                    "term": encoded_terms.dictionary,
                    "holders": doc_freq,
                    "toxic": toxic_freq,
                }
            )


def _collect_features(
    examples: DataFrame, terms: list[str]
) -> tuple[SparseRows, np.ndarray]:
    def featurise_batch(texts: pa.Array) -> pa.Array:
        row_ids, term_ids, values, _ = _extract_features(texts, terms)
        pairs = pa.StructArray.from_arrays(
            [term_ids.astype(np.int32), values], ["term", "value"]
        )
        return list_array(pairs, np.bincount(row_ids, minlength=len(texts)))

    features_udf = batched_text_udf(
        featurise_batch, "array<struct<term: int, value: double>>"
    )
    table = examples.select(
        "digest", "grade", features_udf("text").alias("entries")
    ).toArrow()
    table = table.sort_by("digest")
    entries = table["entries"].combine_chunks()
    term_ids, values = (field.to_numpy() for field in entries.flatten().flatten())
    row_ids = pc.list_parent_indices(entries).to_numpy()
    return (
        SparseRows(row_ids, term_ids, values, (len(table), len(terms))),
        table["grade"].to_numpy(),
    )


def _extract_features(texts: pa.Array, vocabulary: list[str]) -> SparseRows:
    words, row_ids, word_ids = _words(texts)
    doc_lengths = np.bincount(row_ids, minlength=len(texts))
    term_lookup = pc.index_in(_terms(words), pa.array(vocabulary, pa.string()))
    row_ids, term_ids, counts = _count_terms(row_ids, word_ids, term_lookup)
    return SparseRows(
        row_ids,
        term_ids,
        np.sqrt(counts / doc_lengths[row_ids]),
        (len(texts), len(vocabulary)),
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return lowercase, punctuation-free words, encoded as in ``dictionary_encode_words``."""
    text_bytes, lengths = unpack_binary_array(texts, np.uint8)
    cleaned_texts = binary_array(
        _ASCII_PUNCTUATION_TO_SPACES[text_bytes], lengths
    ).view(pa.string())
    raw_words, row_ids, raw_word_ids = dictionary_encode_words(
        pc.utf8_split_whitespace(cleaned_texts)
    )
    words = pc.utf8_trim(
        pc.utf8_lower(raw_words), _UNICODE_PUNCTUATION
    ).dictionary_encode()
    return words.dictionary, row_ids, words.indices.to_numpy()[raw_word_ids]


def _terms(words: pa.Array) -> pa.Array:
    """Return the words, then their stems for each stem length; null where a word is too short."""
    word_lengths = pc.utf8_length(words)
    terms = [words]
    for length in STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        stems = pc.binary_join_element_wise(prefixes, STEM_MARKER, "")
        terms.append(pc.if_else(pc.greater_equal(word_lengths, length), stems, None))
    return pa.concat_arrays(terms)


def _count_terms(
    row_ids: np.ndarray, word_ids: np.ndarray, term_lookup: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row ids, term ids, counts) for the :func:`_terms` with an id in ``term_lookup``."""
    term_lookup = (
        term_lookup.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    )
    has_known_term = (term_lookup >= 0).any(axis=0)[word_ids]
    term_ids = term_lookup[:, word_ids[has_known_term]]
    return _count_pairs((row_ids[has_known_term] << 32 | term_ids)[term_ids >= 0])


def _count_pairs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the high 32 bits, low 32 bits and count of each distinct 64-bit value."""
    pairs, counts = np.unique(packed, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
