"""Secret scanning: high-recall rules find candidates, and a random forest classifies them.

The forest is trained on labelled findings. Its features are a candidate's length, character
transitions and dictionary coverage, plus terms from its path and surrounding text. Detection,
scoring and redaction run in a single pass over each full text, without a shuffle.

In all functions, null or empty texts yield no candidates, null paths yield no terms, duplicate
rows get identical results, and output columns overwrite existing columns of the same name.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    xxhash64,
)

from loadbay.functions import ColumnOrName
from loadbay.llm.arrays import list_array, batched_text_udf
from loadbay.llm.forest import Forest, train_forest
from loadbay.llm.secret_candidates import (
    CANDIDATE_SCHEMA,
    Candidate,
    extract_candidates,
    context_terms,
    shape_features,
)
from loadbay.operators.reshape import columns_except
from loadbay.scratch import materialize, temporary_work

REDACTED = "[REDACTED]"

CANDIDATES_PER_BATCH = 4096

FINDING_SCHEMA = "rule: string, start: bigint, length: bigint, probability: double, is_secret: boolean"


@dataclass(frozen=True)
class FeatureExtractor:
    """Builds features from a ``dictionary`` of common words and multi-hot context ``terms``."""

    dictionary: frozenset[str]
    terms: list[str]

    def of(self, candidate: Candidate, path: str | None) -> list[float]:
        """Return the feature vector for a candidate."""
        candidate_terms = context_terms(candidate, path)
        context_features = [float(term in candidate_terms) for term in self.terms]
        return shape_features(candidate.value, self.dictionary) + context_features


@dataclass(frozen=True)
class SecretModel:
    """Random forest classifier that flags candidates with probability >= ``threshold``."""

    features: FeatureExtractor
    forest: Forest | None
    threshold: float = 0.5

    def judge(
        self, texts: pa.Array, paths: pa.Array
    ) -> Iterator[list[tuple[Candidate, float]]]:
        """Yield each text's (candidate, probability) pairs. Without a forest, all score 1.0."""
        candidates_per_text = extract_candidates(texts)
        feature_rows = (
            self.features.of(candidate, path)
            for candidates, path in zip(candidates_per_text, paths.to_pylist())
            for candidate in candidates
        )
        probabilities = self._chances(feature_rows) if self.forest else repeat(1.0)
        for candidates in candidates_per_text:
            yield [(candidate, next(probabilities)) for candidate in candidates]

    def _chances(self, feature_rows: Iterator[list[float]]) -> Iterator[float]:
        while batch := list(islice(feature_rows, CANDIDATES_PER_BATCH)):
            yield from self.forest.predict(np.array(batch)).tolist()


def find_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return one row per candidate for review.

    The text column is replaced by rule, start, value, before and after. Other columns are kept.
    """

    def extract_batch(texts: pa.Array) -> pa.Array:
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.array(
            extract_candidates(texts),
            pa.list_(pa.struct(zip(Candidate._fields, types))),
        )

    other_cols = columns_except(docs, text_col, *Candidate._fields)
    return docs.select(
        *other_cols,
        inline(
            batched_text_udf(extract_batch, f"array<struct<{CANDIDATE_SCHEMA}>>")(
                text_col
            )
        ),
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Collection[str],
    *,
    max_findings: int = 100_000,
    max_terms: int = 128,
    num_trees: int = 40,
    max_depth: int = 12,
    seed: int = 0,
) -> SecretModel:
    """Train the random forest on deduplicated findings, ignoring unlabelled rows.

    Args:
        findings: Output of :func:`find_candidates` with a path column and an is_secret label.
            Unless both classes are present, the model classifies every candidate as a secret.
        dictionary: Common words in lowercase.
        max_findings: Maximum size of the training sample, which is selected by hash.
        max_terms: Number of most frequent path and context terms to use as features.
    """
    input_cols = ["value", "rule", "before", "after", "path"]
    labelled = (
        findings.filter(isnotnull("is_secret"))
        .select(*input_cols, "is_secret")
        .fillna("")
    )

    def iter_findings(*columns: pa.Array) -> Iterator[tuple[Candidate, str]]:
        for value, rule, before, after, path in zip(
            *(column.to_pylist() for column in columns)
        ):
            yield Candidate(rule, 0, value, before, after), path

    def extract_terms(*columns: pa.Array) -> pa.Array:
        terms = [sorted(context_terms(*finding)) for finding in iter_findings(*columns)]
        return pa.array(terms, pa.list_(pa.string()))

    def extract_features(*columns: pa.Array) -> pa.Array:
        features = np.array(
            [extractor.of(*finding) for finding in iter_findings(*columns)]
        )
        return list_array(features.ravel(), np.full(len(features), features.shape[1]))

    with temporary_work(findings.sparkSession):
        sorted_by_hash = labelled.distinct().orderBy(xxhash64(*labelled.columns))
        sample = materialize(sorted_by_hash.limit(max_findings))
        terms = sample.select(
            explode(batched_text_udf(extract_terms, "array<string>")(*input_cols))
        )
        top_terms = (
            terms.groupBy("col").count().orderBy(desc("count"), "col").take(max_terms)
        )
        extractor = FeatureExtractor(
            frozenset(dictionary), [term for term, _ in top_terms]
        )
        if not sample.select(F.min("is_secret") != F.max("is_secret")).first()[0]:
            return SecretModel(extractor, None)
        examples = sample.select(
            batched_text_udf(extract_features, "array<double>")(*input_cols).alias(
                "features"
            ),
            col("is_secret").alias("label"),
        )
        return SecretModel(
            extractor, train_forest(materialize(examples), num_trees, max_depth, seed)
        )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: ColumnOrName, text_col: str = "text"
) -> DataFrame:
    """Scan each text for secrets and add the findings and redacted_text columns.

    Each finding contains rule, start (0-based, in code points), length, probability and is_secret,
    but not the matched value. redacted_text is null for a null text.
    """
    scan_result = _scan(text_col, path, model)
    return docs.withColumns(
        {
            "findings": scan_result["findings"],
            "redacted_text": coalesce(scan_result["redacted"], text_col),
        }
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, path: ColumnOrName, text_col: str = "text"
) -> DataFrame:
    """Replace each secret in the text column with ``REDACTED``, keeping all rows."""
    return docs.withColumn(
        text_col, coalesce(_scan(text_col, path, model)["redacted"], text_col)
    )


def _scan(text_col: str, path: ColumnOrName, model: SecretModel) -> Column:
    """Return a struct of findings and redacted text; the text is null if nothing was redacted."""

    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        findings, redacted = [], []
        for row_idx, scored_candidates in enumerate(model.judge(texts, paths)):
            findings.append(
                [
                    (
                        candidate.rule,
                        candidate.start,
                        len(candidate.value),
                        prob,
                        prob >= model.threshold,
                    )
                    for candidate, prob in scored_candidates
                ]
            )
            secrets = [
                candidate
                for candidate, prob in scored_candidates
                if prob >= model.threshold
            ]
            redacted.append(
                _redact(texts[row_idx].as_py(), secrets) if secrets else None
            )
        names = ("rule", "start", "length", "probability", "is_secret")
        types = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())
        findings = pa.array(findings, pa.list_(pa.struct(zip(names, types))))
        return pa.StructArray.from_arrays(
            [findings, pa.array(redacted, pa.string())], ["findings", "redacted"]
        )

    fields = f"findings: array<struct<{FINDING_SCHEMA}>>, redacted: string"
    return batched_text_udf(scan_batch, f"struct<{fields}>")(text_col, path)


def _redact(text: str, secrets: Sequence[Candidate]) -> str:
    starts = [0, *(secret.start + len(secret.value) for secret in secrets)]
    ends = [*(secret.start for secret in secrets), len(text)]
    return REDACTED.join(text[start:end] for start, end in zip(starts, ends))
