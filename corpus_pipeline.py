"""Training data pipeline: toxicity filtering, near-deduplication, secret redaction and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of corpus tables. All stages but the last preserve their input columns.
Every stage handles nulls, empty or very long texts, duplicate rows, extra columns and empty input.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from loadbay.files import Folder
from loadbay.llm.near_duplicates import remove_near_duplicates
from loadbay.llm.queries import secret_model, severity_model, training_pieces
from loadbay.llm.secret_scan import redact_secrets
from loadbay.llm.tables import DOCUMENTS, LABELS
from loadbay.llm.toxicity import remove_toxic_documents
from loadbay.operators.sizing import repartition_for_parsing
from loadbay.scratch import scratch_path, temporary_work
from loadbay.sources.reader import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model of the corpus labels.

    Each row is scored on its text alone. Null text is treated as empty.
    """
    return remove_toxic_documents(
        repartition_for_parsing(docs), severity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on 5-word shingles).

    Rows are also deduplicated by id. Rows with no words or a null id are always kept.
    """
    return remove_near_duplicates(repartition_for_parsing(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text and recompute ``n_chars``, without dropping any rows.

    The source column is used as the path. Null text stays null and keeps its ``n_chars``.
    """
    redacted_df = redact_secrets(
        repartition_for_parsing(docs), secret_model(spark), path="source"
    )
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into segments of packed sequences that share the same source mix.

    Null or empty text yields only the EOS token. A null source is treated as a separate source.
    """
    return training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared scratch space.

    If ``work_dir`` is set, outputs are checkpointed there instead, and an interrupted run resumes
    after its last completed stage. Changes to documents or labels trigger a full rerun; changes to
    code or tokenizers require a new ``work_dir``.
    """
    if work_dir is None:
        checkpoint_dir = Folder(spark, scratch_path(spark, "pipeline"))
    else:
        checkpoint_dir = Folder(
            spark, f"{work_dir}/{_corpus_fingerprint(spark, sf_dir)}"
        )
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for stage_name, stage in STAGES:
        # Each attempt writes to its own directory, which is committed once the marker points to it.
        commit_marker = f"{stage_name}.finished"
        if not checkpoint_dir.exists(commit_marker):
            attempt_dir = f"{stage_name}-{uuid.uuid4().hex}"
            with temporary_work(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    checkpoint_dir.path(attempt_dir)
                )
            checkpoint_dir.create(commit_marker, attempt_dir)
        docs = spark.read.parquet(
            checkpoint_dir.path(checkpoint_dir.read_text(commit_marker))
        )
    return docs


def _corpus_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the pipeline's input files."""
    corpus_dir = Folder(spark, sf_dir)
    digest = hashlib.sha256()
    for table in (DOCUMENTS, LABELS):
        for file in sorted(corpus_dir.data_files(f"{table.name}.parquet")):
            digest.update(repr(file).encode())
    return digest.hexdigest()[:16]
