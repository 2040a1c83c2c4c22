"""Tests that operators writing tables or files are idempotent under task retries."""

from datetime import datetime

import pytest
from pyspark import TaskContext

from loadbay.llm.near_duplicates import find_near_duplicates
from loadbay.llm.queries import training_pieces
from loadbay.llm.warc import read_archive, write_archive
from loadbay.scratch import scratch_path
from tests.llm.support import documents, generate_text, replace_random_words
from tests.support import rows, settings


def archived(docs):
    pages = docs.selectExpr(
        "'urn:t:' || doc_id AS record_id",
        "source AS url",
        "text AS payload",
        "doc_id precedence",
    )
    archive_path = scratch_path(docs.sparkSession, "archive")
    write_archive(
        pages, archive_path, datetime(2024, 5, 6), frame_bytes=2000, bundle_bytes=2000
    )
    return read_archive(docs.sparkSession, archive_path)


def fail_first_task_attempt(docs, marker_file):
    """Pass rows through unchanged, failing each task's first attempt after its last batch."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_file.touch()
            raise OSError("A failure made up for the test")

    return docs.mapInArrow(inject_failure, docs.schema)


@pytest.mark.parametrize("operator", [find_near_duplicates, training_pieces, archived])
def test_task_retry_does_not_drop_or_duplicate_rows(spark, tmp_path, operator):
    texts = [generate_text(100, seed) for seed in range(40)]
    texts += [*texts[:10], *(replace_random_words(text, 1, 1) for text in texts[5:15])]
    docs = documents(spark, texts, source="web")
    marker_file = tmp_path / "failed"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert rows(operator(fail_first_task_attempt(docs, marker_file))) == rows(
            operator(docs)
        )
    assert marker_file.exists()
