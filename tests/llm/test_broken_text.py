"""The corrupted bytes, the credential and the insult "blarg" are made up for the tests."""

import pytest
from pyspark.sql.functions import col, lit

from loadbay.llm.encoders import load_encoder, tokenizer_path
from loadbay.llm.fingerprints import with_fingerprint
from loadbay.llm.lattice import load_vocabulary
from loadbay.llm.minhash import CirculantMinHash
from loadbay.llm.queries import PIECE_MODEL, training_pieces
from loadbay.llm.secret_scan import REDACTED, redact_secrets
from loadbay.llm.segmentation import segment_documents
from loadbay.llm.token_counts import with_token_counts
from loadbay.llm.toxicity import SeverityModel, with_severity

INVALID_UTF8 = b"caf\xe9\xff blarg and a character cut short \xe2\x82"

OPERATORS = {
    "toxicity": lambda docs: with_severity(
        docs, SeverityModel(["blarg"], [9.0], [1.0], [0, 1])
    ),
    "fingerprints": with_fingerprint,
    "segmentation": lambda docs: segment_documents(
        docs, load_vocabulary(tokenizer_path(PIECE_MODEL)), 2
    ),
    "minhash": lambda docs: docs.select(CirculantMinHash().sketch("text")),
    "token_counts": lambda docs: with_token_counts(
        docs, load_encoder(docs.sparkSession, tokenizer_path(PIECE_MODEL))
    ),
    "packing": training_pieces,
}


def document(spark, content):
    text = lit(content).cast("string").alias("text")
    return spark.range(1, numPartitions=1).select(
        col("id").alias("doc_id"), text, lit("web").alias("source")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, name):
    actual, expected = (
        OPERATORS[name](document(spark, content)).drop("text").collect()
        for content in (INVALID_UTF8, INVALID_UTF8.decode(errors="replace").encode())
    )
    assert actual == expected != []


def test_redaction_repairs_utf8_only_in_redacted_text_and_accepts_any_path_column(
    spark, starter_model
):
    text_with_secret = INVALID_UTF8 + b' token = "7c1e9b04d2af63585be1c07d94a2f6e3"'
    docs = document(spark, INVALID_UTF8).union(document(spark, text_with_secret))
    redacted_df = redact_secrets(docs, starter_model, path="doc_id").selectExpr(
        "binary(text)"
    )
    expected = f'{INVALID_UTF8.decode(errors="replace")} token = "{REDACTED}"'.encode()
    assert [text for (text,) in redacted_df.collect()] == [INVALID_UTF8, expected]
