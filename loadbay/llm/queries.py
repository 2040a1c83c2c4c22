"""Queries that run the operators on the corpus tables in ``data_dir`` with default settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    size,
)

from loadbay.llm.encoders import load_encoder, tokenizer_path
from loadbay.llm.lattice import load_vocabulary
from loadbay.llm.minhash import CirculantMinHash
from loadbay.llm.near_duplicates import find_near_duplicates
from loadbay.llm.neighbours import build_index, search_index
from loadbay.llm.packing import pack_mixture
from loadbay.llm.secret_examples import train_baseline_model
from loadbay.llm.secret_scan import SecretModel, scan_secrets
from loadbay.llm.segmentation import segment_documents
from loadbay.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from loadbay.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from loadbay.llm.token_counts import with_token_counts
from loadbay.llm.toxicity import SeverityModel, train_severity_model, with_severity
from loadbay.llm.warc import read_archive, write_archive
from loadbay.operators.sizing import repartition_for_parsing
from loadbay.scratch import scratch_path
from loadbay.sources.reader import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"

N_BEST = 3
TOKEN_LIMIT = 4096
CONTEXT_WINDOW = 1024
END_ID = 0
NUM_SHARDS = 8
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
PAGE_URN = "urn:page:"


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on the corpus's binary toxicity labels."""
    labels = read_table(spark, data_dir, LABELS).select(
        "doc_id", col("toxic").alias("grade")
    )
    return train_severity_model(read_table(spark, data_dir, DOCUMENTS), labels)


def secret_model(spark: SparkSession) -> SecretModel:
    """Train the baseline forest classifier, for use on a corpus with no labelled findings."""
    return train_baseline_model(spark, tokenizer_path(PIECE_MODEL))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into windows that each match the corpus's source mixture."""
    encoder = load_encoder(docs.sparkSession, tokenizer_path(BYTE_LEVEL_MODEL))
    pieces = pack_mixture(
        repartition_for_parsing(docs), encoder, window=CONTEXT_WINDOW, end_id=END_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3), grade and toxicity flag."""
    graded = with_severity(
        _read_documents(spark, data_dir), severity_model(spark, data_dir)
    )
    is_toxic = (col("grade") > 0).alias("toxic")
    return graded.select("doc_id", "severity", "grade", "toxic_probability", is_toxic)


def segment_n_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's n-best segmentations with token ids and a round-trip decode check."""
    vocabulary = load_vocabulary(tokenizer_path(PIECE_MODEL))
    return segment_documents(
        _read_documents(spark, data_dir), vocabulary, N_BEST, decode=True
    ).select(
        "doc_id",
        "rank",
        "score",
        size("ids").alias("n_pieces"),
        "ids",
        (col("decoded") == col("text")).alias("round_trip"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by four-word shingles and flag one document per cluster to keep."""
    docs = repartition_for_parsing(read_table(spark, data_dir, DOCUMENTS))
    clusters = find_near_duplicates(docs, CirculantMinHash(shingle_words=4))
    return clusters.withColumn("kept", col("doc_id") == col("component_id"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the model's context limit."""
    encoder = load_encoder(spark, tokenizer_path(PIECE_MODEL))
    return with_token_counts(_read_documents(spark, data_dir), encoder).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return training_pieces(read_table(spark, data_dir, DOCUMENTS)).drop("ids")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot in a topology of 2 regions x 2 racks x 2 shards.

    grown_shard is the document's shard after a ninth shard is added in a third region.
    """
    tree, grown_tree = (
        build_uniform_tree(n, 2, 2) for n in (NUM_SHARDS, NUM_SHARDS + 1)
    )
    text = coalesce("text", lit("")).cast("binary")
    sizes = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(sizes, tree).withColumn(
        "grown_shard", shard_for_key("doc_id", grown_tree)
    )


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of those whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search_index(build_index(vectors), queries, NUM_NEIGHBOURS)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return its findings and a digest of the redacted text."""
    scanned = scan_secrets(
        _read_documents(spark, data_dir), secret_model(spark), path="source"
    )
    return scanned.select(
        "doc_id",
        size("findings").alias("n_candidates"),
        size(F.filter("findings", lambda finding: finding["is_secret"])).alias(
            "n_secrets"
        ),
        "findings",
        sha2("redacted_text", 256).alias("redacted_sha256"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in shared scratch storage and read back record metadata."""
    pages = read_table(spark, data_dir, PAGES).select(
        concat(lit(PAGE_URN), col("page_id").cast("string")).alias("record_id"),
        "url",
        col("html").alias("payload"),
        col("page_id").alias("precedence"),
    )
    archive_path = scratch_path(spark, "archive")
    write_archive(pages, archive_path, datetime.now(UTC))
    return read_archive(spark, archive_path, payloads=False).select(
        _page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page_id("refers_to").alias("refers_to"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = repartition_for_parsing(read_table(spark, data_dir, DOCUMENTS))
    return docs.withColumn("text", coalesce("text", lit("")))


def _page_id(record_id_col: str) -> Column:
    return replace(record_id_col, lit(PAGE_URN)).try_cast("bigint")
