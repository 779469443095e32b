"""Queries that run each operator with production parameters on a full table from a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.llm import (
    exact_copies,
    mixing,
    near_copies,
    packing,
    pseudonyms,
    quality,
    sharding,
)
from bayledger.llm.corpus import text_bytes
from bayledger.llm.repeated_lines import remove_repeated_units
from bayledger.llm.repeated_passages import remove_repeated_passages
from bayledger.llm.shingles import Similarity
from bayledger.llm.warc import WebArchive
from bayledger.sources import files
from bayledger.sources.scratch import scratch_folder

PSEUDONYM_SECRET_CONF = "spark.bayledger.pseudonymSecret"
# This key is public and provides no security. It makes trial runs reproducible when the config above is unset.
DEMO_KEY = "bayledger trial key"
TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_model(spark: SparkSession, folder: str) -> quality.ChainModel:
    """Train the line model on the folder's labelled documents, or return the prior if there is no labels table."""
    if not files.exists(spark, f"{folder}/labels.parquet"):
        return quality.PRIOR
    return quality.fit_line_model(
        read_table(spark, folder), read_table(spark, folder, "labels")
    )


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each document with keyed pseudonyms and list the replacements."""
    pseudonymized = pseudonyms.pseudonymize(
        read_table(spark, folder), spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_KEY)
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("pii").cast("bigint").alias("n_replaced"), "pii"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, its content share, and whether it passes the quality filter."""
    scored = quality.score_quality(read_table(spark, folder), line_model(spark, folder))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and passages of 50 or more words, keeping first occurrences, and report the removed spans."""
    deduplicated = remove_repeated_units(read_table(spark, folder))
    return deduplicated.select(
        "doc_id",
        F.col("kept_text").alias("text"),
        F.size("removed_spans").cast("bigint").alias("n_removed"),
        (F.length(text_bytes()) - F.octet_length("kept_text"))
        .cast("bigint")
        .alias("removed_bytes"),
        "removed_spans",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 85% similarity over five-word shingles."""
    marked = near_copies.mark_near_duplicates(
        read_table(spark, folder), Similarity(percent=85)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size."""
    checksummed = read_table(spark, folder).withColumn(
        "text_crc32", F.crc32(text_bytes())
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = sharding.assign_shards(checksummed, SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize and split documents, and return each piece's position in a sequence of at most 2,048 tokens."""
    pieces = packing.tokenize_and_split(read_table(spark, folder), tokenizer_file())
    packed = packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in a temperature-weighted stream that upweights small sources."""
    docs = read_table(spark, folder).select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.temperature_weights(docs))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to a new web archive and read each one back through the URL index."""
    pages = read_table(spark, folder, "pages")
    archive = WebArchive(spark, scratch_folder(spark, "archive"))
    archive.write(pages)
    records = archive.records(archive.captures(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept."""
    hashed = read_table(spark, folder).withColumn(
        "text_sha256", F.sha2(text_bytes(), 256)
    )
    return exact_copies.mark_exact_duplicates(hashed).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_passages(read_table(spark, folder)).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        (F.length(text_bytes()) - F.length("kept_bytes"))
        .cast("bigint")
        .alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
