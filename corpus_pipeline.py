"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
only the columns of the documents table. The first stage filters out null and empty texts, the second removes
duplicate rows, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.llm import exact_copies, mixing, near_copies, packing, quality, queries
from bayledger.llm.corpus import store
from bayledger.llm.shingles import Similarity

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate. The text is not modified."""
    return (
        quality.score_quality(docs, queries.line_model(spark, sf_dir))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return exact_copies.drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, linked by 80% similarity of five-word shingles."""
    return near_copies.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), Similarity(percent=80)
    )


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the longest ordered mix matching the target weights, which downsample the largest sources by about 20%.

    Sampling is without replacement, so the mix ends when sources are exhausted and the remaining documents are dropped.
    """
    mixed = mixing.mix_sources(
        docs.select(*DOCUMENT_COLUMNS), mixing.temperature_weights(docs)
    )
    return mixed.filter("on_target").orderBy("position").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of at most 2,048 tokens."""
    packed = packing.pack_pieces(
        packing.tokenize_and_split(docs, queries.tokenizer_file())
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_to_target),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = queries.read_table(spark, sf_dir)
    for _, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
