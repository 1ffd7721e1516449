"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate and encode.

Each stage reads the output of the previous one. All stages except the last preserve their input
columns, and each result is written to shared storage as Parquet before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.bpe import BpeCodec
from touchledger.llm.decontamination import drop_contaminated
from touchledger.llm.documents import text_or_empty, expand_struct
from touchledger.llm.lines import without_repeated_lines
from touchledger.llm.quality import drop_low_quality
from touchledger.llm.queries import default_tokenizer, read_table
from touchledger.llm.simhash import drop_near_duplicates
from touchledger.sources.storage import ScratchDirectory


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first. Texts left empty form one group in the next stage."""
    return without_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether decoding restores its text."""
    codec = BpeCodec.for_corpus(docs, default_tokenizer())
    return expand_struct(docs, codec.round_trip("text")).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded_sha256") == F.sha2(text_or_empty(), 256)).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, encode) = STAGES
    with ScratchDirectory(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(encode(spark, docs, sf_dir))
