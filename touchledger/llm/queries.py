"""Reports that run the corpus operators with production settings on a folder of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.errors import InputError
from touchledger.llm import (
    decontamination,
    lines,
    main_text,
    quality,
    simhash,
    substrings,
    suffixes,
    toxicity,
    warc,
)
from touchledger.llm.bpe import BpeCodec
from touchledger.llm.documents import expand_struct
from touchledger.sources.storage import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the URI of the byte-level vocabulary in the local ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance up to 2)."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", simhash.fingerprint_to_hex("fingerprint"))


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive every page in ``folder``, deduplicating payloads, and read all records back."""
    folder = folder or new_work_dir(spark, "archives")
    index = warc.write_archives(
        read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0
    )
    records = warc.read_records(index, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    deduped = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = BpeCodec.for_corpus(docs, tokenizer_file or default_tokenizer())
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    tokenized = expand_struct(docs, codec.round_trip("text"))
    return tokenized.select("doc_id", n_tokens, "ids_sha256", "decoded_sha256")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within edit distance 3 of an earlier line."""
    deduped = lines.remove_repeated_lines(
        read_table(spark, data_dir, "documents"), max_edits=3
    )
    return deduped.select("doc_id", "n_lines", "n_removed", "kept_text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and outlier check."""
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 10% of their words."""
    flagged = decontamination.mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "fewest_edits")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.where(~_is_held_out()))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    deduped = suffixes.remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, excluding menus, adverts, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
