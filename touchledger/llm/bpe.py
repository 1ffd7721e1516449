"""Byte-level BPE encoding and decoding with a precomputed lexicon of frequent words.

Spark counts every word in the corpus. The most frequent are encoded once and compiled, with their
token ids, into a minimal transducer that executors memory-map. Encoding looks up each distinct word
and falls back to exact BPE merges on a miss, so the lexicon affects speed but never the ids.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.arrays import byte_view, lengths_to_offsets, concat_ranges
from touchledger.llm.bpe_vocabulary import Vocabulary
from touchledger.llm.documents import chunked_udf, text_chunks, text_or_empty
from touchledger.llm.transducer import Transducer
from touchledger.sources.storage import (
    ScratchDirectory,
    write_bytes_atomic,
    read_text,
    new_work_dir,
)
from touchledger.workers import Batches, Columns, map_batches, distribute_package

_LEXICON_WORD_BYTES = 48
_ENCODE_BYTES = 1 << 20


def _count_words(batches: Batches, vocabulary: Vocabulary) -> Iterator[Columns]:
    for batch in batches:
        word_chunks = [
            vocabulary.split(chunk["text"])[0] for chunk in text_chunks([batch])
        ]
        words, counts = (
            pa.chunked_array(word_chunks, pa.large_binary()).value_counts().flatten()
        )
        yield {"word": words, "uses": counts}


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, most: int) -> pa.Array:
    """Return up to ``most`` of the most frequent short words, dropping ties that span the limit."""
    texts = docs.select(text_or_empty().alias("text"))
    count_fn = partial(_count_words, vocabulary=vocabulary)
    partial_counts = map_batches(texts, count_fn, "word binary, uses bigint")
    short_words = partial_counts.where(F.length("word") <= _LEXICON_WORD_BYTES)
    with ScratchDirectory(docs.sparkSession, "word-counts") as scratch:
        counts = short_words.groupBy("word").agg(F.sum("uses").alias("uses"))
        counts = scratch.store(counts.where(F.col("uses") > 1))
        # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
        histogram = (
            counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
        )
        excluded_counts = histogram["uses"].to_numpy()[
            np.cumsum(histogram["count"]) > most
        ]
        top_words = counts.where(F.col("uses") > int(excluded_counts.max(initial=0)))
        return top_words.toArrow()["word"].combine_chunks()


def _group_ids_by_word(
    word_indices: np.ndarray, ids: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids sorted by word index, and the per-word offsets."""
    return ids[np.argsort(word_indices, kind="stable")], lengths_to_offsets(
        np.bincount(word_indices, minlength=num_words)
    )


def compile_lexicon(words: pa.Array, vocabulary: Vocabulary) -> Transducer:
    """Compile a transducer that maps each word to its token ids."""
    ids, offsets = _group_ids_by_word(*vocabulary.merge(words), len(words))
    outputs = pa.LargeListArray.from_arrays(offsets, ids).to_pylist()
    return Transducer.compile(dict(zip(words.to_pylist(), outputs)))


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Transducer
) -> pa.Array:
    """Encode each text as a list of token ids."""
    words, bounds = vocabulary.split(texts)
    words = words.dictionary_encode()
    distinct_words = words.dictionary
    word_indices = words.indices.to_numpy()
    in_lexicon, hit_word_indices, ids = lexicon.look_up(distinct_words)
    misses = np.flatnonzero(~in_lexicon)
    merged_word_indices, merged_ids = vocabulary.merge(distinct_words.take(misses))
    ids, offsets = _group_ids_by_word(
        np.append(hit_word_indices, misses[merged_word_indices]),
        np.append(ids, merged_ids),
        len(distinct_words),
    )
    lengths = np.diff(offsets)[word_indices]
    ordered_ids = ids.astype(np.int32)[concat_ranges(offsets[word_indices], lengths)]
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths)[bounds], ordered_ids)


def _encode(texts: pa.Array, vocabulary: Broadcast, lexicon_file: str) -> pa.Array:
    return encode_texts(
        texts, vocabulary.value, Transducer.open(SparkFiles.get(lexicon_file))
    )


def _decode(ids: pa.Array, vocabulary: Broadcast) -> pa.Array:
    return vocabulary.value.decode(ids)


def _digests(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    return [
        hashlib.sha256(data[start:end]).hexdigest() for start, end in pairwise(offsets)
    ]


def _with_digests(ids: pa.Array, vocabulary: Broadcast) -> dict:
    flat_ids = ids.flatten().to_numpy()
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    return {
        "ids": ids,
        "ids_sha256": _digests(flat_ids.astype("<u4"), offsets),
        "decoded_sha256": _digests(*byte_view(_decode(ids, vocabulary))),
    }


class BpeCodec:
    """Column functions that convert between text and token ids, matching the ``tokenizers`` library.

    Each row is processed independently and in full, regardless of document ids, duplicates or other
    columns. Null or empty text yields no tokens, and a null id list decodes to an empty string.
    Special token strings are encoded as those tokens; none are added or dropped.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, lexicon: Transducer
    ):
        distribute_package(spark)
        lexicon_path = f"{new_work_dir(spark, 'lexicon')}.bin"
        write_bytes_atomic(spark, lexicon_path, lexicon.table.tobytes())
        spark.sparkContext.addFile(lexicon_path)
        self._lexicon_file = lexicon_path.rpartition("/")[2]
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, tokenizer_file: str, lexicon_size: int = 100_000
    ) -> Self:
        """Build a codec from a tokenizer JSON file, precomputing up to ``lexicon_size`` words."""
        vocabulary = Vocabulary.from_json(read_text(docs.sparkSession, tokenizer_file))
        lexicon = compile_lexicon(
            frequent_words(docs, vocabulary, lexicon_size), vocabulary
        )
        return cls(docs.sparkSession, vocabulary, lexicon)

    def encode(self, text_col: str = "text") -> Column:
        """Encode a text column as token ids."""
        encode_fn = partial(
            _encode, vocabulary=self._vocabulary, lexicon_file=self._lexicon_file
        )
        return chunked_udf(encode_fn, "array<int>", _ENCODE_BYTES)(
            text_or_empty(text_col)
        )

    def decode(self, ids_col: str = "ids") -> Column:
        """Decode a column of token ids to text."""
        decode_fn = partial(_decode, vocabulary=self._vocabulary)
        return chunked_udf(decode_fn, "string")(F.coalesce(ids_col, F.array()))

    def round_trip(self, text_col: str = "text") -> Column:
        """Encode and decode text into a struct of ``ids``, ``ids_sha256`` and ``decoded_sha256``.

        Ids are hashed as little-endian 32-bit integers. The text is encoded once, whereas Spark
        re-evaluates :meth:`encode` for each Python UDF that uses its result in the same query.
        """
        digest_fn = partial(_with_digests, vocabulary=self._vocabulary)
        schema = "ids array<int>, ids_sha256 string, decoded_sha256 string"
        return chunked_udf(digest_fn, schema)(self.encode(text_col))
