"""Benchmark decontamination: detect exact and near-exact copies of benchmark items in documents.

The benchmark is indexed in blocks of bounded size (see :mod:`touchledger.llm.cgk`). Each block is
broadcast for one scan of the corpus, and every candidate is verified by exact edit distance, so no
text is shuffled and hash collisions never cause false positives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import Words
from touchledger.llm.cgk import build_indexes
from touchledger.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_findings,
    key_columns,
    text_chunks,
    text_or_empty,
    expand_struct,
    exclude_documents,
)
from touchledger.llm.edit_distance import fewest_edits
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import Batches, Columns, map_batches

Item = tuple[int | None, str]


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. Words are alphanumeric runs, compared in lowercase.

    An item has leaked if a document contains one of its passages with at most ``max_edit_rate`` of
    the words inserted, deleted or replaced. Passages are the full item, if it has at least
    ``min_item_words``, and each line with at least ``min_line_words``. Passages longer than
    ``max_passage_words`` are split into equal parts. Exact matches are always found; ``recall`` is
    the target recall for passages with the maximum number of edits.
    """

    max_edit_rate: float = 0.1
    recall: float = 0.95
    min_item_words: int = 5
    min_line_words: int = 13
    max_passage_words: int = 256

    def passages(self, text: str) -> Iterator[bytes]:
        """Yield an item's passages as normalized, space-terminated words."""
        words = Words.plain(pa.array([text, *text.split("\n")]))
        for line_number, (start, end) in enumerate(pairwise(words.bounds)):
            if end - start >= max(
                1, self.min_line_words if line_number else self.min_item_words
            ):
                num_parts = -((start - end) // self.max_passage_words)
                offsets = start + (end - start) * np.arange(num_parts + 1) // num_parts
                yield from map(words.phrase, offsets, offsets[1:])


def _hash_words(words: Words) -> np.ndarray:
    return words.hashes().astype(np.uint32)


class BenchmarkBlock:
    """A search index over the deduplicated passages of a block of benchmark items."""

    def __init__(self, items: Iterable[Item], rule: LeakRule):
        item_ids_by_passage = defaultdict(set)
        for item_id, text in items:
            for passage in rule.passages(text):
                item_ids_by_passage[passage].add(item_id)
        self._passages = sorted(item_ids_by_passage)
        self._owners = [item_ids_by_passage[passage] for passage in self._passages]
        words = Words.of(pa.array(self._passages, pa.binary()))
        self._budgets = (
            (np.diff(words.bounds) * rule.max_edit_rate + 1e-9).astype(int).tolist()
        )
        symbols = np.split(_hash_words(words), words.bounds)[1:-1]
        self.indexes = build_indexes(symbols, self._budgets, rule.recall)

    def search(self, texts: pa.Array) -> list[tuple[int, int | None, int]]:
        """Return (row index, item id, edit distance) for each passage found in a text."""
        words, min_edits = Words.plain(texts), {}
        symbols, bounds = _hash_words(words), words.bounds
        for index in self.indexes:
            for row, passage_id, start in index.candidates(symbols, bounds).tolist():
                upper_bound = min_edits.get(
                    (row, passage_id), self._budgets[passage_id] + 1
                )
                if not upper_bound:
                    continue
                pattern = self._passages[passage_id].split()
                margin = 2 * self._budgets[passage_id]
                low = max(start - margin - index.stride, bounds[row])
                high = min(
                    start + len(pattern) + margin + index.stride, bounds[row + 1]
                )
                edits = fewest_edits(pattern, words.phrase(low, high).split())
                if edits < upper_bound:
                    min_edits[row, passage_id] = edits
        return [
            (row, item_id, edits)
            for (row, passage_id), edits in min_edits.items()
            for item_id in self._owners[passage_id]
        ]


def _item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Item]]:
    """Yield deduplicated items in blocks that exceed ``block_chars`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    block, size = [], 0
    for item_id, text in items.orderBy("text", "item_id").toLocalIterator():
        if size >= block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    yield block


def _search(batches: Batches, block: Broadcast) -> Iterator[Columns]:
    for batch in text_chunks(batches):
        if leaks := block.value.search(batch["text"]):
            rows, item_ids, edits = map(list, zip(*leaks))
            keys = {name: batch[name].take(rows) for name in KEY}
            yield keys | {"item_id": item_ids, "edits": edits}


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, block_chars: int
) -> DataFrame:
    """Return the key, matched ``item_ids`` and minimum ``edits`` of each contaminated document."""
    spark = docs.sparkSession
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    with ScratchDirectory(spark, "leaks") as scratch:
        match_dfs = []
        for items in _item_blocks(benchmark, block_chars):
            block = spark.sparkContext.broadcast(BenchmarkBlock(items, rule))
            schema = f"{KEY_SCHEMA}, item_id bigint, edits bigint"
            match_dfs.append(
                scratch.store(map_batches(texts, partial(_search, block=block), schema))
            )
            block.unpersist()
        per_document = reduce(DataFrame.union, match_dfs).groupBy(*KEY)
        item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
        return scratch.keep(per_document.agg(item_ids, F.min("edits").alias("edits")))


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1 << 19,
) -> DataFrame:
    """Add a ``contaminated`` flag, the leaked ``item_ids`` and the ``fewest_edits`` of any match.

    ``benchmark`` has ``item_id`` and ``text`` columns. Documents and items with null or empty text
    never match, and an empty benchmark flags nothing. An item with a null id still flags documents
    but is omitted from ``item_ids``. Duplicate rows get the same result, duplicate items count once,
    and existing columns with the output names are overwritten. ``block_chars`` bounds the amount of
    benchmark text per broadcast.
    """
    joined, findings_col = join_findings(
        docs, _find_leaks(docs, benchmark, rule, block_chars), "left"
    )
    result = F.struct(
        F.isnotnull(findings_col).alias("contaminated"),
        F.coalesce(F.col(findings_col)["item_ids"], F.array()).alias("item_ids"),
        F.col(findings_col)["edits"].alias("fewest_edits"),
    )
    return expand_struct(joined, result).drop(findings_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1 << 19,
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` would flag, keeping all input columns."""
    return exclude_documents(docs, _find_leaks(docs, benchmark, rule, block_chars))
