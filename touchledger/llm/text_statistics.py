"""Exact word, character and repetition counts for each text."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchledger.llm.arrays import (
    SPACE,
    Words,
    between,
    count_per_segment,
    offsets_to_parent_indices,
)
from touchledger.llm.documents import chunked_udf, text_or_empty, expand_struct

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)
REPEAT_WINDOW = 5

# Characters that are common in markup, tables and spam, and rare in prose.
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(left, right)`` pair as a dense integer id."""
    return pd.factorize(left << 32 | right)[0]


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words in any window that occurs more than once in the same text."""
    # Ids encode the text index, so a window that crosses a text boundary never matches another.
    ngram_ids = _factorize_pairs(
        offsets_to_parent_indices(words.bounds), words.dictionary()[0]
    )
    ngram_size = 1
    while ngram_size < REPEAT_WINDOW:
        step = min(ngram_size, REPEAT_WINDOW - ngram_size)
        ngram_ids = _factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
        ngram_size += step
    is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
    mask = np.zeros(len(words), bool)
    for step in range(REPEAT_WINDOW):
        mask[step : step + len(is_duplicate)] |= is_duplicate
    return mask


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank = pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines)).to_numpy(
        False
    )
    rows = line_lists.value_parent_indices().to_numpy()[non_blank]
    distinct = pd.unique(
        rows << 32 | lines.dictionary_encode().indices.to_numpy()[non_blank]
    )
    totals = np.bincount(rows, minlength=len(texts))
    return totals, totals - np.bincount(distinct >> 32, minlength=len(texts))


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the :data:`STATISTICS` for each text."""
    words = Words.of(texts)
    data = words.data
    offsets = words.starts[words.bounds]
    n_words, (n_lines, n_dup_lines) = np.diff(words.bounds), _line_counts(texts)
    is_alnum_or_space = (
        between(data | 0x20, "a", "z") | between(data, "0", "9") | (data == SPACE)
    )
    return {
        "n_words": n_words,
        "word_chars": np.diff(offsets)
        - n_words
        - count_per_segment(data & 0xC0 == 0x80, offsets),
        "n_symbols": count_per_segment(_IS_SYMBOL.take(data), offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": count_per_segment(_in_repeated_window(words), words.bounds),
        "n_lines": n_lines,
        "n_capitals": count_per_segment(between(data, "A", "Z"), offsets),
        "n_punctuation": count_per_segment(~is_alnum_or_space & (data < 0x80), offsets),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the :data:`STATISTICS` columns for the full ``text``; all are zero for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    and ``n_dup_lines`` exclude blank lines. ``n_repeat_words`` counts the words in 5-grams that
    occur more than once. Only ASCII capitals and punctuation are counted.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return expand_struct(docs, chunked_udf(count_statistics, schema)(text_or_empty()))
