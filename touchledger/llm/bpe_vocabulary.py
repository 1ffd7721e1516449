"""Byte-level BPE vocabulary: pre-tokenization, merging and decoding."""

import heapq
import json
import re
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from touchledger.errors import InputError
from touchledger.llm.arrays import (
    SPACE,
    binary_array,
    byte_view,
    char_offsets,
    code_points,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    unicode_table,
)

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_LONG_WORD_BYTES = 48


@cache
def _character_classes() -> np.ndarray:
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _BLANK: pc.utf8_is_space,
    }
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, predicate in predicates.items():
        classes[unicode_table(predicate)] = char_class
    # Arrow treats the four information separators as whitespace; Unicode doesn't.
    classes[0x1C:0x20] = _OTHER
    return classes


def _byte_alphabet() -> dict[str, int]:
    """Map each character used in a vocabulary file to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in options)
        and not any(token[flag] for token in spec["added_tokens"] for flag in flags)
    )


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, mergeable id ``pairs`` in rank order, and each pair's ``merged`` id."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def from_json(cls, content: str) -> Self:
        """Parse a ``tokenizers`` file. Raise InputError unless it is plain byte-level BPE."""
        spec = json.loads(content)
        if not _is_plain_byte_level(spec):
            raise InputError(
                "the tokenizer is not byte-level BPE without a normalizer or affixes"
            )
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        tokens = {token_id: content for content, token_id in specials.items()}
        tokens |= {
            i: bytes(map(alphabet.get, token))
            for token, i in ids.items()
            if i not in tokens
        }
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        return cls(
            pa.array(
                [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary()
            ),
            np.array([ids[char] for char in sorted(alphabet, key=alphabet.get)]),
            np.array(
                [ids[left] << 32 | ids[right] for left, right in merges], np.int64
            ),
            np.array([ids[left + right] for left, right in merges], np.int64),
            specials,
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning the words and the index of each text's first word.

        Merges never cross words. A word is a special token, a contraction, a run of whitespace, or
        a run of letters, of numbers or of other characters with an optional leading space.
        """
        data, offsets = byte_view(texts)
        byte_offsets = char_offsets(data)
        codepoints = code_points(data)
        classes = _character_classes()[codepoints]
        special_spans = np.searchsorted(
            byte_offsets, self._special_spans(data, offsets)
        )
        is_boundary = np.zeros(len(byte_offsets), bool)
        is_boundary[np.searchsorted(byte_offsets, offsets)] = is_boundary[
            special_spans
        ] = True

        is_start = is_boundary.copy()
        is_space = classes == _BLANK
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (codepoints[:-1] != SPACE)
        is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[codepoints[matches + step] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = byte_offsets[is_start]
        return binary_array(data, starts), np.searchsorted(starts, offsets)

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges. Return each token's word index and id, in order within each word."""
        data, offsets = byte_view(words)
        is_special = pc.is_in(words, pa.array(self.specials, words.type)).to_numpy(
            False
        )
        needs_fallback = is_special | (np.diff(offsets) > _LONG_WORD_BYTES)
        word_indices = offsets_to_parent_indices(offsets)
        batch_mask = ~needs_fallback[word_indices]
        parts = self._merge_side_by_side(
            word_indices[batch_mask], self.byte_ids[data[batch_mask]]
        )
        for row in np.flatnonzero(needs_fallback):
            word = words[row].as_py()
            ids = (
                [self.specials[word]] if is_special[row] else self._merge_by_heap(word)
            )
            parts.append((np.full(len(ids), row), ids))
        return tuple(map(np.concatenate, zip(*parts)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        data, offsets = byte_view(self.tokens.take(valid_ids).fill_null(b""))
        joined = binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        longest_first = sorted(self.specials, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        spans = []
        if self.specials and pattern.search(data):
            for start, end in pairwise(offsets):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _pair_ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_side_by_side(
        self, word_indices: np.ndarray, ids: np.ndarray
    ) -> list[tuple]:
        """Run vectorized BPE: each round merges every unfinished word's leftmost lowest-rank pair."""
        no_merge_rank = len(self.pairs)
        ranks = np.zeros(len(ids), np.int64)
        stale = np.arange(len(ids))
        finished = [(word_indices[:0], ids[:0])]
        while len(ids):
            next_pos = np.minimum(stale + 1, len(ids) - 1)
            pair_ranks = self._pair_index.get_indexer(ids[stale] << 32 | ids[next_pos])
            mergeable = (
                (pair_ranks >= 0)
                & (next_pos > stale)
                & (word_indices[next_pos] == word_indices[stale])
            )
            ranks[stale] = np.where(mergeable, pair_ranks, no_merge_rank)

            offsets = run_offsets(word_indices)
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            has_merge = best >> 32 < no_merge_rank
            active = np.repeat(has_merge, np.diff(offsets))
            finished.append((word_indices[~active], ids[~active]))

            pos = best[has_merge] & 0xFFFFFFFF
            ids[pos], active[pos + 1] = self.merged[ranks[pos]], False
            ranks[pos] = ranks[pos - 1] = -1
            word_indices = word_indices[active]
            ids = ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
        return finished

    def _merge_by_heap(self, word: bytes) -> list[int]:
        """Apply BPE merges to a single long word in O(n log n) time using a heap."""
        ids = [*self.byte_ids[list(word)].tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def rank_at(pos: int) -> int | None:
            active = ids[pos] >= 0
            return (
                self._pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]])
                if active
                else None
            )

        heap = [
            (rank, pos)
            for pos in range(len(word))
            if (rank := rank_at(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self.merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for pair_pos in (prev_pos[pos], pos):
                if (rank := rank_at(pair_pos)) is not None:
                    heapq.heappush(heap, (rank, pair_pos))
        return [token_id for token_id in ids if token_id >= 0]
