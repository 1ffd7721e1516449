"""An LSH index for finding text windows within a small word-level edit distance of passages.

The CGK embedding is a random walk over a sequence: each step emits the current symbol, then advances
or stays based on a random bit derived from the step and that symbol. After an edit, two walks
resynchronize with good probability, so edit distance maps to Hamming distance (Chakraborty,
Goldenberg and Koucký 2016). Sampling a few coordinates of the embedding then gives a
locality-sensitive hash, and using several embeddings with several hashes each improves recall
(Zhang and Zhang, "EmbedJoin", 2017).

Passages of similar length share a window size. Texts are split into strided windows, and passages
are indexed at every offset, so an exact copy is always found regardless of its position.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from touchledger.llm.arrays import lengths_to_offsets, concat_ranges

_SAMPLINGS_PER_WALK = 4
_LENGTH_RATIO = 1.5
_TRIALS = 1000
_MAX_WALKS = 256


@dataclass(frozen=True)
class CgkEmbedding:
    """A CGK walk defined by ``coins``, with the sampled ``steps`` and ``weights`` of each hash."""

    coins: np.ndarray
    steps: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator, width: int, num_coords: int) -> Self:
        """Generate a random walk of ``2 * width`` steps, with a stratified sample for each hash."""
        shape = _SAMPLINGS_PER_WALK, num_coords
        steps = (np.arange(num_coords) + rng.random(shape)) * 2 * width / num_coords
        coins = rng.integers(2**32, size=2 * width, dtype=np.uint32) | 1
        return cls(
            coins,
            steps.astype(int),
            rng.integers(2**64, size=shape, dtype=np.uint64) | 1,
        )

    def keys(self, symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Compute LSH keys, with one row per hash function and one column per window."""
        keys = np.zeros((len(self.steps), len(starts)), np.uint64)
        positions, ends = starts.copy(), starts + width
        samples_by_step = [[] for _ in range(self.steps.max() + 1)]
        for (row, column), step in np.ndenumerate(self.steps):
            samples_by_step[step].append((row, self.weights[row, column]))
        for step, (coin, samples) in enumerate(zip(self.coins, samples_by_step)):
            emitted = symbols.take(positions, mode="clip")
            if samples and step >= width:
                emitted *= positions < ends
            for row, weight in samples:
                keys[row] += emitted * weight
            positions += emitted * coin >> 31
        return keys


def _window_starts(
    bounds: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's sequence index and start offset, given the sequence ``bounds``."""
    counts = np.maximum((np.diff(bounds) - width) // stride + 1, 0)
    seq_indices = np.repeat(np.arange(len(counts)), counts)
    return seq_indices, bounds[seq_indices] + stride * concat_ranges(0, counts)


class LengthClassIndex:
    """LSH tables for passages of similar length, identified by their keys in ``passages``."""

    def __init__(
        self,
        passages: dict[int, np.ndarray],
        stride: int,
        walks: Sequence[CgkEmbedding],
    ):
        lengths = [len(symbols) for symbols in passages.values()]
        self.stride = stride
        self.width = min(lengths) - stride + 1
        self.walks = walks
        symbols = np.concatenate(list(passages.values()))
        bounds = lengths_to_offsets(lengths)
        seq_indices, starts = _window_starts(bounds, self.width, 1)
        keys = np.concatenate(
            [walk.keys(symbols, starts, self.width) for walk in walks]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._windows = (order % len(starts)).astype(np.int32)
        self._passages = np.array(list(passages))[seq_indices]
        self._offsets = starts - bounds[seq_indices]

    @cached_property
    def _sieve(self) -> tuple[int, np.ndarray]:
        """The bit shift and bitmap of key prefixes, a prefilter that avoids most binary searches."""
        bits = min(len(self._keys).bit_length() + 5, 24)
        bitmap = np.zeros(1 << bits, bool)
        bitmap[self._keys >> (64 - bits)] = True
        return 64 - bits, bitmap

    def candidates(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return distinct (text index, passage id, estimated start offset) candidate rows."""
        text_indices, starts = _window_starts(bounds, self.width, self.stride)
        (shift, bitmap), matches = self._sieve, []
        for walk in self.walks:
            keys = walk.keys(symbols, starts, self.width).ravel()
            probes = np.flatnonzero(bitmap.take((keys >> shift).view(np.int64)))
            low, high = (
                self._keys.searchsorted(keys[probes], side)
                for side in ("left", "right")
            )
            query_windows = np.repeat(probes, high - low) % max(len(starts), 1)
            index_windows = self._windows[concat_ranges(low, high - low)]
            matches.append(np.unique(query_windows << 32 | index_windows))
        query_windows, index_windows = np.divmod(
            np.unique(np.concatenate(matches)), 1 << 32
        )
        rows = (
            text_indices[query_windows],
            self._passages[index_windows],
            starts[query_windows] - self._offsets[index_windows],
        )
        return np.unique(np.stack(rows, axis=1), axis=0)


def _apply_random_edits(
    rng: np.random.Generator, symbols: np.ndarray, num_edits: int, stride: int
) -> list:
    """Apply random insertions, deletions and substitutions, then pad with random symbols."""

    def random_symbols(count: int) -> list[int]:
        return rng.integers(2**32, size=count).tolist()

    edited = symbols.tolist()
    for pos in sorted(rng.choice(len(edited), num_edits, replace=False), reverse=True):
        removed, added = ((0, 1), (1, 0), (1, 1))[rng.integers(3)]
        edited[pos : pos + removed] = random_symbols(added)
    return random_symbols(rng.integers(stride)) + edited + random_symbols(stride)


def _build_calibrated_index(
    passages: dict[int, np.ndarray],
    max_edits: Sequence[int],
    recall: float,
    rng: np.random.Generator,
) -> LengthClassIndex:
    """Add embeddings until the target recall is met on synthetic copies with the maximum edits."""
    min_length = min(map(len, passages.values()))
    stride = max(1, min_length // 4)
    width = min_length - stride + 1
    # More windows need longer keys, or common words would produce false-positive candidates.
    num_windows = sum(len(symbols) - width + 1 for symbols in passages.values())
    num_coords = 3 + max(1, round(math.log(num_windows, 100)))

    source_ids = rng.choice(list(passages), _TRIALS)
    copies = [
        _apply_random_edits(rng, passages[i], max_edits[i], stride) for i in source_ids
    ]
    symbols = np.concatenate(copies).astype(np.uint32)
    bounds = lengths_to_offsets(list(map(len, copies)))
    recall_with_margin = min(
        1.0, recall + 2 * math.sqrt(recall * (1 - recall) / _TRIALS)
    )
    walks, found = [], np.zeros(_TRIALS, bool)
    while found.mean() < recall_with_margin:
        if len(walks) == _MAX_WALKS:
            raise ValueError(
                f"a recall of {recall} is out of reach at this rate of edits"
            )
        walks.append(CgkEmbedding.draw(rng, width, num_coords))
        trials, matched_ids, _ = (
            LengthClassIndex(passages, stride, walks[-1:]).candidates(symbols, bounds).T
        )
        found[trials[matched_ids == source_ids[trials]]] = True
    return LengthClassIndex(passages, stride, walks)


def build_indexes(
    passages: Sequence[np.ndarray],
    max_edits: Sequence[int],
    recall: float,
    seed: int = 0,
) -> list[LengthClassIndex]:
    """Index passages of 32-bit symbols to find copies within ``max_edits`` at the given recall."""
    rng, indexes = np.random.default_rng(seed), []
    remaining = dict(enumerate(passages))
    while remaining:
        limit = _LENGTH_RATIO * min(map(len, remaining.values()))
        length_class = {
            i: remaining.pop(i) for i in list(remaining) if len(passages[i]) < limit
        }
        indexes.append(_build_calibrated_index(length_class, max_edits, recall, rng))
    return indexes
