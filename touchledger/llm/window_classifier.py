"""A text classifier that scores overlapping windows of words and takes the maximum score.

Each word is fed to the recurrent network as two embeddings: a whole-word embedding and a sum over
its prefixes and character n-grams, which generalizes to out-of-vocabulary forms. Labels are per
text, so each step trains on the highest-scoring of a few sampled windows per text. For a negative
text, the sample includes its most recent highest-scoring window (hard negative mining).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from touchledger.llm.arrays import (
    Words,
    binary_array,
    byte_view,
    chunk_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    substring_hashes,
)
from touchledger.llm.gru import Adam, AttentiveGru, sigmoid

WINDOW_WORDS = 128
STRIDE_WORDS = 96

_RUN_BYTES = 5
_SHORTEST_STEM = 3
_LONGEST_STEM = 9
_EMBEDDING, _HIDDEN = 6, 12
_MIN_TEXTS_PER_FEATURE = 3
_TEXTS_PER_STEP, _WINDOWS_PER_TEXT = 64, 2
_NETWORK_RATE, _EMBEDDING_RATE = 0.015, 0.5
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 512, 30_000
_STEPS_PER_SEARCH = 80

FeatureKeys = tuple[np.ndarray, np.ndarray]


def _extract_features(words: pa.Array) -> tuple[FeatureKeys, FeatureKeys]:
    """Return the hashed whole-word and subword feature keys, each with per-word offsets."""
    data, offsets = byte_view(words)
    word_starts = offsets[:-1]
    lengths = np.diff(offsets)
    ngram_counts = np.maximum(lengths - _RUN_BYTES + 1, 1)
    counts = ngram_counts + np.clip(
        lengths - _SHORTEST_STEM, 0, _LONGEST_STEM - _SHORTEST_STEM + 1
    )
    word_idx = np.repeat(np.arange(len(lengths)), counts)
    feature_idx = concat_ranges(0, counts)
    stem_idx = feature_idx - ngram_counts[word_idx]
    starts = word_starts[word_idx] + np.where(stem_idx < 0, feature_idx, 0)
    ends = starts + np.where(
        stem_idx < 0,
        np.minimum(lengths[word_idx], _RUN_BYTES),
        _SHORTEST_STEM + stem_idx,
    )
    keys = substring_hashes(
        data, np.append(word_starts, starts), np.append(offsets[1:], ends)
    )
    word_features = keys[: len(word_starts)], np.arange(len(offsets))
    return word_features, (
        keys[len(word_starts) :] + (stem_idx < 0),
        lengths_to_offsets(counts),
    )


def _extract_vocabulary_features(words: pa.Array) -> tuple[FeatureKeys, ...]:
    """Apply :func:`_extract_features` to an entire vocabulary in chunks."""
    starts = range(0, len(words) + 1, _WORDS_AT_ONCE)
    chunks = [_extract_features(words.slice(start, _WORDS_AT_ONCE)) for start in starts]
    return tuple(
        (
            np.concatenate(keys),
            lengths_to_offsets(np.concatenate(list(map(np.diff, offsets)))),
        )
        for keys, offsets in (zip(*group) for group in zip(*chunks))
    )


def _select_word_features(features: FeatureKeys, word_ids: np.ndarray) -> FeatureKeys:
    keys, offsets = features
    counts = offsets[word_ids + 1] - offsets[word_ids]
    return keys[concat_ranges(offsets[word_ids], counts)], lengths_to_offsets(counts)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return window starts, end bounds and per-text offsets. An empty text gets one window."""
    counts = 1 + np.maximum(-((WINDOW_WORDS - np.diff(bounds)) // STRIDE_WORDS), 0)
    starts = np.repeat(bounds[:-1], counts) + STRIDE_WORDS * concat_ranges(0, counts)
    return starts, np.repeat(bounds[1:], counts), lengths_to_offsets(counts)


def _build_window_matrix(
    word_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build a matrix of word IDs with one column per window, padded with -1 past the text's end."""
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    grid = np.full(positions.shape, -1)
    grid[positions < ends] = word_ids[positions[positions < ends]]
    return grid


def _iter_window_matrices(
    word_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    for rows in chunk_slices(np.arange(len(starts) + 1), _WINDOWS_AT_ONCE):
        yield _build_window_matrix(word_ids, starts[rows], ends[rows])


@dataclass(frozen=True)
class _Embedding:
    """An embedding table with one column per known key and a final zero column for unknown keys."""

    keys: pd.Index
    vectors: np.ndarray

    @classmethod
    def initial(
        cls, texts: list[np.ndarray], labels: np.ndarray, features: FeatureKeys
    ) -> Self:
        """Initialize the first dimension from each key's log odds, weighted by significance."""
        codes, keys = pd.factorize(features[0])
        counts = np.zeros((2, len(keys)), np.int32)
        for word_ids, label in zip(texts, labels):
            counts[label, _select_word_features((codes, features[1]), word_ids)[0]] += 1
        is_frequent = counts.sum(axis=0) >= _MIN_TEXTS_PER_FEATURE
        keys = keys[is_frequent]
        counts = counts[:, is_frequent]

        priors = (np.bincount(labels, minlength=2)[:, None] + 1) / (len(labels) + 2)
        log_ratios = np.log((counts + priors) / (counts.sum(axis=0) + 1) / priors)
        confidence = sigmoid((counts * log_ratios).sum(axis=0) - np.log(len(keys) + 1))
        vectors = np.zeros((_EMBEDDING, len(keys) + 1), np.float32)
        vectors[0, :-1] = confidence * np.tanh((log_ratios[1] - log_ratios[0]) / 4)
        return cls(pd.Index(keys), vectors)

    def of(self, features: FeatureKeys) -> np.ndarray:
        """Sum the feature vectors of each word and append a zero column for padding."""
        keys, offsets = features
        columns = np.append(self.keys.get_indexer(keys), -1)
        return np.add.reduceat(self.vectors.take(columns, axis=1), offsets, axis=1)

    def descend(
        self, features: FeatureKeys, gradients: np.ndarray, learning_rate: float
    ) -> None:
        """Apply a plain SGD step, which keeps updates to rare keys small."""
        columns = self.keys.get_indexer(features[0])
        word_idx = offsets_to_parent_indices(features[1])
        is_known = columns >= 0
        for row, gradient in zip(self.vectors, gradients):
            row -= learning_rate * np.bincount(
                columns[is_known], gradient[word_idx[is_known]], len(row)
            )


def _deduplicate_texts(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one text index per MinHash value, so that near-duplicates count as one example."""
    index_by_minhash = {}
    for text_idx, (start, end) in enumerate(pairwise(bounds)):
        hashes = mix64(np.pad(word_ids[start:end] + 1, (0, 3)).astype(np.uint64))
        index_by_minhash.setdefault(
            mix64(hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:] + 1).min(), text_idx
        )
    return np.array(list(index_by_minhash.values()))


@dataclass(frozen=True)
class WindowClassifier:
    """A sliding-window classifier that feeds word and subword embeddings to an attentive GRU."""

    embeddings: tuple[_Embedding, ...]
    network: AttentiveGru

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
    ) -> Self:
        """Train on texts labelled 0 or 1. At least one text is required."""
        rng = np.random.default_rng(seed)
        chunks = [
            Words.plain(texts[rows]) for rows in chunk_slices(byte_view(texts)[1])
        ]
        bounds = lengths_to_offsets(
            np.concatenate([np.diff(chunk.bounds) for chunk in chunks])
        )
        encoded = pa.concat_arrays(
            [binary_array(chunk.data, chunk.starts) for chunk in chunks]
        )
        del chunks
        encoded = encoded.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        features = _extract_vocabulary_features(encoded.dictionary)

        train_idx = _deduplicate_texts(word_ids, bounds)
        word_sets = [np.unique(word_ids[bounds[i] : bounds[i + 1]]) for i in train_idx]
        embeddings = tuple(
            _Embedding.initial(word_sets, labels[train_idx], group)
            for group in features
        )
        model = cls(embeddings, AttentiveGru.initial(rng, 2 * _EMBEDDING, _HIDDEN))

        (starts, ends, offsets), optimizer = _windows(bounds), Adam(
            model.network.weights
        )
        hard_windows = offsets[:-1].copy()
        for step in range(steps):
            if step and step % _STEPS_PER_SEARCH == 0:
                embedded = (
                    model._embed(grid, features)
                    for grid in _iter_window_matrices(word_ids, starts, ends)
                )
                logits = np.concatenate(
                    [model._logits(*inputs) for _, *inputs in embedded]
                )
                hard_windows = np.lexsort(
                    (-logits, offsets_to_parent_indices(offsets))
                )[offsets[:-1]]
            batch = rng.choice(train_idx, _TEXTS_PER_STEP)
            shape = _WINDOWS_PER_TEXT, len(batch)
            sampled = rng.integers(offsets[batch], offsets[batch + 1], shape)
            sampled[0] = np.where(labels[batch], sampled[0], hard_windows[batch])
            grid = _build_window_matrix(
                word_ids, starts[sampled.ravel()], ends[sampled.ravel()]
            )
            top_idx = model._learn(
                grid, labels[batch], features, optimizer, pace=1 - step / steps
            )
            hard_windows[batch] = sampled.ravel()[top_idx]
        return model

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the maximum predicted probability over each text's windows."""
        words = Words.plain(texts)
        word_ids, vocabulary = words.dictionary()
        vectors, (starts, ends, offsets) = self._vectors(
            _extract_features(vocabulary)
        ), _windows(words.bounds)
        logits = [
            self._logits(vectors, grid)
            for grid in _iter_window_matrices(word_ids, starts, ends)
        ]
        max_logits = np.maximum.reduceat(np.concatenate(logits), offsets[:-1])
        return pa.array(sigmoid(max_logits.astype(np.float64)))

    def _vectors(self, features: tuple[FeatureKeys, ...]) -> np.ndarray:
        return np.vstack(
            [embedding.of(group) for embedding, group in zip(self.embeddings, features)]
        )

    def _logits(self, vectors: np.ndarray, grid: np.ndarray) -> np.ndarray:
        return self.network.logits(vectors.take(grid, axis=1).swapaxes(0, 1), grid >= 0)

    def _embed(
        self, grid: np.ndarray, features: tuple
    ) -> tuple[tuple, np.ndarray, np.ndarray]:
        """Return features and vectors for the words in ``grid``, and the grid reindexed to match."""
        local_grid, mask = grid.copy(), grid >= 0
        local_grid[mask], word_ids = pd.factorize(grid[mask])
        features = tuple(_select_word_features(group, word_ids) for group in features)
        return features, self._vectors(features), local_grid

    def _learn(
        self,
        grid: np.ndarray,
        labels: np.ndarray,
        features: tuple,
        optimizer: Adam,
        pace: float,
    ) -> np.ndarray:
        """Train one step on each text's top-scoring window and return those column indices."""
        features, vectors, grid = self._embed(grid, features)
        top_idx = self._logits(vectors, grid).reshape(-1, len(labels)).argmax(axis=0)
        top_idx = top_idx * len(labels) + np.arange(len(labels))
        grid = grid[:, top_idx]

        mask = grid >= 0
        inputs = vectors.take(grid, axis=1).swapaxes(0, 1)
        weight_grads, input_grads = self.network.gradients(inputs, mask, labels)
        optimizer.step(weight_grads, _NETWORK_RATE * pace)
        token_grads = input_grads.swapaxes(0, 1)[:, mask]
        word_grads = np.stack(
            [np.bincount(grid[mask], row, vectors.shape[1]) for row in token_grads]
        )
        for embedding, group, grads in zip(
            self.embeddings, features, np.split(word_grads, len(features))
        ):
            embedding.descend(group, grads, _EMBEDDING_RATE * pace)
        return top_idx
