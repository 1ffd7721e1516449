"""Flat NumPy views of Arrow string arrays, and array utilities shared by the text operators."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
SPACE = 0x20

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def chunk_slices(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group segments into slices of about ``size`` elements; a long segment may exceed that."""
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(offsets[:-1] // size).tolist())
    )


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def char_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the code points in UTF-8 data."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that aren't ASCII whitespace (space, or tab through CR)."""
    return (data != SPACE) & ~between(data, "\t", "\r")


@cache
def unicode_table(test: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Build a lookup table by evaluating an Arrow string predicate on every code point."""
    codepoints = np.arange(0x110000, dtype="<u4")
    codepoints[0xD800:0xE000] = 0
    data = np.frombuffer(codepoints.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = binary_array(data, char_offsets(data)).cast(pa.large_string())
    return test(characters).to_numpy(zero_copy_only=False)


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in valid UTF-8 that belong to a Unicode letter or number."""
    mask = between(data | 0x20, "a", "z") | between(data, "0", "9")
    non_ascii = np.flatnonzero(data >= 0x80)
    char_mask = unicode_table(pc.utf8_is_alnum)[code_points(data[non_ascii])]
    mask[non_ascii] = np.repeat(char_mask, np.diff(char_offsets(data[non_ascii])))
    return mask


@dataclass(frozen=True)
class Words:
    """Tokenized texts in a flat buffer of space-terminated words, so any n-gram is a slice.

    Word ``i`` starts at byte ``starts[i]`` of ``data``, and text ``j`` at word ``bounds[j]``.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_visible,
    ) -> Self:
        """Tokenize into maximal runs of bytes matching ``is_word_byte`` (default: non-whitespace)."""
        data, offsets = byte_view(texts)
        data = np.insert(data, offsets[1:], SPACE)
        in_word = is_word_byte(data)
        is_end = np.concatenate([[False], in_word[:-1]]) & ~in_word
        data[is_end] = SPACE
        data = data[in_word | is_end]
        starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data,
            starts,
            lengths_to_offsets(
                count_per_segment(is_end, offsets + np.arange(len(offsets)))
            ),
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> Self:
        """Tokenize into lowercase alphanumeric words, ignoring punctuation and whitespace."""
        return cls.of(pc.utf8_lower(texts), is_alphanumeric)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def phrase(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)``, including their trailing spaces."""
        return self.data[self.starts[start] : self.starts[end]].tobytes()

    def hashes(self, width: int = 1) -> np.ndarray:
        """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
        return substring_hashes(self.data, self.starts[:-width], self.starts[width:])

    def dictionary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words into indices and distinct space-terminated values."""
        encoded = binary_array(self.data, self.starts).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


_cached_hash_powers = cache(lambda: _hash_powers(2 * CHUNK_BYTES))


def substring_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute 64-bit rolling hashes of byte ranges. They can collide, so matches are candidates."""
    powers, inverses = (
        _cached_hash_powers()
        if len(data) < 2 * CHUNK_BYTES
        else _hash_powers(len(data) + 1)
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans per group, sorted by group and start."""
    if not len(group_ids):
        return group_ids, starts, ends
    shift = group_ids.astype(np.int64) * (int(ends.max()) + 1)
    order = np.argsort(shift + starts, kind="stable")
    group_ids = group_ids[order]
    starts = starts[order]
    shift = shift[order]
    max_ends = np.maximum.accumulate(shift + ends[order])
    first = np.flatnonzero(
        np.concatenate([[True], (shift + starts)[1:] > max_ends[:-1]])
    )
    return (
        group_ids[first],
        starts[first],
        (max_ends - shift)[np.append(first[1:], len(order)) - 1],
    )
