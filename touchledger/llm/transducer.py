"""A minimal acyclic finite-state transducer from words to id sequences, stored in a flat array.

Each arc emits as much output as is common to all words reachable through it. States with identical
arcs and outputs are deduplicated, so words share both prefixes and suffixes (Mihov and
Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001).
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa

from touchledger.llm.arrays import byte_view, lengths_to_offsets, concat_ranges

Entry = tuple[bytes, Sequence[int]]

# Arc labels: 0 marks the end of a word, and a byte is encoded as its value plus one.
_NUM_LABELS = 257


class Transducer:
    """A transducer backed by a flat ``table``: root, arc count, arc keys, targets and outputs."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self._root, n_arcs = table[:2]
        sections = np.split(table[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self._keys, self._targets, self._output_offsets, self._outputs = sections

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> Self:
        """Build a transducer from a mapping of short words to id sequences."""
        states = {(): 0}

        def build_state(state_entries: list[Entry], depth: int, n_emitted: int) -> int:
            arcs = []
            for byte, group in groupby(
                state_entries, lambda entry: entry[0][depth : depth + 1]
            ):
                branch = list(group)
                common_ids = (
                    commonprefix([ids for _, ids in branch])
                    if branch[1:]
                    else branch[0][1]
                )
                target = build_state(branch, depth + 1, len(common_ids)) if byte else 0
                arcs.append(
                    (byte[0] + 1 if byte else 0, target, *common_ids[n_emitted:])
                )
            return states.setdefault(tuple(arcs), len(states))

        root = build_state(sorted(entries.items()), 0, 0)
        keys = [
            state * _NUM_LABELS + arc[0]
            for out_arcs, state in states.items()
            for arc in out_arcs
        ]
        arcs = list(chain.from_iterable(states))
        sections = (
            [root, len(arcs), *keys],
            (arc[1] for arc in arcs),
            lengths_to_offsets([len(arc) - 2 for arc in arcs]),
            chain.from_iterable(arc[2:] for arc in arcs),
        )
        return cls(np.fromiter(chain(*sections), "<i8"))

    @classmethod
    def open(cls, path: str) -> Self:
        """Memory-map a saved table, so that all workers on a machine share one copy."""
        return cls(np.asarray(np.memmap(path, "<i8", "r")))

    @property
    def state_count(self) -> int:
        """The number of states, including the final state."""
        return int(self._root) + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words in one vectorised traversal.

        Returns a mask of matched words, the word index of each output id, and the output ids.
        Unmatched words produce no ids.
        """
        data, offsets = byte_view(words)
        labels = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
        matched = np.zeros(len(words), bool)
        active = np.arange(len(words))
        positions = offsets[:-1] + active
        states = np.full(len(words), self._root)
        transitions = [(active[:0], active[:0])]
        while len(active) and len(self._keys):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys[:-1], lookup_keys)
            has_arc = self._keys[arcs] == lookup_keys
            transitions.append((active[has_arc], arcs[has_arc]))
            at_end = labels[positions] == 0
            matched[active[has_arc & at_end]] = True
            can_advance = has_arc & ~at_end
            active = active[can_advance]
            positions = positions[can_advance] + 1
            states = self._targets[arcs[can_advance]]

        word_indices, arcs = map(np.concatenate, zip(*transitions))
        starts = self._output_offsets[arcs]
        lengths = (self._output_offsets[arcs + 1] - starts) * matched[word_indices]
        return (
            matched,
            np.repeat(word_indices, lengths),
            self._outputs[concat_ranges(starts, lengths)],
        )
