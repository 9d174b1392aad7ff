"""A minimal acyclic finite-state transducer from words to token ids, stored as a single memory-mappable array.

Construction follows Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers" (2000).
Token ids are emitted as early as possible on each path, so that words with a common suffix can share states.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardscore.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    substitute,
    unpack_binary,
)

# An arc label is either a byte value or the end-of-word marker.
_END, _LABELS = 256, 257


@dataclass(slots=True)
class _Arc:
    label: int
    output: tuple[int, ...]
    target: int = -1


class Transducer:
    """A zero-copy view of an array holding the start state, arc count, arc keys, targets, output offsets and ids."""

    def __init__(self, array: np.ndarray):
        self.array = array
        self._start, self.n_arcs = array[:2].tolist()
        bounds = [self.n_arcs, 2 * self.n_arcs, 3 * self.n_arcs + 1]
        self._keys, self._targets, offsets, ids = np.split(
            np.asarray(array[2:]), bounds
        )
        self._outputs = pa.ListArray.from_arrays(offsets, ids)

    @property
    def n_states(self) -> int:
        return self._start + 1

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> "Transducer":
        states = _build_minimal_states(entries)
        arcs = [
            (state * _LABELS + label, *rest)
            for state, outgoing in enumerate(states)
            for label, *rest in outgoing
        ]
        keys, outputs, targets = zip(*arcs) if arcs else ((), (), ())
        offsets = lengths_to_offsets(
            np.array([len(output) for output in outputs], np.int64)
        )
        ids = [token for output in outputs for token in output]
        sections = ([len(states) - 1, len(arcs)], keys, targets, offsets, ids)
        return cls(
            np.concatenate([np.array(section, np.int32) for section in sections])
        )

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids. The traversal is vectorised across all words."""
        offsets, data = unpack_binary(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _END)
        path_arcs = np.zeros(len(labels), np.int32)
        is_known = np.zeros(len(words), bool)

        rows = np.arange(len(words) if self.n_arcs else 0)
        positions = offsets[rows] + rows
        states = np.full(len(rows), self._start, np.int32)
        while len(rows):
            keys = states * _LABELS + labels[positions]
            path_arcs[positions] = arcs = np.minimum(
                np.searchsorted(self._keys, keys), self.n_arcs - 1
            )
            has_arc = self._keys[arcs] == keys
            at_end = labels[positions] == _END
            is_known[rows[has_arc & at_end]] = True
            is_active = has_arc & ~at_end
            rows = rows[is_active]
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        lengths = np.diff(offsets) + 1
        return is_known, substitute(
            build_list_array(
                lengths[is_known], path_arcs[np.repeat(is_known, lengths)]
            ),
            self._outputs,
        )


def _build_minimal_states(entries: Mapping[bytes, Sequence[int]]) -> list[tuple]:
    """Return each state's (label, output, target) arcs, start state last. Only the latest word's path is mutable."""
    state_ids: dict[tuple, int] = {}
    path: list[list[_Arc]] = [[]]

    def freeze_last_state() -> int:
        return state_ids.setdefault(
            tuple((arc.label, arc.output, arc.target) for arc in path.pop()),
            len(state_ids),
        )

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            state = freeze_last_state()
            path[-1][-1].target = state

    previous_labels: tuple[int, ...] = ()
    for labels, ids in sorted(
        ((*word, _END), tuple(ids)) for word, ids in entries.items()
    ):
        prefix_length = _common_prefix_length(labels, previous_labels)
        freeze_suffix(prefix_length)
        for depth in range(prefix_length):
            arc = path[depth][-1]
            if arc.output:
                n_common = _common_prefix_length(arc.output, ids)
                arc.output, output_suffix, ids = (
                    arc.output[:n_common],
                    arc.output[n_common:],
                    ids[n_common:],
                )
                for next_arc in path[depth + 1] if output_suffix else ():
                    next_arc.output = output_suffix + next_arc.output
        for label in labels[prefix_length:]:
            path[-1].append(_Arc(label, ids))
            path.append([])
            ids = ()
        previous_labels = labels
    freeze_suffix(0)
    freeze_last_state()
    return list(state_ids)


def _common_prefix_length(a: Sequence[int], b: Sequence[int]) -> int:
    for length, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return length
    return min(len(a), len(b))
