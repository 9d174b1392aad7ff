"""The gap-weighted subsequence kernel of Lodhi et al., "Text Classification using String Kernels" (2002).

Two words are similar if they share character subsequences, contiguous or not; each gap decays a subsequence's weight.
The kernel is computed from explicit feature vectors, using feature hashing into a fixed number of slots. A weighted
sum of kernels reduces to one such vector, so the cost of scoring a word is independent of the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardscore.llm.batches import lengths_to_offsets, unpack_binary

_SLOT_BITS, _GAP_BITS = 22, 4
N_SLOTS = 1 << _SLOT_BITS

_WORD_START, _WORD_END = 1, 2
_FEATURES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over length-``order`` subsequences with up to ``max_gaps`` gaps. Word boundaries count as characters."""

    order: int = 3
    max_gaps: int = 3
    decay: float = 0.6

    def gram(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the normalised Gram matrix between the words and the landmarks."""
        slots, vectors = self.vectors(landmarks)
        slot_to_row = np.full(N_SLOTS, len(slots), np.int32)
        slot_to_row[slots] = np.arange(len(slots))
        vectors = np.vstack([vectors, np.zeros((1, len(landmarks)), np.float32)])
        gram = np.zeros((len(words), len(landmarks)), np.float32)
        for rows, slots, weights in self._features(words):
            for row, word_slots, word_weights in zip(rows, slot_to_row[slots], weights):
                gram[row] = word_weights @ vectors[word_slots]
        return gram

    def vectors(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the active slots and a matrix of unit feature vectors, with a row per slot and a column per word."""
        features = list(self._features(words))
        active_slots = np.unique(
            np.concatenate([slots.ravel() for _, slots, _ in features])
        )
        vectors = np.zeros((len(active_slots), len(words)), np.float32)
        for rows, slots, weights in features:
            np.add.at(
                vectors, (np.searchsorted(active_slots, slots), rows[:, None]), weights
            )
        return active_slots, vectors

    def dot(self, words: pa.Array, dense_vector: np.ndarray) -> np.ndarray:
        """Compute the dot product of each word's unit feature vector with a dense vector over all slots."""
        products = np.zeros(len(words), np.float32)
        for rows, slots, weights in self._features(words):
            products[rows] = (dense_vector[slots] * weights).sum(axis=1)
        return products

    def _features(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, subsequence slots and normalised weights for each batch of equal-length words."""
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer(
            unpack_binary(words)[1].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for length in np.unique(lengths).tolist():
            width = max(length + 2, self.order)
            indices, gaps = self._subsequences(width)
            same_length_rows = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                same_length_rows,
                len(same_length_rows) * len(gaps) // _FEATURES_PER_BATCH + 1,
            ):
                padded = np.full((len(rows), width), _WORD_END, np.uint32)
                padded[:, 0], padded[:, 1 : length + 1] = (
                    _WORD_START,
                    code_points[offsets[rows, None] + np.arange(length)],
                )
                encoded = np.tile(gaps, (len(rows), 1))
                for position, char_indices in enumerate(indices):
                    encoded ^= (_hash_to_slots(padded, position) << _GAP_BITS).take(
                        char_indices, axis=1
                    )
                encoded.sort(axis=1)
                yield rows, encoded >> _GAP_BITS, self._unit_weights(encoded)

    def _subsequences(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        patterns = np.array(
            [
                (0, *rest)
                for rest in combinations(
                    range(1, self.order + self.max_gaps), self.order - 1
                )
            ]
        )
        indices = (np.arange(width)[:, None, None] + patterns).reshape(-1, self.order)
        indices = indices[indices[:, -1] < width]
        return indices.T, (indices[:, -1] - indices[:, 0] + 1 - self.order).astype(
            np.uint32
        )

    def _unit_weights(self, encoded: np.ndarray) -> np.ndarray:
        """Return L2-normalised weights. Repeats of a subsequence are one feature, so are summed before squaring."""
        weights = (self.decay ** np.arange(1 << _GAP_BITS, dtype=np.float32)).take(
            encoded & ((1 << _GAP_BITS) - 1)
        )
        is_new_slot = np.ones(encoded.shape, bool)
        is_new_slot[:, 1:] = (encoded[:, 1:] ^ encoded[:, :-1]) >= 1 << _GAP_BITS
        totals = np.add.reduceat(weights.ravel(), np.flatnonzero(is_new_slot))
        norms = np.sqrt(
            np.add.reduceat(
                totals * totals, lengths_to_offsets(is_new_slot.sum(axis=1))[:-1]
            )
        )
        return weights / norms[:, None]


def _hash_to_slots(characters: np.ndarray, position: int) -> np.ndarray:
    """Hash each character to a feature slot, salted with its position in the subsequence."""
    hashed = (characters + np.uint32(position << 21)) * np.uint32(0x9E3779B1)
    hashed = (hashed ^ (hashed >> 15)) * np.uint32(0x85EBCA6B)
    return ((hashed ^ (hashed >> 13)) * np.uint32(0xC2B2AE35)) >> (32 - _SLOT_BITS)
