"""Fingerprints as in Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003).

Text is normalized to lowercase alphanumeric characters. Any common run of 15 guarantees a shared fingerprint.
"""

from functools import cached_property, reduce

import numpy as np

GRAM, WINDOW = 12, 4

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Maps each Basic Multilingual Plane code point to its lowercase form, or to zero if it is not alphanumeric.
_CASE_FOLD_TABLE = np.array(
    [
        ord(chr(code).lower()[0]) if chr(code).isalnum() else 0
        for code in range(0x10000)
    ],
    np.uint16,
)


class NormalizedText:
    """The lowercased alphanumeric characters of a text, with their original code point offsets."""

    def __init__(self, text: str):
        folded = _CASE_FOLD_TABLE.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        self.positions = np.flatnonzero(folded != 0)
        self.codes = folded[self.positions]

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum n-gram hash, including ties, and its start offset in the normalized text."""
        n_windows = len(self.codes) - GRAM - WINDOW + 2
        if n_windows < 1:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        hashes = _hash_ngrams(self.codes.astype(np.uint64), GRAM) * np.uint64(
            _HASH_MULTIPLIER
        )
        shifts = [slice(offset, offset + n_windows) for offset in range(WINDOW)]
        min_hashes = reduce(np.minimum, (hashes[shift] for shift in shifts))
        selected = np.zeros(len(hashes), bool)
        for shift in shifts:
            selected[shift] |= hashes[shift] == min_hashes
        starts = np.flatnonzero(selected)
        return hashes[starts], starts

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """The start offset of each word in the normalized text, followed by the normalized length."""
        return np.append(
            np.flatnonzero(np.diff(self.positions, prepend=-2) > 1), len(self.codes)
        )

    def word_at(self, char_offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.word_bounds, char_offsets, side="right") - 1

    def words(self, first: int = 0, end: int | None = None) -> list[bytes]:
        bounds = self.word_bounds[first : None if end is None else end + 1].tolist()
        return [
            self.codes[start:stop].tobytes() for start, stop in zip(bounds, bounds[1:])
        ]

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Return the half-open span of words ``first`` through ``last`` in the original text."""
        return (
            int(self.positions[self.word_bounds[first]]),
            int(self.positions[self.word_bounds[last + 1] - 1]) + 1,
        )


def _hash_ngrams(codes: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash of every n-gram of ``length`` codes by recursive doubling."""
    if length == 1:
        return codes
    suffix_len = 1 if length % 2 else length // 2
    prefixes = _hash_ngrams(codes, length - suffix_len)
    suffixes = codes if length % 2 else prefixes
    return (
        prefixes[:-suffix_len] * np.uint64(pow(_HASH_MULTIPLIER, suffix_len, 2**64))
        + suffixes[length - suffix_len :]
    )
