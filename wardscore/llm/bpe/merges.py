"""Apply BPE merges in exact priority order: lowest rank first, with ties broken by leftmost position."""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from wardscore.llm.batches import build_list_array, concat_ranges, unpack_binary

# Maximum word length in bytes for the vectorized grid merge, whose cost is quadratic in word length.
_GRID_BYTES = 48
_WORD_BOUNDARY = -1


def byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character. Printable bytes map to themselves, the rest to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    ]


class MergeTable:
    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str] | str],
        end_of_word: str,
    ):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._byte_ids = np.array(
            [vocabulary[char] for char in byte_alphabet()], np.int32
        )
        self._last_ids = np.array(
            [vocabulary[char + end_of_word] for char in byte_alphabet()], np.int32
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. Words must be non-empty."""
        offsets, data = unpack_binary(words)
        starts = offsets[:-1]
        last_indices = offsets[1:] - 1
        lengths = np.diff(offsets)
        symbols = self._byte_ids[data]
        symbols[last_indices] = self._last_ids[data[last_indices]]

        merged_lengths = self._merge_short(symbols, starts, lengths)
        for row in np.flatnonzero(lengths > _GRID_BYTES):
            ids = self._merge_long(symbols[starts[row] : offsets[row + 1]].tolist())
            symbols[starts[row] : starts[row] + len(ids)], merged_lengths[row] = (
                ids,
                len(ids),
            )
        return build_list_array(
            merged_lengths, symbols[concat_ranges(starts, merged_lengths)]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank as an unsigned integer, so that -1 (no merge) wraps around and ranks last."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge the short words in place and return each word's remaining symbol count.

        The grid holds equal-length words, padded on both sides with a boundary sentinel. Each iteration merges one
        pair per word, and the next adds the words whose original length matches the reduced width.
        """
        max_width = min(lengths.max(initial=0), _GRID_BYTES)
        rows, merged_lengths = np.empty(0, np.int64), lengths.copy()
        grid, ranks = np.empty((0, max_width + 2), np.int32), np.empty(
            (0, max_width + 1), np.uint32
        )
        for width in range(max_width, 0, -1):
            columns = np.arange(width + 1)
            new_rows = np.flatnonzero(lengths == width)
            new_words = np.full((len(new_rows), width + 2), _WORD_BOUNDARY, np.int32)
            new_words[:, 1:-1] = symbols[starts[new_rows, None] + columns[:-1]]
            rows, grid = np.concatenate([rows, new_rows]), np.vstack([grid, new_words])
            ranks = np.vstack([ranks, self._ranks(new_words[:, :-1], new_words[:, 1:])])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            is_done = min_ranks >= len(self._merged)
            symbols[starts[rows[is_done], None] + columns[:-1]] = grid[is_done, 1:-1]
            merged_lengths[rows[is_done]] = width

            rows, grid, ranks, merge_pos, min_ranks = (
                values[~is_done] for values in (rows, grid, ranks, merge_pos, min_ranks)
            )
            grid_rows = np.arange(len(rows))
            is_before_merge = columns < merge_pos[:, None]
            grid = np.where(is_before_merge, grid[:, :-1], grid[:, 1:])
            ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            grid[grid_rows, merge_pos] = merged_ids = self._merged[min_ranks]
            ranks[grid_rows, merge_pos - 1] = self._ranks(
                grid[grid_rows, merge_pos - 1], merged_ids
            )
            ranks[grid_rows, merge_pos] = self._ranks(
                merged_ids, grid[grid_rows, merge_pos + 1]
            )
        return merged_lengths

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge one word in O(n log n), using a min-heap of pairs over a doubly linked list of symbols."""
        symbols = [_WORD_BOUNDARY, *word, _WORD_BOUNDARY]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = (
                    int(self._merged[rank]),
                    _WORD_BOUNDARY,
                )
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol != _WORD_BOUNDARY]
