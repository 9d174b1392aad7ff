"""Banded local alignment of two word sequences (Smith and Waterman, 1981)."""

from collections.abc import Hashable, Sequence

MATCH, MISMATCH, GAP = 2, -1, -1


def align(
    template: Sequence[Hashable], text: Sequence[Hashable], diagonal: int, band: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the best local alignment's score and the (template, text) positions of its matching words.

    Template word i can only align with a text word within ``band`` of i + ``diagonal``, so the cost does not depend
    on the length of the text.
    """
    # Each cell holds its score and its traceback of matches, a linked list shared with later cells.
    empty_cell = best = (0, None)
    previous_row: dict[int, tuple] = {}
    for i, word in enumerate(template):
        row = {}
        for j in range(
            max(0, i + diagonal - band), min(len(text), i + diagonal + band + 1)
        ):
            score, matches = previous_row.get(j - 1, empty_cell)
            cell = (
                (score + MATCH, (i, j, matches))
                if word == text[j]
                else (score + MISMATCH, matches)
            )
            for score, matches in (
                previous_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            ):
                if score + GAP > cell[0]:
                    cell = (score + GAP, matches)
            if cell[0] > 0:
                row[j] = cell
                best = cell if cell[0] > best[0] else best
        previous_row = row

    (score, matches), pairs = best, []
    while matches:
        i, j, matches = matches
        pairs.append((i, j))
    return score, pairs[::-1]
