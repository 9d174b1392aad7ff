"""Feature vectors for the block labeller: tag path bits, a hashed bag of words and layout features."""

from collections.abc import Iterator, Sequence
from itertools import chain
from math import log1p
from zlib import crc32

import numpy as np

from wardscore.llm.pages.blocks import Page
from wardscore.llm.pages.landmarks import (
    LANDMARKS,
    detect_landmarks,
    propagate_ancestor_bits,
)

# Tags with the same role share a bit. Landmark tags are already covered by the landmark bits.
_TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dd dt",
    "td th",
    "blockquote pre figcaption",
    "a",
    "div section",
)
_NAME_BUCKETS = 16
_WORD_BUCKETS = 128
_N_PROPORTIONS = 10

_TAG_BIT = {
    tag: 1 << (len(LANDMARKS) + group)
    for group, tags in enumerate(_TAG_GROUPS)
    for tag in tags.split()
}
_FIRST_NAME_BIT = len(LANDMARKS) + len(_TAG_GROUPS)
_PATH_BITS = _FIRST_NAME_BIT + _NAME_BUCKETS
_BLOCKS_PER_BATCH = 4096

FEATURE_DIM = 2 * _PATH_BITS + _WORD_BUCKETS + _N_PROPORTIONS


def vectorize_blocks(pages: Sequence[Page]) -> Iterator[np.ndarray]:
    """Yield feature matrices in bounded batches, with one row per block in input order."""
    paths = np.array(
        [row for page in pages for row in _encode_tag_paths(page)], np.int64
    )
    layout_features = np.array(
        [row for page in pages for row in _compute_layout_features(page)], np.float32
    )
    texts = [block.text for page in pages for block in page.blocks]
    for start in range(0, len(texts), _BLOCKS_PER_BATCH):
        rows = slice(start, start + _BLOCKS_PER_BATCH)
        bits = (paths[rows, :, None] >> np.arange(_PATH_BITS) & 1).reshape(
            -1, 2 * _PATH_BITS
        )
        yield np.hstack(
            [bits, _compute_hashed_word_features(texts[rows]), layout_features[rows]],
            dtype=np.float32,
        )


def _encode_tag_paths(page: Page) -> list[tuple[int, int]]:
    """Return two bitmasks per block: one for its element and one for the full path from the root."""
    element_masks = detect_landmarks(page)
    for index, (_, tag, names) in enumerate(page.elements):
        element_masks[index] |= _TAG_BIT.get(tag, 0)
        for name in names:
            element_masks[index] |= 1 << (
                _FIRST_NAME_BIT + crc32(name.encode()) % _NAME_BUCKETS
            )
    path_masks = propagate_ancestor_bits(page, element_masks)
    return [
        (element_masks[block.element], path_masks[block.element])
        for block in page.blocks
    ]


def _compute_hashed_word_features(texts: Sequence[str]) -> np.ndarray:
    """Return the fraction of each text's words in each hash bucket."""
    tokenized = [text.encode().lower().split() for text in texts]
    lengths = np.array([len(words) for words in tokenized])
    buckets = (
        np.fromiter(map(crc32, chain.from_iterable(tokenized)), np.int64)
        % _WORD_BUCKETS
    )
    flat_indices = np.repeat(np.arange(len(texts)) * _WORD_BUCKETS, lengths) + buckets
    return (
        np.bincount(flat_indices, minlength=len(texts) * _WORD_BUCKETS).reshape(
            len(texts), -1
        )
        / lengths[:, None]
    )


def _compute_layout_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield size and link density features for each block and its context, plus tree distance from the previous block."""
    parents = [element.parent for element in page.elements]
    chars = [0] * len(parents)
    link_chars = [0] * len(parents)
    depths = [0] * len(parents)
    for block in page.blocks:
        chars[block.element] += len(block.text)
        link_chars[block.element] += min(block.link_chars, len(block.text))
    for index in range(len(parents) - 1, 0, -1):
        chars[parents[index]] += chars[index]
        link_chars[parents[index]] += link_chars[index]
    for index in range(1, len(parents)):
        depths[index] = depths[parents[index]] + 1

    prev_element = 0
    for element, text, block_link_chars in page.blocks:
        common_ancestor, other = prev_element, element
        while common_ancestor != other:
            common_ancestor, other = parents[max(common_ancestor, other)], min(
                common_ancestor, other
            )
        parent = parents[element]
        yield (
            log1p(len(text)) / 3 - 1,
            min(block_link_chars / len(text), 1),
            text[-1] in ".!?。",
            chars[parent] / chars[0],
            chars[parents[parent]] / chars[0],
            link_chars[parent] / chars[parent],
            len(text) / chars[parent],
            parent == parents[prev_element],
            min(depths[prev_element] - depths[common_ancestor], 4) / 2,
            min(depths[element] - depths[common_ancestor], 4) / 2,
        )
        prev_element = element
