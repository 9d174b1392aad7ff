"""Train the block labeller on crawled pages and use it to extract their main text.

The labeller follows Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). It needs
no manual annotation: training labels are derived from pages with semantic markup.
"""

from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from wardscore.llm.batches import derive_columns
from wardscore.llm.documents import sanitize_text
from wardscore.llm.pages.augmentation import LayoutGenerator, mask_landmarks
from wardscore.llm.pages.blocks import Page, parse_page
from wardscore.llm.pages.landmarks import DROP, derive_markup_labels
from wardscore.llm.pages.lstm import BiLstm, train_lstm
from wardscore.llm.pages.vectors import vectorize_blocks

MAX_TRAINING_BLOCKS = 400

_MASK_FRACTIONS = (0, 0, 0.5, 1)


def train_block_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    n_layouts: int = 1500,
    steps: int = 600,
    max_bytes: int = 200_000,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> BiLstm:
    """Train on a deterministic sample of up to ``max_pages`` pages, plus ``n_layouts`` synthetic layouts of its text.

    Training only uses pages within ``max_bytes`` and ``max_blocks``, but inference works on pages of any size.
    If no page qualifies, the labeller is trained on the synthetic layouts alone.
    """
    html_df = pages.select(sanitize_text("html").alias("html")).filter(
        octet_length("html") <= max_bytes
    )
    sampled_df = html_df.filter(
        pmod(xxhash64("html"), lit(pages.count() + 1)) < 2 * max_pages
    ).distinct()
    sample = [
        parse_page(row.html)
        for row in sampled_df.orderBy(xxhash64("html")).limit(max_pages).collect()
    ]
    return fit_block_labeller(sample, n_layouts, steps, max_blocks)


def fit_block_labeller(
    sample: list[Page],
    n_layouts: int,
    steps: int,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> BiLstm:
    rng = Random(0)
    texts = [
        block.text
        for page in sample
        for block, label in zip(page.blocks, derive_markup_labels(page))
        if label != DROP
    ]
    layout_generator = LayoutGenerator(texts, rng)
    examples = []
    for page in [
        *sample,
        *(parse_page(layout_generator.page()) for _ in range(n_layouts)),
    ]:
        if 0 < len(page.blocks) <= max_blocks:
            masked_page = mask_landmarks(page, rng.choice(_MASK_FRACTIONS), rng)
            examples.append(
                (
                    np.vstack(list(vectorize_blocks([masked_page]))),
                    np.array(derive_markup_labels(page)),
                )
            )
    return train_lstm(examples, steps)


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Replace ``html`` with the page's main ``text`` and its total and kept block counts, ``n_blocks`` and ``n_kept``.

    Every block is labelled using all preceding and following blocks on the page as context. Kept blocks are joined
    in order with single spaces. Null or empty pages, and pages without main text, yield an empty string. All rows are
    preserved, as are other columns unless an output column overwrites them. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        parsed = [parse_page(markup) for markup in html_batch.to_pylist()]
        lengths = np.array([len(page.blocks) for page in parsed])
        keep_masks = np.split(
            labeller.probabilities(vectorize_blocks(parsed), lengths) >= 0.5,
            np.cumsum(lengths)[:-1],
        )
        kept_texts = [
            [block.text for block in compress(page.blocks, mask)]
            for page, mask in zip(parsed, keep_masks)
        ]
        return [
            [" ".join(texts) for texts in kept_texts],
            lengths,
            [len(texts) for texts in kept_texts],
        ]

    return derive_columns(
        pages,
        sanitize_text("html"),
        "text string, n_blocks long, n_kept long",
        extract_batch,
        ["html"],
        1 << 20,
    )
