"""Tokenisation and word scoring for the toxicity model."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardscore.llm.batches import build_list_array, substitute

_MAX_LETTERS, _MIN_SPACED_LETTERS = 24, 3
# Two benign words can resemble an insult by chance when concatenated, so require a closer match.
_JOIN_PENALTY = 0.8

WordScorer = Callable[[pa.Array], np.ndarray]


class Words(NamedTuple):
    """A vocabulary (``distinct``), with each token's text index (``owners``) and vocabulary index (``numbers``)."""

    distinct: pa.Array
    owners: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise on whitespace, lowercase and strip non-letters, so punctuation inside a word is ignored.

        A run of three or more single letters also produces the word it spells. Very long words are split into
        overlapping chunks.
        """
        tokens = pc.utf8_split_whitespace(texts.cast(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        chunks = _split_long_words(
            pc.replace_substring_regex(pc.utf8_lower(encoded.dictionary), r"\PL+", "")
        )
        chunks_by_text = substitute(
            pa.ListArray.from_arrays(tokens.offsets, encoded.indices),
            pa.ListArray.from_arrays(
                chunks.offsets, np.arange(len(chunks.values), dtype=np.int32)
            ),
        )
        text_ids = pc.list_parent_indices(chunks_by_text).to_numpy()
        chunk_ids = chunks_by_text.flatten().to_numpy()

        letter_indices = np.flatnonzero(
            (pc.utf8_length(chunks.values).to_numpy() == 1)[chunk_ids]
        )
        # Adding the text index leaves a gap between texts, so runs cannot cross a text boundary.
        run_starts = np.flatnonzero(
            np.diff(letter_indices + text_ids[letter_indices], prepend=-2) > 1
        )
        run_lengths = np.diff(run_starts, append=len(letter_indices))
        is_word = run_lengths >= _MIN_SPACED_LETTERS
        runs = build_list_array(
            run_lengths, chunks.values.take(chunk_ids[letter_indices])
        ).filter(is_word)
        run_words = _split_long_words(pc.binary_join(runs, ""))
        run_text_ids = np.repeat(
            text_ids[letter_indices[run_starts[is_word]]],
            run_words.value_lengths().to_numpy(),
        )

        words = pa.concat_arrays([chunks.values, run_words.values]).dictionary_encode()
        chunk_word_ids, run_word_ids = np.split(
            words.indices.to_numpy(), [len(chunks.values)]
        )
        return cls(
            words.dictionary,
            np.append(text_ids, run_text_ids),
            np.append(chunk_word_ids[chunk_ids], run_word_ids),
        )

    def with_rejoined(self, is_fragment: np.ndarray) -> "Words":
        """Add the concatenation of each pair of adjacent tokens in which at least one is a fragment."""
        fragment_mask = is_fragment[self.numbers]
        pair_starts = np.flatnonzero(
            (fragment_mask[:-1] | fragment_mask[1:])
            & (self.owners[:-1] == self.owners[1:])
        )
        parts = (
            self.distinct.take(self.numbers[indices])
            for indices in (pair_starts, pair_starts + 1)
        )
        joined = pc.binary_join_element_wise(*parts, "").dictionary_encode()
        return Words(
            pa.concat_arrays([self.distinct, joined.dictionary]),
            np.append(self.owners, self.owners[pair_starts]),
            np.append(self.numbers, len(self.distinct) + joined.indices.to_numpy()),
        )


class TopWords(NamedTuple):
    """Each text's top word, its score, and the second-highest token score (which may be a repeat of that word)."""

    words: pa.Array
    ratings: np.ndarray
    runners_up: np.ndarray


def find_top_words(
    texts: pa.Array, scorer: WordScorer, rejoin_above: float = np.inf
) -> TopWords:
    """Find each text's top word and top two scores. Ties go to the first word; missing words are null and score -inf.

    A word scoring above ``rejoin_above`` may be part of a split word, so it is also scored joined to each neighbour.
    """
    words = Words.of(texts)
    scores = scorer(words.distinct)
    words = words.with_rejoined(scores > rejoin_above)
    scores = np.append(scores, scorer(words.distinct[len(scores) :]) - _JOIN_PENALTY)
    scores = scores.astype(np.float64)[words.numbers]
    top_scores = np.full(len(texts), -np.inf)
    np.maximum.at(top_scores, words.owners, scores)
    top_indices = np.flatnonzero(scores == top_scores[words.owners])
    top_word_ids = np.full(len(texts), -1)
    text_ids, first_indices = np.unique(words.owners[top_indices], return_index=True)
    top_word_ids[text_ids] = words.numbers[top_indices[first_indices]]
    scores[top_indices[first_indices]], second_scores = -np.inf, np.full(
        len(texts), -np.inf
    )
    np.maximum.at(second_scores, words.owners, scores)
    return TopWords(
        words.distinct.take(pa.array(top_word_ids, mask=top_word_ids < 0)),
        top_scores,
        second_scores,
    )


def _split_long_words(words: pa.Array) -> pa.ListArray:
    """Split long words into chunks with 50% overlap. Shorter words produce one chunk and empty words produce none."""
    lengths = pc.utf8_length(words).to_numpy()
    step = _MAX_LETTERS // 2
    is_short = (lengths > 0) & (lengths <= _MAX_LETTERS)
    is_long = lengths > _MAX_LETTERS
    short_words = build_list_array(is_short, words.filter(is_short))
    chunks = [
        [
            word[start : start + _MAX_LETTERS]
            for start in range(0, len(word) - step, step)
        ]
        for word in words.filter(is_long).to_pylist()
    ]
    indices = np.where(
        is_long, len(words) + np.cumsum(is_long) - 1, np.arange(len(words))
    )
    return pa.concat_arrays([short_words, pa.array(chunks, short_words.type)]).take(
        indices
    )
