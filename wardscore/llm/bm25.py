"""BM25 over token IDs (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009)."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wardscore.llm.batches import lengths_to_offsets, concat_ranges

_K1, _B = 1.2, 0.75
# Terms in at least this fraction of a shard's documents are cheaper to score as dense rows than as posting lists.
_DENSE_FRACTION = 1 / 16


class Postings(NamedTuple):
    """Per-document term frequencies, sorted by document and term."""

    documents: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def count(cls, offsets: np.ndarray, token_ids: np.ndarray) -> "Postings":
        """Build postings from the concatenated token IDs of non-empty documents."""
        token_ids = token_ids.copy()
        for start, end in pairwise(offsets.tolist()):
            token_ids[start:end].sort(kind="stable")
        is_run_start = np.ones(len(token_ids) + 1, bool)
        is_run_start[1:-1] = token_ids[1:] != token_ids[:-1]
        is_run_start[offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        starts = np.searchsorted(run_offsets, offsets)
        documents = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
        return cls(
            documents,
            token_ids[run_offsets[:-1]],
            np.diff(run_offsets).astype(np.float32),
            starts,
            np.diff(offsets),
        )


@dataclass(frozen=True)
class Weighting:
    """Corpus-wide statistics that keep term weights consistent across shards."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of_corpus(
        cls, document_frequency: np.ndarray, n_documents: int, n_tokens: int
    ) -> "Weighting":
        idf = np.log1p(
            (n_documents - document_frequency + 0.5) / (document_frequency + 0.5)
        )
        return cls(idf.astype(np.float32), n_tokens / max(n_documents, 1))

    def weights(self, postings: Postings) -> np.ndarray:
        """Return each posting's contribution to its document's score when the query contains its term."""
        length_norm = (
            _K1 * (1 - _B + _B * postings.lengths / self.mean_length)
        ).astype(np.float32)
        return (
            self.idf[postings.terms]
            * postings.counts
            * (_K1 + 1)
            / (postings.counts + length_norm[postings.documents])
        )


class InvertedIndex:
    """Inverted index over one shard, queried with all the terms of one of its documents."""

    def __init__(self, postings: Postings, weighting: Weighting):
        self._postings = postings
        self._size = len(postings.lengths)
        weights = weighting.weights(postings)
        document_frequency = np.bincount(postings.terms)
        is_dense_term = document_frequency >= _DENSE_FRACTION * self._size
        dense_mask = is_dense_term[postings.terms]

        self._row_of = np.where(is_dense_term, np.cumsum(is_dense_term) - 1, -1)
        self._rows = np.zeros((is_dense_term.sum(), self._size), np.float32)
        self._rows[
            self._row_of[postings.terms[dense_mask]], postings.documents[dense_mask]
        ] = weights[dense_mask]

        sparse_indices = np.flatnonzero(~dense_mask)
        sparse_indices = sparse_indices[
            np.argsort(postings.terms[sparse_indices], kind="stable")
        ]
        self._list_lengths = np.where(is_dense_term, 0, document_frequency)
        self._list_starts = lengths_to_offsets(self._list_lengths)
        self._documents = postings.documents[sparse_indices]
        self._weights = weights[sparse_indices]

    def scores(self, seed_index: int) -> np.ndarray:
        """Return every document's BM25 score, using the document at ``seed_index`` as the query."""
        terms = self._postings.terms[
            self._postings.starts[seed_index] : self._postings.starts[seed_index + 1]
        ]
        dense_rows = self._row_of[terms]
        sparse_indices = concat_ranges(
            self._list_starts[terms], self._list_lengths[terms]
        )
        sparse_scores = np.bincount(
            self._documents[sparse_indices], self._weights[sparse_indices], self._size
        )
        return sparse_scores + self._rows[dense_rows[dense_rows >= 0]].sum(axis=0)
