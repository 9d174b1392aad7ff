"""License detection: find candidates in an inverted index of fingerprints and verify them with banded alignment."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, zeroifnull

from wardscore.llm.batches import derive_columns, concat_ranges
from wardscore.llm.documents import sanitize_text
from wardscore.llm.licenses.alignment import align
from wardscore.llm.licenses.catalogue import TEMPLATES, Template
from wardscore.llm.licenses.winnowing import NormalizedText

# The index is sent to every task and takes about 25 bytes per template character.
MAX_CATALOGUE_CHARS = 8_000_000

_MIN_FINGERPRINT_SHARE = 0.15
_MIN_BAND = 2
_MAX_BAND = 48
_FILTER_BITS = 20
_MATCHES_SCHEMA = "licenses array<struct<license string, start int, end int, coverage double, score int>>"


class Match(NamedTuple):
    license: str
    start: int
    end: int
    coverage: float
    score: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Replace ``text`` with a ``licenses`` array of all matches in the text, ordered by position.

    Each match has the ``license``, its ``start`` and exclusive ``end`` in code points, the ``coverage`` (the
    fraction of template words aligned to identical words) and the alignment ``score``. Overlapping matches are
    resolved by highest score, then highest coverage, then license name.

    Null and empty texts have no matches. Rows are scanned independently, regardless of id. Other columns are
    preserved, except that an existing ``licenses`` column is overwritten. No shuffle is required.
    """
    if sum(len(template.text) for template in templates) > MAX_CATALOGUE_CHARS:
        raise ValueError(
            f"Scan for at most {MAX_CATALOGUE_CHARS} characters of templates at a time"
        )
    index = TemplateIndex(templates)

    def scan_batch(texts: pa.Array) -> list[list[list[Match]]]:
        return [[index.search(text, min_coverage) for text in texts.to_pylist()]]

    return derive_columns(
        docs, sanitize_text(), _MATCHES_SCHEMA, scan_batch, drop=["text"]
    )


def read_templates(spark: SparkSession, directory: str) -> list[Template]:
    """Read one template per ``<license>.txt`` file in a directory, such as the texts of the SPDX license list."""
    files = spark.read.load(directory, "binaryFile", pathGlobFilter="*.txt")
    if files.agg(zeroifnull(F.sum("length"))).first()[0] > MAX_CATALOGUE_CHARS:
        raise ValueError(
            f"{directory} holds more than {MAX_CATALOGUE_CHARS} bytes of templates"
        )
    license_texts = files.select(
        regexp_extract("path", r"([^/]*)\.txt\z", 1), sanitize_text("content")
    )
    return sorted(map(Template._make, license_texts.collect()))


class _CompiledTemplate:
    """A template with its words, fingerprints and key phrases precomputed for alignment."""

    def __init__(self, template: Template):
        normalized = NormalizedText(template.text)
        self.license = template.license
        self.words = normalized.words()
        self.hashes, starts = normalized.fingerprints()
        if not len(self.hashes):
            raise ValueError(
                f"The template {template.text!r} is too short to have a fingerprint"
            )
        self.hash_words = normalized.word_at(starts)
        self.band = min(max(len(self.words) // 4, _MIN_BAND), _MAX_BAND)
        word_starts = normalized.positions[normalized.word_bounds[:-1]]
        phrase_matches = re.finditer(r"\{[^{}]*\}", template.text)
        self.key_phrases = [
            range(*np.searchsorted(word_starts, phrase.span()))
            for phrase in phrase_matches
        ]
        self.key_words = {
            self.words[word_idx] for phrase in self.key_phrases for word_idx in phrase
        }

    def matches(
        self, text: NormalizedText, diagonals: np.ndarray, min_coverage: float
    ) -> Iterator[Match]:
        """Yield matches by aligning around the diagonals with the most shared fingerprints, once per band."""
        diagonals, hit_counts = np.unique(diagonals, return_counts=True)
        band_starts = np.searchsorted(diagonals, diagonals - self.band)
        band_ends = np.searchsorted(diagonals, diagonals + self.band, side="right")
        for i in np.argsort(-hit_counts, kind="stable").tolist():
            band_hits = hit_counts[band_starts[i] : band_ends[i]]
            if hit_counts[i] and band_hits.sum() >= _MIN_FINGERPRINT_SHARE * len(
                self.hashes
            ):
                band_hits[:] = 0
                diagonal = int(diagonals[i])
                start = max(0, diagonal - self.band)
                words = text.words(start, diagonal + len(self.words) + self.band)
                score, pairs = align(self.words, words, diagonal - start, self.band)
                coverage = len(pairs) / len(self.words)
                if (
                    pairs
                    and coverage >= min_coverage
                    and self._has_key_phrases(dict(pairs))
                ):
                    yield Match(
                        self.license,
                        *text.span(start + pairs[0][1], start + pairs[-1][1]),
                        coverage,
                        score,
                    )

    def _has_key_phrases(self, alignment: dict[int, int]) -> bool:
        """Return whether every key phrase is fully matched, with no insertions between its words."""
        return all(
            word_idx in alignment
            and alignment[word_idx] - word_idx == alignment[phrase[0]] - phrase[0]
            for phrase in self.key_phrases
            for word_idx in phrase
        )


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(self, templates: Sequence[Template]):
        if not templates:
            raise ValueError("There are no templates to scan for")
        self._patterns = [_CompiledTemplate(template) for template in templates]
        hashes = np.concatenate([pattern.hashes for pattern in self._patterns])
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._templates = np.repeat(
            np.arange(len(templates)), [len(p.hashes) for p in self._patterns]
        )[order]
        self._words = np.concatenate(
            [pattern.hash_words for pattern in self._patterns]
        )[order]
        # Nearly all document fingerprints match no template. This prefilter rejects them without a binary search.
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[_get_filter_slots(hashes)] = True

    def search(self, text: str, min_coverage: float) -> list[Match]:
        normalized = NormalizedText(text)
        hashes, starts = normalized.fingerprints()
        candidates = np.flatnonzero(self._possible[_get_filter_slots(hashes)])
        posting_starts = np.searchsorted(self._hashes, hashes[candidates])
        counts = (
            np.searchsorted(self._hashes, hashes[candidates], side="right")
            - posting_starts
        )
        if not counts.any():
            return []
        postings = concat_ranges(posting_starts, counts)
        template_ids = self._templates[postings]
        diagonals = (
            np.repeat(normalized.word_at(starts[candidates]), counts)
            - self._words[postings]
        )
        vocabulary = set(normalized.words())
        matches = [
            match
            for i in np.unique(template_ids).tolist()
            if self._patterns[i].key_words <= vocabulary
            for match in self._patterns[i].matches(
                normalized, diagonals[template_ids == i], min_coverage
            )
        ]
        return _suppress_overlapping_matches(matches, len(text))


def _get_filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) & ((1 << _FILTER_BITS) - 1)


def _suppress_overlapping_matches(
    matches: list[Match], text_length: int
) -> list[Match]:
    """Drop matches whose span is at least half covered by higher-ranked matches."""
    covered = np.zeros(text_length, bool)
    selected = []
    for match in sorted(
        matches,
        key=lambda match: (-match.score, -match.coverage, match.license, match.start),
    ):
        if covered[match.start : match.end].mean() < 0.5:
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)
