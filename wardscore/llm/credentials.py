"""Detect and redact credentials, including values that are only identifiable from nearby matches.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are conclusive on
their own and are always reported. Weak matches, such as a short password, a user name or a host, are reported
only if an interval join finds a complementary match nearby, in the same scope.

A scope never spans documents, so the join is local to each task and needs no shuffle.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from wardscore.llm.batches import derive_columns
from wardscore.llm.documents import sanitize_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 300


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of credential part, with the value in capture group ``group``.

    A detector is weak if ``needs`` is set: its matches require a nearby match with one of those roles.

    Patterns must be valid in both Python and RE2, which is used to prefilter the texts. Values that fully match
    ``unless`` are skipped.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0
    needs: tuple[str, ...] = ()
    unless: str = ""

    def accepts(self, value: str) -> bool:
        if self.unless and re.fullmatch(self.unless, value):
            return False
        return len(value) >= self.min_length and (
            not self.min_entropy or _looks_random(value, self.min_entropy)
        )


def _build_key_value_pattern(key_names: str, value_pattern: str) -> str:
    """Build a regex for a key or XML element and its value. Names also match as snake-case or camel-case suffixes."""
    key_pattern = rf"(?:(?:\b|_)(?i:{key_names})|[a-z](?:{key_names.title()}))"
    return (
        rf"""{key_pattern}(?:["']?[ \t]*(?:=>|:=|[:=])[ \t]*|>)["']?{value_pattern}"""
    )


def _make_user_detector(pattern: str, group: int = 1) -> Detector:
    return Detector(
        "user", IDENTIFIER, pattern, group, needs=(SECRET,), unless=_PLACEHOLDER
    )


def _make_password_detector(pattern: str, group: int = 1) -> Detector:
    return Detector(
        "password",
        SECRET,
        pattern,
        group,
        needs=(IDENTIFIER, ENDPOINT),
        unless=_PLACEHOLDER,
    )


def _make_endpoint_detector(pattern: str, group: int = 1) -> Detector:
    return Detector(
        "endpoint", ENDPOINT, pattern, group, needs=(SECRET,), unless=_PLACEHOLDER
    )


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The published formats of private key files and of some providers' tokens.
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})+(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]+-----)?"
_PROVIDER_TOKEN = r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,})"
_LOGIN_URL = r"://([^\s:/@]{0,128}):([^\s/@]{1,256})@([\w.-]*\w(?::\d+)?)"
_LOGIN_OPTION = (
    r"""\s(?:-u|--user)\x20+["']?([A-Za-z][\w.@+-]*):([^\s"'/][^\s"']{3,})"""
)
_NETRC_ENTRY = r"\bmachine\s+(\S+)\s+login\s+(\S+)\s+password\s+(\S+)"
_SERVICES = (
    r"postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ldaps?|smtps?"
)
_SERVICE_URL = rf"(?i)\b(?:{_SERVICES})://([\w.-]*\w(?::\d+)?)"
_PASSWORD = r"""([^\s"',;<>\[\]{}]{4,})"""
_QUOTED_PASSWORD = r"""["']([^\s"'][^\n"']{3,})["']"""
# Placeholder values: keywords such as null, masked values, variables, template fields and function calls.
_PLACEHOLDER = r"(?i:null|none|nil|true|false|undefined|string|\*+|x{4,})|\$[A-Z_]+|%\w+%|\$?[<\[{].*[>\]}]|[a-z_.]+\((?:\w*\))?"
_PASSWORD_NAMES = "password|passwd|pwd|pass|passphrase|secret|token|(?:api|secret|access|private|account)[_-]?key"
_USER_NAMES = "user|username|user[ _-]?(?:name|id)|login|uid|(?:client|app|key)[_-]?id|account[_-]?(?:sid|id|name)"
_HOST_NAMES = "host|hostname|server|endpoint|(?:api|base|endpoint)[_-]?url"

BASE_DETECTORS = (
    Detector("assign", SECRET, _ASSIGNMENT, group=2, min_length=12),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    Detector("hex", SECRET, "[0-9a-f]{16,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector("private_key", SECRET, _PRIVATE_KEY),
    Detector("provider_token", SECRET, _PROVIDER_TOKEN),
    _make_user_detector(_LOGIN_URL),
    _make_password_detector(_LOGIN_URL, 2),
    _make_endpoint_detector(_LOGIN_URL, 3),
    _make_user_detector(_LOGIN_OPTION),
    _make_password_detector(_LOGIN_OPTION, 2),
    _make_endpoint_detector(_NETRC_ENTRY),
    _make_user_detector(_NETRC_ENTRY, 2),
    _make_password_detector(_NETRC_ENTRY, 3),
    _make_password_detector(
        _build_key_value_pattern(_PASSWORD_NAMES, _QUOTED_PASSWORD)
    ),
    _make_password_detector(_build_key_value_pattern(_PASSWORD_NAMES, _PASSWORD)),
    _make_user_detector(_build_key_value_pattern(_USER_NAMES, r"([\w.@+-]*\w)")),
    Detector(
        "key_id", IDENTIFIER, r"\b(?:ASIA|AIDA|AROA)[A-Z0-9]{16}\b", needs=(SECRET,)
    ),
    _make_endpoint_detector(_SERVICE_URL),
    _make_endpoint_detector(
        _build_key_value_pattern(_HOST_NAMES, r"(?:\w+://)?([\w.-]*\w(?::\d+)?)")
    ),
    Detector(
        "random",
        SECRET,
        "[A-Za-z0-9+/_-]{24,}={0,2}",
        min_entropy=4.0,
        needs=(IDENTIFIER,),
    ),
)

_SCOPE_BOUNDARY = re.compile(
    r"\n[ \t\r]*+(?=\n)|^\[[\w .-]++\][ \t\r]*+$|^---++[ \t\r]*+$|\}\s*+,?\s*+\{",
    re.MULTILINE,
)
_FINDINGS_SCHEMA = "findings array<struct<kind string, role string, start int, end int, value_start int, credential int>>"


class DetectorMatch(NamedTuple):
    start: int
    precedence: int
    end: int
    value_start: int
    detector: Detector


class Finding(NamedTuple):
    kind: str
    role: str
    start: int
    end: int
    value_start: int
    credential: int | None


def find_secrets(
    docs: DataFrame,
    reach: int = MAX_LINK_DISTANCE,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace the ``text`` column with a ``findings`` array, ordered by start offset and then by detector.

    A finding has a ``kind``, a ``role``, and a half-open span [``start``, ``end``) in code points. An ``assign``
    span includes the key name; the value itself begins at ``value_start``. Linked findings share a ``credential``
    id, which is null for unlinked ones. Matches are linked across at most ``reach`` characters, and never across
    a blank line, a section header, a dashed separator or the boundary between two JSON objects.

    Null and empty texts have no findings. Each row is scanned independently, regardless of its id. Other columns
    are preserved, except that an existing ``findings`` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> list[list[list[Finding]]]:
        findings_by_row = dict(_scan_texts(texts, reach, detectors))
        return [[findings_by_row.get(row, []) for row in range(len(texts))]]

    return derive_columns(
        docs, sanitize_text(), _FINDINGS_SCHEMA, scan_batch, drop=["text"]
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    reach: int = MAX_LINK_DISTANCE,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace every value that ``find_secrets`` reports with ``placeholder``, merging overlapping values.

    All rows and columns are preserved, with ``text`` last. Texts without findings are unchanged and nulls stay null.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        redacted_by_row = {
            row: _redact(texts[row].as_py(), findings, placeholder)
            for row, findings in _scan_texts(texts, reach, detectors)
        }
        is_redacted = np.isin(np.arange(len(texts)), list(redacted_by_row))
        return [
            pc.replace_with_mask(
                texts, is_redacted, pa.array(list(redacted_by_row.values()), texts.type)
            )
        ]

    return derive_columns(
        docs, when(isnotnull("text"), sanitize_text()), "text string", redact_batch
    )


def _scan_texts(
    texts: pa.Array, reach: int, detectors: Sequence[Detector]
) -> Iterator[tuple[int, list[Finding]]]:
    """Yield (row index, findings) for each text with at least one detector match."""
    pattern_masks = {
        pattern: pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        for pattern in {detector.pattern for detector in detectors}
    }
    for row in np.flatnonzero(np.any(list(pattern_masks.values()), axis=0)).tolist():
        text = texts[row].as_py()
        matches = [
            match
            for precedence, detector in enumerate(detectors)
            if pattern_masks[detector.pattern][row]
            for match in _find_matches(text, detector, precedence)
        ]
        if matches:
            yield row, _link_matches(text, _deduplicate_weak_matches(matches), reach)


def _find_matches(
    text: str, detector: Detector, precedence: int
) -> Iterator[DetectorMatch]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        if detector.accepts(match[detector.group]):
            value_start, end = match.span(detector.group)
            yield DetectorMatch(
                value_start if detector.needs else match.start(),
                precedence,
                end,
                value_start,
                detector,
            )


def _deduplicate_weak_matches(matches: list[DetectorMatch]) -> list[DetectorMatch]:
    """Sort the matches and drop weak matches of an already matched value, so that a value cannot confirm itself."""
    deduplicated, strong_end, weak_end = [], 0, 0
    for match in sorted(matches, key=lambda match: (match.start, match.precedence)):
        if not match.detector.needs:
            strong_end = max(strong_end, match.end)
            deduplicated.append(match)
        elif match.start >= weak_end and match.end > strong_end:
            weak_end = match.end
            deduplicated.append(match)
    return deduplicated


def _link_matches(text: str, matches: list[DetectorMatch], reach: int) -> list[Finding]:
    """Return findings for strong and linked weak matches, with one credential id per run of linked matches."""
    boundaries = [boundary.start() for boundary in _SCOPE_BOUNDARY.finditer(text)]
    scopes = [bisect_right(boundaries, match.start) for match in matches]
    max_linked_index: dict[int, int] = {}
    for order in (range(len(matches)), reversed(range(len(matches)))):
        for pair in _sweep_join(matches, scopes, order, reach):
            for index in pair:
                max_linked_index[index] = max(max_linked_index.get(index, 0), *pair)

    findings, credential_id, run_end = [], -1, -1
    for index, (start, _, end, value_start, detector) in enumerate(matches):
        if index in max_linked_index:
            credential_id += index > run_end
            run_end = max(run_end, max_linked_index[index])
            findings.append(
                Finding(
                    detector.kind, detector.role, start, end, value_start, credential_id
                )
            )
        elif not detector.needs:
            findings.append(
                Finding(detector.kind, detector.role, start, end, value_start, None)
            )
    return findings


def _sweep_join(
    matches: list[DetectorMatch], scopes: list[int], order: Iterator[int], reach: int
) -> Iterator[tuple[int, int]]:
    """Run the interval join in one direction. Checking only each detector's nearest match keeps the cost linear."""
    nearest_by_detector: dict[int, int] = {}
    for index in order:
        match = matches[index]
        for other in nearest_by_detector.values():
            gap = max(match.start, matches[other].start) - min(
                match.end, matches[other].end
            )
            if (
                scopes[other] == scopes[index]
                and 0 <= gap <= reach
                and _are_complementary(match, matches[other])
            ):
                yield index, other
        nearest_by_detector[match.precedence] = index


def _are_complementary(first: DetectorMatch, second: DetectorMatch) -> bool:
    a, b = first.detector, second.detector
    return (
        a.role != b.role
        and (not a.needs or b.role in a.needs)
        and (not b.needs or a.role in b.needs)
    )


def _looks_random(value: str, min_entropy: float) -> bool:
    """Check for mixed case, a digit, and a Shannon entropy of at least ``min_entropy`` bits per character."""
    if value.islower() or value.isupper() or not any(map(str.isdigit, value)):
        return False
    return sum(
        count * log2(len(value) / count) for count in Counter(value).values()
    ) >= min_entropy * len(value)


def _redact(text: str, findings: list[Finding], placeholder: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            segments += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]
