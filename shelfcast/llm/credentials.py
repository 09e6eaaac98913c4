"""Detect credentials in text by linking their parts: an identifier, a secret and an endpoint.

Strong patterns identify a credential on their own and are always reported. Weak patterns, such as
a username, a short password or a URL, are too common to be conclusive. They are reported only if
an interval join finds a complementary part in the same scope. A scope never spans texts, so the
join runs within the scan and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_type

from shelfcast.llm.text import map_texts
from shelfcast.schemas import BOOLEAN, INT, STRING, build_schema

FINDINGS = ArrayType(
    build_schema(kind=STRING, start=INT, end=INT, linked=BOOLEAN, match_start=INT)
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
_COMPLEMENTS = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}

# Maximum distance in code points between two parts of a credential: unlimited within a scope.
DEFAULT_MAX_DISTANCE = math.inf

# A scope ends at a blank line, a "---" line or a "[section]" line.
_SCOPE_BREAK = re.compile(r"\n[ \t]*(?:(?:---|\[[^\]\n]*\])[ \t]*)?\r?(?=\n)")

# Patterns are compiled once per slice, so large slices amortize the cost.
_SLICE_BYTES = 2**23


@dataclass(frozen=True)
class Detector:
    """A detection rule whose ``pattern`` captures a credential part in its first group.

    The pattern must be valid in both RE2 and ``re``. Matches are leftmost and non-overlapping, and
    are dropped if the captured part fails ``accepts``.
    """

    kind: str
    role: str
    pattern: str
    is_strong: bool = False
    accepts: Callable[[str], bool] = bool


def _looks_random(value: str) -> bool:
    """Check for mixed case, digits and Shannon entropy above four bits per character."""
    if not all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    ):
        return False
    return -sum(
        n * math.log2(n / len(value)) for n in Counter(value).values()
    ) > 4 * len(value)


_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_VALUE = r"""[^\x00-\x20"',;<>()\[\]{}]"""
_SCHEME = r"[A-Za-z]://"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        is_strong=True,
        accepts=lambda value: len(value) >= 12,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{14,})", is_strong=True),
    Detector("hex", SECRET, r"([0-9a-f]{16,})", is_strong=True),
    Detector(
        "password",
        SECRET,
        rf"(?i:password|passwd|\bpass|pwd|secret|token|apikey|_key){_ASSIGNMENT}({_VALUE}{{4,}})",
    ),
    Detector("password", SECRET, rf"{_SCHEME}[A-Za-z0-9_.%-]*:([^\x00-\x20/@\[]+)@"),
    Detector("opaque", SECRET, r"([A-Za-z0-9+/_-]{30,}=*)", accepts=_looks_random),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i:user|user_?name|login|account|(?:user|client|key)_?id){_ASSIGNMENT}({_VALUE}+)",
    ),
    Detector(
        "account", IDENTIFIER, rf"{_SCHEME}([A-Za-z0-9_.%-]+)(?::[^\x00-\x20/@]*)?@"
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"{_SCHEME}(?:[^\x00-\x20/@]*@)?([A-Za-z0-9.-]+(?::[0-9]+)?)",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i:host|hostname|server|endpoint){_ASSIGNMENT}([A-Za-z0-9.-]+(?::[0-9]+|://)?)",
        accepts=lambda value: not value.endswith("://"),
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.is_strong)


def find_credentials(
    text: Column | str,
    max_distance: float = DEFAULT_MAX_DISTANCE,
    detectors: Sequence[Detector] = DETECTORS,
) -> Column:
    """Scan each text in full and return its ``FINDINGS``, sorted by start, then detector order.

    Offsets are in code points, and ``end`` is exclusive. ``linked`` is true if a complementary
    part is in the same scope and within ``max_distance``. Strong findings may overlap each other;
    weak parts contained in a strong one are dropped as redundant. A null or empty text has no
    findings.

    ``start`` and ``end`` span only the captured part. ``match_start`` is the start of the full
    regex match, which for a key-value assignment is at the key.
    """

    def find(texts: pa.Array) -> pa.Array:
        findings_by_row = [[]] * len(texts)
        for row, _, findings in _scan(texts, max_distance, detectors):
            findings_by_row[row] = findings
        return pa.array(findings_by_row, to_arrow_type(FINDINGS))

    return map_texts(text, find, FINDINGS, _SLICE_BYTES)


def redact_credentials(
    text: Column | str,
    placeholder: str = "[REDACTED]",
    max_distance: float = DEFAULT_MAX_DISTANCE,
    detectors: Sequence[Detector] = DETECTORS,
) -> Column:
    """Replace each finding, or run of overlapping findings, with ``placeholder``.

    Returns null for texts without findings to avoid serializing them back from Python. Callers
    should coalesce the result with the original text.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, original, findings in _scan(texts, max_distance, detectors):
            segments, cursor = [], 0
            for _, start, end, *_ in findings:
                if start >= cursor:
                    segments += [original[cursor:start], placeholder]
                cursor = max(cursor, end)
            redacted[row] = "".join([*segments, original[cursor:]])
        return pa.array(redacted, pa.string())

    return map_texts(text, redact, STRING, _SLICE_BYTES)


class _Part(NamedTuple):
    start: int
    rank: int
    end: int
    match_start: int
    detector: Detector


class _Intervals:
    """An interval join index over parts sorted by start, with a running maximum of their ends."""

    def __init__(self, parts: Sequence[_Part]) -> None:
        self._starts = [part.start for part in parts]
        self._furthest = [-math.inf, *accumulate((part.end for part in parts), max)]

    def has(self, max_start: int, min_end: int) -> bool:
        return self._furthest[bisect_right(self._starts, max_start)] >= min_end


def _scan(
    texts: pa.Array, max_distance: float, detectors: Sequence[Detector]
) -> Iterator[tuple[int, str, list[tuple]]]:
    """Yield (row, text, findings) for each text with findings, using RE2 as a fast prefilter."""
    detectors_by_row = defaultdict(list)
    for rank, detector in enumerate(detectors):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).tolist():
            detectors_by_row[row].append((rank, detector))
    for row, ranked_detectors in detectors_by_row.items():
        text = texts[row].as_py()
        parts = sorted(
            _Part(match.start(1), rank, match.end(1), match.start(), detector)
            for rank, detector in ranked_detectors
            for match in re.finditer(detector.pattern, text, re.ASCII)
            if detector.accepts(match[1])
        )
        scope_breaks = [match.end() for match in _SCOPE_BREAK.finditer(text)]
        if findings := list(_link_parts(parts, scope_breaks, max_distance)):
            yield row, text, findings


def _link_parts(
    parts: Sequence[_Part], scope_breaks: Sequence[int], max_distance: float
) -> Iterator[tuple]:
    """Yield parts that are strong or within ``max_distance`` of a complement in the same scope."""
    strong_intervals = _Intervals([part for part in parts if part.detector.is_strong])
    parts = [
        p
        for p in parts
        if p.detector.is_strong or not strong_intervals.has(p.start, p.end)
    ]
    scopes = [bisect_right(scope_breaks, part.start) for part in parts]
    groups = defaultdict(list)
    for part, scope in zip(parts, scopes):
        groups[scope, part.detector.role].append(part)
    indexes = {key: _Intervals(members) for key, members in groups.items()}
    for part, scope in zip(parts, scopes):
        complements = (
            indexes.get((scope, role)) for role in _COMPLEMENTS[part.detector.role]
        )
        linked = any(
            index and index.has(part.end + max_distance, part.start - max_distance)
            for index in complements
        )
        if linked or part.detector.is_strong:
            yield part.detector.kind, part.start, part.end, linked, part.match_start
