"""Detect and redact secrets in text, including multi-part credentials.

Strong candidates are always reported. Weak candidates, such as a random-looking token, an account
name or a database URL, are sensitive only in combination, so they are reported only when a
complementary candidate occurs nearby in the same paragraph. Paragraphs never span documents, so
the interval join between candidates runs map-side and needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.words import map_texts

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}
LINK_DISTANCE = 256
PLACEHOLDER = "[SECRET]"


class Detector(NamedTuple):
    """A regex rule for one kind of candidate. The pattern must be valid for both ``re`` and RE2.

    ``check``, if given, must match at the start of the pattern's last group, or of the whole match
    if it has no group.
    """

    kind: str
    role: str
    weak: bool
    pattern: str
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        False,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        check=r".{8}",
    ),
    Detector("access", IDENTIFIER, False, r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, False, r"[0-9a-f]{32,}"),
    Detector(
        "account",
        IDENTIFIER,
        True,
        r"(?i:user(?:_?name|_?id)?|login|(?:client|account|app|key)_?id|access_?key)"
        rf"{_ASSIGNMENT_PATTERN}[A-Za-z0-9_.@-]{{3,}}",
    ),
    Detector(
        "opaque",
        SECRET,
        True,
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        check=r"(?=[^A-Z]*[A-Z])(?=[^a-z]*[a-z])(?=[^0-9]*[0-9])",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        True,
        r"(?:(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s3a?|s?ftp|ssh|ldaps?)://"
        r"""|https?://(?:api|auth|login|vault|s3|db)[.-])[^\s"'<>]+""",
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if not detector.weak)

_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n")
_SPANS_SQL_TYPE = "array<struct<kind string, role string, start long, end long>>"
_SPAN_FIELDS = [
    ("kind", pa.string()),
    ("role", pa.string()),
    ("start", "int64"),
    ("end", "int64"),
]
_SPANS_ARROW_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


def _find_matches(detector: Detector, text: str) -> list[tuple[int, int]]:
    matches = re.finditer(detector.pattern, text, re.ASCII)
    return [
        match.span()
        for match in matches
        if re.match(detector.check, match[match.re.groups])
    ]


def _has_nearby_span(
    spans: list[tuple[int, int]], start: int, end: int, distance: int
) -> bool:
    """Return whether any span is within ``distance`` of [start, end) without overlapping it.

    ``spans`` must be sorted and disjoint.
    """
    prev_idx = bisect_right(spans, start, key=lambda span: span[1]) - 1
    next_idx = bisect_left(spans, end, key=lambda span: span[0])
    return (prev_idx >= 0 and start - spans[prev_idx][1] <= distance) or (
        next_idx < len(spans) and spans[next_idx][0] - end <= distance
    )


def _find_secret_spans(
    text: str, detectors: tuple[Detector, ...], distance: int
) -> list[tuple]:
    """Return strong candidates, plus weak ones with a nearby complement in the same paragraph."""
    scope_boundaries = [match.end() for match in _SCOPE_BREAK.finditer(text)]
    scopes = defaultdict(lambda: defaultdict(list))
    for detector in detectors:
        for span in _find_matches(detector, text):
            scopes[bisect_right(scope_boundaries, span[0])][detector].append(span)
    secret_spans = []
    for scope in scopes.values():
        for detector, spans in scope.items():
            complements = [
                scope[other]
                for other in scope
                if other.role in COMPLEMENTARY_ROLES[detector.role]
            ]
            secret_spans += [
                (detector.kind, detector.role, *span)
                for span in spans
                if not detector.weak
                or any(
                    _has_nearby_span(other_spans, *span, distance)
                    for other_spans in complements
                )
            ]
    return sorted(secret_spans, key=lambda span: span[2])


def _scan_texts(
    texts: pa.Array, detectors: tuple[Detector, ...], distance: int
) -> list[list[tuple]]:
    """Return each text's secret spans. A linear-time prefilter skips texts with no candidates."""
    match_masks = (
        pc.match_substring_regex(texts, detector.pattern) for detector in detectors
    )
    spans = [[]] * len(texts)
    for row_idx in np.flatnonzero(
        reduce(pc.or_, match_masks).to_numpy(zero_copy_only=False)
    ):
        spans[row_idx] = _find_secret_spans(texts[row_idx].as_py(), detectors, distance)
    return spans


def _redact_spans(text: str, spans: list[tuple], placeholder: str) -> str:
    parts, offset = [], 0
    for _, _, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], placeholder]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def find_secrets(
    documents_df: DataFrame,
    detectors: tuple[Detector, ...] = DETECTORS,
    link_distance: int = LINK_DISTANCE,
) -> DataFrame:
    """Add ``secrets``: the spans (``kind``, ``role``, ``start``, ``end``) found in ``text``.

    A span covers a full match, with code point offsets and an exclusive end. Each kind yields its
    leftmost non-overlapping matches; matches of different kinds may overlap. Spans are sorted by
    start, then by the order of ``detectors``. A weak candidate requires a non-overlapping
    complementary candidate within ``link_distance`` code points, with no blank line between them.

    Texts are never truncated; null and empty texts have no spans. Rows are processed independently,
    so duplicate rows get identical results and empty input gives empty output. Other columns are
    preserved, including nulls, but an existing ``secrets`` column is overwritten.
    """
    scan = partial(_scan_texts, detectors=detectors, distance=link_distance)
    spans = map_texts(
        F.col("text"),
        lambda texts: pa.array(scan(texts), _SPANS_ARROW_TYPE),
        _SPANS_SQL_TYPE,
    )
    return documents_df.withColumn("secrets", spans)


def redact_secrets(
    documents_df: DataFrame,
    detectors: tuple[Detector, ...] = DETECTORS,
    link_distance: int = LINK_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the spans that :func:`find_secrets` detects in ``text`` with ``placeholder``.

    Overlapping spans are merged into one replacement. No rows are dropped. Null texts, texts
    without secrets and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        indexed_spans = enumerate(_scan_texts(texts, detectors, link_distance))
        redacted = [
            _redact_spans(texts[i].as_py(), s, placeholder) if s else None
            for i, s in indexed_spans
        ]
        return pa.array(redacted, pa.string())

    redacted_text = map_texts(F.col("text"), redact_batch, "string")
    return documents_df.withColumn("text", F.coalesce(redacted_text, "text"))
