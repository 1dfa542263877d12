"""Detect and redact secrets, and link related credential parts.

A credential has up to three parts: an identifier, a secret and an endpoint. High-confidence
patterns are always reported. Others, such as a short password, a user name or a URL, are common in
harmless text. These weak candidates are reported only if an interval join finds a complementary
part within the maximum link distance in the same paragraph.

Each document is processed within a single task, so the join merges sorted intervals locally and
the corpus is never shuffled.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from runrate.llm.texts import map_text_batches

MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"

_COMPLEMENTARY_ROLES = {
    "identifier": {"secret"},
    "secret": {"identifier", "endpoint"},
    "endpoint": {"secret"},
}
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n")
_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_USER_NAMES = "user|user_?name|login|client_?id|app_?id|account_?name|key_?id"


class CredentialPattern(NamedTuple):
    """A detection rule. The regex's only capture group is the value, validated by ``accepts``."""

    kind: str
    role: str
    weak: bool
    pattern: str
    accepts: Callable[[str], bool] = bool


def _looks_random(value: str) -> bool:
    return all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )


_ASSIGNMENT = rf"(?i:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign", "secret", False, _ASSIGNMENT, lambda value: len(value) >= 12
    ),
    CredentialPattern("access", "identifier", False, r"(AKIA[A-Z0-9]{14,})"),
    CredentialPattern("hex", "secret", False, r"([0-9a-f]{16,})"),
    CredentialPattern(
        "short", "secret", True, _ASSIGNMENT, lambda value: 4 <= len(value) < 12
    ),
    CredentialPattern(
        "opaque",
        "secret",
        True,
        r"(?:^|[\t-\r \"'=:,])([A-Za-z0-9+/]{32,}=*)",
        _looks_random,
    ),
    CredentialPattern("urlpass", "secret", True, r"://[\w.%-]*:([^\s@/\[]{3,64})@"),
    CredentialPattern("urluser", "identifier", True, r"://([\w.%-]+):[^\s@/]{3,64}@"),
    CredentialPattern(
        "user",
        "identifier",
        True,
        rf"(?i:{_USER_NAMES}){_ASSIGNMENT_OPERATOR}([\w@.-]{{3,}})",
    ),
    CredentialPattern(
        "url", "endpoint", True, r"[a-z0-9+]{2,16}://(?:[^\s@/]{1,128}@)?([\w.:-]*\w)"
    ),
    CredentialPattern(
        "host",
        "endpoint",
        True,
        rf"(?i:host|hostname|server){_ASSIGNMENT_OPERATOR}([\w-]+\.[\w.:-]*\w)",
    ),
)


class CredentialPart(NamedTuple):
    """The spans of a match and its value, as end-exclusive code point offsets.

    For weak parts, the match span equals the value span.
    """

    kind: str
    role: str
    weak: bool
    start: int
    end: int
    value_start: int
    value_end: int
    linked: bool = False


_PARTS_SCHEMA = (
    "array<struct<kind: string, role: string, weak: boolean, start: long, end: long,"
    " value_start: long, value_end: long, linked: boolean>>"
)
_ARROW_TYPES = {str: pa.string(), bool: pa.bool_(), int: pa.int64()}
_ARROW_PART = pa.struct(
    [
        (name, _ARROW_TYPES[py_type])
        for name, py_type in CredentialPart.__annotations__.items()
    ]
)


def scan_secrets(
    documents: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id`` and ``parts``, an array of :class:`CredentialPart`.

    The array is empty if nothing is detected. Matches of the same kind are leftmost and never
    overlap; different kinds may overlap. Parts are sorted by start offset, then by their order in
    ``CREDENTIAL_PATTERNS``. A part is ``linked`` if it is within ``max_distance`` code points of a
    complementary part in the same paragraph. The secret values are not returned.
    """

    def scan(texts: pa.StringArray) -> pa.Array:
        findings = dict(_scan_texts(texts, max_distance))
        return pa.array(
            [findings.get(row, []) for row in range(len(texts))], pa.list_(_ARROW_PART)
        )

    return documents.select(
        "doc_id", map_text_batches(scan, _PARTS_SCHEMA).alias("parts")
    )


def redact_secrets(
    documents: DataFrame,
    max_distance: int = MAX_LINK_DISTANCE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the value of each detected credential part in ``text`` with a placeholder.

    Overlapping values share one placeholder. If given, ``length_column`` is set to the length of
    the redacted text. Rows with no findings, including those with null text, are left unchanged.
    """

    def redact(texts: pa.StringArray) -> pa.Array:
        findings = _scan_texts(texts, max_distance)
        redacted_by_row = {
            row: _redact_text(texts[row].as_py(), parts) for row, parts in findings
        }
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    redacted = map_text_batches(redact, "string")
    updates = {"text": redacted} | (
        {length_column: length(redacted)} if length_column else {}
    )
    return documents.withColumns(
        {name: coalesce(col, name) for name, col in updates.items()}
    )


def find_credential_parts(
    text: str, max_distance: int = MAX_LINK_DISTANCE
) -> list[CredentialPart]:
    """Return the credential parts in a text, excluding unlinked weak candidates."""
    paragraph_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    paragraphs = defaultdict(list)
    for part in sorted(_find_candidates(text), key=lambda part: part.start):
        paragraphs[bisect_right(paragraph_breaks, part.value_start)].append(part)
    candidates = (
        part
        for parts in paragraphs.values()
        for part in _link_complementary_parts(parts, max_distance)
    )
    return [part for part in candidates if part.linked or not part.weak]


def _scan_texts(
    texts: pa.StringArray, max_distance: int
) -> Iterator[tuple[int, list[CredentialPart]]]:
    """Yield ``(row index, parts)`` for texts with findings, prefiltered by one combined regex."""
    patterns = (
        rule.pattern
        for rule in CREDENTIAL_PATTERNS
        if rule.role == "secret" or not rule.weak
    )
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(patterns))
    ).to_pylist():
        if parts := find_credential_parts(texts[row].as_py(), max_distance):
            yield row, parts


def _find_candidates(text: str) -> Iterator[CredentialPart]:
    for rule in CREDENTIAL_PATTERNS:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if rule.accepts(match[1]):
                span = match.span(1) if rule.weak else match.span()
                yield CredentialPart(
                    rule.kind, rule.role, rule.weak, *span, *match.span(1)
                )


def _link_complementary_parts(
    parts: list[CredentialPart], max_distance: int
) -> Iterator[CredentialPart]:
    """Mark each part as linked if a complementary part is within ``max_distance``.

    ``parts`` must come from one paragraph and be sorted by start offset. Among the complementary
    parts that start early enough, only the maximum end offset is checked, which avoids comparing
    every pair.
    """
    starts, max_ends = {}, {}
    for role, complementary_roles in _COMPLEMENTARY_ROLES.items():
        complements = [part for part in parts if part.role in complementary_roles]
        starts[role] = [complement.start for complement in complements]
        max_ends[role] = list(
            accumulate((complement.end for complement in complements), max)
        )
    for part in parts:
        index = bisect_right(starts[part.role], part.end + max_distance)
        linked = (
            index > 0 and max_ends[part.role][index - 1] >= part.start - max_distance
        )
        yield part._replace(linked=linked)


def _redact_text(text: str, parts: list[CredentialPart]) -> str:
    segments, cursor = [], 0
    for start, end in sorted((part.value_start, part.value_end) for part in parts):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*segments, text[cursor:]])
