"""Detect and redact secrets, linking the related parts of a credential.

Some secrets are identifiable by format alone. Others, such as forty random characters or a user name, are only
significant near the rest of a credential. Each candidate has a role, and a weak candidate is reported only if an
interval join finds a nearby candidate with a complementary role in the same paragraph. Links never cross documents,
so the join runs as a sorted merge inside the task that reads the text and needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.llm.corpus import text_or_empty, with_arrow_columns

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# An identifier and an endpoint grant no access without a secret, so they do not complement each other.
_COMPLEMENTARY_ROLES = {
    IDENTIFIER: [SECRET],
    SECRET: [IDENTIFIER, ENDPOINT],
    ENDPOINT: [SECRET],
}


class SecretPattern(NamedTuple):
    """A detection rule. `pattern` must capture the candidate in its only group and be valid in both Python and RE2."""

    name: str
    role: str
    pattern: str
    min_length: int = 1
    weak: bool = False
    must_look_random: bool = False


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretPattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", SECRET, r"([0-9a-f]{24,})"),
    SecretPattern(
        "key", SECRET, r"([A-Za-z0-9+/_-]{32,}={0,2})", weak=True, must_look_random=True
    ),
    SecretPattern(
        "phrase",
        SECRET,
        rf"""(?i:\bpass|\bpwd|\bpin|_key){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
        weak=True,
    ),
    SecretPattern("login", SECRET, r"://([^\s/:@]+:[^\s/@]+)@", weak=True),
    SecretPattern(
        "account",
        IDENTIFIER,
        rf"(?i:user|user_?name|client_?id|account|key_?id){_ASSIGNMENT_PATTERN}([\w.@-]{{3,}})",
        weak=True,
    ),
    SecretPattern("url", ENDPOINT, r"://(?:[^\s/@]+@)?([\w.-]*\w(?::\d+)?)", weak=True),
    SecretPattern(
        "host",
        ENDPOINT,
        rf"(?i:host|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]+\.[\w.-]*\w(?::\d+)?)",
        weak=True,
    ),
)

_PARAGRAPH_BREAK = re.compile(r"\n[ \t\r]*\n")
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "role": pa.string(),
            "linked": pa.bool_(),
            "match_start": pa.int64(),
        }
    )
)
_SCHEMA = (
    "secrets array<struct<start long, end long, kind string, role string, linked boolean, match_start long>>,"
    " redacted string"
)


class _Candidate(NamedTuple):
    start: int
    end: int
    kind: SecretPattern
    match_start: int


def with_secrets(
    docs: DataFrame,
    *,
    kinds: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = 300,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Add `secrets` (the findings) and `redacted` (the text with each run of findings replaced by `placeholder`).

    Each finding has `start` and `end` offsets in code points, `kind`, `role` and `linked`. `linked` is true if a
    complementary candidate is within `reach` characters, with no blank line in between. `match_start` is the start of
    the full match, including any prefix such as `token = `; the prefix is not redacted. Findings are sorted by start,
    then by their order in `kinds`; findings of the same kind never overlap. Empty and null texts have no findings and
    are left unchanged. See the package docstring for other edge cases.
    """
    combined_pattern = "|".join(kind.pattern for kind in kinds)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        findings = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, combined_pattern)
        ).to_pylist():
            text = texts[row].as_py()
            if row_findings := _scan_text(text, kinds, reach):
                findings[row], redacted[row] = row_findings, _redact_text(
                    text, row_findings, placeholder
                )
        return [pa.array(findings, _FINDINGS_TYPE), pa.array(redacted, pa.string())]

    scanned = with_arrow_columns(
        docs, scan_batch, _SCHEMA, F.make_valid_utf8(text_or_empty())
    )
    return scanned.withColumn("redacted", F.coalesce("redacted", "text"))


def _scan_text(
    text: str, kinds: Sequence[SecretPattern], reach: int
) -> list[tuple[int, int, str, str, bool, int]]:
    candidates = [
        _Candidate(*match.span(1), kind, match.start())
        for kind in kinds
        for match in re.finditer(kind.pattern, text, re.ASCII)
        if len(match[1]) >= kind.min_length
        and (not kind.must_look_random or _looks_random(match[1]))
    ]
    candidates.sort(key=lambda candidate: candidate.start)
    index_by_role = {
        role: _IntervalIndex(
            [candidate for candidate in candidates if candidate.kind.role == role]
        )
        for role in _COMPLEMENTARY_ROLES
    }
    paragraph_bounds = [
        0,
        *(separator.end() for separator in _PARAGRAPH_BREAK.finditer(text)),
        len(text) + 1,
    ]

    findings = []
    for start, end, kind, match_start in candidates:
        paragraph = bisect_right(paragraph_bounds, start)
        low, high = max(start - reach, paragraph_bounds[paragraph - 1]), min(
            end + reach, paragraph_bounds[paragraph] - 1
        )
        linked = any(
            index_by_role[role].touch(low, high)
            for role in _COMPLEMENTARY_ROLES[kind.role]
        )
        if linked or not kind.weak:
            findings.append((start, end, kind.name, kind.role, linked, match_start))
    return findings


class _IntervalIndex:
    """One side of an interval join: candidates sorted by start, with a running maximum of their end offsets."""

    def __init__(self, sorted_candidates: Sequence[_Candidate]):
        self._starts = [candidate.start for candidate in sorted_candidates]
        self._furthest = list(
            accumulate((candidate.end for candidate in sorted_candidates), max)
        )

    def touch(self, low: int, high: int) -> bool:
        """Return whether any candidate ends at or after `low` and starts at or before `high`."""
        return bisect_left(self._furthest, low) < bisect_right(self._starts, high)


def _looks_random(value: str) -> bool:
    """Check for mixed case, a digit and many distinct characters, to rule out long words and separator lines."""
    characters = set(value)
    return len(characters) >= 16 and all(
        any(map(predicate, characters))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )


def _redact_text(text: str, findings: Sequence[tuple], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end, *_ in findings:
        if start > cursor or not parts:
            parts += text[cursor:start], placeholder
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
