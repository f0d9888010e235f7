"""All keys, passwords and addresses in this module are synthetic test data and grant no access."""

import random
import re

from deedwatch.llm.secret_scan import with_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_sorted_docs

ACCESS = "AKIA" + "MADEUP0123456789"
KEY = "madeUp/Key0123456789ForTheTestsOnly+XyZw"


def plain_findings(text, whole_matches=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    findings = [
        (*match.span(0 if whole_matches else group), kind)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[0])


def test_standalone_secret_findings_match_reference_regexes(spark):
    rng = random.Random(9)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "Passwd",
        ": ",
        "=",
        "'",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "0123456789",
        "abc",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token:token: abcdefg",
        *("".join(rng.choices(fragments, k=120)) for _ in range(300)),
    ]
    rows = collect_sorted_docs(with_secrets(documents(spark, texts)))
    findings_per_doc = [
        [
            finding[:3]
            for finding in row.secrets
            if finding.kind in ("assign", "access", "hex")
        ]
        for row in rows
    ]
    assert findings_per_doc == list(map(plain_findings, texts))
    assert {kind for findings in findings_per_doc for *_, kind in findings} == {
        "assign",
        "access",
        "hex",
    }


def test_low_confidence_match_is_reported_only_near_complementary_match(spark):
    cases = {
        f"checksum {KEY}": [],
        "user: alice, see https://db.example.invalid/help": [],
        f"{ACCESS} and\n{KEY}": [ACCESS, KEY],
        f"{KEY}{' ' * 300}{ACCESS}": [KEY, ACCESS],
        f"{KEY}{' ' * 301}{ACCESS}": [ACCESS],
        f"{ACCESS}\n \n{KEY}": [ACCESS],
        f"{ACCESS} {'long' * 10}": [ACCESS],
        "é user=alice pwd=Kq3! host=db.example.invalid:5432": [
            "alice",
            "Kq3!",
            "db.example.invalid:5432",
        ],
        "postgres://alice:madeup@db.example.invalid/x": [
            "alice:madeup",
            "db.example.invalid",
        ],
    }
    rows = collect_sorted_docs(with_secrets(documents(spark, cases)))
    assert {
        row.text: [row.text[finding.start : finding.end] for finding in row.secrets]
        for row in rows
    } == cases


def test_redaction_merges_overlapping_findings_and_leaves_no_secrets(spark):
    scanned_df = with_secrets(
        documents(spark, [f'😀 token = "{"0f" * 20}" then {ACCESS}'])
    )
    assert scanned_df.first().redacted == '😀 token = "[REDACTED]" then [REDACTED]'
    assert (
        with_secrets(scanned_df.selectExpr("doc_id", "redacted AS text"))
        .first()
        .secrets
        == []
    )
