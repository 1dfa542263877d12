"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_join, lit

from runrate.llm.credentials import find_credential_parts, redact_secrets, scan_secrets
from runrate.llm.queries import secret_findings
from tests.llm.corpus import row_multiset, documents, write_documents, edge_case_rows
from tests.support import get_physical_operators

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp0/" * 5
HEX = "0123456789abcdef"

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_scan(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(findings, key=lambda span: span[1])
    )
    counts = Counter(kind for kind, *_ in findings)
    return (
        *(counts[kind] for kind in REFERENCE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_findings_match_reference_scan(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n\n",
        "😀",
        "x",
        "user=bob ",
    ]
    fragments += [
        HEX,
        HEX[:15],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:17],
        "secret=",
        "passwd='",
        "a" * 11,
    ]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=12))) for n in range(500)
    ]
    findings_df = secret_findings(spark, write_documents(tmp_path, rows)).drop("spans")
    assert row_multiset(findings_df) == Counter(
        (doc_id, *reference_scan(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("password=hunter2", []),
        (FAKE_SECRET, []),
        ("user=alice at https://example.org", []),
        (f"password=hunter2 {FAKE_SECRET}", []),
        ("user=alice\npassword=hunter2", ["user", "short"]),
        ("user=alice\n \npassword=hunter2", []),
        ("user=alice" + " " * 191 + "password=hunter2", ["user", "short"]),
        ("user=alice" + " " * 192 + "password=hunter2", []),
        (f"{FAKE_ACCESS_KEY} {FAKE_SECRET}", ["access", "opaque"]),
        (f"{FAKE_ACCESS_KEY} {'z' * 40}", ["access"]),
        ("postgres://bob:hunter2@db.example.org:5432/x", ["urluser", "urlpass", "url"]),
        (f"host: db.example.org, token={HEX}", ["host", "assign", "hex"]),
    ],
)
def test_weak_matches_require_nearby_complementary_part_in_same_scope(text, kinds):
    assert [part.kind for part in find_credential_parts(text)] == kinds


def test_detects_secret_after_any_ascii_whitespace(spark):
    rows = [
        (n, f"user=alice{space}{FAKE_SECRET}") for n, space in enumerate(" \t\n\v\f\r")
    ]
    findings_df = scan_secrets(documents(spark, rows)).select(
        array_join("parts.kind", " ")
    )
    assert row_multiset(findings_df) == {("user opaque",): len(rows)}


def test_dense_scope_avoids_pairwise_matching():
    assert len(find_credential_parts("user=alice password=hunter2 " * 30_000)) == 60_000


def test_redaction_masks_only_values_and_leaves_no_findings(spark):
    rows = [*edge_case_rows(), (100, f'é token = "{HEX}" and login: alice.b')]
    input_df = documents(spark, rows).withColumn("size", lit(-1))
    redacted_df = redact_secrets(input_df, length_column="size")
    redacted_text = 'é token = "[REDACTED]" and login: [REDACTED]'
    expected = [(*row, -1) for row in rows[:-1]] + [
        (100, redacted_text, len(redacted_text))
    ]
    assert redacted_df.dtypes == input_df.dtypes
    assert row_multiset(redacted_df, "doc_id", "text", "size") == Counter(expected)
    assert get_physical_operators(redacted_df).count("ArrowEvalPython") == 1
    assert not find_credential_parts(redacted_text)


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
