"""Tests for secret detection and redaction. All credentials, accounts and addresses are fake."""

import hashlib
import random
import re

from fondsmith.llm.credentials import find_secrets, redact_secrets
from fondsmith.llm.queries import secret_findings
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_query_plan,
    random_text,
    with_conflicting_columns,
)

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
OPAQUE_SECRET = "MadeUp0/For+Tests1" * 2
ENDPOINT = "postgres://db.example.org:5432/shop"

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def detect_secret_kinds(spark, *texts: str) -> list[list[str]]:
    rows = find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [[span.kind for span in row.secrets] for row in rows]


def test_findings_match_reference_regex_scan(spark, tmp_path):
    fragments = [
        "Token",
        "API_key",
        "ſecret",
        "passwd",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
    ]
    fragments += ["0123abcd" * 2, "AB12CD", "x"]
    texts = [
        None,
        *("".join(random.Random(n).choices(fragments, k=60)) for n in range(400)),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_findings(spark, str(tmp_path)).collect()
    for row in rows:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_PATTERNS
            )
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(label for *_, label in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert list(row[1:4]) == [
            serialized_spans.count(kind) for kind, *_ in SECRET_PATTERNS
        ]
        assert {label for *_, label in spans} <= set(row.spans.split(","))
    assert len(rows) == len(texts) and all(
        any(row[column] for row in rows) for column in (1, 2, 3)
    )


def test_weak_candidates_require_complementary_match_in_scope(spark):
    cases = {
        OPAQUE_SECRET: [],
        f"{ENDPOINT} user=reader": [],
        f"{OPAQUE_SECRET} {OPAQUE_SECRET}": [],
        f"{ACCESS_KEY}\n{OPAQUE_SECRET}": ["access", "opaque"],
        f"{OPAQUE_SECRET} at {ENDPOINT}": ["opaque", "endpoint"],
        "login: reader, password: 12345678": ["account", "assign"],
        f"{ACCESS_KEY}\n \n{OPAQUE_SECRET}": ["access"],
        ACCESS_KEY + " " * 256 + OPAQUE_SECRET: ["access", "opaque"],
        ACCESS_KEY + " " * 257 + OPAQUE_SECRET: ["access"],
        f"{ENDPOINT}?{OPAQUE_SECRET}": [],
    }
    assert detect_secret_kinds(spark, *cases) == list(cases.values())


def test_detects_all_credential_pairs_in_long_text(spark):
    (kinds,) = detect_secret_kinds(
        spark, random_text(1, 200_000) + f" {ACCESS_KEY} {OPAQUE_SECRET}" * 20_000
    )
    assert kinds == ["access", "opaque"] * 20_000


def test_redaction_changes_only_the_secrets(spark):
    row_with_secrets = (
        20,
        f"😀 token = '{'ab' * 20}' and {ACCESS_KEY} {OPAQUE_SECRET}.",
        "web",
    )
    redacted_row = (20, "😀 [SECRET]' and [SECRET] [SECRET].", "web")
    result = redact_secrets(
        with_conflicting_columns(
            documents(spark, [*edge_case_rows(), row_with_secrets])
        )
    )
    assert (
        result.collect()
        == with_conflicting_columns(
            documents(spark, [*edge_case_rows(), redacted_row])
        ).collect()
    )


def test_edge_case_rows_produce_no_findings_or_shuffle(spark, capsys):
    result = find_secrets(with_conflicting_columns(documents(spark, edge_case_rows())))
    assert [row.secrets for row in result.collect()] == [[]] * len(edge_case_rows())
    assert "Exchange" not in get_query_plan(result, capsys)


def test_empty_table(spark):
    assert find_secrets(redact_secrets(documents(spark, []))).collect() == []
