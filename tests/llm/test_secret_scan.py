"""Tests for secret scanning and the scan ledger. All credentials in this file are fake."""

import re

from ordersift.folders import Folder
from ordersift.llm import queries
from ordersift.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretLedger,
    SecretRule,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, make_edge_case_rows, read_sample_rows, sha256

VERSIONS_SCHEMA = "path string, revision int, text string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_expected_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text or "")
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda finding: finding[1])


def findings(df) -> list[tuple]:
    return [
        (*row[:-2], [tuple(finding) for finding in row.findings])
        for row in df.collect()
    ]


def test_base_rules_match_python_reference(spark, tmp_path, at_any_scale):
    texts = [
        '𝒳 é PassWord = \'made-up-1\' and API_KEY":"abcdef" but token=short',
        "token=token = swallowed secret=" + "ab12" * 6,
        "AKIA" + "X" * 15 + " AKIA" + "1" * 24 + " " + "f" * 23,
        "ſecret=abcdefg toKen=abcdefg",
        "apikey:123456 " * 3_000,
    ]
    rows = [*enumerate(texts * 2), *make_edge_case_rows(100)]
    result = SecretLedger(Folder(spark, str(tmp_path))).scan(
        make_df(spark, rows), rules=BASE_RULES
    )
    assert_same_rows(
        findings(result),
        [(doc_id, find_expected_secrets(text)) for doc_id, text in rows],
    )


def test_detects_known_secret_formats(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
        "service_token": "ghp_" + "x" * 36,
        "web_token": "eyJ" + ".".join(["x" * 10] * 3),
        "url_password": "://someone:made-up@",
    }
    rows = [
        (doc_id, f"see {secret} there")
        for doc_id, secret in enumerate(secrets.values())
    ]
    expected = [
        (doc_id, [(kind, 4, 4 + len(secret))])
        for doc_id, (kind, secret) in enumerate(secrets.items())
    ]
    assert_same_rows(
        findings(SecretLedger(Folder(spark, str(tmp_path))).scan(make_df(spark, rows))),
        expected,
    )


def test_scans_only_new_content_rule_pairs_and_reports_findings_for_all_paths(
    spark, tmp_path
):
    ledger = SecretLedger(Folder(spark, str(tmp_path / "ledger")))
    pin_rule = SecretRule("pin", r"pin \d{4}")
    updated_pin_rule = SecretRule("pin", r"pin \d{4,}")
    history = [
        ("a.cfg", 1, "pin 123456"),
        ("a.cfg", 2, "removed"),
        ("copy.cfg", 2, "pin 123456"),
    ]

    def scan(rows: list[tuple], *rules: SecretRule) -> tuple[list[tuple], int]:
        results = findings(
            ledger.scan(
                make_df(spark, rows, VERSIONS_SCHEMA), ["path", "revision"], rules
            )
        )
        return sorted(results), sum(
            len(entry.rule_versions) for entry in ledger.entries().collect()
        )

    expected = [
        ("a.cfg", 1, [("pin", 0, 8)]),
        ("a.cfg", 2, []),
        ("copy.cfg", 2, [("pin", 0, 8)]),
    ]
    assert scan(history, pin_rule, DEFAULT_RULES[0]) == (expected, 4)
    assert scan(history, pin_rule, DEFAULT_RULES[0]) == (expected, 4)
    results, pair_count = scan(
        [*history, ("new.cfg", 3, "fresh")], updated_pin_rule, DEFAULT_RULES[0]
    )
    assert (results[0], results[3], pair_count) == (
        ("a.cfg", 1, [("pin", 0, 10)]),
        ("new.cfg", 3, []),
        8,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        SecretLedger(Folder(spark, str(tmp_path))).scan(make_df(spark, [])).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = find_expected_secrets(text)
        counts = [sum(kind == rule.kind for kind, _, _ in spans) for rule in BASE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_same_rows(
        queries.secret_scan(spark, sample_dir).drop("spans").collect(), expected
    )
