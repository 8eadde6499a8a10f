"""Tests for secret detection rules and the blob ledger. All credentials are fake and grant no access."""

import hashlib
import re
from dataclasses import replace

from tapstar.llm import queries
from tapstar.llm.secret_rules import BASE_RULES, RULES
from tapstar.llm.secret_scan import BlobLedger
from tests.llm.corpora import (
    documents,
    given,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, interrupted_at, table

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 12


def make_history_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "path string, version int, text string", rows)
    )


def collect_findings(result_df):
    return [
        (*row[:-2], [tuple(span) for span in row.spans]) for row in result_df.collect()
    ]


def test_rules_detect_expected_spans(spark, output):
    expected = {
        f"🙂 TOKEN\" = '{HEX}'": [("assign", 2, 44), ("hex", 12, 44)],
        f"{ACCESS} {ACCESS[:-1]} {HEX[:-1]} {HEX.upper()}": [("access", 0, 16)],
        "passwd:1234567 ApiKey=12345678": [("assign", 15, 30)],
        "token=secret: hidden-behind-a-short-match": [],
        "paſſword=not-ascii-letters": [],
        "-----BEGIN RSA PRIVATE KEY-----\nbm9wZQ==\n-----END RSA PRIVATE KEY----- after": [
            ("private_key", 0, 70)
        ],
        "ftp://me:made-up@example.org/": [("url_password", 9, 16)],
        "Bearer eyJaaaaaaaa.eyJbbbbbbbb.cccccccc": [("jwt", 7, 39), ("bearer", 7, 39)],
        f"ghp_{'x' * 36} xoxb-{'x' * 10}": [("github", 0, 40), ("slack", 41, 56)],
        f"AIza{'x' * 35} sk_live_{'x' * 16}": [("google", 0, 39), ("stripe", 40, 64)],
        "filler " * 300_000 + ACCESS: [("access", 2_100_000, 2_100_016)],
    }
    result_df = BlobLedger(spark, output).scan(
        documents(spark, [*enumerate(expected), *make_edge_case_documents()]),
        ["doc_id"],
    )
    assert_same_rows(
        collect_findings(result_df),
        [
            *enumerate(expected.values()),
            *((doc_id, []) for doc_id, _ in make_edge_case_documents()),
        ],
    )


def test_assignment_rule_reports_full_span_and_checks_value_length(spark, tmp_path):
    rows = [
        (1, "é secret = 'abcdefgh'"),
        (2, "password = 'abcdefg'"),
        (3, f"token={ACCESS}"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = {1: "assign:2:20", 2: "", 3: "assign:0:22,access:6:22"}
    expected = [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in expected_spans.items()
    ]
    assert_same_rows(
        queries.secret_findings(spark, str(tmp_path)).select(
            "doc_id", "spans", "base_sha256"
        ),
        expected,
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, output):
    ledger = BlobLedger(spark, output)
    access_spans = [("access", 0, 16)]

    def count_rules_per_blob(batch_id):
        return [
            len(entry.rules)
            for entry in ledger.table.read(batches=[batch_id]).collect()
        ]

    rows = [
        ("a", 1, ACCESS),
        ("a", 2, "mended"),
        ("copy", 1, ACCESS),
        (None, None, ACCESS),
    ]
    expected = [
        ("a", 1, access_spans),
        ("a", 2, []),
        ("copy", 1, access_spans),
        (None, None, access_spans),
    ]
    with interrupted_at("_batch=1"):
        ledger.scan(make_history_df(spark, rows))
    for _ in range(2):
        assert_same_rows(
            collect_findings(ledger.scan(make_history_df(spark, rows))), expected
        )
    assert ledger.table.batches() == [1] and count_rules_per_blob(1) == [len(RULES)] * 2

    rows += [("moved", 1, ACCESS), ("a", 3, HEX)]
    expected += [("moved", 1, access_spans), ("a", 3, [("hex", 0, 32)])]
    assert_same_rows(
        collect_findings(ledger.scan(make_history_df(spark, rows))), expected
    )
    assert count_rules_per_blob(2) == [len(RULES)]

    stricter_rules = [
        replace(rule, min_chars=20) if rule.kind == "access" else rule for rule in RULES
    ]
    rescanned_df = ledger.scan(make_history_df(spark, rows), rules=stricter_rules)
    assert collect_findings(rescanned_df.where("size(spans) > 0")) == [
        ("a", 3, [("hex", 0, 32)])
    ]
    assert count_rules_per_blob(3) == [1, 1, 1]


def test_empty_input(spark, output):
    assert BlobLedger(spark, output).scan(make_history_df(spark, [])).collect() == []


def test_secret_findings_query_matches_reference(spark, given_tables):
    def reference_findings(doc_id, text):
        spans = [
            (*match.span(), 0)
            for match in re.finditer(BASE_RULES[0].pattern, text)
            if len(match[2]) >= 8
        ]
        spans += [
            (*match.span(), 1)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ]
        spans += [
            (*match.span(), 2)
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ]
        spans.sort(key=lambda span: (span[0], span[2]))
        serialized_spans = ",".join(
            f"{BASE_RULES[rule_idx].kind}:{start}:{end}"
            for start, end, rule_idx in spans
        )
        counts = [sum(span[2] == rule_idx for span in spans) for rule_idx in range(3)]
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    expected = [
        reference_findings(*row)
        for row in given(given_tables, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.secret_findings(spark, given_tables).drop("spans"), expected
    )
