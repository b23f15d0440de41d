"""Tests for secret scanning. All keys, passwords and hosts are fictitious."""

import re
from hashlib import sha256
from random import Random

from reelmill.llm import queries
from reelmill.llm.credentials import scan_secrets
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import make_documents_df, read_texts

KEY_ID = "AKIA" + "EXAMPLE0" * 2
KEY = "made/Up0" * 5
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}
LINKS = {
    "user = alice\npwd = hunter2": ["user = alice", "pwd = hunter2"],
    "😀 host: db.example.org\npass: tulip": ["host: db.example.org", "pass: tulip"],
    f"{KEY_ID} {KEY}": [KEY_ID, KEY],
    "mysql://bob:tulip@db.example.org": [
        "mysql://bob:tulip@db.example.org",
        "://bob:tulip@",
    ],
    f"user=alice{' ' * 256}pwd=hunter2": ["user=alice", "pwd=hunter2"],
    f"user=alice{' ' * 257}pwd=hunter2": [],
    "user = alice\n\npwd = hunter2": [],
    "user = alice\n[other]\npwd = hunter2": [],
    "user = alice host = db.example.org https://example.org": [],
    "pwd = hunter2 pass = tulip": [],
    KEY: [],
    KEY_ID: [KEY_ID],
    None: [],
}


def find_reference_spans(text):
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]


def test_query_matches_reference_patterns(spark, corpus_with):
    fragments = ["token", "API_KEY", "ſecret", "=", ": ", '"', " ", "\n", "😀"]
    fragments += ["AKIA", "0123456", "abcdef"]
    rng = Random(0)
    random_texts = ["".join(rng.choices(fragments, k=400)) for _ in range(60)]
    data_dir = corpus_with(
        *random_texts, "token=secret: abcdefghijklmnop", "f" * 100_000, *LINKS
    )
    actual = collect_sorted_rows(queries.secret_spans(spark, data_dir))
    for (doc_id, text), (*summary, spans) in zip(
        read_texts(data_dir).items(), actual, strict=True
    ):
        reference_spans = find_reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in reference_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert summary == [
            doc_id,
            *counts,
            sha256(",".join(reference_spans).encode()).hexdigest(),
        ]
        assert set(reference_spans) <= set(spans.split(","))


def test_weak_matches_require_nearby_counterpart_in_same_scope(spark):
    docs = make_documents_df(spark, [(None, text) for text in LINKS] * 2)
    scanned = scan_secrets(docs, carry=["text"]).collect()
    assert len(scanned) == 2 * len(LINKS)
    for row in scanned:
        assert [row.text[span.start : span.end] for span in row.secrets] == LINKS[
            row.text
        ]


def test_reports_all_credentials_without_truncation(spark):
    (row,) = scan_secrets(
        make_documents_df(spark, ["user=alice pwd=hunter2\n" * 10_000])
    ).collect()
    assert len(row.secrets) == 20_000
    assert all(span.linked for span in row.secrets)
