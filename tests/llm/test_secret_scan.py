"""Tests for secret scanning. All credentials are fake, and most are randomly generated."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq

from tallyfolio.llm.queries import secret_findings
from tallyfolio.llm.secret_scan import (
    NOVEL_SECRET_KIND,
    find_common_identifiers,
    find_secrets,
)
from tallyfolio.sources.readers import table_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

SAMPLE_CODE = "def connect(settings, retries=3):\n    client = Client(settings.host, timeout=settings.timeout)\n"


def generate_random_key(seed: int, length: int) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def collect_detected_secrets(spark, texts, **options) -> list[list[tuple[str, str]]]:
    rows = collect_sorted_rows(find_secrets(documents(spark, texts), **options))
    return [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in rows
    ]


def test_detects_known_patterns_with_exact_spans(spark):
    access_key = "AKIA" + "Q" * 16
    hex_key = "0123456789abcdef01234567"
    cases = {
        "𝔸é PassWd': 'abcdef' token=short": [("assign", "PassWd': 'abcdef")],
        "secret=token = abcdefgh": [],
        "ſecret=abcdefgh to\u212aen=abcdefgh": [],
        f"{access_key[:-1]} x{access_key}": [("access", access_key)],
        f"{hex_key[:-1]} {hex_key.upper()} g{hex_key}g": [("hex", hex_key)],
        f"APIKEY = {hex_key}": [("assign", f"APIKEY = {hex_key}"), ("hex", hex_key)],
        f"{generate_text(1, 100_000)} {access_key}": [("access", access_key)],
    }
    assert collect_detected_secrets(spark, [*cases, *EDGE_CASE_TEXTS]) == [
        *cases.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]


def test_incompressible_strings_are_reported_in_sensitive_contexts_only(spark):
    templates = [
        "Authorization: Bearer {}",
        'signing_key = "{}"',
        "db://me:{}@host",
        "auth: {0}, again {0}",
        "pwd is {}",
    ]
    keys = [
        generate_random_key(seed, length)
        for seed, length in enumerate([20, 24, 32, 40, 64] * 8)
    ]
    secret_texts = [
        [SAMPLE_CODE, "", generate_text(n, 300)][n % 3]
        + " "
        + templates[n // 8].format(key)
        for n, key in enumerate(keys)
    ]
    pem_body = "\n".join(generate_random_key(seed, 64) for seed in range(8))
    benign_texts = [
        f"request id {keys[3]}",
        f"{SAMPLE_CODE}auth = getAccessTokenFromCache",
        f"{SAMPLE_CODE}signing_key = settings.DATABASE_PASSWORD",
        "Authorization: Bearer xxxxxxxxxxxxxxxxxxxxxxx0",
        "the key internationalisation problem",
        "sort_key = quarterly_revenue_by_region_2  # from quarterly_revenue_by_region_1",
    ]
    texts = [
        *secret_texts,
        f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----",
        *benign_texts,
    ]
    assert collect_detected_secrets(spark, texts) == [
        *([(NOVEL_SECRET_KIND, key)] for key in [*keys, pem_body]),
        *[[]] * len(benign_texts),
    ]


def test_detects_short_credentials_by_novelty(spark):
    # These are fake test credentials.
    secrets = {
        "pwd = {}": "x7Qp2mZr9LkA",
        'password = "{}"': "T9$k!vQ2#mXz",
        "auth: {}": "Zq7#Xk2!",
        "db://me:{}@host": "K9x2QzW7",
        "private signing_key = {}": generate_random_key(2, 24),
    }
    benign_texts = [
        "auth = access_token",
        "pwd = xxxxxxx0",
        "the key question",
        "a key problem.",
        "a key problem!",
    ]
    texts = [
        *(template.format(key) for template, key in secrets.items()),
        *benign_texts,
    ]
    assert collect_detected_secrets(spark, texts) == [
        *([(NOVEL_SECRET_KIND, key)] for key in secrets.values()),
        *[[]] * len(benign_texts),
    ]


def test_compressor_is_primed_with_common_identifiers_but_not_duplicated_keys(spark):
    identifier = "qzxJwkVbyXqjZvkWpz"
    key = generate_random_key(1, 32)
    texts = [
        f"auth = {identifier}",
        f"call {identifier}()",
        f"auth = {key}",
        f"auth = {key}",
    ]
    assert find_common_identifiers(documents(spark, texts)) == [identifier]
    assert collect_detected_secrets(spark, texts) == [
        [],
        [],
        [(NOVEL_SECRET_KIND, key)],
        [(NOVEL_SECRET_KIND, key)],
    ]
    assert collect_detected_secrets(spark, texts[:1], identifiers=[]) == [
        [(NOVEL_SECRET_KIND, identifier)]
    ]


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert (
        collect_sorted_rows(find_secrets(documents(spark, ["plain"], repeated=[0])))
        == [(0, [])] * 2
    )
    assert find_secrets(documents(spark, [])).isEmpty()


def test_sample_corpus_spans_match_regex_reference(spark, sample_dir):
    patterns = [
        (
            "assign",
            r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    data_dir, expected = sample_dir("sf0.01"), []
    for row in pq.read_table(table_path(data_dir, "documents")).to_pylist():
        spans = [
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, row["text"], re.ASCII)
            if len(match[1]) >= min_length
        ]
        joined_spans = ",".join(span[2] for span in sorted(spans))
        counts = [
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(joined_spans.encode()).hexdigest(),
                joined_spans,
                0,
            )
        )
    assert collect_sorted_rows(secret_findings(spark, data_dir)) == sorted(expected)
    assert any(row[5] for row in expected)
