"""Test secret detection against reference regexes, and redaction. All credentials are synthetic."""

import random
import re
import string
from hashlib import sha256

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import SecretScanner
from tallyhouse.llm.vocabulary import ENGLISH, read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_sorted_tuples, collect_tuples

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    ("access", "()(AKIA[A-Z0-9]+)", 18),
    ("hex", "()([0-9a-f]+)", 16),
]

NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "XMLHttpRequestUploadV2Handler",
    "MAX_RETRY_COUNT_PER_HOST_42",
    "usr/lib/python3/xz_crc64_tbl",
    "Donaudampfschifffahrtskapitaen",
    "123E4567-E89B-12D3-A456-426614174000",
    "DA39A3EE5E6B4B0D3255BFEF95601890AFD80709",
    "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
    "1international2championship3",
    "-" * 100_000,
]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(read_vocabulary(ENGLISH))


def test_known_format_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(7)
    parts = [
        " ",
        " = ",
        *'Token API_key ſecret toKen " : AKIA 0123456789 abcdef 🎬'.split(),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=300)) for _ in range(200)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    findings = collect_sorted_tuples(queries.secret_findings(spark, str(tmp_path)))
    for text, (_, *counts, digest, reported_spans) in zip(texts, findings, strict=True):
        spans_by_kind = [
            [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in matches]
            for order, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
            for matches in [
                (m for m in re.finditer(pattern, text or "") if len(m[2]) >= min_length)
            ]
        ]
        expected_spans = [span for *_, span in sorted(sum(spans_by_kind, []))]
        assert counts == list(map(len, spans_by_kind))
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", reported_spans)
            == expected_spans
        )
    assert all(sum(row[column] for row in findings) for column in (1, 2, 3))


def test_detects_random_strings_but_not_digests_or_identifiers(spark, scanner):
    rng = random.Random(8)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    scanned = scanner.scan(
        documents(spark, [f"é {text}." for text in NON_SECRETS + keys])
    )
    findings = [
        secrets
        for _, secrets in collect_tuples(scanned.sort("doc_id"), "doc_id", "secrets")
    ]
    assert not any(findings[: len(NON_SECRETS)])
    assert findings.count([{"kind": "random", "start": 2, "end": 34}]) >= 297


@pytest.mark.parametrize(
    ("letters", "length", "form"),
    [
        (string.ascii_lowercase, 20, "{}"),
        (string.ascii_uppercase, 20, "{}"),
        (string.ascii_letters, 20, "{}"),
        (string.ascii_lowercase, 24, "{}42"),
        (string.ascii_lowercase, 24, "key_live_{}"),
        (string.ascii_lowercase, 10, "{}-{}-{}"),
    ],
    ids=["lower", "upper", "mixed", "numbered", "prefixed", "grouped"],
)
def test_redacts_random_keys_that_resemble_identifiers(
    spark, scanner, letters, length, form
):
    # The keys are synthetic test data.
    rng = random.Random(9)
    key_parts = (
        ["".join(rng.choices(letters, k=length)) for _ in range(3)] for _ in range(1000)
    )
    keys = [form.format(*parts) for parts in key_parts]
    numbers = ["A-1234-5678-9012-3456", "7390184625-7390184625"]
    non_secrets = [*NON_SECRETS, "FILE_ATTRIBUTE_ENCRYPTED", *numbers]
    redacted = scanner.redact(documents(spark, non_secrets + keys))
    texts = [text for _, text in collect_sorted_tuples(redacted, "doc_id", "text")]
    assert texts[: len(non_secrets)] == non_secrets
    assert texts.count("[SECRET]") >= 970


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    secret_text = '🎬 token = "0123456789abcdef0123" or q8Zr2LxT0vKp9WmB4nYc7HdJ'
    docs = with_conflicting_columns(
        documents(spark, [secret_text, secret_text, *EDGE_CASE_TEXTS]), "secrets"
    )
    redacted = scanner.redact(docs)
    assert redacted.columns == docs.columns
    expected = ['🎬 [SECRET]" or [SECRET]'] * 2 + EDGE_CASE_TEXTS
    assert collect_sorted_tuples(redacted, "doc_id", "text") == list(
        enumerate(expected)
    )
    assert scanner.scan(redacted).filter("size(secrets) > 0").count() == 0
    assert collect_tuples(scanner.redact(documents(spark, []))) == []
