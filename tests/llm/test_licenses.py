"""Test license phrase matching against a brute-force search, and fuzzy matching of notices."""

import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import CORE_PHRASES, NOTICES, LicenseTemplate
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples, collect_tuples

BSD_NOTICE = next(notice.text for notice in NOTICES if notice.label == "bsd")


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def spans(matches):
    return [
        (match["label"], match["start"], match["end"], match["score"])
        for match in matches
    ]


def test_reports_all_core_phrase_occurrences(spark, tmp_path):
    rng = random.Random(4)
    parts = ["GNU General", *"public License apache CC by MIT mİt licenseé x".split()]
    texts = [*EDGE_CASE_TEXTS, "cc by " * 20_000]
    for _ in range(150):
        texts.append(
            "".join(rng.choice(parts) + rng.choice(" -\n_\xa0") for _ in range(80))
        )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    def scan_brute_force(text):
        words = tokenize(text)
        matches = [
            (start, phrase.label)
            for phrase in CORE_PHRASES
            for phrase_words in [tokenize(phrase.text)]
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        return (
            len(words),
            len(matches),
            *start_bounds,
            labels,
            labels,
            float(bool(matches)),
        )

    findings = queries.license_findings(spark, str(tmp_path))
    assert collect_sorted_tuples(findings) == [
        (n, *scan_brute_force(text)) for n, text in enumerate(texts)
    ]


def test_matches_edited_notices_but_not_shuffled_or_partial_ones(spark):
    words = [word.decode() for word in tokenize(BSD_NOTICE)]
    edited = [*words[:10], "inserted", "here", *words[10:20], *words[21:]]
    shuffled = [
        word for start in range(32, -1, -4) for word in words[start : start + 4]
    ]
    texts = [
        " ".join([generate_text(1, 7), *variant])
        for variant in (edited, words * 2, shuffled, words[:18])
    ]
    texts.append("the following conditions " * 5000)
    n_words = len(words)
    actual = [
        spans(row[-1])
        for row in collect_sorted_tuples(scan_licenses(documents(spark, texts)))
    ]
    assert actual == [
        [("bsd", 7, 8 + n_words, pytest.approx((n_words - 1) / (n_words + 1)))],
        [("bsd", 7, 7 + n_words, 1), ("bsd", 7 + n_words, 7 + 2 * n_words, 1)],
        [],
        [],
        [],
    ]


def test_handles_edge_case_inputs_and_rejects_blank_templates(spark):
    rows = [(1, "MIT License"), (1, "MIT License"), (None, "the MIT License")]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "row", "matches", "n_words", "gram"
    )
    actual = [
        (row[0], spans(row[-1]))
        for row in collect_tuples(scan_licenses(docs).sort("n_words"))
    ]
    assert actual == [*[(1, [("mit", 0, 2, 1)])] * 2, (None, [("mit", 1, 3, 1)])]
    assert collect_tuples(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs, [LicenseTemplate("blank", "...")])
