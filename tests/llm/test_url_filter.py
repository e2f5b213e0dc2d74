"""Test site rules on hand-written cases and mined rules against brute force. URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import classify_urls, mine_token_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, sample_folder, collect_tuples

EXAMPLES_SCHEMA = "url string, verdict string"

URL_CASES = [
    (
        "http://A.Example.ORG/es/x?q=/",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/12#a",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
    ("http://É.org?next=/", "É.org", "", None, "allow"),
    ("http://a.com:80/de/\n", "a.com:80", "/de/\n", None, "allow"),
    (
        "http://a.com/fr/" + "x" * 100_000,
        "a.com",
        "/fr/" + "x" * 100_000,
        "com/fr/",
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_site_rule_takes_precedence(spark):
    pages = make_df(spark, "url string", [row[:1] for row in URL_CASES])
    classified = classify_urls(
        with_conflicting_columns(pages, "host", "verdict", "rule"),
        queries.SITE_RULES,
        [],
    )
    assert (
        collect_tuples(classified, "url", "host", "path", "rule", "verdict")
        == URL_CASES
    )
    assert collect_tuples(classify_urls(pages.limit(0), [], [])) == []


def test_mines_multi_token_rule_when_no_single_token_is_predictive(spark):
    rng = random.Random(6)
    samples = rng.choices(
        list(product(["free", "news", "shop"], ["spins", "maps"])), k=600
    )
    verdicts = {("free", "spins"): "block"}
    padding = "/".join(f"p{n}" for n in range(40))
    rows = [
        (
            f"http://{host}.test/{path}/{n}/{padding}",
            verdicts.get((host, path), "allow"),
        )
        for n, (host, path) in enumerate(samples)
    ]
    noise = [rows[0]] * 500 + [
        (None, "block"),
        ("x://free.test/spins", None),
        ("x://y", "maybe"),
    ]
    rules = mine_token_rules(
        with_conflicting_columns(
            make_df(spark, EXAMPLES_SCHEMA, rows + noise), "tokens", "items"
        )
    )
    assert {(rule.tokens, rule.verdict) for rule in rules} == {
        (("host:free", "path:spins"), "block"),
        (("host:news",), "allow"),
        (("host:shop",), "allow"),
        (("path:maps",), "allow"),
    }
    (block_rule,) = (rule for rule in rules if rule.verdict == "block")
    assert block_rule.support == pytest.approx(samples.count(("free", "spins")) / 600)

    unseen_urls = ["http://free.net/spins", "http://free.net/", "http://free.org/spins"]
    classified = classify_urls(
        make_df(spark, "url string", zip(unseen_urls)), queries.SITE_RULES, rules
    )
    expected = [("host:free path:spins", "block"), (None, "allow"), (None, "allow")]
    assert collect_tuples(classified, "mined_rule", "verdict") == expected


def test_tokens_that_always_cooccur_match_independently(spark):
    sites = {"cheap-pills.test/a": "block", "free-lucky.test/slots/spins": "block"}
    sites |= {"free-lucky.test/a": "allow", "news.test/slots/spins": "allow"}
    rows = [
        (f"http://{site}/{n}", verdict)
        for site, verdict in sites.items()
        for n in range(9)
    ]
    rules = mine_token_rules(make_df(spark, EXAMPLES_SCHEMA, rows))
    expected = [
        ("http://pills.net/", "host:pills", "block"),
        ("http://cheap.net/", "host:cheap", "block"),
        ("http://pills-cheap.net/", "host:cheap", "block"),
        ("http://lucky.net/spins", "host:lucky path:spins", "block"),
        ("http://free-lucky.net/", None, "allow"),
    ]
    classified = classify_urls(
        make_df(spark, "url string", [row[:1] for row in expected]), [], rules
    )
    assert collect_tuples(classified, "url", "mined_rule", "verdict") == expected


def mine_rules_brute_force(examples, min_count, min_confidence):
    """Return qualifying rules of up to three tokens with higher confidence than every sub-rule."""
    counts = Counter(
        (itemset, verdict)
        for tokens, verdict in examples
        for size in (1, 2, 3)
        for itemset in combinations(sorted(tokens), size)
    )
    confidences = {
        (itemset, verdict): count
        / (counts[itemset, "allow"] + counts[itemset, "block"])
        for (itemset, verdict), count in counts.items()
    }
    return {
        (itemset, verdict, confidence, counts[itemset, verdict] / len(examples))
        for (itemset, verdict), confidence in confidences.items()
        if confidence >= min_confidence and counts[itemset, verdict] >= min_count
        if all(
            confidences[subset, verdict] < confidence
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
    }


@pytest.mark.parametrize("basket_tokens", [2, 12], ids=["long URLs", "short URLs"])
def test_mined_rules_match_brute_force(spark, basket_tokens):
    rng = random.Random(3)
    rows, examples = [], []
    for index in range(400):
        words = set(rng.sample("abcdefghij", rng.randint(1, 9)))
        is_blocked = (
            words >= {"a", "b", "c"} or words >= {"d", "e"} or rng.random() < 0.03
        )
        verdict = "block" if is_blocked else "allow"
        rows.append((f"http://{index}/{'/'.join(sorted(words))}", verdict))
        examples.append(([f"path:{word}" for word in words], verdict))
    rules = mine_token_rules(
        make_df(spark, EXAMPLES_SCHEMA, rows), 0.05, 0.9, 3, basket_tokens
    )
    actual = {
        (rule.tokens, rule.verdict, rule.confidence, rule.support) for rule in rules
    }
    assert actual == mine_rules_brute_force(examples, 20, 0.9)
    assert ("path:a", "path:b", "path:c") in {rule.tokens for rule in rules}


@pytest.mark.parametrize(
    "rows", [[], [(f"http://a.test/{n}", "block") for n in range(9)]]
)
def test_mines_no_rules_without_both_verdicts(spark, rows):
    assert mine_token_rules(make_df(spark, EXAMPLES_SCHEMA, rows)) == []


def test_classifies_every_sample_page(spark):
    verdicts = queries.url_verdicts(spark, sample_folder()).toPandas()
    assert len(verdicts) == queries.read(spark, sample_folder(), "pages").count()
    assert set(verdicts.verdict) == {"allow", "block"}
