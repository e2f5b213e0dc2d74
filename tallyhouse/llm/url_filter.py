"""Classify URLs with curated host and path rules, falling back to mined association rules."""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    translate,
    udf,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import temp_column_name, with_struct_fields
from tallyhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Capped because every task holds the curated rules in memory.
MAX_SITE_RULES = 500_000

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_MIN_RULE_EXAMPLES = 5
_DECISION_SCHEMA = "rule string, verdict string"

# Maps each itemset (a sorted tuple of tokens) to the number of examples containing it, by verdict.
ItemsetCounts = dict[tuple[str, ...], dict[str, int]]


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TokenRule:
    """A mined association rule that assigns a verdict to URLs containing all of ``tokens``.

    ``twins``, if given, holds each token's equivalence class: the token and its substitutes.
    """

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float
    twins: tuple[frozenset[str], ...] = ()


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    token_rules: Sequence[TokenRule],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns.

    The longest matching site rule takes precedence, with ties broken by input order. Otherwise the
    first matching token rule applies, found through an inverted index. URLs with no match get the
    default, as do URLs that are null or lack ``://``, whose host and path are empty. Rows are
    classified independently, so there is no shuffle and duplicates are preserved.
    """
    url = col(url_col)
    site_match_col = temp_column_name()
    token_match_col = temp_column_name()
    matched = pages.withColumns(
        {
            site_match_col: match_site_rule(url, site_rules),
            token_match_col: _first_matching_rule(url_tokens(url), token_rules),
        }
    )
    output_cols = {
        "host": _extract_host(url),
        "path": _extract_url_part(url, 2),
        "rule": col(site_match_col)["rule"],
        "mined_rule": when(isnull(site_match_col), col(token_match_col)["rule"]),
        "verdict": coalesce(
            col(site_match_col)["verdict"],
            col(token_match_col)["verdict"],
            lit(default),
        ),
    }
    fields = struct(*(value.alias(name) for name, value in output_cols.items()))
    return with_struct_fields(matched, fields, output_cols).drop(
        site_match_col, token_match_col
    )


def match_site_rule(url: Column, rules: Sequence[SiteRule]) -> Column:
    """Return ``struct(rule, verdict)`` for the longest matching site rule, or null if none."""
    if len(rules) > MAX_SITE_RULES:
        raise ValueError(f"at most {MAX_SITE_RULES} site rules can be applied at once")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    host_index = _build_inverted_index([rule.host] for rule in sorted_rules)
    max_labels = max((host.count(".") + 1 for host in host_index), default=0)

    @udf(_DECISION_SCHEMA, useArrow=True)
    def match_rule(host: str, path: str) -> tuple[str, str] | None:
        labels = host.rsplit(".", max_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        for idx in sorted(
            idx for domain in domains for idx in host_index.get(domain, ())
        ):
            rule = sorted_rules[idx]
            if path.startswith(rule.path):
                return rule.host + rule.path, rule.verdict
        return None

    return match_rule(_extract_host(url), _extract_url_part(url, 2))


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct tokens, each prefixed with its component, as in ``host:shop``."""

    def tokenize(prefix: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_token_rules(
    examples: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    max_rule_tokens: int = 4,
    basket_tokens: int = 8,
    max_vocabulary: int = 100_000,
    url_col: str = "url",
    label_col: str = "verdict",
) -> list[TokenRule]:
    """Mine the token itemsets that predict a verdict, using FP-growth over all examples.

    Support and confidence are exact and computed over full URLs. Tokens that occur in exactly the
    same examples are equivalent. Only the lexicographically first is mined; its rules list the
    others in ``twins`` and match a URL that contains any of them.

    Args:
        examples: URLs labelled "allow" or "block". Other rows and duplicates are dropped.
        min_support: Minimum fraction of all examples that a rule must classify correctly. At
            least five examples are always required.
        min_confidence: Minimum fraction of matching examples that a rule must classify correctly.
        max_rule_tokens: Maximum tokens per rule. Regardless of input size, the rule count is at
            most the average number of itemsets of that size per URL, divided by ``min_support``.
        basket_tokens: Maximum tokens per URL passed to FP-growth, which enumerates every subset of
            a frequent basket. The most informative are used. If a URL has more, the itemsets are
            recounted and extended over full URLs, so this affects cost but not the result.
        max_vocabulary: Maximum number of frequent tokens; the most informative are kept.

    Returns:
        The rules with higher confidence than all their sub-rules, sorted by descending confidence,
        descending support, then tokens. Empty unless the examples include both verdicts.
    """
    labelled = examples.select(
        col(url_col).alias("url"), col(label_col).alias("verdict")
    ).dropna()
    labelled = labelled.filter(col("verdict").isin(ALLOW, BLOCK)).distinct()
    row_hash = xxhash64("url", "verdict").alias("mark")
    labelled = labelled.select(
        url_tokens(col("url")).alias("tokens"), "verdict", row_hash
    )
    labelled = materialize(labelled, "url-tokens")
    verdict_totals = dict(labelled.groupBy("verdict").count().collect())
    total = sum(verdict_totals.values())
    if len(verdict_totals) < 2 or total < _MIN_RULE_EXAMPLES:
        return []
    min_count = max(math.ceil(min_support * total), _MIN_RULE_EXAMPLES)
    token_groups = _select_informative_tokens(
        labelled, min_count, verdict_totals[BLOCK] / total, max_vocabulary
    )
    ranks = {token: rank for rank, token in enumerate(token_groups)}

    @udf("array<string>", useArrow=True)
    def filter_and_rank_tokens(tokens: list[str]) -> list[str]:
        return sorted(ranks.keys() & tokens, key=ranks.get)

    baskets = labelled.select(
        filter_and_rank_tokens("tokens").alias("tokens"), "verdict"
    )
    baskets = materialize(baskets, "baskets")
    # Subtract 0.5 so that floating-point rounding can't change the minimum count.
    itemset_counts = _mine_frequent_itemsets(
        baskets, (min_count - 0.5) / total, basket_tokens, max_rule_tokens
    )
    if not baskets.filter(size("tokens") > basket_tokens).isEmpty():
        itemset_counts = _recount_and_extend_itemsets(
            baskets, itemset_counts, min_count, max_rule_tokens
        )

    rules = (
        TokenRule(tokens, verdict, count / sum(verdict_counts.values()), count / total)
        for tokens, verdict_counts in itemset_counts.items()
        for verdict, count in verdict_counts.items()
        if count >= min_count
        and count * total > verdict_totals[verdict] * sum(verdict_counts.values())
    )
    minimal_rules = _prune_redundant_rules(
        [rule for rule in rules if rule.confidence >= min_confidence]
    )
    return [
        replace(rule, twins=tuple(token_groups[token] for token in rule.tokens))
        for rule in minimal_rules
    ]


def _select_informative_tokens(
    labelled: DataFrame, min_count: int, block_rate: float, max_vocabulary: int
) -> dict[str, frozenset[str]]:
    """Rank frequent tokens by how significantly their block rate deviates from the overall rate.

    Tokens that occur in the same examples form one group, keyed by the lexicographically first.
    """
    by_token = labelled.select(
        explode("tokens").alias("token"), "verdict", "mark"
    ).groupBy("token")
    token_stats = by_token.agg(
        F.count("*").alias("count"),
        count_if(col("verdict") == BLOCK).alias("blocked"),
        bit_xor("mark").alias("marks"),
    )
    by_signature = token_stats.filter(col("count") >= min_count).groupBy(
        "count", "blocked", "marks"
    )
    deviation = F.abs(col("blocked") - col("count") * block_rate) / sqrt("count")
    token_groups = by_signature.agg(
        F.min("token").alias("token"), collect_list("token").alias("twins")
    )
    ranked_groups = token_groups.orderBy(deviation.desc(), "token")
    return {
        row.token: frozenset(row.twins)
        for row in ranked_groups.limit(max_vocabulary).collect()
    }


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support: float, basket_tokens: int, max_length: int
) -> ItemsetCounts:
    """Run FP-growth and return counts for the itemsets that frequently co-occur with a verdict."""
    items = array_append(F.slice("tokens", 1, basket_tokens), col("verdict")).alias(
        "items"
    )
    itemsets = FPGrowth(minSupport=min_support).fit(baskets.select(items)).freqItemsets
    verdicts = lit([ALLOW, BLOCK])
    tokens = sort_array(array_except("items", verdicts))
    verdict = get(array_intersect("items", verdicts), 0)
    counts_df = itemsets.filter(size(tokens).between(1, max_length)).select(
        tokens, verdict, "freq"
    )
    counts = {
        (tuple(itemset), label): count for itemset, label, count in counts_df.collect()
    }
    opposite = {ALLOW: BLOCK, BLOCK: ALLOW}
    return {
        itemset: {label: count, opposite[label]: counts[itemset, None] - count}
        for (itemset, label), count in counts.items()
        if label
    }


def _recount_and_extend_itemsets(
    baskets: DataFrame, seed_counts: ItemsetCounts, min_count: int, max_length: int
) -> ItemsetCounts:
    """Recount the itemsets over full baskets, and extend them while they remain frequent."""
    count_exprs = (
        count_if(col("verdict") == verdict).alias(verdict) for verdict in (ALLOW, BLOCK)
    )
    distinct_baskets = materialize(
        baskets.groupBy("tokens").agg(*count_exprs), "distinct-baskets"
    )
    itemset_counts: ItemsetCounts = {}

    def should_extend(tokens: tuple[str, ...]) -> bool:
        """Return False if confidence is already 100% or one of the tokens is redundant."""
        subset_counts = map(itemset_counts.get, combinations(tokens, len(tokens) - 1))
        return (
            all(itemset_counts[tokens].values())
            and itemset_counts[tokens] not in subset_counts
        )

    frontier = {(), *seed_counts}
    while prefixes := [tokens for tokens in frontier if len(tokens) < max_length]:
        extended_counts = _extend_itemsets(distinct_baskets, prefixes, min_count)
        itemset_counts |= extended_counts
        frontier = set(
            filter(should_extend, extended_counts.keys() - seed_counts.keys())
        )
    return itemset_counts


def _extend_itemsets(
    distinct_baskets: DataFrame, prefixes: list[tuple[str, ...]], min_count: int
) -> ItemsetCounts:
    """Return the frequent itemsets formed by extending a prefix with one token that sorts later."""
    match_prefixes = _build_itemset_matcher(prefixes)

    @udf("array<array<string>>", useArrow=True)
    def generate_candidates(tokens: list[str]) -> list[list[str]]:
        matched_prefixes = (prefixes[idx] for idx in match_prefixes(tokens))
        return [
            [*prefix, token]
            for prefix in matched_prefixes
            for token in tokens
            if (token,) > prefix[-1:]
        ]

    counts_df = (
        distinct_baskets.select(
            explode(generate_candidates("tokens")).alias("combination"), ALLOW, BLOCK
        )
        .groupBy("combination")
        .agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
    )
    rows = counts_df.filter(greatest(ALLOW, BLOCK) >= min_count).collect()
    return {
        tuple(tokens): {ALLOW: allowed, BLOCK: blocked}
        for tokens, allowed, blocked in rows
    }


def _prune_redundant_rules(rules: list[TokenRule]) -> list[TokenRule]:
    confidences = {(rule.tokens, rule.verdict): rule.confidence for rule in rules}

    def improves_confidence(rule: TokenRule) -> bool:
        subsets = (
            subset
            for n in range(len(rule.tokens))
            for subset in combinations(rule.tokens, n)
        )
        return all(
            confidences.get((subset, rule.verdict), 0) < rule.confidence
            for subset in subsets
        )

    minimal_rules = filter(improves_confidence, rules)
    return sorted(
        minimal_rules, key=lambda r: (-r.confidence, -r.support, r.tokens, r.verdict)
    )


def _first_matching_rule(tokens: Column, rules: Sequence[TokenRule]) -> Column:
    """Return the first matching rule, named after the equivalent tokens present in the URL."""
    groups_by_rule = [
        rule.twins or tuple(frozenset([token]) for token in rule.tokens)
        for rule in rules
    ]
    token_groups = list({group for groups in groups_by_rule for group in groups})
    group_ids = {group: group_id for group_id, group in enumerate(token_groups)}
    group_ids_by_token = _build_inverted_index(token_groups)
    match_itemsets = _build_itemset_matcher(
        [tuple(group_ids[group] for group in groups) for groups in groups_by_rule]
    )

    @udf(_DECISION_SCHEMA, useArrow=True)
    def match_rule(row_tokens: list[str]) -> tuple[str, str] | None:
        if rule_indices := match_itemsets(
            {
                group_id
                for token in row_tokens
                for group_id in group_ids_by_token.get(token, ())
            }
        ):
            first_idx = min(rule_indices)
            matched_tokens = sorted(
                min(group.intersection(row_tokens))
                for group in groups_by_rule[first_idx]
            )
            return " ".join(matched_tokens), rules[first_idx].verdict
        return None

    return match_rule(tokens)


def _build_itemset_matcher[T](
    itemsets: Sequence[tuple[T, ...]],
) -> Callable[[Iterable[T]], list[int]]:
    """Build a function that returns the indices of the itemsets contained in a URL's tokens.

    It counts hits in the tokens' posting lists; an itemset matches when all its items are hit.
    """
    postings = _build_inverted_index(itemsets)
    empty_indices = [idx for idx, tokens in enumerate(itemsets) if not tokens]

    def match_itemsets(row_tokens: Iterable[T]) -> list[int]:
        hits = Counter(idx for token in row_tokens for idx in postings.get(token, ()))
        return empty_indices + [
            idx for idx, count in hits.items() if count == len(itemsets[idx])
        ]

    return match_itemsets


def _build_inverted_index[T](keys_by_rule: Iterable[Iterable[T]]) -> dict[T, list[int]]:
    """Map each key to the indices of the rules that contain it."""
    postings = defaultdict(list)
    for idx, keys in enumerate(keys_by_rule):
        for key in keys:
            postings[key].append(idx)
    return postings


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group)


def _extract_host(url: Column) -> Column:
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )
