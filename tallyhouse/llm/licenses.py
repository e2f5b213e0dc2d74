"""Detect license text in documents using n-gram matching and diagonal voting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
    udf,
    zeroifnull,
)

from tallyhouse.llm.batches import apply_text_kernel
from tallyhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyhouse.llm.words import TokenizedTexts, split_words
from tallyhouse.sources.scratch import materialize

MAX_TEMPLATE_WORDS = 500_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_INDEX_SCHEMA = (
    "gram long, template int, offset long, width int, length int, is_phrase boolean"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 6,
    min_score: float = 0.7,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find all occurrences of the license templates in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Hashed
    n-grams of ``ngram_size`` words (or the template's length, if shorter) are joined to the
    template index. Each hit votes for a diagonal: its document position minus its template offset.
    A phrase matches only if all its n-grams fall on one diagonal. For notices, insertions and
    deletions shift the diagonal, so diagonals up to ``max_drift`` apart are merged before the hits
    are aligned. The score is the aligned word count divided by the length of the template or the
    span, whichever is longer.

    Returns:
        One row per input row, even for null or duplicate keys, with ``key``, ``n_words`` and
        ``matches`` (sorted by position). Each match has ``start`` and ``end`` (zero-based word
        offsets, end exclusive), ``template`` (an index), ``label`` and ``score``. Overlapping
        matches are retained. Null text has zero words. Other input columns are ignored.

    Raises:
        ValueError: If a template has no words, or the templates together exceed
            ``MAX_TEMPLATE_WORDS``, which limits the broadcast size.
    """
    entries = _build_template_index(templates, ngram_size)
    widths = sorted({width for _, _, _, width, _, _ in entries})
    index = broadcast(docs.sparkSession.createDataFrame(entries, _INDEX_SCHEMA))

    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    hash_kernel = partial(_hash_ngrams, widths=widths)
    hashed = apply_text_kernel(
        texts, "text", hash_kernel, "n_words long, grams array<long>"
    )
    ngrams = hashed.withColumn("row", monotonically_increasing_id()).select(
        "row", "id", "n_words", posexplode_outer("grams").alias("place", "gram")
    )
    # Keep each document's first row even without a hit, so the corpus is scanned only once.
    # Materializing the hits keeps the row IDs stable across later task retries.
    is_hit = col("template").isNotNull()
    hits = ngrams.join(index, "gram", "left").filter(
        is_hit | (zeroifnull("place") == 0)
    )
    hits = hits.withColumn("position", col("place") % col("n_words")).drop(
        "gram", "place"
    )
    hits = materialize(hits, "license-hits")

    votes = hits.filter(is_hit).withColumn("diagonal", col("position") - col("offset"))
    spans = _match_phrases(votes.filter("is_phrase")).unionByName(
        _match_notices(votes.filter("NOT is_phrase"), max_drift, min_score)
    )
    label = lit([template.label for template in templates])[col("template")]
    match = struct("start", "end", "template", label.alias("label"), "score")
    matches = spans.groupBy("row").agg(sort_array(collect_list(match)).alias("matches"))
    return (
        hits.select("row", "id", "n_words")
        .distinct()
        .join(matches, "row", "left")
        .withColumn("matches", coalesce("matches", array()))
        .select(col("id").alias(key), "n_words", "matches")
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _build_template_index(
    templates: Sequence[LicenseTemplate], ngram_size: int
) -> list[tuple]:
    """Return one ``_INDEX_SCHEMA`` row per n-gram in each template."""
    entries = []
    for template_id, template in enumerate(templates):
        words = _tokenize(pa.array([template.text]))
        length = len(words.codes)
        if not length:
            raise ValueError(f"a template of {template.label} has no words")
        width = min(ngram_size, length)
        ngrams = (
            words.gram_hashes(width)[0][: length - width + 1].view(np.int64).tolist()
        )
        metadata = (width, length, template.is_phrase)
        entries += [
            (ngram, template_id, offset, *metadata)
            for offset, ngram in enumerate(ngrams)
        ]
    if not 0 < len(entries) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_WORDS} words"
        )
    return entries


def _hash_ngrams(slices: Iterator[pa.Array], widths: list[int]) -> Iterator[Sequence]:
    """Yield each text's word count and n-gram hashes, one per word position, grouped by width."""
    for texts in slices:
        words = _tokenize(texts)
        counts = words.counts()
        text_indices = words.owners()
        positions = np.arange(len(text_indices)) + words.bounds[text_indices] * (
            len(widths) - 1
        )
        ngrams = np.empty(len(text_indices) * len(widths), np.uint64)
        for hashes in words.gram_hashes(*widths):
            ngrams[positions] = hashes
            positions += counts[text_indices]
        yield counts, pa.ListArray.from_arrays(
            words.bounds * len(widths), ngrams.view(np.int64)
        )


def _match_phrases(votes: DataFrame) -> DataFrame:
    vote_counts = votes.groupBy(
        "row", "template", "diagonal", "length", "width"
    ).count()
    return vote_counts.filter("count = length - width + 1").selectExpr(
        "row",
        "template",
        "diagonal AS start",
        "diagonal + length AS end",
        "1D AS score",
    )


def _match_notices(votes: DataFrame, max_drift: int, min_score: float) -> DataFrame:
    group_keys = ["row", "template", "length", "width"]
    anchors = collect_list(struct("position", "offset")).alias("anchors")
    diagonals = (
        votes.repartition(*group_keys).groupBy(*group_keys, "diagonal").agg(anchors)
    )

    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(diagonal_window)
    candidates = (
        diagonals.withColumn("is_apart", drift > max_drift)
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(sort_array(flatten(collect_list("anchors"))).alias("anchors"))
        .filter(size("anchors") * col("width") >= min_score * col("length"))
    )

    @udf("array<struct<start long, end long, score double>>", useArrow=True)
    def align_anchors(
        anchors: list, width: int, length: int
    ) -> list[tuple[int, int, float]]:
        return _find_aligned_spans(anchors, width, length, min_score)

    return candidates.select(
        "row", "template", inline(align_anchors("anchors", "width", "length"))
    )


def _find_aligned_spans(
    anchors: Sequence[tuple[int, int]], width: int, length: int, min_score: float
) -> list[tuple[int, int, float]]:
    """Chain collinear anchors and return the disjoint spans scoring at least ``min_score``.

    The lookback for each anchor is less than one template length, which keeps the runtime linear.
    """
    chains: list[tuple[int, int]] = []
    window_start = 0
    for position, offset in anchors:
        while anchors[window_start][0] <= position - length:
            window_start += 1
        candidates = [(width, position)]
        for (prev_position, prev_offset), (covered, start) in zip(
            anchors[window_start : len(chains)], chains[window_start:]
        ):
            step = min(position - prev_position, offset - prev_offset)
            if step > 0:
                candidates.append((covered + min(step, width), start))
        chains.append(max(candidates))

    spans: list[tuple[int, int, float]] = []
    for (position, _), (covered, start) in zip(anchors, chains):
        end = position + width
        score = covered / max(length, end - start)
        if spans and start < spans[-1][1]:
            if score > spans[-1][2]:
                spans[-1] = (start, end, score)
        elif score >= min_score:
            spans.append((start, end, score))
    return spans
