"""Identify languages by which prediction by partial matching (PPM) model compresses a text best.

An n-gram is a byte plus up to ``order`` preceding bytes, packed into an integer at nine bits per
byte with the last byte in the lowest bits. Byte values are offset by one, so n-grams of different
lengths never collide. Shifting out the last byte gives an n-gram's context, and masking off the
first gives its parent in the context tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    floor,
    log2,
    shiftright,
)

from tallyhouse.llm.batches import apply_text_kernel, iter_text_slices, sanitize_text
from tallyhouse.llm.words import text_bytes
from tallyhouse.operators.combining import lookup_join
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

_MODEL_FILE = "languages.json"
_BITS = 9
_MASKS = np.array([(1 << (_BITS * length)) - 1 for length in range(MAX_ORDER + 2)])


@dataclass(frozen=True)
class ContextTree:
    """A static model of one language, as code lengths in bits (PPM method C, with exclusion).

    In a context seen ``n`` times with ``d`` distinct next bytes, a byte seen ``c`` times has
    probability ``c / (n + d)``. The remaining mass escapes to the next shorter context, excluding
    the bytes already ruled out. The empty context falls back to a uniform distribution over bytes.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, totals: np.ndarray | None = None
    ) -> ContextTree:
        """Build a tree from counts of distinct n-grams, which must include each n-gram's parent.

        If n-grams were pruned, ``totals`` gives the unpruned ``n + d`` of each n-gram's context.
        The remaining n-grams keep their probabilities, and the pruned mass goes to the escape.
        """
        sort_order = np.argsort(ngrams)
        ngrams = ngrams[sort_order]
        counts = counts[sort_order]
        contexts, first_indices, context_indices = np.unique(
            ngrams >> _BITS, return_index=True, return_inverse=True
        )
        totals = (
            np.bincount(context_indices, counts + 1)
            if totals is None
            else totals[sort_order][first_indices]
        )
        probs = counts / totals[context_indices]
        escape_probs = (totals - np.bincount(context_indices, counts)) / totals

        depths = np.searchsorted(_MASKS, ngrams) - 1
        parents = np.searchsorted(ngrams, ngrams & _MASKS[depths])
        excluded_mass = np.bincount(
            context_indices, np.where(depths > 0, probs[parents], 1 / 256)
        )
        return cls(
            ngrams,
            -np.log2(probs),
            contexts,
            -np.log2(escape_probs / (1 - excluded_mass)),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        depths = np.searchsorted(_MASKS, ngrams) - 1
        while len(pending):
            is_seen, seen_bits = _lookup_sorted(self.grams, self.gram_bits, ngrams)
            _, escape_bits = _lookup_sorted(
                self.contexts, self.escape_bits, ngrams >> _BITS
            )
            bits[pending] += np.where(
                is_seen, seen_bits, escape_bits + 8 * (depths == 0)
            )
            escaped = ~is_seen & (depths > 0)
            pending = pending[escaped]
            ngrams = (ngrams & _MASKS[depths])[escaped]
            depths = depths[escaped] - 1
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Predict languages, adding or replacing ``lang_pred``, ``score`` and ``bits_per_byte``.

        The prediction is the language that encodes the full text in the fewest bits, with ties
        broken by name. The score is its posterior probability under a uniform prior. Text that is
        null or has no letters gets "und", a score of 0 and null ``bits_per_byte``, as does every
        row if the model has no languages.
        Rows are processed independently, so there is no shuffle and duplicates are preserved.
        """

        def predict(slices: Iterator[pa.Array]) -> Iterator[Sequence]:
            return map(self._choose, slices)

        return apply_text_kernel(
            docs,
            text_col,
            predict,
            "lang_pred string, score double, bits_per_byte double",
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return exact code lengths in bits, with one row per language and one column per text."""
        ngrams, offsets = _extract_longest_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        unique_ngrams = encoded.dictionary.to_numpy()
        sort_order = np.argsort(unique_ngrams)
        non_empty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(self.trees), len(texts)))
        ngram_bits = np.empty(len(unique_ngrams))
        for row, tree in zip(bits, self.trees.values()):
            ngram_bits[sort_order] = tree.code_lengths(unique_ngrams[sort_order])
            row[non_empty] = np.add.reduceat(ngram_bits[codes], offsets[non_empty])
        return bits

    def _choose(self, texts: pa.Array) -> Sequence:
        if not self.trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        return (
            pc.if_else(
                has_letter, pc.take(list(self.trees), bits.argmin(axis=0)), UNDETERMINED
            ),
            has_letter / np.exp2(min_bits - bits).sum(axis=0),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts), 1), mask=~has_letter
            ),
        )


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    max_grams: int | None = None,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model by counting byte n-grams over the full text of every labelled row.

    Duplicate rows are counted each time, and languages with only empty texts are skipped. By
    default the model keeps every n-gram, so its code lengths reflect the exact corpus counts. Every
    task holds a copy, at 16 bytes per n-gram and 16 per context.

    Set ``max_grams`` to trade exactness for a smaller model. The budget is split equally between
    languages, and unused quota is redistributed. A language over its quota has its rarest n-grams
    pruned, so their bytes escape to shorter contexts; its other n-grams keep their probabilities.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["language"], language))
                ):
                    ngrams, counts = np.unique(
                        _extract_longest_ngrams(texts, order)[0], return_counts=True
                    )
                    labels = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        [labels, ngrams, counts], ["language", "gram", "count"]
                    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("language", "gram").agg(F.sum("count").alias("count"))

    labelled = docs.select(col(label_col).cast("string"), sanitize_text(text_col)).toDF(
        "language", "text"
    )
    labelled = labelled.filter(col("language").isNotNull())
    longest_ngrams = sum_counts(
        labelled.mapInArrow(count_ngrams, "language string, gram long, count long")
    )
    suffixes = array(
        *(col("gram").bitwiseAND(int(mask)) for mask in _MASKS[1 : order + 2])
    )
    ngrams = sum_counts(
        longest_ngrams.withColumn("gram", explode(array_distinct(suffixes)))
    )
    if max_grams is not None:
        ngrams = _keep_top_ngrams(materialize(ngrams, "grams"), max_grams)
    ngram_table = ngrams.toArrow()

    trees = {}
    for language in sorted(ngram_table["language"].unique().to_pylist()):
        lang_ngrams = ngram_table.filter(pc.equal(ngram_table["language"], language))
        totals = None if max_grams is None else lang_ngrams["total"].to_numpy()
        trees[language] = ContextTree.of(
            lang_ngrams["gram"].to_numpy(), lang_ngrams["count"].to_numpy(), totals
        )
    return LanguageModel(order, trees)


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save a model as JSON in a new folder for reuse on other corpora."""
    trees = {name: vars(tree) for name, tree in model.trees.items()}
    model_json = json.dumps([model.order, trees], default=np.ndarray.tolist)
    Folder(spark, folder).create_text(_MODEL_FILE, model_json)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``."""

    def deserialize_tree(fields: dict[str, list]) -> ContextTree:
        return ContextTree(
            **{name: np.array(values) for name, values in fields.items()}
        )

    order, trees = json.loads(Folder(spark, folder).read_text(_MODEL_FILE))
    return LanguageModel(
        order,
        {language: deserialize_tree(fields) for language, fields in trees.items()},
    )


def _keep_top_ngrams(ngrams: DataFrame, max_grams: int) -> DataFrame:
    """Prune each language's rare n-grams using a count cutoff chosen from a histogram.

    A parent is at least as frequent as its children, so retained n-grams keep their parents.
    Each retained n-gram gets its context's ``total`` from before pruning.
    """
    binned = ngrams.withColumns(
        {"band": floor(8 * log2("count")), "context": shiftright("gram", _BITS)}
    )
    totals = binned.groupBy("language", "context").agg(
        F.sum(col("count") + 1).alias("total")
    )
    quota = _ngram_quota(
        [size for _, size in ngrams.groupBy("language").count().collect()], max_grams
    )
    frequency_window = Window.partitionBy("language").orderBy(desc("band"))
    cutoffs = (
        binned.groupBy("language", "band")
        .agg(count("*").alias("grams"))
        .withColumn("so_far", F.sum("grams").over(frequency_window))
        .filter(col("so_far") <= quota)
        .groupBy("language")
        .agg(F.min("band").alias("cut"))
    )
    top_ngrams = lookup_join(binned, cutoffs, "language").filter("band >= cut")
    return lookup_join(top_ngrams, totals, ["language", "context"]).select(
        *ngrams.columns, "total"
    )


def _ngram_quota(sizes: list[int], budget: int) -> int:
    """Return the per-language n-gram quota after redistributing small languages' unused budget."""
    remaining_sizes = sorted(sizes, reverse=True)
    while (
        len(remaining_sizes) > 1
        and remaining_sizes[-1] * len(remaining_sizes) <= budget
    ):
        budget -= remaining_sizes.pop()
    return budget // max(len(remaining_sizes), 1)


def _extract_longest_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest n-gram ending at each byte, within text boundaries, and text offsets."""
    data, offsets = text_bytes(texts)
    symbols = np.concatenate([np.zeros(order, np.uint16), data + np.uint16(1)])
    ngrams = np.zeros(len(data), np.int64)
    for step in range(order + 1):
        ngrams <<= _BITS
        ngrams |= symbols[step : step + len(data)]
    for step in range(order):
        ngrams[offsets[:-1][np.diff(offsets) > step] + step] &= _MASKS[step + 1]
    return ngrams, offsets


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``query_keys`` in sorted ``keys``; return a match mask and values (0 if missing)."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    is_found = keys[indices] == query_keys
    return is_found, values[indices] * is_found
