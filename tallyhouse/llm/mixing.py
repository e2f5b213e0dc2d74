"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.batches import temp_column_name, tie_breaker
from tallyhouse.operators.combining import lookup_join
from tallyhouse.operators.numbering import assign_sequence_ids, expand_series
from tallyhouse.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_OFFSET_STEPS = 1 << 20


@dataclass(frozen=True)
class MixConfig:
    """Settings that determine each source's target word count.

    ``weights`` are assigned to sources in code point order (nulls last), cycling if there are more
    sources than weights. A total of ``budget`` times the corpus word count is allocated by weight.
    Each source is capped at ``max_epochs`` times its own word count, and the excess is
    redistributed to the other sources.
    """

    weights: Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0 or self.budget < 0 or self.max_epochs < 0:
            raise ValueError(
                "weights must be positive, and the budget and epochs not negative"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A document's expected copy count is its source's target divided by the source's size. These
    values are accumulated within each source from a random offset, and a document gets one copy
    per integer that its interval crosses, so the expected count is rounded either up or down.
    Documents are ordered by size, then key, so a source deviates from its target by at most the
    size of its longest document.

    Returns:
        One row per input row: ``key``, ``source``, ``size`` in words (0 for null), ``source_size``,
        the source's ``target``, ``copies``, and ``taken`` (copies times size). Null is treated as
        its own source. Duplicate rows and rows with null or duplicate keys count separately. The
        result is deterministic for a given seed and input. Other input columns are ignored.
    """
    return _plan_copies(docs, config, key, text, source).select(
        col("id").alias(key),
        col("source").alias(source),
        "size",
        "source_size",
        "target",
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Replicate each row, with all its columns, by the copy count from ``plan_mix``.

    Rows with the same key, text and source are interchangeable. All their copies come from the row
    whose other columns sort first as strings.
    """
    identity_col = temp_column_name()
    copies_col = temp_column_name()
    index_col = temp_column_name()
    copy_counts = _plan_copies(docs, config, key, text, source).groupBy(
        col("identity").alias(identity_col)
    )
    copy_counts = copy_counts.agg(F.sum("copies").alias(copies_col))
    dedup_window = Window.partitionBy(identity_col).orderBy(
        identity_col, tie_breaker(docs, key, text, source)
    )
    row_number = F.row_number().over(dedup_window)
    # Cast to the exact materialized type so the window and the join share one shuffle of the texts.
    identity = _document_identity(key, text, source).cast(
        copy_counts.schema[identity_col].dataType
    )
    numbered = docs.withColumn(identity_col, identity).withColumn(index_col, row_number)
    deduplicated = numbered.filter(col(index_col) == 1)
    replicated = expand_series(
        deduplicated.join(copy_counts, identity_col), col(copies_col), index_col
    )
    return replicated.drop(identity_col, copies_col, index_col)


def _document_identity(key: str, text: str, source: str) -> Column:
    content_hash = xxhash64(text, isnull(text), source, isnull(source))
    return struct(col(key).alias("id"), content_hash.alias("content"))


def _plan_copies(
    docs: DataFrame, config: MixConfig, key: str, text: str, source: str
) -> DataFrame:
    doc_sizes = docs.select(
        _document_identity(key, text, source).alias("identity"),
        col(source).alias("source"),
        zeroifnull(regexp_count(text, lit(_WORD))).cast("long").alias("size"),
    )
    # Number the whole corpus in evenly sized ranges to spread a skewed source across many tasks.
    sort_keys = ["source", desc("size"), "identity"]
    numbered = assign_sequence_ids(materialize(doc_sizes, "sizes"), sort_keys, "place")
    sources = numbered.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first_place")
    )
    targets = _with_targets(materialize(sources, "sources"), config)

    # The sampling rate is constant within a source, so the prefix sum reduces to a product and
    # accumulates no rounding error.
    rate = zeroifnull(try_divide("target", "source_size"))
    offset = (
        pmod(xxhash64(lit(config.seed), "source"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    position = col("place") - col("first_place")
    copies = floor((position + 1) * rate + offset) - floor(position * rate + offset)
    planned = lookup_join(numbered, targets, "source", nulls_match=True)
    return planned.withColumns({"id": col("identity.id"), "copies": copies})


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add targets by water-filling: raise the words per unit weight until no new source is capped.

    Each iteration is a single aggregation, so the sources don't need to fit on one node.
    """
    ranked = assign_sequence_ids(
        sources, [col("source").asc_nulls_last()], "rank", start=0
    )
    weights = lit([float(weight) for weight in config.weights])
    weight = weights[col("rank") % len(config.weights)]
    cap = col("source_size") * float(config.max_epochs)

    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        remaining = F.sum("source_size") * config.budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level_expr = try_divide(remaining, F.sum(when(~is_capped, weight)))
        capped_count, next_level = ranked.agg(
            count_if(is_capped), next_level_expr
        ).first()
        if capped_count <= prev_capped_count or next_level is None:
            return ranked.withColumn("target", least(cap, weight * level))
        level = next_level
        prev_capped_count = capped_count
