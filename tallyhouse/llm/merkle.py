"""Build Merkle trees over sections and paragraphs using only built-in Spark functions.

Each line is a paragraph. A section ends at a blank line or at a boundary chosen by paragraph hash,
about every eighth paragraph. This content-defined chunking splits text even without blank lines,
and keeps later sections stable when a paragraph is inserted. Nodes are SHA-256 digests, tagged by
level.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyhouse.operators.combining import anti_join

_DIGEST_CHARS = 64

# One in eight hex digests sorts before this value.
_SECTION_END = "2"


def with_fingerprints(
    docs: DataFrame, text: str = "text", tree_col: str = "tree"
) -> DataFrame:
    """Add or replace ``tree_col`` with each document's ``merkle_tree``.

    Rows are processed independently, so duplicates and nulls in other columns have no effect.
    """
    return docs.withColumn(tree_col, merkle_tree(col(text)))


def merkle_tree(text: Column) -> Column:
    """Build a Merkle tree as a struct of ``root`` and ``sections``, in linear time.

    Each section is ``(hash, first, paragraphs)`` and each paragraph is ``(hash, length)``.
    ``first`` is the zero-based index of the section's first paragraph, and ``length`` is in code
    points. Roots are equal if and only if the texts are equal; null is treated as empty.
    """
    leaves = transform(
        split(coalesce(text, lit("")), "\n"),
        lambda line: struct(_digest("paragraph", line), length(line).alias("length")),
    )
    return _let(
        _let(leaves, _build_sections),
        lambda sections: struct(
            _parent_digest("root", sections).alias("root"), sections.alias("sections")
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the weighted Jaccard similarity (0 to 1) of two trees' distinct paragraphs.

    Paragraphs are weighted by length, including the newline. Equal roots short-circuit to 1
    without comparing leaves.
    """

    def weighted_jaccard(key_arrays: Column) -> Column:
        left_keys = key_arrays[0]
        right_keys = key_arrays[1]
        return _total_leaf_length(
            array_intersect(left_keys, right_keys)
        ) / _total_leaf_length(array_union(left_keys, right_keys))

    leaf_similarity = _let(array(_leaf_keys(left), _leaf_keys(right)), weighted_jaccard)
    return when(left["root"] == right["root"], 1.0).otherwise(leaf_similarity)


def locate_edits(
    before: DataFrame, after: DataFrame, key: str = "doc_id", tree_col: str = "tree"
) -> DataFrame:
    """Compute a paragraph-level diff between two fingerprinted versions of a corpus.

    Only documents and sections whose hashes differ are expanded. The original text isn't needed.

    Returns:
        ``key``, ``change`` ("removed" or "added"), and the ``paragraph`` index and ``length`` in
        the version containing it. Moved paragraphs are not reported. A document present in only
        one version is reported as fully removed or added. Duplicate rows count once, and rows with
        a null key or tree are dropped.
    """
    old, new = (
        docs.select(
            col(key).alias("id"),
            col(tree_col)["root"].alias("hash"),
            f"{tree_col}.sections",
        ).dropna()
        for docs in (before, after)
    )
    old, new = (
        docs.dropDuplicates(["id", "hash"]).select("id", inline("sections"))
        for docs in _find_unmatched_nodes(old, new)
    )
    old, new = (
        sections.select("id", "first", posexplode("paragraphs")).select(
            "id", (col("first") + col("pos")).alias("paragraph"), "col.*"
        )
        for sections in _find_unmatched_nodes(old, new)
    )
    removed, added = (
        df.select(
            col("id").alias(key), lit(change).alias("change"), "paragraph", "length"
        )
        for df, change in zip(_find_unmatched_nodes(old, new), ("removed", "added"))
    )
    return removed.unionByName(added)


def _find_unmatched_nodes(
    old: DataFrame, new: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes unique to each side, matching on document ID and hash."""
    return anti_join(old, new, ["id", "hash"]), anti_join(new, old, ["id", "hash"])


def _build_sections(leaves: Column) -> Column:
    def get_section_end(leaf: Column, index: Column) -> Column:
        is_last = index == size(leaves) - 1
        return when(
            (leaf["length"] == 0) | (leaf["hash"] < _SECTION_END) | is_last, index + 1
        )

    def build_section(start: Column, end: Column) -> Column:
        return _let(
            F.slice(leaves, start + 1, end - start),
            lambda children: struct(
                _parent_digest("section", children),
                start.alias("first"),
                children.alias("paragraphs"),
            ),
        )

    def split_sections(ends: Column) -> Column:
        return transform(
            ends, lambda end, i: build_section(coalesce(get(ends, i - 1), lit(0)), end)
        )

    return _let(
        F.filter(transform(leaves, get_section_end), lambda end: end.isNotNull()),
        split_sections,
    )


def _digest(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256).alias("hash")


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, array_join(children["hash"], ""))


def _leaf_keys(tree: Column) -> Column:
    """Encode leaves as strings, since Spark intersects strings by hash but structs pairwise."""
    leaves = flatten(tree["sections"]["paragraphs"])
    return transform(
        leaves, lambda leaf: concat(leaf["hash"], leaf["length"].cast("string"))
    )


def _total_leaf_length(keys: Column) -> Column:
    def add_length(total: Column, key: Column) -> Column:
        return total + substr(key, lit(_DIGEST_CHARS + 1)).cast("long") + 1

    return aggregate(keys, lit(0).cast("long"), add_length)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Spark would otherwise recompute it at each use inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
