"""Test Merkle trees against a pure Python reference, and their use in locating edits."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import merkle
from tallyhouse.llm.__main__ import main
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_final_plan, make_df, collect_sorted_tuples, collect_tuples

LINES = [generate_text(n, 6) for n in range(60)]


def root(text):
    def hash_node(level, parts):
        return sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(hash_node("paragraph", line))
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "root", (hash_node("section", leaves) for leaves in sections if leaves)
    )


def test_root_hashes_match_only_for_equal_texts_and_use_no_python_udfs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["\n".join(LINES)] * 2,
        "a\nb",
        "b\na",
        "a\n\nb",
        "line\n" * 50_000,
    ]
    trees = merkle.with_fingerprints(
        with_conflicting_columns(documents(spark, texts), "tree")
    )
    roots = trees.select("doc_id", "tree.root")
    assert collect_sorted_tuples(roots) == [
        (n, root(text)) for n, text in enumerate(texts)
    ]
    assert len(set(map(root, texts))) == len({text or "" for text in texts})
    assert "Python" not in get_final_plan(roots)


def test_similarity_is_length_weighted_overlap_of_distinct_paragraphs(spark):
    pairs = [
        (None, ""),
        ("abc", "abd"),
        ("abc\nde", "abc\nfghi"),
        ("a\na\nb", "b\na"),
        ("", "x"),
    ]
    trees = (merkle.merkle_tree(col(name)) for name in "ab")
    actual = collect_tuples(
        make_df(spark, "a string, b string", pairs).select(
            merkle.tree_similarity(*trees)
        )
    )
    assert [value for (value,) in actual] == pytest.approx([1, 0, 4 / 12, 1, 0])


def test_locates_edits_without_source_text(spark):
    def build_snapshot(*rows):
        return merkle.with_fingerprints(make_df(spark, DOCS_SCHEMA, rows)).drop("text")

    edited = [*LINES[:10], "new", *LINES[10:40], "changed", *LINES[41:]]
    duplicate_rows = [(1, "\n".join(LINES))] * 2
    before = build_snapshot(
        *duplicate_rows, (2, "same"), (3, "gone"), (4, "a\nb"), (None, "x")
    )
    after = build_snapshot((1, "\n".join(edited)), (2, "same"), (4, "b\na"))
    assert collect_sorted_tuples(
        merkle.locate_edits(with_conflicting_columns(before, "id", "hash"), after)
    ) == [
        (1, "added", 10, 3),
        (1, "added", 41, 7),
        (1, "removed", 40, len(LINES[40])),
        (3, "removed", 0, 4),
    ]
    assert collect_tuples(merkle.locate_edits(build_snapshot(), build_snapshot())) == []


def test_cli_writes_trees_that_can_be_diffed_later(spark, tmp_path):
    documents(spark, ["a\nb"]).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "document-fingerprints",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "trees"),
        ]
    )
    updated = merkle.with_fingerprints(documents(spark, ["a\nb\nc"]))
    edits = merkle.locate_edits(spark.read.parquet(str(tmp_path / "trees")), updated)
    assert collect_tuples(edits) == [(0, "added", 2, 1)]
