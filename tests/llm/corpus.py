"""Small synthetic corpora for tests."""

import random

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "ß İ ǅ 漢字 🎬\u2028",
    "a\0b\r\nc",
    "\n\n\n",
    "long " * 40_000,
]


def generate_text(seed, num_words=120):
    rng = random.Random(seed)
    word_chars = (
        rng.choices("abcdeilmnorstu", k=rng.randint(2, 7)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def replace_words(text, positions, tag="x"):
    return " ".join(
        f"{tag}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def documents(spark, texts):
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def smallest_reachable(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
