"""Test the text and embedding deduplication helpers: slicing, word splitting, tiling, components."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tallyhouse.llm.batches import iter_text_slices
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.tiles import compare_in_tiles
from tallyhouse.llm.words import split_words
from tests.llm.corpus import smallest_reachable
from tests.support import make_df, settings, collect_sorted_tuples, collect_tuples


@given(st.lists(st.text("ab é\n🎬", max_size=400), max_size=12))
@trials(deadline=None, database=None)
def test_split_words_matches_str_split_across_slices(texts):
    actual = []
    for text_slice in iter_text_slices(pa.array(texts, pa.string()), size=700):
        words = split_words(text_slice)
        decoded = words.vocabulary.take(words.codes).to_pylist()
        actual += [decoded[start:stop] for start, stop in pairwise(words.bounds)]
    assert actual == [text.split() for text in texts]


def test_tiling_compares_each_pair_with_a_lead_once_and_splits_skewed_groups(spark):
    members = [(0, n, n % 3 == 0, 1) for n in range(150)] + [
        (1, n, n == 7, 1) for n in range(40)
    ]
    members += [(2, 1, True, 1), (3, 1, False, 1), (3, 2, False, 1)]
    members += [(4, 1, True, 1), (4, 2, True, 1)]

    def emit_all_pairs(tile):
        ids = tile.rows["id"].to_numpy()
        first, second = tile.pairs(
            np.ones((len(ids[tile.left]), len(ids[tile.right])), bool)
        )
        low, high = np.sort([ids[first], ids[second]], axis=0)
        return [
            tile.rows["group"].to_numpy()[first],
            low,
            high,
            np.full(len(first), len(ids)),
        ]

    df = make_df(spark, "group bigint, id bigint, is_lead boolean, load int", members)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pairs = collect_tuples(
            compare_in_tiles(df, spark.range(150), emit_all_pairs, list("gabn"), 10)
        )
    expected = [
        (left[0], left[1], right[1])
        for left, right in combinations(members, 2)
        if left[0] == right[0] and (left[2] or right[2])
    ]
    assert Counter(row[:3] for row in pairs) == Counter(expected)
    assert max(tile_size for *_, tile_size in pairs) < 40


def test_connected_components_resolves_chains_and_stars_across_partitions(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(-100, 100), 200)))
    edges += [(999, leaf) for leaf in range(500, 700)] + [
        (5000, 5000),
        (7000, 7001),
        (7001, 7000),
    ]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(
            make_df(spark, "a bigint, b bigint", [*edges, (None, 1)])
        )
    assert collect_sorted_tuples(actual) == sorted(
        (n, root) for n, root in roots.items() if n != root
    )
