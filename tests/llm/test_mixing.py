"""Test source mixing against hand-computed targets and systematic sampling guarantees."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import MixConfig, mix_documents, plan_mix
from tallyhouse.llm.queries import MIX
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    get_final_plan,
    make_df,
    settings,
    collect_sorted_tuples,
    collect_tuples,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 1000, "b": 300, "é": 0, None: 690}
    rows = [(n, "w\v" * size, source) for n, (source, size) in enumerate(sizes.items())]
    plan = plan_mix(make_df(spark, SOURCE_DOCS_SCHEMA, rows), MIX)
    targets = {"B": 20, "a": 1190, "b": 600, "é": 0, None: 1190}
    assert dict(collect_tuples(plan, "source", "target")) == pytest.approx(targets)


def test_caps_every_source_when_budget_exceeds_total_capacity(spark):
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, [(1, "a b", "x"), (2, "c", "y")])
    plan = plan_mix(docs, MixConfig([1, 5], budget=9))
    assert collect_sorted_tuples(plan, "copies", "taken") == [(2, 2), (2, 4)]


def test_sampling_approximates_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(9)
    rows = [
        (n, "w " * rng.randrange(60), rng.choice("hhhhabcdef")) for n in range(3000)
    ]
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, rows)
    plan = plan_mix(docs, MIX).sort("doc_id").toPandas()
    assert plan["size"].tolist() == [len(text.split()) for _, text, _ in rows]
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )
    assert ((plan.copies - plan.target / plan.source_size).abs() < 1).all()
    for _, source_plan in plan.groupby("source"):
        assert (
            abs(source_plan.taken.sum() - source_plan.target.iloc[0])
            <= source_plan["size"].max()
        )

    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_tuples(
            mix_documents(docs.repartition(7), MIX), "doc_id"
        )
    )
    assert [copy_counts[n] for n in range(3000)] == plan.copies.tolist()


def test_shuffles_texts_only_once(spark):
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, [(1, "a b", "x"), (2, "c", "y")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        post_window_plan = get_final_plan(mix_documents(docs, MIX)).partition("Window")[
            0
        ]
    assert "Join" in post_window_plan and "Exchange" not in post_window_plan


def test_mix_is_order_independent_for_rows_differing_only_in_extra_columns(spark):
    rows = [(1, "a b", "x", "fr", [("k", 1)]), (1, "a b", "x", "de", [("k", 2)])]
    for ordered_rows in (rows, rows[::-1]):
        docs = make_df(
            spark,
            f"{SOURCE_DOCS_SCHEMA}, lang string, tags map<string, int>",
            ordered_rows,
        )
        assert collect_tuples(mix_documents(docs, MixConfig([1])), "lang") == [
            ("de",),
            ("de",),
        ]


def test_handles_edge_case_inputs_and_rejects_zero_weights(spark):
    rows = [(1, "a\xa0b c", "s"), (1, "a\xa0b c", "s"), (None, None, "s"), (2, "", "s")]
    rows += [(2, "long " * 50_000, None), (3, " ", "wordless")]
    docs = with_conflicting_columns(
        make_df(spark, SOURCE_DOCS_SCHEMA, rows), "size", "copies", "identity", "place"
    )
    config = MixConfig([1], budget=2)
    expected = [
        (1, 2, 2),
        (1, 2, 2),
        (2, 0, 2),
        (2, 50_000, 2),
        (3, 0, 0),
        (None, 0, 2),
    ]
    assert (
        collect_sorted_tuples(plan_mix(docs, config), "doc_id", "size", "copies")
        == expected
    )
    mixed = mix_documents(docs, config)
    assert mixed.columns == docs.columns
    assert Counter(collect_tuples(mixed, "doc_id", "text", "source")) == Counter(
        rows[:-1] * 2
    )
    assert collect_tuples(mix_documents(docs.limit(0), config)) == []
    with pytest.raises(ValueError, match="positive"):
        MixConfig([1, 0])
