"""Tests for the generic operators, checked against plain Python and NumPy results."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import cleaning, numbering, profiling, quantiles
from tallyhouse.operators.combining import anti_join, lookup_join, semi_join
from tallyhouse.operators.timeline import Timeline
from tests.support import make_df, settings, collect_sorted_tuples, collect_tuples

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_joins_match_null_keys_only_on_request(spark):
    left_df = make_df(spark, "k int", [(1,), (2,), (None,)])
    right_df = make_df(spark, "k int, v string", [(1, "a"), (1, "b"), (None, "c")])
    assert collect_sorted_tuples(lookup_join(left_df, right_df, "k")) == [
        (1, "a"),
        (1, "b"),
        (2, None),
        (None, None),
    ]
    assert collect_sorted_tuples(semi_join(left_df, right_df, "k")) == [(1,)]
    assert collect_sorted_tuples(anti_join(left_df, right_df, "k")) == [(2,), (None,)]
    assert collect_sorted_tuples(
        anti_join(left_df, right_df, "k", nulls_match=True)
    ) == [(2,)]


def test_standardize_columns(spark):
    df = spark.range(1).toDF(" Watch  Date\t")
    assert cleaning.standardize_columns(df).columns == ["watch__date"]


def test_null_markers_must_match_exactly(spark):
    df = make_df(spark, "v string, n int", [("NA", 1), ("na", 2), ("NA ", 3), ("", 4)])
    assert collect_tuples(cleaning.markers_to_null(df)) == [
        (None, 1),
        ("na", 2),
        ("NA ", 3),
        (None, 4),
    ]


def test_keep_first_per_key_selects_whole_row_with_nulls_last(spark):
    rows = [
        ("a", None, "x"),
        ("a", "2", None),
        ("a", "2", "z"),
        (None, "5", "p"),
        (None, "4", "q"),
    ]
    accounts_df = make_df(spark, "email string, id string, city string", rows * 2)
    deduplicated_df = cleaning.keep_first_per_key(accounts_df, ["email"], ["id"])
    assert collect_sorted_tuples(deduplicated_df) == [("a", "2", "z"), (None, "4", "q")]


@pytest.mark.parametrize(
    "max_task_values", [10_000, 5], ids=["in one task", "across tasks"]
)
def test_exact_quantiles_match_numpy(spark, max_task_values):
    rng = random.Random(1)
    rows = [
        (rng.gauss(0, 9), rng.choice([None, 1.0, 1.0, 2.5]), None) for _ in range(400)
    ]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    df = make_df(spark, "spread double, lumpy double, empty double", rows)
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = quantiles.exact_quantiles(
            df, df.columns, probabilities, max_task_values
        )
    for index, name in enumerate(["spread", "lumpy"]):
        values = [row[index] for row in rows if row[index] is not None]
        assert actual[name] == pytest.approx(np.quantile(values, probabilities))
    assert actual["empty"] == [None] * 5


def test_impute_median_leaves_all_null_column_unchanged(spark):
    df = make_df(spark, "a double, b double", [(1.0, None), (4.0, None), (None, None)])
    imputed_df = cleaning.impute_median(df, ["a", "b"])
    assert collect_tuples(imputed_df) == [(1.0, None), (4.0, None), (2.5, None)]


def test_iqr_filter(spark):
    df = make_df(spark, "spend double", [(1.0,), (2.0,), (3.0,), (10.0,), (None,)])
    assert collect_tuples(cleaning.iqr_filter(df, "spend")) == [
        (v, -2.75, 9.25) for v in (1, 2, 3)
    ]
    assert cleaning.iqr_filter(df.filter("spend IS NULL"), "spend").isEmpty()


def test_approximate_quantiles_of_all_null_column_are_null(spark):
    estimates_df = quantiles.approximate_quantiles(
        make_df(spark, "a double", [(None,)]), ["a"]
    )
    assert collect_tuples(estimates_df) == [
        ("a", percent, 0, None) for percent in (25, 50, 75)
    ]


def test_sequence_ids_are_consecutive_across_partitions(spark):
    rows = [(number % 3, number) for number in range(500)]
    shuffled_df = make_df(spark, "branch int, id int", rows).repartition(7)
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = numbering.assign_sequence_ids(
            shuffled_df, ["branch", "id"], "number", start=10
        )
    assert collect_sorted_tuples(numbered_df) == [
        (*row, n) for n, row in enumerate(sorted(rows), start=10)
    ]
    assert numbering.assign_sequence_ids(
        shuffled_df.limit(0), ["id"], "number"
    ).isEmpty()


def test_expand_series_skips_counts_below_one(spark):
    df = make_df(spark, "size int", [(2,), (0,), (-1,), (None,)])
    assert collect_tuples(numbering.expand_series(df, col("size"), "n")) == [
        (2, 1),
        (2, 2),
    ]


def test_round_robin_cycles_members_and_keeps_rows_with_empty_pool(spark):
    df = make_df(
        spark, "id int, team int", [(-1, 1), (0, 1), (1, 1), (2, 1), (3, 2), (4, None)]
    )
    pool_df = make_df(
        spark, "team int, who int", [(1, 9), (1, 7), (1, 7), (2, None), (3, 5)]
    )
    assigned_df = numbering.round_robin_assign(df, pool_df, "team", "who", col("id"))
    expected = [(-1, 2, 9), (0, 2, 7), (1, 2, 9), (2, 2, 7), (3, 0, None), (4, 0, None)]
    assert collect_sorted_tuples(assigned_df, "id", "pool_size", "who") == expected


def test_cross_join_template_returns_every_pair_once(spark):
    pairs_df = numbering.cross_join_template(
        spark.range(40).toDF("item"), spark.range(23).toDF("site")
    )
    assert collect_sorted_tuples(pairs_df) == list(product(range(23), range(40)))


def test_timeline_results_match_with_and_without_hot_key_splitting(spark):
    rng = random.Random(2)
    positions = rng.sample(range(-300, 300), 300)
    keys = [rng.choice([0, rng.randint(1, 40)]) for _ in positions]
    rows = [
        (key, position, rng.choice([None, None, position]))
        for key, position in zip(keys, positions)
    ]
    events_df = make_df(spark, "key bigint, place bigint, value bigint", rows)

    expected, values_by_key = [], defaultdict(list)
    for key, position, value in sorted(rows, key=lambda row: row[:2]):
        previous_value = values_by_key[key][-1] if values_by_key[key] else None
        values_by_key[key] += [] if value is None else [value]
        expected.append(
            (
                key,
                position,
                value,
                previous_value,
                sum(values_by_key[key]) if values_by_key[key] else None,
            )
        )

    skew_aware_timeline = Timeline.measure(events_df, "key", "place", max_task_rows=20)
    assert skew_aware_timeline.hot_keys == (0,)
    for timeline in (skew_aware_timeline, Timeline("key", "place")):
        with_previous_df = timeline.last_before(events_df, {"last": col("value")})
        assert (
            collect_sorted_tuples(
                timeline.running_sum(with_previous_df, {"sum": col("value")})
            )
            == expected
        )


def test_outlier_position_does_not_collapse_hot_key_into_one_bucket(spark):
    events_df = make_df(
        spark, "key bigint, place bigint", [(0, n) for n in [*range(100), 2**62]]
    )
    assert Timeline.measure(events_df, "key", "place", max_task_rows=20).stretch == 20


def test_histogram_matches_numpy(spark):
    values = [round(random.Random(seed).uniform(0, 12), 1) for seed in range(300)] + [
        0,
        12,
    ]
    rows = {
        "wide": [(float(v), 1) for v in values],
        "flat": [(3.0, 5)],
        "none": [(None, 1)],
    }
    series_dfs = {
        name: make_df(spark, "value double, weight int", rows[name]) for name in rows
    }
    bins = collect_sorted_tuples(profiling.histogram(series_dfs, bins=4))
    expected = []
    for series, sample in [("flat", [3.0] * 5), ("wide", values)]:
        counts, edges = np.histogram(sample, bins=4)
        expected += [
            (series, n + 1, edges[n], edges[n + 1], counts[n]) for n in range(4)
        ]
    assert bins == expected


def test_profiling_handles_small_and_empty_tables(spark):
    df = make_df(spark, "a string, b int", [("NA", None)] * 3 + [(" ", 1), (None, 2)])
    tables = {"full": df, "void": df.limit(0)}
    assert collect_sorted_tuples(profiling.table_shapes(tables)) == [
        ("full", 5, 2),
        ("void", 0, 2),
    ]
    profile = collect_sorted_tuples(profiling.table_profile(tables))
    assert profile == [("full", 5, 2, 4, 2), ("void", 0, 2, 0, 0)]
    null_counts = collect_sorted_tuples(profiling.null_profile({"full": df}))
    assert null_counts == [
        ("full", "a", 1, "string", 1, 1, 3),
        ("full", "b", 2, "int", 3, 0, 0),
    ]
    schema_rows = collect_tuples(profiling.describe_schemas({"full": df}))
    assert schema_rows == [
        ("full", "a", 1, "string", True),
        ("full", "b", 2, "int", True),
    ]
    assert collect_tuples(profiling.preview(df, 2)) == [("NA", None), ("NA", None)]
    assert collect_tuples(profiling.preview(df, 2, order_by=["a"])) == [
        (" ", 1),
        ("NA", None),
    ]
    assert collect_sorted_tuples(profiling.value_counts(df, "a", drop_null=True)) == [
        (" ", 1),
        ("NA", 3),
    ]
