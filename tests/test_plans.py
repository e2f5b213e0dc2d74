"""Physical plan tests for column pruning, predicate pushdown, shuffles and skew join handling."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, substring, when

from tallyhouse.operators import integrity
from tallyhouse.plans.restaurant import billing, derive
from tallyhouse.plans.restaurant import queries as restaurant
from tallyhouse.plans.restaurant.schema import PAYMENTS
from tallyhouse.plans.viewing import imputed
from tallyhouse.plans.viewing import queries as viewing
from tallyhouse.plans.viewing.schema import MOVIES, USERS, WATCH_HISTORY
from tallyhouse.session import SETTINGS
from tallyhouse.sources.files import read_table
from tests.support import get_final_plan, sample_folder, settings

FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Simulate cluster-scale data: disable automatic broadcasts and target partitions of a few kilobytes.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    FORCE_SKEW_JOIN_SETTING: "false",
}


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+)#", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def with_skewed_value(df, key, column, value):
    skewed_col = when(col(key) % 3 == 0, value).otherwise(col(column))
    return df.withColumn(column, skewed_col).repartition(8)


@pytest.fixture
def tables(spark):
    with settings(spark, CLUSTER_SETTINGS):
        yield dict(restaurant.read_restaurant_tables(spark, sample_folder("sf0.1")))


def test_report_scans_only_required_columns(spark):
    plan = get_final_plan(viewing.top_genres(spark, sample_folder()))
    expected = [["movie_id", "genre_primary"], ["movie_id", "watch_duration_minutes"]]
    assert sorted(get_scanned_columns(plan)) == expected
    assert "TakeOrderedAndProject" in plan


def test_daily_branch_sales_prunes_free_text_columns(spark):
    scans = get_scanned_columns(
        get_final_plan(restaurant.daily_branch_sales(spark, sample_folder()))
    )
    scanned_columns = {column for scan in scans for column in scan}
    assert "quantity" in scanned_columns
    assert not scanned_columns & {
        "special_instructions",
        "special_request",
        "description",
        "idempotency_key",
    }


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (restaurant.kpi_board, "placed_at"),
        (restaurant.kpi_board, "order_id"),
        (restaurant.payment_reliability, "created_at"),
    ],
)
def test_date_range_filter_is_pushed_down_to_parquet(spark, query, column):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(query(spark, sample_folder()))
    assert re.search(rf"PushedFilters: \[[^\]]*GreaterThanOrEqual\({column},", plan)


def test_order_totals_and_status_propagation_use_skew_join_for_large_order(tables):
    lines_df = with_skewed_value(tables["order_items"], "order_item_id", "order_id", 1)
    orders_df, menu_df, dining_tables_df = (
        tables[n] for n in ("dining_orders", "menu_items", "dining_tables")
    )
    with settings(
        orders_df.sparkSession,
        {FORCE_SKEW_JOIN_SETTING: SETTINGS[FORCE_SKEW_JOIN_SETTING]},
    ):
        assert "skew=true" in get_final_plan(
            billing.order_totals(orders_df, lines_df, menu_df, dining_tables_df)
        )
    assert "skew=true" in get_final_plan(
        derive.propagate_status(tables["qr_sessions"], orders_df, lines_df)
    )


def test_check_unique_uses_skew_join_for_heavily_duplicated_key(tables):
    payments_df = with_skewed_value(
        tables["payments"], "payment_id", "idempotency_key", "same"
    )
    spec = replace(PAYMENTS, unique=(("idempotency_key",),))
    short_keys_df = payments_df.withColumn(
        "idempotency_key", substring("idempotency_key", 1, 4)
    )
    assert "skew=true" in get_final_plan(
        integrity.check_unique({"payments": short_keys_df}, [spec])
    )


def test_order_totals_shuffle_lines_and_orders_once_each(spark, tables):
    broadcast_dfs = (
        broadcast(tables[name]) for name in ("menu_items", "dining_tables")
    )
    plan = get_final_plan(
        billing.order_totals(
            tables["dining_orders"], tables["order_items"], *broadcast_dfs
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == [
        "order_id",
        "order_id",
    ]


@pytest.mark.parametrize("key", ["user_id", "movie_id"])
def test_enrich_sessions_uses_skew_join_for_hot_user_or_movie_key(spark, key):
    specs = (WATCH_HISTORY, USERS, MOVIES)
    sessions_df, users_df, movies_df = (
        read_table(spark, sample_folder("sf0.1"), spec) for spec in specs
    )
    (hot_key,) = (users_df if key == "user_id" else movies_df).select(key).first()
    sessions_df = with_skewed_value(
        sessions_df.withColumn("lot", F.hash("session_id")), "lot", key, hot_key
    )
    enriched_df = imputed.enrich_sessions(
        sessions_df, users_df.withColumn("age_group", lit("")), movies_df
    )
    with settings(spark, CLUSTER_SETTINGS):
        assert f"skew=true) [greatest({key}#" in get_final_plan(
            enriched_df.select("session_id")
        )


def test_distinct_rows_shuffles_on_kept_columns_and_hash_of_dropped_columns(spark):
    raw_df = read_table(spark, sample_folder("sf0.001"), WATCH_HISTORY)
    plan = get_final_plan(imputed.distinct_rows(raw_df, keep=["user_id"]))
    (partition_keys,) = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert re.findall(r"(\w+)#", partition_keys) == [
        "user_id",
        "_digest_1",
        "_digest_2",
    ]
