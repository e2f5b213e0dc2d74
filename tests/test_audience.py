"""Test approximations against exact results, and models against holdout data or brute force."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tallyhouse.plans.audience import (
    forecast,
    jobs,
    launches,
    queries,
    recommendations,
    segments,
)
from tallyhouse.plans.audience.training import is_holdout
from tallyhouse.plans.viewing import queries as viewing
from tallyhouse.plans.viewing import sql, strict
from tallyhouse.plans.viewing.schema import MOVIES, REVIEWS, USERS, WATCH_HISTORY
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    sample_folder,
    collect_sorted_tuples,
    collect_tuples,
)

PLAYS_SCHEMA = "user_id string, movie_id string, watch_date date"
GENRES_SCHEMA = "movie_id string, genre_primary string"


@pytest.fixture
def sample(spark):
    return lambda spec, scale="sf0.01": viewing.read_strict(
        spark, sample_folder(scale), spec
    )


def test_approx_quartiles_are_within_rank_error(spark):
    _, measures = run_sql(sample_folder(), sql.MEASURES_BEFORE_IMPUTING)
    estimates = collect_tuples(viewing.approx_quartiles(spark, sample_folder()))
    assert len(estimates) == 15
    for column, percentile, count, estimate in estimates:
        values = np.array([value for name, value in measures if name == column])
        assert count == len(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_approx_reach_is_within_five_percent(spark):
    _, exact = run_sql(sample_folder("sf0.1"), sql.EXACT_TITLE_REACH)
    estimated = collect_sorted_tuples(
        viewing.approx_title_reach(spark, sample_folder("sf0.1"))
    )
    for actual, expected in zip(estimated, sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_churn_model_meets_auc_threshold_without_label_leakage(warehouse, sample):
    users = sample(USERS)
    sessions = sample(WATCH_HISTORY)
    scores = jobs.run_churn(warehouse, users, sessions, queries.LAST_DAY)
    scores_pdf = scores.toPandas()
    assert scores_pdf.user_id.is_unique
    assert scores_pdf.churn_score.between(0, 1).all()

    holdout_scores = scores_pdf[scores_pdf.held_out].groupby("churned").churn_score
    churned, retained = (
        holdout_scores.get_group(label).to_numpy() for label in (True, False)
    )
    auc = (churned[:, None] > retained).mean()
    assert auc >= 0.70
    reported_auc = warehouse.latest().read("churn_quality").first().area_under_roc
    assert reported_auc == pytest.approx(auc, abs=0.01)

    expected = collect_tuples(scores, "user_id", "churn_score")
    relabelled_users = users.withColumn(
        "is_active", col("is_active") != is_holdout("user_id")
    )
    for retrain in (False, True):
        rescored = jobs.run_churn(
            warehouse, relabelled_users, sessions, queries.LAST_DAY, retrain
        )
        assert_same_rows(collect_tuples(rescored, "user_id", "churn_score"), expected)


def test_sentiment_model_is_accurate_and_labels_new_reviews_after_reload(
    spark, warehouse, sample
):
    predictions_pdf = jobs.run_sentiment(warehouse, sample(REVIEWS)).toPandas()
    holdout_pdf = predictions_pdf[
        predictions_pdf.held_out & predictions_pdf.label.notna()
    ]
    accuracy = (holdout_pdf.predicted == holdout_pdf.label).mean()
    assert predictions_pdf.review_id.is_unique
    assert accuracy >= 0.80
    assert warehouse.latest().read(
        "sentiment_quality"
    ).first().accuracy == pytest.approx(accuracy)

    # These reviews are synthetic. The long one has its sentiment words at the very end.
    positive = "The score was wonderful and the plot a delight."
    texts = [
        positive,
        positive.upper(),
        "." * 20_000 + " Clumsy, grating and lifeless.",
        "🎬",
        None,
    ]
    rows = [(str(i), text, "Unknown") for i, text in enumerate(texts)]
    reviews = make_df(
        spark, "review_id string, review_text string, sentiment string", rows
    )
    labelled = jobs.run_sentiment(warehouse, reviews, retrain=False)
    predicted = [
        label for _, label in collect_sorted_tuples(labelled, "review_id", "predicted")
    ]
    assert predicted[:3] == ["positive", "positive", "negative"]
    assert len(predicted) == 4 and all(predicted)


def test_recommendations_match_brute_force_scoring(spark, warehouse):
    rng, today = random.Random(3), date(2025, 1, 1)
    genre = {f"m{n:02}": rng.choice("abc") for n in range(40)} | {"solo": "d"}
    titles = list(genre)
    train = [
        (f"u{rng.randrange(25)}", rng.choice(titles[: 3 + n % 30])) for n in range(200)
    ]
    train += [("glutton", title) for title in titles[:37]] + [
        ("completist", t) for t in titles
    ]
    holdout = {(f"u{rng.randrange(30)}", rng.choice(titles)) for _ in range(150)}
    rows = [(*pair, today - timedelta(1)) for pair in train] + [
        (*pair, today) for pair in holdout
    ]
    rows += [
        (None, "m00", today - timedelta(1)),
        ("u1", "lost", today),
        ("undated", "m00", None),
    ]
    movies = make_df(
        spark, GENRES_SCHEMA, [*genre.items(), *genre.items(), (None, "a")]
    )
    recs = jobs.run_recommendations(
        warehouse, make_df(spark, PLAYS_SCHEMA, rows), movies, today
    )

    viewer_counts = Counter(title for _, title in set(train))
    popularity = {
        title: viewer_counts[title] + recommendations.PRIOR_VIEWERS for title in titles
    }
    genre_totals = {
        g: sum(popularity[t] for t in titles if genre[t] == g) for g in "abcd"
    }
    prior = recommendations.PRIOR_SESSIONS
    expected, baseline = [], set()
    for user in {user for user, _ in train}:
        history = [title for user_id, title in train if user_id == user]
        genre_counts = Counter(genre[title] for title in history)
        weight = {
            title: genre_counts[genre[title]]
            * (popularity[title] / genre_totals[genre[title]])
            + prior * (popularity[title] / sum(popularity.values()))
            for title in set(titles) - set(history)
        }
        top_titles = sorted(weight, key=lambda title: (-weight[title], title))[:10]
        normalizer = len(history) + prior
        expected += [
            (user, n, title, weight[title] / normalizer)
            for n, title in enumerate(top_titles, 1)
        ]
        popular_titles = sorted(weight, key=lambda title: (-popularity[title], title))[
            :10
        ]
        baseline |= {(user, title) for title in popular_titles}

    assert_same_rows(collect_tuples(recs), expected)
    hits = len({(user, title) for user, _, title, _ in expected} & holdout), len(
        baseline & holdout
    )
    assert collect_tuples(warehouse.latest().read("recommender_quality")) == [hits]


def test_recommendation_partition_size_stays_bounded(spark, warehouse, monkeypatch):
    monkeypatch.setattr(recommendations, "VIEWINGS_PER_TASK", 50, raising=False)
    today = date(2025, 1, 1)
    movies = make_df(spark, GENRES_SCHEMA, [(f"m{n:02}", "a") for n in range(20)])
    rows = [(f"u{n}", f"m{n % 20:02}", today - timedelta(1)) for n in range(1200)]
    rows += [
        ("u1", "m00", today),
        ("u1", "m00", today),
        ("u1", "m19", today),
        (None, "m00", today),
    ]
    sessions = make_df(spark, PLAYS_SCHEMA, rows)
    model = recommendations.train(warehouse, sessions, movies, today)
    recs = recommendations.recommend(model)

    partition_users = collect_tuples(recs, spark_partition_id(), "user_id")
    assert len(partition_users) == 1200 * recommendations.COUNT
    assert (
        max(Counter(partition_id for partition_id, _ in set(partition_users)).values())
        <= 100
    )
    assert collect_tuples(recommendations.count_hits(model, recs, sessions, today)) == [
        (1, 1)
    ]


def test_recommendations_beat_popularity_baseline(warehouse, sample):
    tables = sample(WATCH_HISTORY, "sf0.1"), sample(MOVIES, "sf0.1")
    jobs.run_recommendations(warehouse, *tables, queries.RECOMMEND_FROM)
    metrics = warehouse.latest().read("recommender_quality").first()
    assert metrics.model_hits > metrics.baseline_hits > 0


def test_forecast_reproduces_weekly_seasonality_without_lookahead(spark):
    monday = date(2025, 12, 1)
    days = [monday + timedelta(offset) for offset in range(-70, 0)]
    rows = [("steady", day, 3000 if day.weekday() > 4 else 1000) for day in days]
    rows += [
        ("steady", monday, 5),
        ("bygone", date(2019, 1, 1), 9),
        ("newborn", monday, 9),
    ]
    demand = make_df(
        spark, "genre_primary string, watch_date date, sessions bigint", rows
    )
    result = (
        forecast.forecast_demand(demand, monday, days=7)
        .toPandas()
        .sort_values("watch_date")
    )
    inactive, steady = (group for _, group in result.groupby("genre_primary"))
    assert list(steady.forecast_sessions) == pytest.approx(
        [1000] * 5 + [3000] * 2, rel=1e-3
    )
    assert list(steady.actual_sessions) == [5] + [0] * 6
    assert list(steady.baseline_sessions) == pytest.approx([11_000 / 7] * 7)
    assert list(inactive.forecast_sessions) == pytest.approx([0] * 7)


def test_forecast_beats_trailing_mean_baseline(warehouse, sample):
    tables = sample(WATCH_HISTORY, "sf0.1"), sample(MOVIES, "sf0.1")
    result = jobs.run_forecast(warehouse, *tables, queries.FORECAST_FROM).toPandas()
    assert set(result.groupby("genre_primary").size()) == {28}
    errors = result[["forecast_sessions", "baseline_sessions"]].sub(
        result.actual_sessions, axis=0
    )
    forecast_error, baseline_error = errors.abs().sum()
    assert forecast_error <= 0.85 * baseline_error
    reported_ratio = warehouse.latest().read("forecast_quality").first().error_ratio
    assert reported_ratio == pytest.approx(forecast_error / baseline_error)


def test_segments_converge_with_low_within_cluster_variance(warehouse, sample):
    viewers = jobs.run_segments(
        warehouse, sample(WATCH_HISTORY), queries.LAST_DAY
    ).toPandas()
    features = viewers[list(segments.FEATURES)].astype(float)
    standardized = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = standardized.groupby(viewers.segment).mean().to_numpy()
    sq_distances = ((standardized.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(viewers)), viewers.segment]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (standardized**2).to_numpy().sum()
    sizes = collect_sorted_tuples(
        warehouse.latest().read("segment_profiles"), "segment", "viewers"
    )
    assert sizes == list(enumerate(np.bincount(viewers.segment)))


def test_segments_handle_missing_and_constant_features(spark, warehouse):
    raw = make_df(
        spark,
        WATCH_HISTORY.schema,
        [{"user_id": user} for user in ("a", "a", "b", None)],
    )
    sessions = strict.clean(WATCH_HISTORY.name, raw)
    user_a, user_b = collect_sorted_tuples(
        jobs.run_segments(warehouse, sessions, queries.LAST_DAY)
    )
    assert user_a[:-1] == ("a", pytest.approx(math.log(2)), None, None, None, None)
    assert user_a[-1] != user_b[-1]


@pytest.mark.parametrize(("is_active", "score"), [(None, 0.5), (False, 1), (True, 0)])
def test_churn_handles_missing_label_classes(
    spark, warehouse, sample, is_active, score
):
    users = sample(USERS, "sf0.001").withColumn(
        "is_active", lit(is_active).cast("boolean")
    )
    scores = jobs.run_churn(
        warehouse, users, sample(WATCH_HISTORY, "sf0.001"), queries.LAST_DAY
    )
    assert set(collect_tuples(scores, "churn_score")) == {(score,)}


@pytest.mark.parametrize(
    ("label", "tone"), [("Unknown", "neutral"), ("negative", "negative")]
)
def test_sentiment_handles_missing_label_classes(warehouse, sample, label, tone):
    reviews = sample(REVIEWS, "sf0.001").withColumn("sentiment", lit(label))
    assert set(collect_tuples(jobs.run_sentiment(warehouse, reviews), "predicted")) == {
        (tone,)
    }


def test_launch_audiences_count_distinct_viewers_in_inclusive_date_ranges(
    spark, warehouse
):
    launch = date(2024, 5, 1)
    plays = [
        ("a", -1),
        ("b", 0),
        ("b", 6),
        ("c", 13),
        ("c", 14),
        ("d", 89),
        ("e", 90),
        (None, 1),
    ]
    sessions = make_df(
        spark,
        PLAYS_SCHEMA,
        [(user, "m", launch + timedelta(day)) for user, day in plays],
    )
    movie_rows = [
        ("m", launch),
        ("m", date(2024, 6, 1)),
        ("unseen", launch),
        ("old", date(2020, 1, 1)),
    ]
    movies = make_df(spark, "movie_id string, added_to_platform date", movie_rows)
    titles = launches.launch_audiences(
        sessions, movies, launch, launch, held_out_from=launch
    )
    expected = [("m", launch, 2, 2, True, 0, 0), ("unseen", launch, 0, 0, True, 0, 0)]
    assert collect_sorted_tuples(jobs.run_launch_outlook(warehouse, titles)) == expected


def test_launch_outlook_beats_baseline_without_label_leakage(warehouse, sample):
    date_bounds = (*queries.LAUNCH_DATE_RANGE, queries.LAUNCHES_HELD_OUT_FROM)
    tables = (sample(spec, "sf0.1") for spec in (WATCH_HISTORY, MOVIES))
    titles = launches.launch_audiences(*tables, *date_bounds)
    expected = collect_tuples(
        jobs.run_launch_outlook(warehouse, titles), "movie_id", "predicted_viewers"
    )
    model_error, baseline_error = warehouse.latest().read("launch_quality").first()
    assert model_error < 0.8 * baseline_error
    relabelled_titles = titles.withColumn(
        "later_viewers", expr("if(held_out, 999, later_viewers)")
    )
    for retrain in (False, True):
        rescored = jobs.run_launch_outlook(warehouse, relabelled_titles, retrain)
        assert_same_rows(
            collect_tuples(rescored, "movie_id", "predicted_viewers"), expected
        )
