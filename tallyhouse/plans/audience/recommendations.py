"""Recommend popular titles from each viewer's preferred genres.

The probability that a viewer watches a title is the genre's share of their history times the
title's share of the genre's audience. Each history is smoothed with a few pseudo-sessions from the
average viewer, so sparse histories shrink towards overall popularity.

Titles within a genre rank the same for all viewers, so a viewer's best unseen titles must be near
the top of a genre they have watched or of the whole catalogue. Only those candidates are scored,
which gives the same result as scoring every viewer-title pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from tallyhouse.functions.text import fold
from tallyhouse.operators.combining import lookup_join, union_all
from tallyhouse.operators.numbering import assign_sequence_ids
from tallyhouse.operators.sizing import estimate_num_partitions
from tallyhouse.plans.audience.forecast import title_genres
from tallyhouse.sources.warehouse import Snapshot, Warehouse

VIEWINGS = "recommender_viewings"
TITLES = "recommender_titles"

COUNT = 10
PRIOR_SESSIONS = 2.0

# Pseudocount added to every title's audience so that unwatched titles have a nonzero probability.
PRIOR_VIEWERS = 0.5

# Target number of viewings per ranking task, so the partition count scales with the history.
VIEWINGS_PER_TASK = 150_000

# Sentinel for the overall ranking. Genre names are lowercase, so it cannot collide with one.
_OVERALL = "ALL"


def train(
    warehouse: Warehouse, sessions: DataFrame, movies: DataFrame, before: date
) -> Snapshot:
    """Train on the sessions before a cutoff date and publish the model as two tables.

    ``VIEWINGS`` holds play counts per user and catalogue title. ``TITLES`` holds each title's
    audience share and rank, both overall and within its genre.
    """
    catalogue = title_genres(movies).select(
        "movie_id", fold(col("genre_primary")).alias("genre")
    )
    play_counts = (
        sessions.groupBy("user_id", "movie_id")
        .agg(count_if(col("watch_date") < before).alias("plays"))
        .filter((col("plays") > 0) & col("user_id").isNotNull())
    )
    load = warehouse.begin()
    load.write(VIEWINGS, lookup_join(play_counts, catalogue, "movie_id", "inner"))

    viewer_counts = (
        load.read(VIEWINGS).groupBy("movie_id").agg(count("*").alias("viewers"))
    )
    audience = (zeroifnull("viewers") + PRIOR_VIEWERS).alias("audience")
    titles = catalogue.join(viewer_counts, "movie_id", "left").select(
        "movie_id", "genre", audience
    )
    titles = assign_sequence_ids(titles, [desc("audience"), "movie_id"], "rank")
    genre_window = Window.partitionBy("genre")
    popularity_cols = {
        "share": col("audience") / titles.agg(F.sum("audience")).scalar(),
        "share_in_genre": col("audience") / F.sum("audience").over(genre_window),
        "rank_in_genre": row_number().over(genre_window.orderBy("rank")).cast("bigint"),
    }
    load.write(TITLES, titles.withColumns(popularity_cols))
    return load.publish()


def recommend(model: Snapshot, top_k: int = COUNT) -> DataFrame:
    """Return each viewer's top unseen titles by ``position``, with the probability as ``score``.

    Each viewer has at most a few intermediate rows per title, regardless of their session count.
    """
    viewings = model.read(VIEWINGS)
    titles = model.read(TITLES)
    num_partitions = estimate_num_partitions(viewings, VIEWINGS_PER_TASK)
    seen_count = count("*").alias("seen")
    per_genre = viewings.groupBy("user_id", "genre").agg(
        F.sum("plays").alias("taste"), seen_count
    )
    overall = viewings.groupBy("user_id").agg(lit(0).alias("taste"), seen_count)

    # The top ``depth`` entries of a genre or overall ranking always include enough unseen titles,
    # so the weight at that depth is a lower bound for every recommendation.
    ranks = _rank_titles(titles)
    weight = col("taste") * col("share_in_genre") + PRIOR_SESSIONS * col("share")
    affinities = per_genre.unionByName(overall.withColumn("genre", lit(_OVERALL)))
    affinities = affinities.select(
        "user_id", "genre", "taste", (col("seen") + top_k).alias("depth")
    )
    cutoffs = lookup_join(
        affinities.withColumn("place", col("depth")), ranks, ["genre", "place"]
    )
    cutoffs = cutoffs.repartition(num_partitions, "user_id")
    thresholds = cutoffs.select(
        *affinities.columns, F.max(weight).over(_viewer_window()).alias("bar")
    )

    exploded = thresholds.withColumn("place", explode(sequence(lit(1), "depth")))
    candidates = lookup_join(exploded, ranks, ["genre", "place"], "inner").withColumn(
        "weight", weight
    )
    candidates = candidates.filter(col("weight") >= zeroifnull("bar"))
    return _top_unseen_titles(
        candidates.select("user_id", "movie_id", "weight"),
        viewings,
        top_k,
        num_partitions,
    )


def count_hits(
    model: Snapshot,
    recommended: DataFrame,
    sessions: DataFrame,
    since: date,
    top_k: int = COUNT,
) -> DataFrame:
    """Count recommendations watched on or after ``since``, as ``model_hits`` and ``baseline_hits``.

    The baseline recommends each viewer the most popular unseen titles. A title qualifies if its
    overall rank, minus the number of higher-ranked titles the viewer has seen, is within ``top_k``.
    """
    keys = ["user_id", "movie_id"]
    viewings = model.read(VIEWINGS)
    sources = {
        "seen": viewings,
        "picked": recommended,
        "watched": sessions.filter(col("watch_date") >= since).select(*keys).distinct(),
    }
    tagged = union_all(
        df.select(*keys, lit(tag).alias("fact")) for tag, df in sources.items()
    )
    ranks = model.read(TITLES).select("movie_id", "rank")
    ranked = (
        lookup_join(tagged, ranks, "movie_id", "inner")
        .repartition(estimate_num_partitions(viewings, VIEWINGS_PER_TASK), "user_id")
        .groupBy("user_id", "rank")
        .agg(*(bool_or(col("fact") == tag).alias(tag) for tag in sources))
        .filter("seen OR watched")
    )

    rank_among_unseen = col("rank") - count_if("seen").over(
        _viewer_window().orderBy("rank")
    )
    has_history = bool_or("seen").over(_viewer_window())
    in_baseline = has_history & ~col("seen") & (rank_among_unseen <= top_k)
    return (
        ranked.withColumn("offered", in_baseline)
        .filter("watched")
        .agg(
            count_if("picked").alias("model_hits"),
            count_if("offered").alias("baseline_hits"),
        )
    )


def _viewer_window() -> WindowSpec:
    return Window.partitionBy("user_id")


def _rank_titles(titles: DataFrame) -> DataFrame:
    """Return two rows per title, with its genre rank and its overall rank as ``place``."""
    genre_rank = struct("genre", col("rank_in_genre").alias("place"))
    overall_rank = struct(lit(_OVERALL).alias("genre"), col("rank").alias("place"))
    exploded_ranks = inline(array(genre_rank, overall_rank))
    return titles.select("movie_id", "share", "share_in_genre", exploded_ranks)


def _top_unseen_titles(
    candidates: DataFrame, viewings: DataFrame, top_k: int, num_partitions: int
) -> DataFrame:
    history = viewings.select("user_id", "movie_id", "plays")
    position = row_number().over(_viewer_window().orderBy(desc("weight"), "movie_id"))
    return (
        candidates.unionByName(history, allowMissingColumns=True)
        .repartition(num_partitions, "user_id")
        .groupBy("user_id", "movie_id")
        .agg(F.max("weight").alias("weight"), F.max("plays").alias("plays"))
        .withColumn(
            "score",
            col("weight") / (F.sum("plays").over(_viewer_window()) + PRIOR_SESSIONS),
        )
        .filter(col("plays").isNull())
        .select("user_id", position.alias("position"), "movie_id", "score")
        .filter(col("position") <= top_k)
    )
