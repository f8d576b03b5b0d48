"""Counts and averages over valid ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import non_negative_fold
from cinerank.operators.pairs import dealt


def genre_user_stats(rated: DataFrame) -> DataFrame:
    """Per genre and user: ``genre_count`` joined rows and ``genre_avg`` their mean rating."""
    return (rated.groupBy("genre", "user_id")
            .agg(F.count("*").alias("genre_count"), F.avg("rating").alias("genre_avg")))


def genre_user_counts(rated: DataFrame) -> DataFrame:
    """Per genre and user: ``genre_count`` only."""
    return rated.groupBy("genre", "user_id").agg(F.count("*").alias("genre_count"))


def user_stats(valid: DataFrame) -> DataFrame:
    """Per user over all valid ratings: ``total_count`` and ``user_avg``."""
    return (valid.groupBy("user_id")
            .agg(F.count("*").alias("total_count"), F.avg("rating").alias("user_avg")))


def genre_activity(rated: DataFrame, width: int | None = None) -> DataFrame:
    """Per genre: rating volume, distinct raters, distinct movies, mean rating.

    Raters are many and movies few, so they are counted apart: ratings are summed by movie
    first, and only genres and users are dealt to tasks, ``width`` of them.
    """
    by_movie = (rated.groupBy("genre", "movie_id").agg(F.count("*").alias("_n"), F.sum("rating").alias("_sum"))
                .groupBy("genre").agg(F.sum("_n").alias("ratings"), F.count("*").alias("movies"), F.sum("_sum").alias("_sum")))
    users = rated.select("genre", "user_id")
    raters = (dealt(users, width, "genre", "user_id") if width else users).distinct().groupBy("genre").agg(F.count("*").alias("raters"))
    return (by_movie.join(raters, "genre")
            .select("genre", "ratings", "raters", "movies", (F.col("_sum") / F.col("ratings")).alias("avg_rating")))


def approx_genre_raters(rated: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per genre, a HyperLogLog++ estimate of distinct raters.

    Each task keeps a fixed-size sketch per genre and the sketches merge after
    the shuffle, so the cost does not grow with the number of raters.  With a
    relative standard deviation of 1%, 5% is five standard deviations.
    """
    return (rated.groupBy("genre")
            .agg(F.approx_count_distinct("user_id", rsd=relative_sd).cast("double").alias("raters")))


def user_histories(valid: DataFrame) -> DataFrame:
    """Each user's ``(movie_id, rating)`` rows as one list sorted by movie, then rating."""
    return (valid.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("items")))


def current_ratings(valid: DataFrame) -> DataFrame:
    """One row per user and movie: the latest ts wins, the higher rating on equal ts.

    ``max`` over a struct compares field by field and combines map-side, so
    repeated rows of one key collapse before the shuffle.
    """
    latest = F.max(F.struct("ts", "rating")).alias("latest")
    return (valid.groupBy("user_id", "movie_id").agg(latest)
            .select("user_id", "movie_id", F.col("latest.rating").alias("rating"),
                    F.col("latest.ts").alias("ts")))


def repeated_ratings(valid: DataFrame) -> DataFrame:
    """User and movie combinations rated more than once, with span and latest rating."""
    return (valid.groupBy("user_id", "movie_id")
            .agg(F.count("*").alias("n_rows"),
                 F.count_distinct("rating").alias("distinct_ratings"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.max(F.struct("ts", "rating"))["rating"].alias("latest_rating"))
            .filter(F.col("n_rows") >= 2))


def orphan_ratings(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id missing from the catalogue: its valid ratings and distinct raters."""
    return (valid.select("movie_id", "user_id")
            .join(movies.select("movie_id"), "movie_id", "left_anti")
            .groupBy("movie_id")
            .agg(F.count("*").alias("ratings"), F.count_distinct("user_id").alias("raters")))


def rating_folds(valid: DataFrame, folds: int = 10) -> DataFrame:
    """Per timestamp fold: valid ratings in it and distinct users."""
    return (valid.withColumn("fold", non_negative_fold(F.col("ts"), folds))
            .groupBy("fold")
            .agg(F.count("*").alias("ratings"), F.count_distinct("user_id").alias("users")))


def ratings_total(valid: DataFrame) -> DataFrame:
    return valid.agg(F.count("*").alias("ratings"))
