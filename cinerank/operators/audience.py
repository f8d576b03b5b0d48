"""What the raters of genres and of movies have in common."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def genre_audience_overlap(rated: DataFrame) -> DataFrame:
    """``genre_a, genre_b, raters_a, raters_b, shared_raters, overlap`` for all pairs of genres, given ``genre, user_id`` rows.

    Users with the same set of genres are counted together before any pair is formed, so
    the pairs grow with the number of different sets and not with the number of users.
    """
    sets = (rated.groupBy("user_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
            .groupBy("genres").agg(F.count("*").alias("users")))
    # A genre paired with itself counts its own raters.
    pairs = (sets.select("genres", "users", F.explode("genres").alias("genre_a"))
             .select("genre_a", "users", F.explode(F.filter("genres", lambda g: g >= F.col("genre_a"))).alias("genre_b"))
             .groupBy("genre_a", "genre_b").agg(F.sum("users").alias("users")))
    everyone = (pairs.filter("genre_a = genre_b").agg(F.array_sort(F.collect_list(F.struct(F.col("genre_a").alias("genre"), "users"))).alias("all"))
                .select(F.explode("all").alias("a"), "all")
                .select("a", F.explode(F.filter("all", lambda b: b["genre"] > F.col("a.genre"))).alias("b"))
                .select(F.col("a.genre").alias("genre_a"), F.col("b.genre").alias("genre_b"),
                        F.col("a.users").alias("raters_a"), F.col("b.users").alias("raters_b")))
    shared = F.coalesce("users", F.lit(0))
    return (everyone.join(pairs, ["genre_a", "genre_b"], "left")
            .select("genre_a", "genre_b", "raters_a", "raters_b", shared.alias("shared_raters"),
                    (shared / (F.col("raters_a") + F.col("raters_b") - shared)).alias("overlap")))


def also_liked_rules(valid: DataFrame, stage: Callable[[DataFrame], DataFrame], least_rating: float = 4.0,
                     least_fans: int = 5, users_per_fan: int = 1000) -> DataFrame:
    """``liked, also_liked, fans, confidence, lift``: which movie goes with a set of liked movies.

    A set of movies counts if ``least_fans`` users like all of it, and at least one in
    ``users_per_fan`` of those who like anything.  ``stage`` writes a table out and reads it
    back: the liked movies are counted before they are searched, and the sets found are used
    three times.
    """
    likes = stage(valid.filter(F.col("rating") >= least_rating).groupBy("user_id")
                  .agg(F.collect_set("movie_id").alias("items")).select("items"))
    users = likes.count()
    least = max(least_fans, -(-users // users_per_fan))
    # Half a user less than the least, so that rounding a share of all users can't drop a set.
    growth = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(users, 1)))
    sets = stage(growth.fit(likes).freqItemsets.filter(F.col("freq") >= least)
                 .select(F.array_sort("items").alias("movies"), F.col("freq").alias("fans")))
    rules = (sets.filter(F.size("movies") > 1).select("movies", "fans", F.explode("movies").alias("also_liked"))
             .select(F.array_remove("movies", F.col("also_liked")).alias("liked"), "also_liked", "fans"))
    of_liked = sets.select(F.col("movies").alias("liked"), F.col("fans").alias("liked_fans"))
    of_movie = sets.filter(F.size("movies") == 1).select(F.col("movies")[0].alias("also_liked"), F.col("fans").alias("movie_fans"))
    confidence = F.col("fans") / F.col("liked_fans")
    return (rules.join(of_liked, "liked").join(of_movie, "also_liked")
            .select("liked", "also_liked", "fans", confidence.alias("confidence"),
                    (confidence * users / F.col("movie_fans")).alias("lift")))
