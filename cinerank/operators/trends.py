"""How the catalogue's ratings are spread, and how leaderboards and genres move over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.genres import genre_pieces
from cinerank.operators.leaderboards import LEADERS
from cinerank.operators.pairs import dealt
from cinerank.operators.topk import top_k_per_group

MOVIES_BITS = 16  # movies whose ids agree but for so many bits are numbered together


def movie_popularity(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, title, ratings, raters, avg_rating, genre_ranks`` for every catalogue movie.

    ``genre_ranks`` holds the movie's place by number of ratings in each of its
    genres, unrated movies included.  Places are counted by groups of movies with equally
    many ratings first, and movies are numbered within their group only.
    """
    per_movie = valid.groupBy("movie_id").agg(
        F.count("*").alias("ratings"), F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("avg_rating"))
    rated = (movies.join(per_movie, "movie_id", "left")
             .fillna(0, ["ratings", "raters"]))
    listed = rated.select("movie_id", "ratings", F.shiftright("movie_id", MOVIES_BITS).alias("_ids"),
                          F.explode(F.array_distinct(genre_pieces(F.col("genres")))).alias("genre"))
    group = ["genre", "ratings", "_ids"]
    better = Window.partitionBy("genre").orderBy(F.desc("ratings"), F.asc("_ids")).rowsBetween(Window.unboundedPreceding, -1)
    starts = (listed.groupBy(*group).agg(F.count("*").alias("_n"))
              .select(*group, F.coalesce(F.sum("_n").over(better), F.lit(0)).alias("_start")))
    place = (F.col("_start") + F.row_number().over(Window.partitionBy(*group).orderBy("movie_id"))).cast("int")
    ranks = (listed.join(starts, group).select("movie_id", F.struct("genre", place.alias("rank")).alias("_place"))
             .groupBy("movie_id").agg(F.array_sort(F.collect_list("_place")).alias("genre_ranks")))
    empty = F.array().cast("array<struct<genre:string,rank:int>>")
    return (rated.join(ranks, "movie_id", "left")
            .select("movie_id", "title", "ratings", "raters", "avg_rating",
                    F.coalesce("genre_ranks", empty).alias("genre_ranks")))


def genre_rating_trend(valid: DataFrame, bridge: DataFrame) -> DataFrame:
    """``genre, year, ratings, avg_rating`` by calendar year in UTC, given ``movie_id, genre`` rows."""
    day = F.floor(F.col("ts") / 86400).cast("int")
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), day))
    return (valid.select("movie_id", "rating", year.alias("year")).join(bridge, "movie_id")
            .groupBy("genre", "year").agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")))


def leader_counts(old: DataFrame, added: DataFrame, bridge: DataFrame, width: int | None = None) -> DataFrame:
    """``genre, user_id, old_count, new_count``: ratings per genre before and after ``added`` rows.

    With a ``width`` the rows are dealt to that many tasks before they are counted.
    """
    rows = (old.select("user_id", "movie_id", F.lit(1).alias("_old"))
            .unionByName(added.select("user_id", "movie_id", F.lit(0).alias("_old"))))
    rated = rows.join(bridge, "movie_id").select("genre", "user_id", "_old")
    return ((dealt(rated, width, "genre", "user_id") if width else rated).groupBy("genre", "user_id")
            .agg(F.sum("_old").alias("old_count"), F.count("*").alias("new_count")))


def leaderboard_changes(counts: DataFrame, k: int = LEADERS) -> DataFrame:
    """Users among a genre's k most active before or after, with both ranks and counts.

    Only users with one of a genre's highest counts are sorted: those that fewer than k users exceed.
    """
    def top(when: str) -> DataFrame:
        count = f"{when}_count"
        active = counts.filter(F.col(count) > 0)
        above = F.sum("_users").over(Window.partitionBy("genre").orderBy(F.desc(count)).rowsBetween(Window.unboundedPreceding, -1))
        high = (active.groupBy("genre", count).agg(F.count("*").alias("_users")).withColumn("_above", above)
                .filter(F.coalesce("_above", F.lit(0)) < k).select("genre", count))
        ranked = top_k_per_group(active.join(F.broadcast(high), ["genre", count]), ["genre"],
                                 [F.desc(count), F.asc("user_id")], k, f"{when}_rank")
        return ranked.select("genre", "user_id", f"{when}_rank", "old_count", "new_count")

    keys = ["genre", "user_id", "old_count", "new_count"]
    return (top("old").join(top("new"), keys, "full")
            .select("genre", "user_id", "old_rank", "new_rank", "old_count", "new_count"))
