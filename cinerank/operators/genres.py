"""The movie-genre bridge and the join of ratings to genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions import blank_trim

# Genre marker the catalogue uses for a movie without genres.
NO_GENRES_LABEL = "(no genres listed)"


def genre_pieces(genres: Column) -> Column:
    """The pipe-separated genre list as an array of blank-trimmed labels.

    Every piece counts: repeats stay, a trailing pipe gives an empty label, and
    case is kept.  A null list gives null (no labels).
    """
    return F.transform(F.split(genres, r"[|]", -1), lambda piece: blank_trim(piece))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre label: ``movie_id, genre``."""
    return movies.select("movie_id", F.explode(genre_pieces(F.col("genres"))).alias("genre"))


def rated_genres(valid_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Pair every valid rating with each genre of its movie: ``genre, user_id, movie_id, rating``.

    Ratings of movies missing from the catalogue drop out.  The catalogue side is
    small next to the ratings; the adaptive planner broadcasts it when its real
    size allows and otherwise sort-merges, splitting the partition of a popular
    movie across tasks.
    """
    bridge = movie_genres(movies)
    return (valid_ratings.select("user_id", "movie_id", "rating")
            .join(bridge, "movie_id")
            .select("genre", "user_id", "movie_id", "rating"))


def movies_without_genres(movies: DataFrame) -> DataFrame:
    """Catalogue rows with no usable genre: a null list, or only empty or "no genres" labels."""
    usable = F.exists(genre_pieces(F.col("genres")),
                      lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRES_LABEL)))
    return movies.filter(F.col("genres").isNull() | ~usable).select("movie_id", "title", "genres")


def genre_label_variants(movies: DataFrame) -> DataFrame:
    """Genre labels that differ only in letter case, with the movies carrying each label."""
    labels = (movie_genres(movies)
              .groupBy("genre").agg(F.count_distinct("movie_id").alias("movies"))
              .withColumn("genre_key", F.lower("genre")))
    keys = (labels.groupBy("genre_key").agg(F.count("*").alias("spellings"))
            .filter(F.col("spellings") >= 2).select("genre_key"))
    return labels.join(keys, "genre_key", "left_semi").select("genre_key", "genre", "movies")
