"""Scalar expressions and genre splitting."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinerank.functions import non_negative_fold, rank_line, round_one_decimal
from cinerank.operators.genres import movie_genres, movies_without_genres
from cinerank.sources.tables import MOVIES_SCHEMA


def test_rounding_follows_the_binary_value(spark):
    cases = [3.15, 3.25, 3.45, 3.75, 4.05, 2.35, -0.05, 1234.55, 10.0 / 3.0]
    df = spark.createDataFrame([(x,) for x in cases], "x double")
    got = [r.r for r in df.select(round_one_decimal(F.col("x")).alias("r")).collect()]
    assert got == [round(x, 1) for x in cases]


def test_fold_wraps_negative_timestamps(spark):
    df = spark.createDataFrame([(-1,), (0,), (19,), (-10,)], "ts bigint")
    assert [r.f for r in df.select(non_negative_fold(F.col("ts")).alias("f")).collect()] == [9, 0, 9, 0]


def test_rank_line(spark):
    df = spark.createDataFrame([(3, "Café Nuit (1999)"), (12, None), (1, "  Two  Blanks ")], "r int, t string")
    got = [r.line for r in df.select(rank_line(F.col("r"), F.col("t")).alias("line")).collect()]
    assert got == [" 3: Caf Nuit (1999)", "12: ", " 1:   Two  Blanks "]


def test_genre_pieces(spark):
    movies = spark.createDataFrame([
        (1, "a", "Drama|Drama"), (2, "b", "Drama|"), (3, "c", "Action | Drama"), (4, "d", None),
        (5, "e", "\tdrama\t|(no genres listed)"), (6, "f", ""),
    ], MOVIES_SCHEMA)
    got = sorted((r.movie_id, r.genre) for r in movie_genres(movies).collect())
    assert got == [(1, "Drama"), (1, "Drama"), (2, ""), (2, "Drama"), (3, "Action"), (3, "Drama"),
                   (5, "(no genres listed)"), (5, "drama"), (6, "")]


def test_movies_without_genres(spark):
    movies = spark.createDataFrame([
        (1, "a", "Drama|"), (2, "b", "|"), (3, "c", None), (4, "d", " (no genres listed) "),
        (5, "e", "(no genres listed)|Horror"), (6, "f", ""),
    ], MOVIES_SCHEMA)
    assert sorted(r.movie_id for r in movies_without_genres(movies).collect()) == [2, 3, 4, 6]
