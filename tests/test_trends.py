"""Popularity, trends, leaderboard changes, catalogue refresh and recommender evaluation."""

from __future__ import annotations

import pytest

from cinerank.operators import trends
from cinerank.operators.genres import movie_genres
from cinerank.plans import trends as plans
from cinerank.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.conftest import assert_same, plan_of, rows_of

NAMES = ["movie_popularity", "genre_rating_trend", "leaderboard_changes"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_dirty_tables(spark, odd, name):
    assert_same(getattr(plans, name)(spark, odd), odd, getattr(plans, name.upper() + "_SQL"))


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame([(1, "A", "Drama|War| Drama"), (2, "B", "War"), (3, "C", None)], MOVIES_SCHEMA)


def test_popularity_by_hand(spark, movies):
    rated = spark.createDataFrame([(7, 2, 4.0, 0), (7, 2, 5.0, 1), (8, 2, 3.0, 2), (8, 9, 1.0, 3)], RATINGS_SCHEMA)
    assert rows_of(trends.movie_popularity(rated, movies)) == [
        (1, "A", 0, 0, None, (("Drama", 1), ("War", 2))), (2, "B", 3, 2, 4.0, (("War", 1),)), (3, "C", 0, 0, None, ())]


def test_trend_takes_years_in_utc(spark, movies):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rated = spark.createDataFrame([(7, 2, 4.0, -1), (7, 2, 5.0, 0), (7, 2, 2.0, 31535999), (7, 2, 1.0, 31536000)],
                                      RATINGS_SCHEMA)
        got = rows_of(trends.genre_rating_trend(rated, movie_genres(movies)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("War", 1969, 1, 4.0), ("War", 1970, 2, 3.5), ("War", 1971, 1, 1.0)]


def test_leader_who_is_overtaken(spark):
    counts = spark.createDataFrame([("War", 1, 5, 5), ("War", 2, 4, 6), ("War", 3, 0, 1)],
                                   "genre string, user_id bigint, old_count bigint, new_count bigint")
    assert rows_of(trends.leaderboard_changes(counts, k=1)) == [("War", 1, 1, None, 5, 5), ("War", 2, None, 1, 4, 6)]


def test_leaders_among_equal_counts(spark):
    counts = spark.createDataFrame([("War", u, n, n) for u, n in ((9, 7), (5, 3), (4, 3), (3, 3), (2, 1))],
                                   "genre string, user_id bigint, old_count bigint, new_count bigint")
    assert rows_of(trends.leaderboard_changes(counts, k=2)) == [("War", 3, 2, 2, 3, 3), ("War", 9, 1, 1, 7, 7)]


def test_only_users_with_high_counts_are_sorted(spark):
    counts = spark.createDataFrame([("War", 1, 5, 5)], "genre string, user_id bigint, old_count bigint, new_count bigint")
    assert "rightHint=(strategy=broadcast)" in plan_of(trends.leaderboard_changes(counts))
