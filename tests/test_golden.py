"""A 15-rating catalogue whose ties separate every leaderboard and recommender variant."""

from __future__ import annotations

import pytest

from cinerank.operators import genres as G
from cinerank.operators import leaderboards as L
from cinerank.operators import similarity as SM
from cinerank.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, valid_ratings

MOVIES = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Beta, The (1996)", "Action"),
    (3, "Gamma (1997)", "Comedy|Drama"),
    (10, "Délta (1998)", "Drama"),
    (20, "Epsilon (1999)", "(no genres listed)"),
    (30, "Unrated (2000)", "Horror"),
]
# Movie 99 is rated but missing from the catalogue.
RATINGS = [
    (1, 1, 4.0, 100), (1, 2, 3.0, 101), (1, 3, 5.0, 102), (2, 1, 2.0, 103), (2, 2, 4.0, 104),
    (2, 10, 1.0, 105), (3, 1, 5.0, 106), (3, 3, 3.5, 107), (3, 99, 4.5, 108), (4, 2, 5.0, 109),
    (4, 3, 2.0, 110), (4, 10, 4.0, 111), (5, 20, 3.0, 112), (6, 1, 1.0, 113), (7, 2, 4.5, 114),
]
PROFILE = [(0, 1, 4.0, 200), (0, 2, 2.0, 200), (0, 3, 0.0, 200)]


@pytest.fixture(scope="module")
def frames(spark):
    movies = spark.createDataFrame(MOVIES, MOVIES_SCHEMA)
    valid = valid_ratings(spark.createDataFrame(RATINGS, RATINGS_SCHEMA))
    profiles = spark.createDataFrame(PROFILE, RATINGS_SCHEMA)
    return movies, valid, profiles


def boards(df, metric=None):
    out: dict[str, list] = {}
    for r in df.orderBy("genre", "rank").collect():
        out.setdefault(r.genre, []).append((r.user_id, r.genre_count) + ((r[metric],) if metric else ()))
    return out


def test_count_leaderboard(frames):
    movies, valid, _ = frames
    got = boards(L.top_raters(G.rated_genres(valid, movies)))
    assert got == {
        "Action": [(1, 2), (2, 2), (3, 1), (4, 1), (6, 1)],
        "Comedy": [(1, 2), (3, 2), (2, 1), (4, 1), (6, 1)],
        "Drama": [(4, 2), (1, 1), (2, 1), (3, 1)],
        "(no genres listed)": [(5, 1)],
    }


def test_total_count_leaderboard(frames):
    movies, valid, _ = frames
    got = boards(L.top_raters_total(G.rated_genres(valid, movies), valid), "total_count")
    assert got["Action"] == [(1, 2, 3), (2, 2, 3), (3, 1, 3), (4, 1, 3), (6, 1, 1)]
    assert got["Comedy"] == [(1, 2, 3), (3, 2, 3), (2, 1, 3), (4, 1, 3), (6, 1, 1)]
    assert got["Drama"] == [(4, 2, 3), (1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_genre_average_leaderboard(frames):
    movies, valid, _ = frames
    got = boards(L.top_raters_genre_avg(G.rated_genres(valid, movies)), "genre_avg")
    assert got["Action"] == [(1, 2, 3.5), (2, 2, 3.0), (3, 1, 5.0), (4, 1, 5.0), (7, 1, 4.5)]
    assert got["Comedy"] == [(1, 2, 4.5), (3, 2, 4.2), (2, 1, 2.0), (4, 1, 2.0), (6, 1, 1.0)]
    assert got["Drama"] == [(4, 2, 3.0), (1, 1, 5.0), (3, 1, 3.5), (2, 1, 1.0)]


def test_user_average_leaderboard(frames):
    movies, valid, _ = frames
    got = boards(L.top_raters_user_avg(G.rated_genres(valid, movies), valid), "user_avg")
    assert got["Action"] == [(1, 2, 4.0), (2, 2, 2.3), (7, 1, 4.5), (3, 1, 4.3), (4, 1, 3.7)]
    assert got["Comedy"] == [(3, 2, 4.3), (1, 2, 4.0), (4, 1, 3.7), (2, 1, 2.3), (6, 1, 1.0)]
    assert got["Drama"] == [(4, 2, 3.7), (3, 1, 4.3), (1, 1, 4.0), (2, 1, 2.3)]
    assert got["(no genres listed)"] == [(5, 1, 3.0)]


def sims_of(df):
    return {(r.movie_a, r.movie_b): (round(r.sim, 6), r.support) for r in df.collect()}


def test_all_pair_similarities(frames):
    _, valid, _ = frames
    got = sims_of(SM.item_cosine(valid))
    want = {(1, 2): (0.894427, 2), (1, 3): (0.959569, 2), (1, 10): (1.0, 1), (1, 99): (1.0, 1),
            (2, 3): (0.796162, 2), (2, 10): (0.909065, 2), (3, 10): (1.0, 1), (3, 99): (1.0, 1)}
    assert got == {**want, **{(b, a): v for (a, b), v in want.items()}}


def test_first_pair_similarities(frames):
    _, valid, _ = frames
    assert sims_of(SM.item_cosine_first_pair(valid)) == {
        (1, 2): (0.894427, 2), (1, 3): (1.0, 1), (2, 3): (1.0, 1)}


def recs_of(df):
    return [(r.movie_id, r.score) for r in df.orderBy("rank").collect()]
