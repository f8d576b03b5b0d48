"""Every query with a SQL statement of its result, compared with DuckDB over the same tables.

The dirty copy of the tables (nulls, repeated rows, repeated keys) is the main
input; the heaviest query runs on the smallest scale.
"""

from __future__ import annotations

import pytest

from cinerank.plans import leaderboards
from cinerank.streaming import genre_stats
from tests.conftest import assert_same


@pytest.mark.parametrize("name,job,sql", [
    ("genre_user_stats", genre_stats.stream_genre_user_stats, leaderboards.GENRE_USER_STATS_SQL),
    ("top_raters", genre_stats.stream_top_raters, leaderboards.TOP_RATERS_SQL),
])
def test_stream_over_whole_table_matches_batch_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_approx_genre_raters_within_five_percent(spark, odd):
    exact = {r.genre: r.raters for r in leaderboards.genre_activity(spark, odd).collect()}
    approx = {r.genre: r.raters for r in leaderboards.approx_genre_raters(spark, odd).collect()}
    assert set(approx) == set(exact)
    for genre, n in exact.items():
        assert abs(approx[genre] - n) <= 0.05 * n, (genre, approx[genre], n)
