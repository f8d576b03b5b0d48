"""Earlier means, trending periods, shared audiences and movies liked together."""

from __future__ import annotations

import datetime

import pytest

from cinerank.operators import history
from cinerank.operators.audience import also_liked_rules, genre_audience_overlap
from cinerank.plans import history as plans
from cinerank.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.conftest import assert_same, plan_of, rows_of

NAMES = ["rating_against_history", "trending_periods", "genre_audience_overlap", "also_liked_rules"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_dirty_tables(spark, odd, name):
    assert_same(getattr(plans, name)(spark, odd), odd, getattr(plans, name.upper() + "_SQL"))


def test_slots_of_time_carry_totals_over(spark):
    rated = spark.createDataFrame([(u, m, float(1 + (u * m) % 9) / 2, ts) for u in range(6) for m in range(4)
                                   for ts in (-1, 0, 7, u * 40, 900 - m * u)], RATINGS_SCHEMA)
    whole, cut = (rows_of(history.earlier_totals(rated, "movie_id", "movie", slot_bits=bits)) for bits in (40, 3))
    assert cut == whole and max(r[4] for r in cut) > 20


def test_later_ratings_change_no_earlier_row(spark):
    rows = [(1, 5, 4.0, 10), (1, 5, 4.0, 10), (2, 5, 2.0, 11), (1, 6, 1.0, 12)]
    before = rows_of(history.rating_against_history(spark.createDataFrame(rows, RATINGS_SCHEMA)))
    after = rows_of(history.rating_against_history(spark.createDataFrame([*rows, (1, 5, 5.0, 13)], RATINGS_SCHEMA)))
    assert before == [(1, 5, 4.0, 10, 0, None, 0, None)] * 2 + [(1, 6, 1.0, 12, 0, None, 2, 4.0), (2, 5, 2.0, 11, 2, 4.0, 0, None)]
    assert [r for r in after if r[3] < 13] == before


def test_periods_run_from_monday_to_sunday(spark):
    week = 7 * 86400
    busy = [(u, 1, 5.0, 4 * 86400 + week * w + u) for w in (0, 1) for u in range(12)]  # 5 January 1970 was a Monday
    quiet = [(90 + w, 1, 1.0, 4 * 86400 + week * w - 1) for w in (0, 5, 7, 9, 11, 13)]
    got = rows_of(history.trending_periods(spark.createDataFrame(busy + quiet, RATINGS_SCHEMA), spark.createDataFrame([], MOVIES_SCHEMA)))
    assert got == [(1, None, datetime.date(1970, 1, 5), datetime.date(1970, 1, 18), 24, 5.0, 1.0)]


def test_genres_without_shared_raters_are_listed(spark):
    rated = spark.createDataFrame([("a", 1), ("b", 1), ("a", 2), ("c", 3), ("a", 1)], "genre string, user_id long")
    assert rows_of(genre_audience_overlap(rated)) == [("a", "b", 2, 1, 1, 0.5), ("a", "c", 2, 1, 0, 0.0), ("b", "c", 1, 1, 0, 0.0)]


def test_a_set_of_three_gives_three_rules_for_it(spark):
    liked = [(u, m, 4.0, u) for u in range(5) for m in (1, 2, 3)] + [(u, 1, 5.0, u) for u in range(5, 10)]
    dirty = [(0, 1, 4.5, 9), (0, 1, 1.0, 10), (5, 2, 3.5, 5), (11, 9, 5.0, 1)]  # a repeat, a low rating, a lone fan
    valid = spark.createDataFrame(liked + dirty, RATINGS_SCHEMA)
    found = also_liked_rules(valid, lambda df: df.checkpoint()).collect()
    rules = {(*r.liked, r.also_liked): (r.fans, r.confidence, r.lift) for r in found}
    assert len(rules) == 9
    assert rules[1, 2] == (5, 0.5, 0.5 * 11 / 5) and rules[2, 3, 1] == (5, 1.0, 11 / 10)
    assert not also_liked_rules(valid, lambda df: df.checkpoint(), least_fans=6).collect()


def test_long_histories_are_cut(spark):
    rated = spark.createDataFrame([(u % 3, m, float(u + m), u * m % 50) for u in range(12) for m in range(5)], RATINGS_SCHEMA)
    for key in ("movie_id", "user_id"):
        whole = rows_of(history.earlier_totals(rated, key, "all"))
        assert rows_of(history.earlier_totals(rated, key, "all", slot_bits=2, longest=12, width=20)) == whole


def test_means_by_user_do_not_repeat_those_by_movie(spark):
    rated = spark.createDataFrame([(1, 5, 4.0, 10)], RATINGS_SCHEMA)
    sums = plan_of(history.rating_against_history(rated)).count("sum(rating")
    alone = plan_of(history.earlier_totals(rated, "movie_id", "movie")).count("sum(rating")
    assert sums == 2 * alone
