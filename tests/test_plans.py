"""Physical plans: bounded top-k, no Python in the hot path, no Cartesian products."""

from __future__ import annotations

import math
import re

import pytest
from cinerank.operators import similarity as SM
from cinerank.plans import leaderboards
from cinerank.sources.tables import read_ratings, valid_ratings


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_top_k_is_a_bounded_window(spark, sf0001, capsys):
    text = plan_text(leaderboards.top_raters(spark, sf0001), capsys)
    assert "WindowGroupLimit" in text


def test_filters_reach_the_scan(spark, sf0001, capsys):
    text = plan_text(leaderboards.user_stats(spark, sf0001), capsys)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(rating), IsNotNull(ts)]" in text
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,ts:bigint>" in text


@pytest.mark.parametrize("query", [
    leaderboards.top_raters_total, leaderboards.genre_activity,
    
    
])
def test_no_python_or_cartesian(spark, sf0001, capsys, query):
    text = plan_text(query(spark, sf0001), capsys)
    for marker in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert marker not in text


def test_pairs_are_summed_in_as_many_tasks_as_they_need(spark, sf0001):
    sims = SM.item_cosine(valid_ratings(read_ratings(spark, sf0001)), width=13)
    assert sims.rdd.getNumPartitions() == 13


@pytest.mark.parametrize("query", [SM.item_cosine, SM.pair_support_counts])
def test_pairs_are_not_shuffled(spark, sf0001, capsys, query):
    text = plan_text(query(valid_ratings(read_ratings(spark, sf0001)), width=13), capsys)
    assert "direct_shuffle_partition_id(block#" in text and "hashpartitioning(movie_a#" not in text
    assert "hashpartitioning(block#" not in text


def test_similarity_lists_are_built_in_as_many_tasks_as_they_need(spark, sf0001):
    sims = SM.item_cosine(valid_ratings(read_ratings(spark, sf0001)))
    assert SM.similarity_lists(sims, width=13).rdd.getNumPartitions() == 13
