"""Both vector searches against scoring every vector."""

from __future__ import annotations

import numpy as np
import pytest

from cinerank.llm.exact_search import exact_neighbours
from cinerank.llm.hash_search import similar_vectors
from cinerank.llm.tables import EMBEDDINGS_SCHEMA


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(1200)]
    for i in (50, 100, *range(601, 900)):
        rows[i] = (i, rows[50][1])  # one vector fills a quarter of the table
    odd = [None, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [0.0] * 16, [1.0], []]
    rows += [(1200 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], EMBEDDINGS_SCHEMA)
    full = {i: np.pad(np.array(v, np.float32).astype(float), (0, 16 - len(v))) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all()}
    return table.selectExpr("*", "1 AS query_id", "2 AS v", "3 AS score"), full


def by_query(found):
    rows = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        rows.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(rows[r.query_id])
    return rows


def nearest(query, score):
    return sorted(((i, s) for i, s in score.items() if i != query), key=lambda x: (-x[1], x[0]))[:5]


def test_exact_search(vectors):
    table, full = vectors
    codes = {i: np.floor(256 * v) for i, v in full.items()}
    wanted = {q: nearest(q, {i: int(v @ codes[q]) for i, v in codes.items()}) for q in codes if q % 50 == 0}
    assert by_query(exact_neighbours(table)) == wanted


def test_hash_search_recall(vectors):
    table, full = vectors
    units = {i: v / np.linalg.norm(v) for i, v in full.items() if v.any()}
    found, hits, all_ = by_query(similar_vectors(table)), 0, 0
    assert set(found) == {q for q in units if q % 50 == 0}
    for q, rows in found.items():
        assert all(score == pytest.approx(float(units[i] @ units[q]), abs=1e-12) for i, score in rows)
        wanted = nearest(q, {i: round(float(v @ units[q]), 12) for i, v in units.items()})
        hits, all_ = hits + len({i for i, _ in rows} & {i for i, _ in wanted}), all_ + len(wanted)
    assert hits >= 0.9 * all_
    assert [i for i, _ in found[50]] == [100, 601, 602, 603, 604]


@pytest.mark.parametrize("search", [exact_neighbours, similar_vectors])
def test_few_or_no_vectors(vectors, search):
    table, _ = vectors
    assert search(table.limit(0)).collect() == []
    assert {r.query_id for r in search(table.filter("vec_id IN (0, 1, 2)")).collect()} == {0}


@pytest.mark.parametrize("search", [exact_neighbours, similar_vectors])
def test_rows_given_twice_change_nothing(vectors, search):
    table, _ = vectors
    assert by_query(search(table.union(table.filter("vec_id % 50 < 3")))) == by_query(search(table))
