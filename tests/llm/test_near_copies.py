"""Near copies against comparing every pair of texts."""

from __future__ import annotations

from math import comb

import numpy as np
import pytest

from cinerank.llm import near_copies
from cinerank.llm.near_copies import COMPARED, least_equal, likely_pairs, near_copy_groups
from tests.llm.test_jaccard import edited_copies, shingles, smallest_reachable


@pytest.mark.parametrize("block", [3, 500])
def test_matches_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)  # also with groups larger than a block
    texts = edited_copies()
    docs = documents(texts)
    got = {r.doc_id: tuple(r)[1:] for r in near_copy_groups(docs.union(docs.limit(4))).collect()}
    sets = [shingles(t) for t in texts]
    assert got == {i: (len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, smallest_reachable(sets, 85)))}


def test_rows_without_id_and_no_documents(spark, documents):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (7, "A  b")], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_copy_groups(docs).collect()), key=repr)
    assert got == [(4, 1, 4, True), (4, 1, 4, True), (7, 1, 4, False), (None, 1, None, False)]
    assert near_copy_groups(documents(["a"]).limit(0)).collect() == []


def test_pairs_at_the_threshold_stay():
    for compared in (32, 128):
        equal = least_equal(compared, 85)
        lost = sum(comb(compared, i) * 0.85**i * 0.15 ** (compared - i) for i in range(equal))
        assert 0 < lost < 1e-5 and equal > 0.4 * compared
    rng = np.random.default_rng(1)
    left = rng.integers(0, 2**32, (4000, COMPARED), dtype=np.uint32)
    right = np.where(rng.random(left.shape) < np.repeat([[0.85], [0.4]], 2000, axis=0), left, 0)
    rows = np.arange(4000)
    assert likely_pairs(left, right, rows, rows, 85).tolist() == list(range(2000))
