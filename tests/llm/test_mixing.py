"""Source mixing against targets worked out one source at a time."""

from __future__ import annotations

import pytest

from cinerank.llm.mixing import mix_sources, take_mix
from cinerank.llm.tables import read_documents

WEIGHTS = (5, 2, 1)


def targets_by_hand(sizes):
    """Shares what is left by weight until no source exceeds twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    done, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in done]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            return done | share
        for s in over:
            done[s] = 2.0 * sizes[s]
            left -= done[s]


def test_targets_and_taken_words(documents):
    counts = {"a": 40, "b": 400, "c": 100, "d": 3, None: 250}
    texts = [(" ".join(["w"] * (1 + i % 9)), source) for source, n in counts.items() for i in range(n)]
    rows = mix_sources(documents([*texts, (None, "a"), ("", "b"), (" \n", "new")])).collect()
    sizes = {}
    for row in rows:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
    wanted = targets_by_hand(sizes)
    for source, size in sizes.items():
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {size}
        assert mine[0].target == pytest.approx(wanted[source])
        assert abs(sum(r.size * r.copies for r in mine) - wanted[source]) <= 18
    assert all(0 <= r.copies <= 2 for r in rows)
    assert all(r.copies == 0 for r in rows if r.size == 0)


def test_reruns_agree_and_rows_keep_their_columns(documents):
    docs = documents([(f"w {i} " * (i % 5), "ab"[i % 2]) for i in range(60)])
    docs = docs.union(docs.limit(5))
    first, again = (sorted(map(tuple, take_mix(docs).collect()), key=repr) for _ in range(2))
    assert first == again and take_mix(docs).columns == docs.columns
    plan = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    assert len(first) == sum(plan[r.doc_id] for r in docs.collect())


def test_a_long_document_does_not_keep_its_source_from_its_target(spark, odd):
    taken, target = {}, {}
    for row in mix_sources(read_documents(spark, odd)).collect():
        taken[row.source] = taken.get(row.source, 0) + row.size * row.copies
        target[row.source] = row.target
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target if target[s] > 1000), (taken, target)


def test_no_documents(documents):
    assert mix_sources(documents([("w", "a")]).limit(0)).collect() == []
