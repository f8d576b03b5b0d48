"""The similarity join against comparing every pair of texts."""

from __future__ import annotations

import random
import re

import numpy as np

from cinerank.llm import rtree
from cinerank.llm.components import connected_components
from cinerank.llm.jaccard import jaccard_components
from cinerank.llm.shingles import shingle_set


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(sets, percent=75):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def edited_copies():
    """Made-up texts, each with copies that differ in more and more words, half of them with one passage added."""
    rng = random.Random(4)
    texts = [None, "", " \n", "one two", "One  TWO", "one two three four five", "É é", "x" * 5000]
    passage = " ".join(f"common{i}" for i in range(30))
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(40, 300))]
        for edits in range(rng.randrange(1, 7)):
            copy = words[:]
            for _ in range(edits * len(words) // 60):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy) + (f" {passage}" if rng.random() < 0.5 else ""))
    texts += texts[-5:]
    return texts


def test_matches_all_pairs(documents):
    texts = edited_copies()
    docs = documents(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs.union(docs.limit(4))).collect()}
    sets = [shingles(t) for t in texts]
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, smallest_reachable(sets)))}
    assert [len(shingle_set(t)) for t in texts] == [len(s) for s in sets]


def test_no_documents(documents):
    assert jaccard_components(documents(["a"]).limit(0)).collect() == []


def test_tree_leaves_out_no_pair_that_reaches_the_threshold():
    rng = np.random.default_rng(0)
    points = rng.poisson(rng.choice([0.3, 1, 4], (200, 1)), (200, 16))
    points[::7] = points[3]
    found = set(zip(*(x.tolist() for x in rtree.overlap_join(points, points, 75))))
    shared = np.minimum(points[:, None], points).sum(axis=2)
    sizes = points.sum(axis=1)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(175 * shared >= 75 * (sizes[:, None] + sizes)))))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(50, 80)] + [(3, 79), (5, 5), (140, 99)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 99 for i in range(99, 141)} | {i: 3 for i in [3, 7, *range(50, 80)]}
