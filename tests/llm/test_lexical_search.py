"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cinerank.llm.lexical_search import rank_documents, search
from cinerank.llm.tables import read_benchmark, read_documents


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_plainly(items, docs, k):
    docs = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs if doc_id is not None]
    docs = [(doc_id, terms, terms.total()) for doc_id, terms in docs if terms]
    size, words = len(docs), sum(n for *_, n in docs)
    df = Counter(term for _, terms, _ in docs for term in terms)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, terms, n in docs:
            m = 75 + 25 * n * size // words
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * m))
                        for t in terms_of(text) if t in terms)
            scores += [(-score, doc_id)] if score > 0 else []
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_every_score_matches(spark, sf001):
    items, docs = read_benchmark(spark, sf001), read_documents(spark, sf001)
    plain = ranked_plainly([tuple(r) for r in items.collect()], [tuple(r) for r in docs.select("doc_id", "text").collect()], 20)
    assert sorted(tuple(r) for r in rank_documents(items, docs).collect()) == plain


def test_missing_repeated_and_long_texts(spark, documents):
    texts = ["Red fox", None, "", "red red fox: RED", "blue ÉTÉ été", "fox " * 30_000, "...", "red fox"]
    items = [(1, "red fox fox"), (2, "été"), (3, None), (4, "unseen words"), (5, ""), (None, "red"), (1, "red fox fox")]
    docs = documents(texts)
    got = sorted(tuple(r) for r in rank_documents(spark.createDataFrame(items, "item_id long, text string"), docs.union(docs), k=3).collect())
    assert got == ranked_plainly(items[:5], enumerate(texts), 3)
    assert rank_documents(spark.createDataFrame(items, "item_id long, text string"), docs.limit(0)).count() == 0


def test_both_trees_leave_out_only_what_cannot_be_ranked():
    random = np.random.default_rng(5)

    def vectors(rows, most):
        terms = [np.sort(random.choice(200, random.integers(1, 9), replace=False)) for _ in range(rows)]
        return terms, [random.integers(1, most, len(t)) for t in terms]

    (item_terms, weights), (doc_terms, values) = vectors(150, 9000), vectors(3000, 1_000_000)
    items = pa.table({"id": range(150), "terms": item_terms, "values": weights, "least": np.zeros(150, np.int64)})
    docs = pa.table({"id": random.permutation(3000), "terms": doc_terms, "values": values})
    dense = np.zeros((2, 3000, 200), np.int64)
    for side, (terms, numbers) in enumerate([(item_terms, weights), (doc_terms, values)]):
        for row, (t, v) in enumerate(zip(terms, numbers)):
            dense[side, row, t] = v
    scores, ids = dense[0, :150] @ dense[1].T, docs["id"].to_numpy()
    want = {(i, d, scores[i, d]) for i in range(150) for d in np.lexsort((ids, -scores[i]))[:5] if scores[i, d] > 0}
    assert set(zip(*(x.tolist() for x in search(items, docs, 5)))) == want
