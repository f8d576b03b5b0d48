"""Language identification measured on documents it hasn't learnt from."""

from __future__ import annotations

import zlib

from cinerank.llm.language import gram_counts, language_of, predict_languages, train
from cinerank.llm.tables import read_documents


def test_held_out_accuracy(spark, sf001):
    langs = {r.doc_id: r.lang for r in read_documents(spark, sf001).collect()}
    rows = predict_languages(spark, sf001).collect()
    assert len(rows) == len(langs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in unseen) > 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_no_training_data(spark, documents):
    docs = documents([None, "", "123 ½ ² ①", "the and of", "x" * 3_000_000])
    for model, known in ((train(docs), "en"), (train(docs.limit(0)), "und")):
        told = docs.select("doc_id", language_of(spark, model, docs["text"]).alias("told")).collect()
        assert [r.told.lang for r in sorted(told)] == ["und", "und", "und", known, known]


def test_long_texts_count_in_full():
    text = "abcde" * 500_000
    assert gram_counts(text).sum() == 3 * len(text) - 3
