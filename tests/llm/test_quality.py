"""The character model's probabilities, and how well it separates labelled documents."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import quality
from cinerank.llm.tables import read_labels


def test_labelled_documents_are_separated(spark, sf001):
    rows = (quality.document_quality(spark, sf001).join(read_labels(spark, sf001).filter("toxic = 0"), "doc_id")
            .groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect())
    kept = {r.quality: r.kept for r in rows}
    assert kept[1] > 0.97 and kept[0] < 0.05


@pytest.mark.parametrize("shard_rows", [quality.SHARD_ROWS, 20])
def test_probabilities_add_up_to_one(spark, documents, monkeypatch, shard_rows):
    monkeypatch.setattr(quality, "SHARD_ROWS", shard_rows)
    model = quality.fit(documents(["abracadabra", "abcab", "cab", None, ""])).toArrow()
    shard = quality.Shard(model, 0, 1, -math.log(100))
    for context in ("abr", "bca", "xyz", "cad"):
        ends = [next(iter(quality.grams(context + c)))[-1:] for c in "abcdr"]
        assert sum(math.exp(shard.log_p(end)[0]) for end in ends) == pytest.approx(1, abs=1e-6)
    docs = documents(["abracadabra", "zzzz", None, ""])
    told = {r.doc_id: r.perplexity for r in quality.perplexities(docs, spark.createDataFrame(model)).collect()}
    whole = sum(shard.log_p(part)[0] for part in quality.grams("abracadabra"))
    assert told[0] == pytest.approx(math.exp(-whole / 11)) and told[1] > told[0]
    assert told[2] is None and told[3] is None


def test_no_trusted_text_keeps_all(documents):
    docs = documents(["some text", None, ""])
    rows = quality.judge_quality(docs, docs.select("doc_id").limit(0)).collect()
    assert {r.doc_id: r.keep for r in rows} == {0: True, 1: False, 2: False}


def test_long_texts_count_in_full():
    assert sum(len(part) for part in quality.grams("ab" * 1_000_000)) == 2_000_000
    assert np.concatenate(list(quality.grams("a"))).tolist() == [(1 << 48) + (1 << 32) + (1 << 16) + 97]


def test_characters_of_one_script_are_told_apart():
    for first, last in ((0xAC00, 0xD7A3), (0x4E00, 0x9DFF), (0x1F300, 0x1F9FF)):
        text = "".join(map(chr, range(first, last + 1)))
        assert len(np.unique(np.concatenate(list(quality.grams(text))) & 0xFFFF)) == len(text)
