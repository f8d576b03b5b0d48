"""Each stage of the corpus pipeline on rows that it has to handle, and on no rows."""

from __future__ import annotations

import corpus_pipeline
from cinerank.llm.tables import DOCUMENTS_SCHEMA, keep


def test_stages_take_effect(spark, documents):
    base = " ".join(f"word{i}" for i in range(80))
    docs = documents([(base, "a"), (base + " end", "a"), ("mail x.y@example.com now please", "b"),  # made up
                      (None, "b"), ("", None), ("123", "b"), ("something else entirely", None)], extra=False)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, ""), "stage")
        results[name] = docs.collect()
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in DOCUMENTS_SCHEMA.split(", ")]
    assert {r.doc_id for r in results["language identification"]} == {0, 1, 2, 6}
    assert {r.doc_id for r in results["near copies"]} == {0, 2, 6}
    assert {r.text for r in results["personal data"] if r.doc_id == 2} == {"mail <email> now please"}
    assert {r.doc_id for r in results["packing"]} == {r.doc_id for r in results["source mix"]} != set()


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, ""), "stage")
        assert docs.count() == 0
