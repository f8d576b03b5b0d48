"""Rows that tests build: documents with odd values, and a column whose name clashes."""

from __future__ import annotations

import pytest

from cinerank.llm.tables import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def documents(spark):
    """Turns texts, or (text, source) pairs, into documents numbered from 0, with clashing extra columns."""
    def build(texts, extra=True):
        rows = [(i, *(t if isinstance(t, tuple) else (t, "s"))) for i, t in enumerate(texts)]
        docs = spark.createDataFrame([(i, text, "en", source, None) for i, text, source in rows], DOCUMENTS_SCHEMA)
        if extra:
            docs = docs.selectExpr("*", "'x' AS score", "1 AS size", "2 AS length", "'y' AS component", "0 AS start")
        return docs
    return build
