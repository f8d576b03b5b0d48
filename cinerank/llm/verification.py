"""Exact comparison of candidate pairs of texts on their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from cinerank.llm.shingles import shingle_set
from cinerank.llm.sieve import sifted
from cinerank.llm.tables import keep


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) of the documents with these ids, and of a few more."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "shingles": pa.array(sets, pa.binary())})

    return (sifted(docs.filter("text IS NOT NULL"), ids).select("doc_id", "text")
            .mapInArrow(pack, "doc_id long, shingles binary"))


@arrow_udf(LongType())
def _shared(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many shingles two packed sets have in common."""
    return pa.array([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                     for a, b in zip(left.to_pylist(), right.to_pylist())], pa.int64())


def verified(pairs: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets share ``percent`` or more of what either holds."""
    pairs = keep(pairs, "candidates")
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = keep(shingle_sets(docs, needed, words), "shingle-sets")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    size = (F.octet_length("a_set") + F.octet_length("b_set")) / 8
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .filter((100 + percent) * _shared("a_set", "b_set") >= percent * size).select("a", "b"))
