"""Approximate nearest neighbours by cosine with multi-probe p-stable hashing.

A table hashes a unit vector to a bucket by rounding down SLOTS random projections.  A
query visits a shard's buckets in the order of estimated success: by the squared distance
from its projections to the bucket's slots, its own bucket first.  It stops once they hold
``visited`` of the shard's vectors, and ten times as many as it wants.  What it meets in any table is scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.tables import read_embeddings, small_arrow_batches
from cinerank.llm.vectors import best, packed, search_shards

TABLES, SLOTS, WIDTH = 3, 16, 1.0
VISITED = 0.3


def _directions(width: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((TABLES, width, SLOTS))


def unit(x: np.ndarray) -> np.ndarray:
    """``x`` with length 1, scaled first so that no square over- or underflows."""
    x = x / np.abs(x).max(axis=-1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=-1, keepdims=True))


def probe_search(k: int, visited: float):
    def search(query_ids, queries, least, ids, x):
        q, x = unit(queries), unit(x)
        enough = max(visited * len(x), 10 * k)
        met = np.zeros((len(q), len(x)), bool)
        shift = np.random.default_rng(12).random((TABLES, SLOTS))
        for table, directions in enumerate(_directions(x.shape[1])):
            slots, bucket, sizes = np.unique(np.floor(x @ directions / WIDTH + shift[table]), axis=0,
                                             return_inverse=True, return_counts=True)
            at = q @ directions / WIDTH + shift[table]
            for start in range(0, len(q), 64):
                beside = at[start:start + 64, None] - slots
                beside = np.maximum(np.maximum(-beside, beside - 1), 0)
                order = np.argsort((beside * beside).sum(axis=2), axis=1, kind="stable")
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                chosen = np.zeros(order.shape, bool)
                np.put_along_axis(chosen, order, before < enough, axis=1)
                met[start:start + 64] |= chosen[:, bucket.ravel()]
        found = [], [], []
        for i in range(len(q)):
            rows = np.flatnonzero(met[i] & (ids != query_ids[i]))
            scores = (x[rows] * q[i]).sum(axis=1)
            rows, scores = rows[scores >= least[i]], scores[scores >= least[i]]
            top = best(scores, ids[rows], k)
            for column, values in zip(found, (np.full(len(top), i), rows[top], scores[top])):
                column.append(values)
        return tuple(np.concatenate(column) for column in found)
    return search


def _not_zero(x: np.ndarray) -> np.ndarray | None:
    return x if x.any() else None


def similar_vectors(embeddings: DataFrame, k: int = 5, visited: float = VISITED) -> DataFrame:
    """About the k largest cosines of every query: (query_id, rank, vec_id, score).

    ``embeddings`` has vec_id and embedding.  Every vector is indexed; ``visited`` is the
    share of a shard that a query looks at in each table and sets the recall.  Null and
    zero vectors and vectors with null or non-finite components take no part, shorter
    ones count as filled up with zeros, and equal scores go to the smaller vec_id.
    """
    small_arrow_batches(embeddings.sparkSession)
    vectors = embeddings.select("vec_id", packed(F.col("embedding"), _not_zero).alias("v"))
    return search_shards(vectors, probe_search(k, visited), k)


def nearest_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors found for every fiftieth one."""
    return similar_vectors(read_embeddings(spark, data_dir))
