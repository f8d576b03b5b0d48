"""Exact top-k search by inner product with a KD-tree in every shard.

The tree splits its vectors at medians and keeps a tight box around each leaf.  The
largest inner product a query can have in a box bounds its leaf.  Each query visits
leaves from the highest bound down and stops where a bound is below its k-th best score,
which it brings along from the first shard it has searched.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.tables import read_embeddings, small_arrow_batches
from cinerank.llm.vectors import best, packed, search_shards

LEAF = 256


def leaves(x: np.ndarray) -> list[np.ndarray]:
    """Row indexes of the leaves: the widest dimension is halved at its median until LEAF rows are left."""
    done, open_ = [], [np.arange(len(x))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        part = x[rows]
        widest = np.ptp(part, axis=0).argmax()
        order = np.argpartition(part[:, widest], len(rows) // 2)
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def tree_search(k: int):
    def search(query_ids, queries, least, ids, x):
        tree = leaves(x)
        low = np.array([x[rows].min(axis=0) for rows in tree])
        high = np.array([x[rows].max(axis=0) for rows in tree])
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        parts = [x[rows] for rows in tree]
        found = [], [], []
        for i, query in enumerate(queries):
            rows, scores, kth = np.zeros(0, np.int64), np.zeros(0), least[i]
            for leaf in np.argsort(-bounds[i]):
                if bounds[i, leaf] < kth:
                    break
                score = parts[leaf] @ query
                hit = np.flatnonzero((score >= kth) & (ids[tree[leaf]] != query_ids[i]))
                if len(hit):
                    rows, scores = np.r_[rows, tree[leaf][hit]], np.r_[scores, score[hit]]
                    top = best(scores, ids[rows], k)
                    rows, scores = rows[top], scores[top]
                    kth = max(kth, scores[-1]) if len(top) == k else kth
            for column, values in zip(found, (np.full(len(rows), i), rows, scores)):
                column.append(values)
        return tuple(np.concatenate(column) for column in found)
    return search


def quantised(x: np.ndarray) -> np.ndarray:
    return np.floor(256 * x)


def exact_neighbours(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of every query's quantised vector: (query_id, rank, vec_id, score).

    ``embeddings`` has vec_id and embedding.  Components become floor(256 x); scores are exact
    up to 2**53.  Null vectors and vectors with null or non-finite components take no part,
    shorter vectors count as filled up with zeros, equal scores go to the smaller vec_id,
    and a query has fewer than k rows if there are fewer others.
    """
    small_arrow_batches(embeddings.sparkSession)
    vectors = embeddings.select("vec_id", packed(F.col("embedding"), quantised).alias("v"))
    return search_shards(vectors, tree_search(k), k).withColumn("score", F.col("score").cast("long"))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-scoring vectors for every fiftieth one."""
    return exact_neighbours(read_embeddings(spark, data_dir))
