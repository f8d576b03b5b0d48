"""Searching all vectors for many queries: shards of vectors meet blocks of queries.

Vectors are dealt evenly to shards and queries to blocks; each pair of a shard and a
block is one unit of work of bounded size, and every query's best candidates of all
shards are merged at the end.  Of equal vectors only the ones with the smallest ids can be
among a query's k nearest, so a vector that fills a third of the table costs no more
than any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from cinerank.llm.tables import keep
from cinerank.operators.topk import top_k_per_group

QUERY_EVERY = 50
LARGEST_SHARD, LARGEST_BLOCK = 100_000, 10_000
FOUND = "query_id long, vec_id long, score double"


def packed(vector: Column, scale: Callable[[np.ndarray], np.ndarray | None]) -> Column:
    """A vector's components after ``scale`` as bytes of doubles; null where it takes no part.

    Null vectors and vectors with null or non-finite components take no part, nor do
    those for which ``scale`` returns nothing.
    """
    @arrow_udf(BinaryType())
    def pack(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors:
            x = np.array(v.values.to_numpy(zero_copy_only=False), np.float64) if v.is_valid else None
            x = scale(x) if x is not None and np.isfinite(x).all() else None
            out.append(None if x is None else (x + 0.0).tobytes())
        return pa.array(out, pa.binary())
    return pack(vector)


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Packed vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(v, np.float64) for v in vectors.to_pylist()]
    width = max([width, *map(len, rows)])
    if all(len(r) == width for r in rows):
        return np.array(rows).reshape(len(rows), width)
    return np.array([np.pad(r, (0, width - len(r))) for r in rows])


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k highest scores, equal ones by smaller id."""
    if len(scores) > 4 * k:
        few = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return few[np.lexsort((ids[few], -scores[few]))][:k]
    return np.lexsort((ids, -scores))[:k]


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def search_shards(vectors: DataFrame, search: Search, k: int) -> DataFrame:
    """Each query's k best: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and packed ``v``; ids divisible by QUERY_EVERY are queries,
    and no query finds its own row.  A row given twice counts once.  ``search`` gets query ids, queries, a score that each
    query's k-th best reaches at least, vector ids and vectors, and returns the queries'
    indexes, the vectors' indexes and scores of what it finds.
    """
    vectors = keep(vectors.filter("v IS NOT NULL AND vec_id IS NOT NULL").select("vec_id", "v").distinct(), "vectors")
    rows = vectors.count()
    shards = math.ceil(rows / min(LARGEST_SHARD, 8 * math.isqrt(rows) + 1)) or 1
    blocks = math.ceil(rows / QUERY_EVERY / LARGEST_BLOCK) or 1
    number = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = (top_k_per_group(vectors, ["v"], [F.col("vec_id")], k + 1)
              .select(F.col("vec_id").alias("vec_id"), F.col("v").alias("v"), number("vec_id", shards).alias("shard"),
                      each(blocks).alias("block")))
    queries = (vectors.filter(F.col("vec_id") % QUERY_EVERY == 0).select(F.col("vec_id").alias("query_id"), F.col("v").alias("query"))
               .withColumn("block", number("query_id", blocks)))

    def cell(wanted: pa.Table, held: pa.Table) -> pa.Table:
        if not len(wanted) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        x = matrix(held["v"])
        q = matrix(wanted["query"], x.shape[1])
        x = np.pad(x, ((0, 0), (0, q.shape[1] - x.shape[1])))
        query_ids, ids = wanted["query_id"].to_numpy(), held["vec_id"].to_numpy()
        a, b, score = search(query_ids, q, wanted["least"].to_numpy(), ids, x)
        return pa.table({"query_id": query_ids[a], "vec_id": ids[b], "score": score})

    def found(queries: DataFrame) -> DataFrame:
        return (queries.groupBy("shard", "block").cogroup(stored.groupBy("shard", "block"))
                .applyInArrow(cell, FOUND))

    # One shard's k-th best is a bound that the others' candidates have to reach.
    home = number(F.col("query_id") + 1, shards)
    first = keep(found(queries.withColumn("shard", home).withColumn("least", F.lit(float("-inf")))), "nearest")
    reached = first.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(float("-inf"))).alias("least"))
    others = (queries.join(reached, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
              .withColumn("shard", each(shards)).filter(F.col("shard") != home))
    return (top_k_per_group(first.union(found(others)), ["query_id"], [F.desc("score"), F.col("vec_id")], k)
            .select("query_id", "rank", "vec_id", "score"))
