"""Ranked lexical search for many items at once, by walking two trees together.

A document is a vector of its terms' damped frequencies, an item a vector of its terms'
weights, and a score is their product.  Either side forms a hierarchy whose nodes hold, for
every term, the largest coordinate below them.  The product of two nodes' maxima bounds all
scores between them, so a pair of nodes is left out whole if it can't reach the weakest
k-th score of its items.  Nothing else is left out: the result is exact.

Documents lie in shards and items in blocks; a shard and a block are one unit of work of
bounded size.  Each item is first searched in one shard, and takes the k-th score found
there along as a bar for the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.bitmap import bitmap_of, may_hold
from cinerank.llm.shingles import word_hashes
from cinerank.llm.tables import keep, read_benchmark, read_documents, small_arrow_batches
from cinerank.operators.topk import top_k_per_group

TOP = 20
SHARD = 20_000  # documents in a unit of work, on average
BLOCK = 10_000  # terms of items in a unit of work, on average
LEAF, FANOUT = 64, 8
TERMS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
FOUND = "item_id long, doc_id long, score long"


def term_hashes(text: str | None) -> np.ndarray:
    """A hash for each term: a run of letters and digits, with A-Z lower-cased; all beyond ASCII counts as letters."""
    return word_hashes((text or "").encode("utf-8", "surrogatepass").translate(TERMS_ONLY).decode("utf-8", "surrogatepass"))


def _term_counts(bitmap: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, length, terms, counts) of texts, only with the terms in ``bitmap`` if there is one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1).to_pylist():
                found = term_hashes(text)
                lengths.append(len(found))
                found, times = np.unique(found if bitmap is None else found[may_hold(bitmap, found)], return_counts=True)
                terms.append(found.view(np.int64))
                counts.append(times)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "length": pa.array(lengths, pa.int64()),
                "terms": pa.array(terms, pa.list_(pa.int64())), "counts": pa.array(counts, pa.list_(pa.int64()))})
    return count


class Tree:
    """Sparse vectors in leaves of ``leaf`` rows, and the coordinate maxima of every node.

    Vectors are ordered by their rarest term, so that a leaf's have more in common.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int, leaf: int) -> None:
        rows = len(starts) - 1
        uses = np.bincount(terms, minlength=width)
        rarest = np.minimum.reduceat(uses[terms] * width + terms, starts[:-1]) if rows else np.zeros(0, np.int64)
        self.order = np.argsort(rarest % width, kind="stable")
        place = np.empty(rows, np.int64)
        place[self.order] = np.arange(rows)
        level = np.zeros((-(-rows // leaf), width))
        np.maximum.at(level, (np.repeat(place // leaf, np.diff(starts)), terms), values)
        self.levels = [level]
        while len(self.levels[-1]) > FANOUT:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT)))
        self.leaf = leaf

    def rows(self, node: int) -> np.ndarray:
        return self.order[node * self.leaf:(node + 1) * self.leaf]

    def children(self, level: int, node: int) -> np.ndarray:
        return np.arange(node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1])))


def _sparse(vectors: pa.Table, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The vectors with any of ``terms``: their rows, starts, places in ``terms``, and values."""
    lists = vectors["terms"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    found, values = lists.flatten().to_numpy(), vectors["values"].combine_chunks().flatten().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    known = terms[place] == found
    rows, sizes = np.unique(row[known], return_counts=True)
    return rows, np.r_[0, np.cumsum(sizes)], place[known], values[known]


def search(items: pa.Table, docs: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's k best documents that reach its bar ``least``: indexes of items and documents, and scores."""
    terms = np.unique(items["terms"].combine_chunks().flatten().to_numpy())
    doc_row, doc_start, doc_term, doc_value = _sparse(docs, terms)
    item_row, item_start, item_term, item_value = _sparse(items, terms)
    weight = np.zeros((len(item_row), len(terms)), np.int64)
    weight[np.repeat(np.arange(len(item_row)), np.diff(item_start)), item_term] = item_value
    ids, least = docs["id"].to_numpy()[doc_row], items["least"].to_numpy()[item_row].copy()
    above, below = Tree(item_start, item_term, item_value, len(terms), FANOUT), Tree(doc_start, doc_term, doc_value, len(terms), LEAF)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in item_row]

    def score_leaves(item_leaf: int, doc_leaf: int) -> None:
        some, rows = above.rows(item_leaf), below.rows(doc_leaf)
        sizes = doc_start[rows + 1] - doc_start[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(doc_start[rows] - ends + sizes, sizes)
        scores = np.add.reduceat(weight[some][:, doc_term[at]] * doc_value[at], ends - sizes, axis=1)
        for item, score in zip(some, scores):
            hit = score >= max(least[item], 1)
            if hit.any():
                docs_, scores_ = np.r_[best[item][0], rows[hit]], np.r_[best[item][1], score[hit]]
                top = np.lexsort((ids[docs_], -scores_))[:k]
                best[item] = docs_[top], scores_[top]
                if len(top) == k:
                    least[item] = max(least[item], scores_[top[-1]])

    def push(a: int, i: np.ndarray, b: int, d: np.ndarray) -> None:
        bounds = above.levels[a][i] @ below.levels[b][d].T * (1 + 1e-9)  # rounding may not make a bound too small
        for x, row in zip(i, bounds):
            for y, bound in zip(d, row):
                heappush(queue, (-bound, a, int(x), b, int(y)))

    def weakest(a: int, i: int) -> int:
        size = FANOUT ** (a + 1)
        return least[above.order[i * size:(i + 1) * size]].min()

    queue: list[tuple[float, int, int, int, int]] = []
    push(len(above.levels) - 1, np.arange(len(above.levels[-1])), len(below.levels) - 1, np.arange(len(below.levels[-1])))
    while queue:
        bound, a, i, b, d = heappop(queue)
        if -bound < max(weakest(a, i), 1):
            continue
        if a == b == 0:
            score_leaves(i, d)
        elif a > b or b == 0:
            push(a - 1, above.children(a, i), b, np.array([d]))
        else:
            push(a, np.array([i]), b - 1, below.children(b, d))
    return (np.repeat(item_row, [len(docs_) for docs_, _ in best]),
            doc_row[np.concatenate([np.zeros(0, np.int64), *(docs_ for docs_, _ in best)])],
            np.concatenate([np.zeros(0, np.int64), *(scores for _, scores in best)]))


def rank_documents(items: DataFrame, docs: DataFrame, k: int = TOP) -> DataFrame:
    """The k best documents for every item: (item_id, rank, doc_id, score).

    ``items`` has item_id and text, ``docs`` doc_id and text.  A term in ``df`` of N documents
    weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``; its frequency in a document counts up to
    a limit that long documents reach later.  A repeated term of an item counts each time.
    Only scores above 0 are listed, equal ones by smaller doc_id.  Rows without an id take no
    part, null and empty texts have no terms, and equal rows count once.  Different texts of
    one item are searched together; different texts of one doc_id are ranked each.
    """
    small_arrow_batches(docs.sparkSession)
    counts = "id long, length long, terms array<long>, counts array<long>"
    asked = keep(items.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
                 .mapInArrow(_term_counts(), counts).select(F.col("id").alias("item_id"), F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                 .groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times")), "item-terms")
    bitmap = bitmap_of(asked.select("term").distinct())
    found = keep(docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
                 .mapInArrow(_term_counts(bitmap), counts).filter("length > 0").distinct(), "document-terms")
    size, words = found.agg(F.count("*"), F.sum("length")).first()

    uses = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * size + 2) / (2 * F.col("df") + 1)))
    weighed = keep(asked.join(uses, "term").select("item_id", F.struct("term", (weight * F.col("times")).alias("value")).alias("t"))
                   .groupBy("item_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
                   .select(F.col("item_id").alias("id"), F.col("t.term").alias("terms"), F.col("t.value").alias("values")), "item-weights")
    shards = math.ceil(size / SHARD) or 1
    blocks = math.ceil((weighed.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK) or 1
    number = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    limit = F.expr(f"75 + (25 * length * {size}L) div {words or 1}L").alias("m")
    stored = (found.filter(F.size("terms") > 0).select("id", "terms", "counts", limit)
              .select("id", "terms", F.expr("transform(counts, tf -> (1000000000 * tf) div (1000 * tf + 12 * m))").alias("values"),
                      number("id", shards).alias("shard"), each(blocks).alias("block")))

    def cell(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({"item_id": pa.array([], pa.int64()), "doc_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        item, doc, score = search(asked, held, k)
        return pa.table({"item_id": asked["id"].to_numpy()[item], "doc_id": held["id"].to_numpy()[doc], "score": score})

    def best(queries: DataFrame) -> DataFrame:
        queries = queries.withColumn("block", number("id", blocks))
        return queries.groupBy("shard", "block").cogroup(stored.groupBy("shard", "block")).applyInArrow(cell, FOUND)

    home = number(F.col("id") + 1, shards)
    first = keep(best(weighed.withColumn("least", F.lit(0).cast("long")).withColumn("shard", home)), "ranked")
    bars = first.groupBy(F.col("item_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = (weighed.join(bars, "id", "left").withColumn("least", F.coalesce("least", F.lit(0).cast("long")))
              .withColumn("shard", each(shards)).filter(F.col("shard") != home))
    return (top_k_per_group(first.union(best(others)), ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest to every benchmark item."""
    return rank_documents(read_benchmark(spark, data_dir), read_documents(spark, data_dir))
