"""Similarity join of whole texts on the Jaccard index of their word shingles.

Equal shingle sets are one *text* from the start, known by its smallest doc_id.  Texts
are dealt to groups by bands of min-hashes: two texts at the threshold of 0.75 share a
group with all but 1 - (1 - 0.75**ROWS)**BANDS, a chance of missing of 3 in 10**8.  Within the groups:

1. Every text is compared with the smallest of its group.  That joins large groups of
   near copies with one comparison per member instead of one per pair.
2. Where a group still holds texts of several components, a count-vector R-tree finds
   the pairs across them that can reach the threshold.  Large groups are cut into blocks,
   and each pair of blocks is a unit of work of its own.

The pairs found are verified on the full shingle sets, and only true links count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import rtree
from cinerank.llm.components import connected_components
from cinerank.llm.shingles import scramble, shingle_set
from cinerank.llm.tables import keep, read_documents, small_arrow_batches
from cinerank.llm.verification import verified

ROWS, BANDS = 3, 32
FIRST_BANDS = 3  # bands whose groups are joined to their smallest text
GROUPS = 256
BLOCK = 1000  # texts compared in one unit of work: at most two blocks

_SEEDS = np.random.default_rng(7).integers(1, 2**63, ROWS * BANDS, dtype=np.uint64) | np.uint64(1)


def _bands(shingles: np.ndarray) -> np.ndarray:
    least = np.full(ROWS * BANDS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[start:start + 2048, None] * _SEEDS).min(axis=0), out=least)
    rows = least.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = scramble(key + rows[:, i])
    return key


def _sketches(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.column(1).to_pylist()]
            digests = [(int(s.sum()), int(np.bitwise_xor.reduce(s * _SEEDS[0]))) for s in sets]
            counts = [np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([f"{a:x}.{b:x}" if len(s) else None for s, (a, b) in zip(sets, digests)], pa.string()),
                "counts": pa.array([c.astype("<i4").tobytes() for c in counts], pa.binary()),
                "bands": pa.array([_bands(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
            })
    return sketch


def _groups_of(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
    yield from zip(starts, [*starts[1:], len(keys)])


def _tree_pairs(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pairs_in(rows: pa.Table) -> pa.RecordBatch:
        cells, ids, component, side, band = (
            rows[c].to_numpy() for c in ("cell", "doc_id", "component", "side", "band"))
        points = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<i4").reshape(-1, GROUPS)
        keys = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        found = [np.zeros((0, 2), np.int64)]
        for start, end in _groups_of(cells):
            left = start + np.flatnonzero(side[start:end] <= 0)
            right = start + np.flatnonzero(side[start:end] >= 0)
            if len(left) and len(right):
                q, p = rtree.overlap_join(points[left], points[right], percent)
                a, b = left[q], right[p]
                a, b = a[component[a] != component[b]], b[component[a] != component[b]]
                first = (keys[a] == keys[b]).argmax(axis=1) == band[a]  # texts may share several groups
                found.append(np.stack([np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])], axis=1)[first])
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.RecordBatch.from_pydict({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            cells = rows["cell"].to_numpy()
            cut = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            rest = rows.slice(cut)  # the last unit of work may go on in the next batch
            if cut:
                yield pairs_in(rows.slice(0, cut))
        if rest is not None:
            yield pairs_in(rest)
    return join


def _candidates_across(bands: DataFrame, component: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that share a group and pass the R-tree's bound."""
    placed = (bands.join(component, bands["doc_id"] == component["id"], "left")
              .select("doc_id", "band", "key", F.coalesce("component", "doc_id").alias("component")))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count("*").alias("members"))
             .filter("low < high").select("key", F.ceil(F.col("members") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    cells = (placed.join(mixed, "key").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("doc_id", "component", "band", F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
                     F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))
    return (cells.join(texts.select("doc_id", "counts", "bands"), "doc_id")
            .select("cell", "doc_id", "component", "side", "band", "counts", "bands")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_tree_pairs(percent), "a long, b long").distinct())


def jaccard_components(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``, which has doc_id and text.

    Texts link when ``percent`` or more of the shingles in either are in both; a
    component is the smallest doc_id reachable by links.  Null and wordless texts have
    no shingles and link with nothing.  Repeated rows link with each other.  A row
    without a doc_id takes no part and its component is null.  ``percent`` below 75
    makes misses likelier; more bands are needed then.
    """
    small_arrow_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = keep(docs.mapInArrow(_sketches(words), "doc_id long, n_shingles long, digest string, "
                                                      "counts binary, bands array<long>"), "sketches")
    named = sketches.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    equal = named.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    texts = keep(named.alias("s").join(equal.alias("e"), F.expr("s.digest = e.digest AND s.doc_id = e.first_id"))
                 .select("s.doc_id", "s.digest", "counts", "bands").dropDuplicates(["doc_id", "digest"]), "texts")

    every = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = every.groupBy("key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).filter("n > 1")
    bands = keep(every.join(shared, "key").select("doc_id", "band", "key", "least"), "bands")
    nearest = (bands.filter((F.col("band") < FIRST_BANDS) & (F.col("doc_id") > F.col("least")))
               .select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = keep(verified(nearest, docs, percent, words), "near-copies")
    across = _candidates_across(bands, connected_components(links), texts, percent)
    links = links.union(verified(across, docs, percent, words))

    component = connected_components(links)
    return (sketches.select("doc_id", "n_shingles", "digest").join(equal, "digest", "left")
            .join(component, F.col("first_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
                    .alias("component_id")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_components(read_documents(spark, data_dir))
