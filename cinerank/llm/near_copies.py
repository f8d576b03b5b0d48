"""Near copies by min-hash, with candidates pruned by what their signatures make likely.

Bands of min-hashes deal texts to groups.  Candidates from a group are compared on further
min-hashes, a batch at a time.  The share of equal ones tells how likely the pair reaches
the threshold (a posterior with even prior), and it is dropped once that chance falls below
``MISS``.  What survives all batches is decided on the full shingle sets.

Candidates are never all pairs of a group:

1. Every text is compared with the smallest of each of its groups.
2. Where a group still holds texts of several components, those outside its largest one
   are compared with the rest of the group, block by block.  A block yields the texts that
   are part of any likely pair, not the pairs.  Their shingle sets then meet in the same
   block, and one true link for a text and another component is enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cinerank.llm.components import connected_components
from cinerank.llm.shingles import scramble, shingle_set
from cinerank.llm.tables import keep, read_documents, small_arrow_batches
from cinerank.llm.verification import shingle_sets, verified
from cinerank.operators.skew import LEFT_BLOCKS, RIGHT_BLOCKS, split_join

ROWS, BANDS = 4, 24  # two texts at 0.85 share no group with a chance of 2 in 10**8
COMPARED, BATCH = 128, 32  # min-hashes of a signature, and those compared at a time
MISS = 1e-7  # the chance of reaching the threshold below which a pair is dropped
BLOCK = 500  # texts on one side of a unit of work
_SEEDS = np.random.default_rng(12).integers(1, 2**63, BANDS * ROWS + COMPARED, dtype=np.uint64) | np.uint64(1)


def _sketch(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Keys of a text's groups, and its signature."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(least, (shingles[start:start + 512, None] * _SEEDS).min(axis=0), out=least)
    rows = least[:BANDS * ROWS].reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = scramble(key + rows[:, i])
    return key.view(np.int64), least[BANDS * ROWS:].astype(np.uint32).tobytes()


def _sketches(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.column(1).to_pylist()]
            told = [_sketch(s) if len(s) else (None, None) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([f"{s.sum():x}.{np.bitwise_xor.reduce(s * _SEEDS[0]):x}" if len(s) else None for s in sets], pa.string()),
                "bands": pa.array([keys for keys, _ in told], pa.list_(pa.int64())),
                "signature": pa.array([signature for _, signature in told], pa.binary())})
    return sketch


def least_equal(compared: int, percent: int, miss: float = MISS) -> int:
    """How many of so many min-hashes must be equal for a pair to stay.

    With an even prior, a similarity of t or more has the chance that a binomial of
    ``compared + 1`` draws at t yields no more than the equal ones.
    """
    t, chance = percent / 100, 0.0
    for equal in range(compared + 1):
        chance += comb(compared + 1, equal) * t**equal * (1 - t) ** (compared + 1 - equal)
        if chance >= miss:
            return equal
    return compared


def likely_pairs(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs (a[i], b[i]) of rows may reach ``percent``."""
    alive, equal = np.arange(len(a)), np.zeros(len(a), np.int64)
    for start in range(0, COMPARED, BATCH):
        part = slice(start, start + BATCH)
        equal[alive] += (left[a[alive], part] == right[b[alive], part]).sum(axis=1)
        alive = alive[equal[alive] >= least_equal(start + BATCH, percent)]
    return alive


def _matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, COMPARED)


def _likely(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their signatures don't rule out."""
    @arrow_udf("boolean")
    def may_reach(left: pa.Array, right: pa.Array) -> pa.Array:
        keep_, rows = np.zeros(len(left), bool), np.arange(len(left))
        keep_[likely_pairs(_matrix(left), _matrix(right), rows, rows, percent)] = True
        return pa.array(keep_)

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("signature").alias(f"{name}_signature"))
    return pairs.join(side("b"), "b").join(side("a"), "a").filter(may_reach("a_signature", "b_signature")).select("a", "b")


def _with_groups(groups: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with what ``groups`` tells of their key; the members of a large group are spread over tasks."""
    heavy = (groups.filter(F.col("members") > BLOCK)
             .select("key", F.lit(1).alias(LEFT_BLOCKS), F.ceil(F.col("members") / BLOCK).cast("int").alias(RIGHT_BLOCKS)))
    return split_join(groups, members, ["key"], BLOCK, heavy=heavy)


def _likely_texts(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The texts of a cell that are part of a likely pair between two components.

    A pair that shares several groups counts in the first of them only.
    """
    def texts(outside: pa.Table, group: pa.Table) -> pa.Table:
        parts = outside, group
        found = [np.zeros(len(part), bool) for part in parts]
        if len(outside) and len(group):
            x, y = (_matrix(part["signature"]) for part in parts)
            x_keys, y_keys = (part["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS) for part in parts)
            x_part, y_part = (part["component"].to_numpy() for part in parts)
            x_size, y_size = (part["n_shingles"].to_numpy() for part in parts)
            key = outside["key"][0].as_py()
            for start in range(0, len(x), 64):
                i = np.arange(start, min(start + 64, len(x)))[:, None]
                near = 100 * np.minimum(x_size[i], y_size) >= percent * np.maximum(x_size[i], y_size)
                a, b = np.nonzero(near & (x_part[i] != y_part))
                a += start
                alive = likely_pairs(x, y, a, b, percent)
                a, b = a[alive], b[alive]
                first = (x_keys[a] == y_keys[b]).argmax(axis=1)
                here = x_keys[a, first] == key
                found[0][a[here]] = found[1][b[here]] = True
        return pa.concat_tables([part.select(["cell", "doc_id", "component"]).filter(pa.array(hit))
                                 .append_column("outside", pa.array(np.full(hit.sum(), side == 0)))
                                 for side, (part, hit) in enumerate(zip(parts, found))])
    return texts


def _links_between(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each text of the first table, one text of every other component whose shingle set is near enough."""
    def links(outside: pa.Table, group: pa.Table) -> pa.Table:
        found = [np.zeros((0, 2), np.int64)]
        if len(outside) and len(group):
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(every)
            every, owner = every[order], owner[order]
            component, ids = group["component"].to_numpy(), group["doc_id"].to_numpy()
            for doc_id, own, packed in zip(*(outside[c].to_pylist() for c in ("doc_id", "component", "shingles"))):
                shingles = np.frombuffer(packed, np.uint64)
                start, end = np.searchsorted(every, shingles, "left"), np.searchsorted(every, shingles, "right")
                uses = end - start
                at = np.arange(uses.sum()) + np.repeat(start - np.cumsum(uses) + uses, uses)
                shared = np.bincount(owner[at], minlength=len(sets))
                near = np.flatnonzero(((100 + percent) * shared >= percent * (sizes + len(shingles))) & (component != own))
                near = near[np.unique(component[near], return_index=True)[1]]
                found.append(np.stack([np.full(len(near), doc_id), ids[near]], axis=1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return links


def _links_across(members: DataFrame, component: DataFrame, texts: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Links that join the components that meet in a group."""
    placed = keep(members.join(component, members["doc_id"] == component["id"], "left")
                  .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed")
    outside = F.ceil((F.col("members") - F.col("largest")) / BLOCK)
    mixed = keep(placed.groupBy("key", "component").agg(F.count("*").alias("n"))
                 .groupBy("key").agg(F.sum("n").alias("members"), F.max("n").alias("largest"), F.max_by("component", "n").alias("main"))
                 .filter("members > largest")
                 .select("key", "members", "main", outside.alias("rows"), F.ceil(F.col("members") / BLOCK).alias("columns")), "mixed-groups")
    told = keep(_with_groups(mixed, placed).join(texts, "doc_id"), "mixed-members")

    def side(part: DataFrame, own: str, other: str) -> DataFrame:
        part = (part.withColumn("_own", F.pmod(F.xxhash64("doc_id"), F.col(own)))
                .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))
        cell = F.xxhash64("key", *(("_own", "_other") if own == "rows" else ("_other", "_own")))
        return part.select(cell.alias("cell"), *(F.col(c).alias(c) for c in ("key", "doc_id", "component", "n_shingles", "bands", "signature")))

    def meet(left: DataFrame, right: DataFrame, work: Callable, schema: str) -> DataFrame:
        return left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(work, schema)

    likely = keep(meet(side(told.filter("component != main"), "rows", "columns"), side(told, "columns", "rows"),
                       _likely_texts(percent), "cell long, doc_id long, component long, outside boolean"), "likely-texts")
    sets = shingle_sets(docs, likely.select("doc_id").distinct(), words)
    likely = keep(likely.join(sets.dropDuplicates(["doc_id"]), "doc_id"), "likely-sets")
    columns = ("cell", "doc_id", "component", "shingles")
    return meet(*(likely.filter(f"outside = {flag}").select(*(F.col(c).alias(c) for c in columns)) for flag in ("true", "false")),
                _links_between(percent), "a long, b long").distinct()


def near_copy_groups(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``, which has doc_id and text.

    Texts link when ``percent`` or more of the shingles in either are in both; a component is
    the smallest doc_id reachable by links, and that document is the one to keep.  Null and
    wordless texts have no shingles, link with nothing and are kept.  Repeated rows link with
    each other and are alike in every column.  A row without a doc_id takes no part: its
    component is null and it is not kept.  No documents give no rows.
    """
    small_arrow_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = keep(docs.mapInArrow(_sketches(words), "doc_id long, n_shingles long, digest string, bands array<long>, "
                                                      "signature binary"), "sketches")
    named = sketches.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    equal = keep(named.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "equal-texts")
    texts = keep(named.join(equal.select("digest", F.col("first_id").alias("doc_id")), ["digest", "doc_id"])
                 .select("doc_id", "n_shingles", "bands", "signature").dropDuplicates(["doc_id"]), "texts")

    every = texts.select(F.explode("bands").alias("key"), "doc_id")
    groups = keep(every.groupBy("key").agg(F.min("doc_id").alias("least"), F.count("*").alias("members")).filter("members > 1"), "groups")
    members = keep(_with_groups(groups, every).select("key", "doc_id", "least"), "members")
    nearest = members.filter("doc_id > least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = keep(verified(_likely(nearest, texts, percent), docs, percent, words), "near-copies")
    component = keep(connected_components(links), "components")
    across = keep(_links_across(members, component, texts, docs, percent, words), "near-copies")
    component = keep(connected_components(links.union(across)), "components")
    named_component = F.coalesce("component", "first_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "digest").join(equal, "digest", "left")
            .join(component, F.col("first_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), named_component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def one_of_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one to keep."""
    return near_copy_groups(read_documents(spark, data_dir))
