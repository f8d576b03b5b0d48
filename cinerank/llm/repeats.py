"""Passages that repeat text seen earlier in the corpus, found by hashing lines and runs of words.

The first occurrence in the order of doc_id and offset stays, all later ones are repeats.  A
whole line counts whatever its length.  Inside lines that are new, a run of words counts from
``min_words`` words, wherever it begins and ends.  Such runs are found by hashing some shorter
runs, chosen by their content alone, so that equal texts choose equal ones; the words around
them are then compared with those around the first occurrence.  Case, spacing and punctuation
at the ends of words make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from cinerank.llm.sieve import sifted
from cinerank.llm.tables import keep, read_documents, small_arrow_batches

MIN_WORDS = 30
COMMON = 2000
SPACE = np.array([chr(i).isspace() for i in range(0x3002)])
MARK = np.array([chr(i) in ".,;:!?\"'()-" for i in range(0x3002)])
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words of a text: their hashes, and where they start and end with what belongs to them."""

    def __init__(self, text: str):
        lower = text.lower()
        if len(lower) != len(text):
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4")
        known = np.minimum(codes, len(SPACE) - 1)
        space, mark = SPACE[known], MARK[known]
        edge = space | mark
        between = space | mark & (np.r_[True, edge[:-1]] | np.r_[edge[1:], True])[:len(codes)]
        inside = np.r_[False, ~between, False]
        first, last = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        self.hash = np.zeros(0, np.uint64)
        if len(first):
            size = last - first
            begin = np.cumsum(size) - size
            powers = np.multiply.accumulate(np.full(size.max(), FACTOR))
            place = np.arange(size.sum()) - np.repeat(begin, size)
            told = np.add.reduceat(codes[~between].astype(np.uint64) * powers[place], begin)
            told = (told ^ told >> np.uint64(32)) * MIX
            self.hash = told ^ told >> np.uint64(29)
        spaces, breaks = np.flatnonzero(space), np.flatnonzero(codes == 10)
        self.line = np.searchsorted(breaks, first)
        self.line_start, self.line_end = np.r_[0, breaks + 1], np.r_[breaks, len(codes)]
        self.end = np.minimum(np.r_[spaces, len(codes)][np.searchsorted(spaces, last)], np.r_[first[1:], len(codes)][:len(first)])
        self.start = np.maximum(np.r_[0, self.end[:-1]][:len(first)], self.line_start[self.line])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """First word of each line that has any, and the number of its words."""
        _, at, size = np.unique(self.line, return_index=True, return_counts=True)
        return at, size

    def chosen(self, size: int, reach: int) -> np.ndarray:
        """First words of runs of ``size`` words: the one of least hash among any ``reach`` neighbours."""
        runs = len(self.hash) - size + 1
        if runs < reach:
            return np.zeros(0, np.int64)
        told = np.zeros(runs, np.uint64)
        for i in range(size):
            told = told * FACTOR + self.hash[i:i + runs]
        told = (told ^ told >> np.uint64(32)) * MIX
        return np.unique(np.lib.stride_tricks.sliding_window_view(told, reach).argmin(axis=1) + np.arange(runs - reach + 1))


def _numbered(found: DataFrame) -> DataFrame:
    """``found`` with a column passage: one number for all that overlaps or touches in a document."""
    order = Window.partitionBy("doc_id").orderBy("at", "to")
    reached = F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("new", F.coalesce((F.col("at") > reached).cast("int"), F.lit(1)))
            .withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("new"))


def _with_first(units: DataFrame, repeated: DataFrame) -> DataFrame:
    """The units whose digest is in ``repeated``, each beside the first of its kind.

    Fewer than ``COMMON`` digests can each make up a ``COMMON``-th of all units.  Those go to
    the units, so that a line found everywhere isn't gathered in one task.  Of the others,
    only units that may be repeated are shuffled.
    """
    least = units.count() // COMMON + 1
    common, rare = repeated.filter(F.col("uses") > least), repeated.filter(F.col("uses") <= least)
    return (units.join(F.broadcast(common), "digest")
            .union(sifted(units, rare, "digest").join(rare, "digest")))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: (doc_id, start, end, words, first_doc_id).

    ``docs`` has doc_id and text.  Offsets are characters of the original text, ``end``
    exclusive; ``first_doc_id`` is the document that has the beginning of the passage first.
    A document repeated under its own id keeps its first copy of everything that the table
    yields, so its rows should be made distinct first.  Null texts, empty texts and rows
    without a doc_id have no passages.
    """
    reach = min_words // 2
    size = min_words - reach + 1  # so any min_words equal words hold a chosen run, and chosen runs overlap

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, digests = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = Words(text)
                lines, lengths = words.lines()
                runs = words.chosen(size, reach)
                at, n = np.r_[lines, runs], np.r_[lengths, np.full(len(runs), size)]
                whole = np.arange(len(at)) < len(lines)
                start, end = words.start[at], words.end[at + n - 1]
                number = words.line[lines]
                start[:len(lines)], end[:len(lines)] = words.line_start[number], words.line_end[number]
                parts.append((np.full(len(at), doc_id), at, n, start, end, whole))
                data = words.hash.tobytes()
                digests += [xxhash.xxh3_128_digest(data[8 * a:8 * (a + m)], seed=w)
                            for a, m, w in zip(at.tolist(), n.tolist(), whole.tolist())]
            if digests:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_())
                columns = [pa.array(np.concatenate(c), k) for c, k in zip(zip(*parts), kinds)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(digests, pa.binary())],
                                                 ["doc_id", "at", "words", "start", "end", "line", "digest"])

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                words = Words(text)
                for at in places:
                    before, after = slice(max(0, at - reach), at), slice(at + size, at + size + reach)
                    rows.append((doc_id, at, words.hash[before][::-1].view(np.int64), words.start[before][::-1],
                                 words.hash[after].view(np.int64), words.end[after]))
            if rows:
                longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int32(), longs, ints, longs, ints))],
                    ["doc_id", "at", "before", "starts", "after", "ends"])

    small_arrow_batches(docs.sparkSession)
    texts = docs.filter("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text")
    units = keep(texts.mapInArrow(cut, "doc_id long, at int, words int, start int, end int, line boolean, digest binary"), "units")
    repeated = keep(units.groupBy("digest").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("uses"))
                    .filter("uses > 1"), "repeated")
    later = (_with_first(units, repeated)
             .filter(F.struct("doc_id", "at") > F.col("first"))
             .selectExpr("doc_id", "at", "at + words AS to", "start", "end", "line",
                         "first.doc_id AS first_doc_id", "first.at AS first_at"))
    later = keep(_numbered(later), "repeats")
    # All inside a passage is known to be repeated; only its outermost runs may go on further.
    runs = later.filter("NOT line")
    edges = (runs.groupBy("doc_id", "passage").agg(*(f(F.struct("at", "to", "start", "end", "line", "first_doc_id", "first_at")).alias(n)
                                                      for f, n in ((F.min, "left"), (F.max, "right"))))
             .select("doc_id", F.explode(F.array_distinct(F.array("left", "right"))).alias("run")).select("doc_id", "run.*"))
    places = keep(edges.select("doc_id", "at").union(edges.select("first_doc_id", "first_at"))
                  .groupBy("doc_id").agg(F.collect_set("at").alias("places")), "places")
    near = keep(sifted(texts, places).join(places, "doc_id").select("doc_id", "text", "places")
                .mapInArrow(around, "doc_id long, at int, before array<long>, starts array<int>, after array<long>, ends array<int>"), "surroundings")
    first = near.selectExpr("doc_id AS first_doc_id", "at AS first_at", "before AS first_before", "after AS first_after")

    def equal(side: str) -> str:
        differs = f"array_position(zip_with({side}, first_{side}, (a, b) -> a <=> b), false)"
        return f"int(if({differs} = 0, size({side}), {differs} - 1))"

    grown = (edges.join(near, ["doc_id", "at"]).join(first, ["first_doc_id", "first_at"])
             .selectExpr("*", f"{equal('before')} AS more_before", f"{equal('after')} AS more_after")
             .selectExpr("doc_id", "at - more_before AS at", "to + more_after AS to",
                         "if(more_before > 0, starts[more_before - 1], start) AS start",
                         "if(more_after > 0, ends[more_after - 1], end) AS end", "line", "first_doc_id"))
    return (_numbered(later.select(*grown.columns).union(grown)).groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("to") - F.min("at")).alias("words"),
                 F.min_by("first_doc_id", F.struct("at", "first_doc_id")).alias("first_doc_id"), F.max("line").alias("line"))
            .filter(F.col("line") | (F.col("words") >= min_words)).drop("passage", "line"))


@arrow_udf(StringType())
def _without(texts: pa.Array, passages: pa.Array) -> pa.Array:
    kept = []
    for text, cuts in zip(texts.to_pylist(), passages.to_pylist()):
        at, parts = 0, []
        for cut in cuts or []:
            parts.append(text[at:cut["start"]])
            at = cut["end"]
        kept.append(text if not at else "".join([*parts, text[at:]]))
    return pa.array(kept, pa.string())


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the passages; all columns and rows stay, a text may become empty."""
    cuts = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    columns = [_without("d.text", "c.cuts").alias("text") if c == "text" else F.col(f"d.{c}") for c in docs.columns]
    return docs.alias("d").join(cuts.alias("c"), F.expr("d.doc_id = c.doc_id"), "left").select(*columns)


def corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the documents that repeats earlier text."""
    return repeated_passages(read_documents(spark, data_dir))
