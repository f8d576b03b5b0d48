"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of documents in shuffled order, served at a rate
proportional to its target.  A document's virtual finish time is the number of
words its source has sent by the end of it, divided by the source's target.  The
mix is the global order of finish times, cut off at the total budget.  Then each source's
next document is taken too, if that brings the source nearer to its target.  A source whose target exceeds its size is queued again, up to ``max_repeats`` times.

Running totals are taken in two steps so that no source meets in one task: a
source's shuffled order is cut into about sqrt(rows) ranges, the ranges' sums are
accumulated, and rows are accumulated inside their range only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.tables import keep, read_documents

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: int) -> DataFrame:
    """Each source's target, from one row (source, source_size) per source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the size of everything.  A target stops at ``max_repeats`` times
    its source's size and the excess is shared out again by weight.  Taken in order
    of size per weight, a source is capped exactly when what is left, shared among
    it and all later sources, would exceed its cap.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(share)
              - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
             / F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
    capped = F.col("_level") * F.col("_weight") >= F.col("_cap")
    return (sizes.withColumn("_weight", weight).withColumn("_cap", cap)
            .withColumn("_level", level)
            .withColumn("_shared", F.min(F.when(~capped, F.struct(F.col("_cap") / F.col("_weight"), "_level")))
                        .over(everything)["_level"])
            .select("source", "source_size",
                    F.when(capped, F.col("_cap")).otherwise(F.col("_shared") * F.col("_weight"))
                    .alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    ``docs`` needs doc_id, source and text; other columns are ignored.  A text's size
    is its number of words, 0 for null.  Rows that share a doc_id and source are one
    document of their joint size, taken together.  Null ids and null sources are
    values like any other.  Documents without words are never taken.  No documents
    give no rows.  The same input and seed always give the same mix.
    """
    units = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                 .groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mix-sizes")
    ranges = max(1, math.isqrt(units.count()))
    shuffled = (units.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
                .withColumn("_range", F.pmod(F.shiftright("_order", 20), F.lit(ranges))))

    in_range = shuffled.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    targets = source_targets(in_range.groupBy("source").agg(F.sum("_size").alias("source_size")),
                             weights, share, max_repeats)
    before = (F.sum("_size").over(Window.partitionBy("source").orderBy("_range")) - F.col("_size"))
    starts = (in_range.withColumn("_before", before).alias("r")
              .join(targets.alias("t"), F.expr("r.source <=> t.source"))
              .select("r.source", "_range", "_before", "source_size", "target"))
    sent = F.col("_before") + F.sum("size").over(
        Window.partitionBy("u.source", "u._range").orderBy("_order", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0))
    queued = keep(shuffled.alias("u")
                  .join(starts.alias("s"), F.expr("u.source <=> s.source AND u._range = s._range"))
                  .select("doc_id", "u.source", "size", "_order", "source_size", "target",
                          sent.alias("_sent")), "mix-queue")

    finish = F.try_divide(F.col("_sent") + F.col("_pass") * F.col("source_size"), F.col("target"))
    served = (queued.filter("size > 0 AND target > 0")
              .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("_key", F.struct(finish.alias("finish"), "_order", "doc_id",
                                           F.col("source").isNull().alias("no_source"), "source")))
    taken = F.lit(0)
    if (last := _last_served(served, ranges)) is not None:
        for turn in range(max_repeats):
            time = F.try_divide(F.col("_sent") + F.lit(turn) * F.col("source_size"), F.col("target"))
            key = F.struct(time, "_order", "doc_id", F.col("source").isNull(), "source")
            taken = taken + (key <= last).cast("int")
        taken = F.when(F.expr("size > 0 AND target > 0"), taken).otherwise(0)
    mix = queued.select("doc_id", "source", "size", "source_size", "target", taken.cast("int").alias("copies"))
    waiting = served if last is None else served.filter(F.col("_key") > last)
    following = waiting.groupBy("source").agg(F.min(F.struct("_key", "size")).alias("next"))
    short = (mix.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).alias("t")
             .join(following.alias("n"), F.expr("t.source <=> n.source AND 2 * (t.target - t.taken) > n.next.size"))
             .select("t.source", "n.next._key.doc_id", F.lit(1).alias("more")))
    return (mix.alias("m").join(short.alias("s"), F.expr("m.source <=> s.source AND m.doc_id <=> s.doc_id"), "left")
            .select("m.doc_id", "m.source", "size", "source_size", "target",
                    (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")))


def _last_served(served: DataFrame, ranges: int) -> Column | None:
    """The sort key of the last document that fits into the budget, the sum of all targets.

    Finish times are cut into ranges; only the range in which the budget runs out is
    sorted.  Nearly all of the budget is spent by time 1, when every source reaches
    its target.
    """
    budget = (served.select("source", "target").distinct().agg(F.sum("target")).first()[0])
    if budget is None:
        return None
    timed = served.withColumn("_slot", F.floor(F.least(F.col("_key.finish"), F.lit(2.0)) * ranges))
    slots = timed.groupBy("_slot").agg(F.sum("size").alias("_size"))
    upto = F.sum("_size").over(Window.orderBy("_slot"))
    slots = slots.withColumn("_upto", upto)
    full = slots.filter(F.col("_upto") <= budget + 0.5).agg(F.max("_slot"), F.max("_upto")).first()
    done, spent = (-1, 0) if full[0] is None else full
    edge = slots.filter(F.col("_slot") > done).agg(F.min("_slot")).first()[0]
    fitting = timed.filter(F.col("_slot") == done).select("_key")
    if edge is not None:
        running = F.sum("size").over(Window.orderBy("_key").rowsBetween(Window.unboundedPreceding, 0))
        fitting = fitting.union(timed.filter(F.col("_slot") == edge).withColumn("_run", running)
                                .filter(F.col("_run") + spent <= budget + 0.5).select("_key"))
    last = fitting.agg(F.max("_key").alias("k")).first()["k"]
    if last is None:
        return None
    kinds = ("double", "long", "long", "boolean", "string")
    return F.struct(*[F.lit(v).cast(k) for v, k in zip(last, kinds)])


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mix_sources`` takes it."""
    plan = mix_sources(docs, **options).filter("copies > 0").select("doc_id", "source", "copies")
    return (docs.alias("d").join(plan.alias("p"), F.expr("d.doc_id <=> p.doc_id AND d.source <=> p.source"))
            .select("d.*", F.explode(F.sequence(F.lit(1), F.col("p.copies"))).alias("_copy"))
            .drop("_copy"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    return (mix_sources(read_documents(spark, data_dir))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))
