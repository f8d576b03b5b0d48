"""Text quality as perplexity under a character model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model.  Its counts cover all
trusted text and are joined, order by order, to probabilities and back-off weights.  The
finished table is dealt to shards of bounded size that each go to the documents in turn,
so texts are never shuffled and the table may outgrow any one machine.

An n-gram is one number, 16 bits a character.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.sieve import sifted
from cinerank.llm.tables import keep, read_documents, read_labels, small_arrow_batches

ORDER = 4
START = 1
SHARD_ROWS = 4_000_000
STEP = 1 << 20


def grams(text: str) -> Iterator[np.ndarray]:
    """Each character with the ORDER - 1 before it, a stretch of the text at a time."""
    for start in range(0, len(text), STEP):
        part = text[max(0, start - ORDER + 1):start + STEP]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        codes = np.maximum(codes, 2)
        # 15 bits a character: those beyond share the upper places, but no two neighbours of one script do.
        codes = np.where(codes > 0x7FFF, 0x3000 + (codes - 0x3000) % 0x5000, codes)
        if not start:
            codes = np.r_[np.full(ORDER - 1, START), codes]
        size = len(codes) - ORDER + 1
        yield sum(codes[i:i + size] << 16 * (ORDER - 1 - i) for i in range(ORDER))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [part for text in batch.column(0).to_pylist() for part in grams(text)]
        if parts:
            gram, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_pydict({"gram": pa.array(gram), "n": pa.array(n)})


def _discounts(counts: DataFrame) -> list[float]:
    """Kneser-Ney discounts of n-grams seen once, twice and more often."""
    seen = {r["n"]: r["count"] for r in counts.filter("n <= 4").groupBy("n").count().collect()}
    one, two, three, four = (max(1, seen.get(i, 0)) for i in range(1, 5))
    y = one / (one + 2 * two)
    return [min(max(d, 0.05), i) for i, d in
            ((0.95, 1 - 2 * y * two / one), (1.9, 2 - 3 * y * three / two), (2.8, 3 - 4 * y * four / three))]


def fit(texts: DataFrame) -> DataFrame:
    """The model: (gram, length, log_p, log_backoff), from all rows of ``texts``, a column text.

    ``log_p`` is the last character's log-probability after the others; ``log_backoff``
    the weight of shorter contexts after the whole gram, null where it is never a context.
    """
    small_arrow_batches(texts.sparkSession)
    counts = keep(texts.filter("text != ''").select("text").mapInArrow(_count, "gram long, n long")
                  .groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    levels = [counts]
    for length in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.col("gram").bitwiseAND((1 << 16 * length) - 1).alias("gram"))
                      .agg(F.count("*").alias("n")))
    symbols = max(1, levels[-1].count())
    shorter, weights = None, []
    for length, level in enumerate(reversed(levels), 1):
        once, twice, more = _discounts(level)
        discount = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        level = level.select("gram", "n", F.shiftright("gram", 16).alias("context"), discount.alias("off"))
        context = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("backoff"))
        own = level.join(context, "context")
        lower = F.lit(1.0 / symbols)
        if shorter is not None:
            weights.append(context.select(F.col("context").alias("gram"), F.lit(length - 1).alias("length"),
                                          F.log("backoff").alias("log_backoff")))
            own = own.join(shorter.select(F.col("gram").alias("tail"), F.col("p").alias("lower")),
                           F.col("gram").bitwiseAND((1 << 16 * (length - 1)) - 1) == F.col("tail"))
            lower = F.col("lower")
        p = (F.col("n") - F.col("off")) / F.col("total") + F.col("backoff") * lower
        shorter = keep(own.select("gram", F.lit(length).alias("length"), p.alias("p")), "probabilities")
        weights.append(shorter.select("gram", "length", F.log("p").alias("log_p")))
    columns = ("gram", "length", "log_p", "log_backoff")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), weights)
    return rows.groupBy("gram", "length").agg(F.max("log_p").alias("log_p"), F.max("log_backoff").alias("log_backoff")).select(*columns)


class Shard:
    """The part of the model for characters that follow certain characters."""

    def __init__(self, rows: pa.Table, number: int, shards: int, unseen: float):
        self.number, self.shards, self.unseen = number, shards, unseen
        self.p, self.backoff = ([self._of(rows, n, c) for n in range(1, ORDER + 1)] for c in ("log_p", "log_backoff"))

    @staticmethod
    def _of(rows: pa.Table, length: int, column: str) -> tuple[np.ndarray, np.ndarray]:
        known = (rows["length"].to_numpy() == length) & rows[column].is_valid().to_numpy()
        gram, value = rows["gram"].to_numpy()[known], rows[column].to_numpy()[known]
        order = np.argsort(gram)
        return gram[order], value[order]

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table[0], gram), max(0, len(table[0]) - 1))
        return (table[0][at] == gram, table[1][at]) if len(table[0]) else (np.zeros(len(gram), bool), np.zeros(len(gram)))

    def log_p(self, gram: np.ndarray) -> tuple[float, int]:
        """Summed log-probability and number of the characters this shard is for."""
        if self.shards > 1:
            gram = gram[(gram >> 16 & 0xFFFF) % self.shards == self.number]
        total, size = 0.0, len(gram)
        for length in range(ORDER, 0, -1):
            hit, value = self._find(self.p[length - 1], gram)
            total += value[hit].sum()
            gram = gram[~hit]
            if length > 1 and len(gram):
                known, weight = self._find(self.backoff[length - 2], gram >> 16)
                total += weight[known].sum()
                gram = gram & ((1 << 16 * (length - 1)) - 1)
        return total + len(gram) * self.unseen, size


def perplexities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """(doc_id, perplexity) per character of each whole text; null for null and empty texts.

    Rows that share a doc_id are scored as one text.
    """
    spark = docs.sparkSession
    small_arrow_batches(spark)
    model = keep(model, "character-model")
    size = model.count()
    shards, parts = math.ceil(size / SHARD_ROWS) or 1, []
    for number in range(shards):
        # Grams and contexts with the same last context character belong together; single characters to all.
        last = F.shiftright("gram", 16).bitwiseAND(0xFFFF) % shards == number
        context = F.col("gram").bitwiseAND(0xFFFF) % shards == number
        rows = model.filter((F.col("length") == 1) | last | (context & F.col("log_backoff").isNotNull())).toArrow()
        shard = spark.sparkContext.broadcast(Shard(rows, number, shards, -math.log(max(2, size))))

        def score(batches: Iterator[pa.RecordBatch], shard=shard) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                told = [[shard.value.log_p(part) for part in grams(text or "")] for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0), "log_p": pa.array([sum(p for p, _ in t) for t in told], pa.float64()),
                    "n": pa.array([sum(n for _, n in t) for t in told], pa.int64())})

        parts.append(docs.select("doc_id", "text").mapInArrow(score, "doc_id long, log_p double, n long"))
    return (reduce(DataFrame.union, parts).groupBy("doc_id").agg(F.sum("log_p").alias("log_p"), F.sum("n").alias("n"))
            .select("doc_id", F.when(F.col("n") > 0, F.exp(-F.col("log_p") / F.col("n"))).alias("perplexity")))


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.98) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, keep) for each document.

    ``docs`` has doc_id, lang and text, ``trusted`` the doc_ids of good texts.  Four fifths
    of these teach the model, the others set each language's threshold: the ``quantile`` of
    their perplexities.  A language without any takes the highest threshold of the others;
    without trusted text everything is kept.  Null and empty texts aren't kept.
    """
    taught = F.pmod(F.xxhash64("doc_id"), F.lit(5)) > 0
    ids = keep(trusted.select("doc_id").distinct(), "trusted")
    good = sifted(docs, ids.filter(taught)).join(ids.filter(taught), "doc_id", "left_semi")
    scored = keep(docs.select("doc_id", "lang").join(perplexities(docs, fit(good)), "doc_id", "left"), "perplexities")
    limits = (scored.join(ids.filter(~taught), "doc_id", "left_semi").groupBy("lang")
              .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")))
    highest = limits.agg(F.max("threshold")).first()[0]
    limit = F.coalesce("threshold", F.lit(highest if highest is not None else float("inf")))
    return (scored.alias("s").join(limits.alias("l"), F.expr("s.lang <=> l.lang"), "left")
            .select("doc_id", "s.lang", "perplexity", limit.alias("threshold"),
                    F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("keep")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document and whether it reads like the documents labelled good."""
    trusted = read_labels(spark, data_dir).filter("quality = 1 AND toxic = 0")
    return judge_quality(read_documents(spark, data_dir), trusted)
