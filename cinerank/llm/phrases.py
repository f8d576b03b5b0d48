"""Collocations: phrases whose words occur together far more often than apart.

Occurrences are counted level by level.  A phrase can't be more frequent than its parts,
so pairs are counted only where both words are frequent, and phrases of three words only
where both of their pairs are.  The frequent ones of a level reach the next as a bitmap of
bounded size; what passes by chance is counted and then dropped, so counts stay exact.

Each task counts in a trie (``phrase_trie``).  The runs that leave it are dealt by
prefix, a byte of each of a phrase's word ids, and merged there.  So even the phrases that
begin with a very common word lie in many partitions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from cinerank.llm.bitmap import bitmap_of, may_hold
from cinerank.llm.phrase_trie import PhraseTrie
from cinerank.llm.shingles import scramble, word_hashes
from cinerank.llm.tables import keep, read_documents, small_arrow_batches
from cinerank.operators.topk import top_k_per_group

LEAST_COUNT = 10
TOP = 2000
BREAK = re.compile(r"[.,;:!?\n-\r]+")
BREAK_AS_SPACE = bytes.maketrans(b".,;:!?", b"      ")
BETWEEN = "\udcff"  # stored text never holds this character; as a word of its own it marks a break
JOINED = 1 << 20  # characters of one language that are worked on together
MIX = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]
Run = list[tuple[bytes, int]]


def _word_ids(text: str, seeds: np.ndarray | np.uint64) -> np.ndarray:
    """One id for each word; a word has another id in every language."""
    return scramble(word_hashes(text) ^ seeds)


def _seed(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest(lang))


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return scramble(first * MIX + second)


@arrow_udf(LongType())
def _pair_id(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(_pair_ids(first.to_numpy().view(np.uint64), second.to_numpy().view(np.uint64)).view(np.int64))


def _joined_texts(batches: Batches) -> Iterator[tuple[str, str]]:
    """(lang, text) with many texts of one language put together, each on lines of its own."""
    for batch in batches:
        waiting: dict[str, list[str]] = defaultdict(list)
        length: dict[str, int] = defaultdict(int)
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            waiting[lang].append(text)
            length[lang] += len(text)
            if length[lang] > JOINED:
                yield lang, "\n".join(waiting.pop(lang))
                del length[lang]
        yield from ((lang, "\n".join(texts)) for lang, texts in waiting.items())


def _count_words(batches: Batches) -> Batches:
    def rows(run: Run) -> pa.RecordBatch:
        words, langs = zip(*(key.decode("utf-8", "surrogatepass").split(BETWEEN) for key, _ in run))
        seeds = {lang: _seed(lang) for lang in set(langs)}
        ids = _word_ids(" ".join(words), np.array([seeds[lang] for lang in langs]))
        return pa.RecordBatch.from_pydict({
            "lang": pa.array(langs, pa.string()), "word": pa.array(words, pa.string()),
            "w1": pa.array(ids.view(np.int64)), "n": pa.array([count for _, count in run], pa.int64())})

    trie = PhraseTrie(stride=1, levels=4)
    for lang, text in _joined_texts(batches):
        end = (BETWEEN + lang).encode("utf-8", "surrogatepass")
        words = text.encode().lower().translate(BREAK_AS_SPACE).split()
        yield from map(rows, trie.add(word + end for word in words))
    yield from map(rows, trie.rest())


def _count_phrases(size: int, frequent: np.ndarray) -> Callable[[Batches], Batches]:
    """Phrases of 2 or 3 words whose parts, one word shorter, are in the bitmap ``frequent``."""
    def rows(run: Run) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(key for key, _ in run), np.int64).reshape(-1, size)
        return pa.RecordBatch.from_pydict({**{f"w{i + 1}": pa.array(ids[:, i]) for i in range(size)},
                                           "n": pa.array([count for _, count in run], pa.int64())})

    def count(batches: Batches) -> Batches:
        trie = PhraseTrie(stride=8, levels=size)
        for lang, text in _joined_texts(batches):
            ids = _word_ids(BREAK.sub(f" {BETWEEN} ", text), _seed(lang))
            parts, inside = ids, ids != _word_ids(BETWEEN, _seed(lang))
            if size == 3:
                parts, inside = _pair_ids(ids[:-1], ids[1:]), inside[:-1] & inside[1:]
            good = inside & may_hold(frequent, parts)
            at = np.flatnonzero(good[:-1] & good[1:])
            keys = np.stack([ids[at + i] for i in range(size)], axis=1)
            yield from map(rows, trie.add(keys.view(f"V{8 * size}").ravel().tolist()))
        yield from map(rows, trie.rest())
    return count


def _merged(runs: DataFrame, ids: list[str], names: tuple[str, ...] = ()) -> DataFrame:
    """The tasks' counts summed, dealt by a byte of every id."""
    prefix = sum((F.col(c).bitwiseAND(255) * 256**i for i, c in enumerate(ids)), F.lit(0))
    return (runs.withColumn("prefix", prefix).repartition("prefix").groupBy("prefix", *ids, *names)
            .agg(F.sum("n").alias("n")).drop("prefix"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (l r)) without overflow; at most 1000000, for no part is rarer than the phrase."""
    wide = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide(a) * wide(a)), wide(left) * wide(right))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, share: int = 50, top: int = TOP) -> DataFrame:
    """Each language's best phrases of 2 or 3 words: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has text and lang.  Words are lower-cased in A-Z and phrases never cross
    punctuation or line ends.  ``a`` is how often the phrase occurs, at least ``least``
    times, ``l`` and ``r`` how often its two parts do where it holds together worst, and
    ``n`` the words of the language.  The score is a a / (l r) in millionths.  A pair is
    left out if a longer phrase around it accounts for ``share`` percent of it or more.
    Null and empty texts have no words, a null language is ``und``, and repeated rows count
    each time.  No words give no rows.
    """
    small_arrow_batches(docs.sparkSession)
    texts = docs.filter("text IS NOT NULL").select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = keep(_merged(texts.mapInArrow(_count_words, "lang string, word string, w1 long, n long"),
                           ["w1"], ("lang", "word")), "words")
    words = counted.filter(F.col("n") >= least)
    pairs = keep(_merged(texts.mapInArrow(_count_phrases(2, bitmap_of(words.select("w1"))), "w1 long, w2 long, n long"),
                         ["w1", "w2"]).filter(F.col("n") >= least), "word-pairs")
    frequent = bitmap_of(pairs.select(_pair_id("w1", "w2").alias("id")))
    threes = keep(_merged(texts.mapInArrow(_count_phrases(3, frequent), "w1 long, w2 long, w3 long, n long"),
                          ["w1", "w2", "w3"]).filter(F.col("n") >= least), "word-triples")

    def word(i: int) -> DataFrame:
        return words.select("lang", F.col("w1").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"))

    def pair(i: int) -> DataFrame:
        return pairs.select(F.col("w1").alias(f"w{i}"), F.col("w2").alias(f"w{i + 1}"), F.col("n").alias(f"n{i}{i + 1}"))

    def cut(left: str, right: str, place: int) -> Column:
        return F.struct(_score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(place),
                        F.col(left).alias("l"), F.col(right).alias("r"))

    around = (threes.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"))))
                            .alias("p"), "n").groupBy("p.w1", "p.w2").agg(F.max("n").alias("longer")))
    short = (pairs.join(around, ["w1", "w2"], "left").filter(F.expr(f"longer IS NULL OR 100 * longer < {share} * n"))
             .join(word(1), "w1").join(word(2).drop("lang"), "w2")
             .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "n", cut("n1", "n2", 1).alias("cut")))
    long = (threes.join(pair(1), ["w1", "w2"]).join(pair(2), ["w2", "w3"])
            .join(word(1), "w1").join(word(2).drop("lang"), "w2").join(word(3).drop("lang"), "w3")
            .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "n",
                    F.array_min(F.array(cut("n1", "n23", 1), cut("n12", "n3", 2))).alias("cut")))
    found = short.union(long).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = top_k_per_group(found, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    return (best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                            "a", "l", "r", "n", F.col("score").cast("long").alias("score")))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand best collocations of every language of the documents."""
    return collocations(read_documents(spark, data_dir))
