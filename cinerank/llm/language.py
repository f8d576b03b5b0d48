"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cinerank.llm.tables import read_documents, small_arrow_batches

BUCKETS = 1 << 15
LONGEST_GRAM = 3
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")  # also finds number signs such as ½, which are no letters
STEP = 1 << 20  # characters counted at a time, so a long text needs no more memory than a short one


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams of 1 to LONGEST_GRAM characters occur in the lower-cased text."""
    counts = np.zeros(BUCKETS, np.int64)
    shift = np.uint32(32 - (BUCKETS.bit_length() - 1))
    for start in range(0, len(text), STEP):
        part = text[start:start + STEP + LONGEST_GRAM - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        grams = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST_GRAM, len(codes))):
            grams = (grams[:len(codes) - n] + codes[n:] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
            grams ^= grams >> np.uint32(15)
            counts += np.bincount((grams * np.uint32(0x85EBCA6B))[:STEP] >> shift, minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # a row for each bucket, a column for each language

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability under equal priors."""
        if not text or not self.languages or not any(found[0].isalpha() for found in LETTER.finditer(text)):
            return UNKNOWN, 0.0
        counts = gram_counts(text)
        seen = np.flatnonzero(counts)
        scores = counts[seen] @ self.log_probs[seen]
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            totals[lang] = totals.get(lang, 0) + gram_counts(text)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                          "bucket": pa.array(seen, pa.int32()),
                                          "n": pa.array(counts[seen], pa.int64())})


def train(labelled: DataFrame, docs_per_language: int = 10_000) -> LanguageModel:
    """Fit the model on texts with a language, ``labelled`` having doc_id, text and lang.

    Of each language about ``docs_per_language`` documents are used, chosen by a hash of
    doc_id; every language counts, however rare, and takes 128 KB of the model.  Rows whose text or language is null teach nothing.  Without
    any labelled text the model knows no language and answers ``und``.  Repeated rows count each time.
    """
    small_arrow_batches(labelled.sparkSession)
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    known = labelled.groupBy("lang").count().collect()
    if not known:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    rate = F.create_map(*[F.lit(x) for r in known for x in (r["lang"], min(1.0, docs_per_language / r["count"]))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate[F.col("lang")] * 1_000_000
    counted = (labelled.filter(chosen).select("lang", "text")
               .mapInArrow(_count_by_language, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(counted["lang"].unique().to_pylist())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    column = {lang: i for i, lang in enumerate(languages)}
    counts[counted["bucket"].to_numpy(), [column[x] for x in counted["lang"].to_pylist()]] += counted["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct (lang, score) for each whole text; null texts and texts without letters are ``und``, 0."""
    small_arrow_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        told = [shared.value.predict(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in told], pa.string()), pa.array([score for _, score in told], pa.float64())],
            ["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Every fourth document, by checksum of its id, is kept from training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out ones."""
    docs = read_documents(spark, data_dir)
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_of(spark, model, F.col("text")).alias("_told"))
            .select("doc_id", "held_out", F.col("_told.lang").alias("lang_pred"), F.col("_told.score").alias("score")))
