"""From raw documents to packed training sequences.

Each stage reads the table that the one before it has written, so a stage can be run
again by itself and a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.jaccard import jaccard_components
from cinerank.llm.language import UNKNOWN, language_of, train
from cinerank.llm.mixing import take_mix
from cinerank.llm.packing import pack_documents, tokenizer_definition
from cinerank.llm.personal import mask_personal_data, train_tagger
from cinerank.llm.tables import keep, read_documents

LEAST_SCORE = 0.5


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is told with more than even odds."""
    told = docs.select(F.struct(*docs.columns).alias("doc"), language_of(spark, train(docs), F.col("text")).alias("told"))
    return told.filter((F.col("told.lang") != UNKNOWN) & (F.col("told.score") > LEAST_SCORE)).select("doc.*")


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = keep(jaccard_components(docs), "copies")
    copies = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = mask_personal_data(docs, train_tagger(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return take_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and their places in sequences of equal length."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("language identification", known_languages),
    ("near copies", one_of_each_text),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
