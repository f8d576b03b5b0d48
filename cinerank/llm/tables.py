"""Readers of the corpus tables, and where their intermediate results are kept."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from cinerank.session import fresh_dir
from cinerank.sources.sinks import materialize
from cinerank.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(table_path(data_dir, "embeddings"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(table_path(data_dir, "benchmark"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(table_path(data_dir, "conversations"))


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that it is computed once.

    The folder is the one ``spark.checkpoint.dir`` names.  A local session without
    that setting gets a temporary folder of its own; on a cluster it must be set.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named and context.master.startswith("local["):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cinerank-"))
    return materialize(df, fresh_dir(spark, label))


def small_arrow_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Hand texts to Python by size, not by row count, so long texts don't fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{megabytes}m")
