"""Continuous rating ingest: typed rows appended, rejected lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import fresh_dir
from cinerank.sources.lines import parse_rating_lines
from cinerank.sources.tables import LINES_SCHEMA
from cinerank.streaming.common import file_stream, read_batches, run_until_caught_up, table_files, write_batch

TYPED_SCHEMA = "file_name string, line_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint"
TYPED_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating", "ts"]
QUARANTINE_SCHEMA = "file_name string, line_no bigint, value string"


def run_rating_line_stream(spark: SparkSession, source_dir: str, output_dir: str,
                           glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Ingest rating export files as they arrive into ``<out>/ratings`` and ``<out>/quarantine``.

    Each micro-batch is parsed once and kept for its two writes; both tables
    are written under the batch id, so a replayed batch overwrites its own files.
    """
    lines = file_stream(spark, source_dir, LINES_SCHEMA, glob, max_files_per_trigger)
    parsed = parse_rating_lines(lines)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.filter("accepted").select(*TYPED_COLUMNS),
                        f"{output_dir}/ratings", batch_id)
            write_batch(batch.filter(~F.col("accepted")).select("file_name", "line_no", "value"),
                        f"{output_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(parsed, f"{output_dir}/_checkpoint", on_batch)


def ingested_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed ratings table written by the stream."""
    return read_batches(spark, f"{output_dir}/ratings", TYPED_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rejected lines written by the stream."""
    return read_batches(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def stream_ingest_ratings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the rating export lines of a data folder to completion; return the typed rows."""
    out = output_dir or fresh_dir(spark, "stream-ingest")
    run_rating_line_stream(spark, table_files(data_dir, "rating_lines"), out)
    return ingested_ratings(spark, out)
