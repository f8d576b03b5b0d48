"""Streaming genre statistics and leaderboards over arriving ratings.

Running counts and sums per genre and user live in a table keyed by batch: each
micro-batch adds its own ratings to the earlier totals of their keys and writes the
keys that it changed.  Nothing is dropped for lateness, since the counts have no time
window.  (Spark's state store would look up and save every key on its own.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.genres import movie_genres
from cinerank.operators.leaderboards import LEADERS
from cinerank.operators.topk import top_k_per_group
from cinerank.session import fresh_dir
from cinerank.sources.tables import RATINGS_SCHEMA, read_movies, valid_ratings
from cinerank.streaming.common import (BATCH_ID, file_stream, read_batches, run_until_caught_up, table_files,
                                       write_batch, written_batches)

STATS_SCHEMA = "genre string, user_id bigint, genre_count bigint, genre_sum double"
TOP_SCHEMA = "genre string, rank int, user_id bigint, genre_count bigint"


def genre_user_sums(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, user_id, genre_count, genre_sum`` over valid ratings."""
    rated = valid_ratings(ratings).join(movie_genres(movies), "movie_id")
    return (rated.groupBy("genre", "user_id")
            .agg(F.count("*").alias("genre_count"), F.sum("rating").alias("genre_sum")))


def write_changes(spark: SparkSession, batch: DataFrame, movies: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write the new totals of every genre and user that a batch brings ratings of to ``<out>/changes``."""
    totals = genre_user_sums(batch, movies)
    if batch_id:
        known = _current_sums(spark, output_dir, batch_id - 1).withColumnsRenamed({"genre_count": "_count", "genre_sum": "_sum"})
        totals = (totals.join(known, ["genre", "user_id"], "left")
                  .select("genre", "user_id", (F.col("genre_count") + F.coalesce("_count", F.lit(0))).alias("genre_count"),
                          (F.col("genre_sum") + F.coalesce("_sum", F.lit(0.0))).alias("genre_sum")))
    write_batch(totals, f"{output_dir}/changes", batch_id)


def write_snapshot(spark: SparkSession, output_dir: str, batch_id: int, every: int) -> None:
    """After every so many batches, write the whole keyed table to ``<out>/snapshots``."""
    if every and (batch_id + 1) % every == 0:
        write_batch(_current_sums(spark, output_dir, batch_id), f"{output_dir}/snapshots", batch_id)


SNAPSHOT_EVERY = 10


def run_genre_user_stats_stream(spark: SparkSession, source_dir: str, movies: DataFrame,
                                output_dir: str, glob: str | None = None,
                                max_files_per_trigger: int | None = None,
                                snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Maintain ``<out>/changes`` and ``<out>/snapshots``.

    After each batch the new totals of every changed key go to ``changes``;
    every ``snapshot_every`` batches the whole keyed table is also written to
    ``snapshots``, so reading the current table never goes back further than
    the last snapshot.  A replayed batch rewrites the same files.
    """
    stream = file_stream(spark, source_dir, RATINGS_SCHEMA, glob, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(spark, batch, movies, output_dir, batch_id)
        write_snapshot(spark, output_dir, batch_id, snapshot_every)

    run_until_caught_up(stream, f"{output_dir}/_checkpoint", on_batch)


def _current_sums(spark: SparkSession, output_dir: str, upto: int | None = None) -> DataFrame:
    """``genre, user_id, genre_count, genre_sum`` as of batch ``upto`` (default: the last)."""
    snapshots = read_batches(spark, f"{output_dir}/snapshots", STATS_SCHEMA)
    changes = read_batches(spark, f"{output_dir}/changes", STATS_SCHEMA, before=None if upto is None else upto + 1)
    if upto is not None:
        snapshots = snapshots.filter(F.col(BATCH_ID) < upto)
    done = [b for b in written_batches(snapshots) if upto is None or b < upto]
    last = done[-1] if done else -1
    later = [b for b in written_batches(changes) if b > last and (upto is None or b <= upto)]
    if not done and len(later) == 1:  # a batch writes each key once
        return changes.drop(BATCH_ID)
    if done:
        base = snapshots.filter(F.col(BATCH_ID) == done[-1])
        changes = base.unionByName(changes.filter(F.col(BATCH_ID) > done[-1]))
    latest = F.max_by(F.struct("genre_count", "genre_sum"), F.col(BATCH_ID)).alias("v")
    return (changes.groupBy("genre", "user_id").agg(latest)
            .select("genre", "user_id", F.col("v.genre_count").alias("genre_count"),
                    F.col("v.genre_sum").alias("genre_sum")))


def current_genre_user_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """The keyed table as of the last batch: ``genre, user_id, genre_count, genre_avg``."""
    return (_current_sums(spark, output_dir)
            .select("genre", "user_id", "genre_count",
                    (F.col("genre_sum") / F.col("genre_count")).alias("genre_avg")))


def stream_genre_user_stats(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the ratings of a data folder to completion; return the per-genre, per-user stats."""
    out = output_dir or fresh_dir(spark, "stream-genre-stats")
    run_genre_user_stats_stream(spark, table_files(data_dir, "ratings"), read_movies(spark, data_dir), out)
    return current_genre_user_stats(spark, out)


def run_top_raters_stream(spark: SparkSession, source_dir: str, movies: DataFrame, output_dir: str,
                          k: int = LEADERS, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> None:
    """Maintain ``<out>/top``: a snapshot of the k most active raters per genre after each batch.

    The running counts are kept in ``<out>/changes`` and ``<out>/snapshots``.
    Counts only grow, so a user outside the previous top k whose count did not
    change cannot enter it: the new top k is taken from the previous snapshot
    plus this batch's changed keys, never from the whole count table.
    """
    stream = file_stream(spark, source_dir, RATINGS_SCHEMA, glob, max_files_per_trigger)
    top_path = f"{output_dir}/top"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(spark, batch, movies, output_dir, batch_id)
        changes = (read_batches(spark, f"{output_dir}/changes", STATS_SCHEMA).filter(F.col(BATCH_ID) == batch_id)
                   .select("genre", "user_id", "genre_count"))
        previous = read_batches(spark, top_path, TOP_SCHEMA, before=batch_id)
        last = previous.groupBy().agg(F.max(BATCH_ID).alias("last"))
        kept = (previous.join(last, previous[BATCH_ID] == last["last"])
                .select("genre", "user_id", "genre_count"))
        pool = (kept.unionByName(changes)
                .groupBy("genre", "user_id").agg(F.max("genre_count").alias("genre_count")))
        top = top_k_per_group(pool, ["genre"], [F.desc("genre_count"), F.asc("user_id")], k)
        write_batch(top.select("genre", "rank", "user_id", "genre_count"), top_path, batch_id)
        write_snapshot(spark, output_dir, batch_id, SNAPSHOT_EVERY)

    run_until_caught_up(stream, f"{output_dir}/_checkpoint", on_batch)


def current_top_raters(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest top-k snapshot."""
    snapshots = read_batches(spark, f"{output_dir}/top", TOP_SCHEMA)
    last = snapshots.groupBy().agg(F.max(BATCH_ID).alias("last"))
    return (snapshots.join(last, snapshots[BATCH_ID] == last["last"])
            .select("genre", "rank", "user_id", "genre_count"))


def stream_top_raters(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the ratings of a data folder to completion; return the five top raters per genre."""
    out = output_dir or fresh_dir(spark, "stream-top-raters")
    run_top_raters_stream(spark, table_files(data_dir, "ratings"), read_movies(spark, data_dir), out)
    return current_top_raters(spark, out)
