"""Streaming jobs on how users rate over time: their sittings, and bursts too fast for a person.

Both jobs take rows at their own time, however late they arrive, and never drop any.  Each
batch touches only the users that it brings ratings of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.session import fresh_dir
from cinerank.sources.tables import RATINGS_SCHEMA, valid_ratings
from cinerank.streaming.common import (BATCH_ID, file_stream, read_batches, run_until_caught_up, table_files,
                                       write_batch, written_batches)
from cinerank.streaming.cosine import user_bucket

PAUSE = 1800  # a longer time between two ratings begins a new sitting
SECONDS, LEAST_MOVIES = 60, 10
SITTINGS_SCHEMA = "user_id bigint, start_ts bigint, end_ts bigint, ratings bigint, movies array<bigint>, user_bucket int"
SEEN_SCHEMA = "user_id bigint, movie_id bigint, ts bigint, user_bucket int"
BURSTS_SCHEMA = "user_id bigint, peak_movies bigint, peak_ts bigint"
SNAPSHOT_EVERY = 10


def merged_sittings(parts: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Sittings joined where at most ``pause`` seconds lie between them; a single rating is a sitting too.

    Merging sittings gives the same as merging all of their ratings, so earlier ratings
    need not be read again.
    """
    order = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
    reached = F.max("end_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start_ts") - reached > pause).cast("int"), F.lit(1))
    return (parts.withColumn("_begins", begins).withColumn("_sitting", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "_sitting")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("ratings").alias("ratings"),
                 F.array_distinct(F.flatten(F.collect_list("movies"))).alias("movies")).drop("_sitting"))


def _latest(spark: SparkSession, output_dir: str, before: int | None = None) -> DataFrame:
    """Every user's sittings as last written, from the last snapshot on."""
    path = f"{output_dir}/sittings"
    table = read_batches(spark, path, SITTINGS_SCHEMA, before=before)
    snapshots = read_batches(spark, f"{output_dir}/snapshots", SITTINGS_SCHEMA)
    done = [b for b in written_batches(snapshots) if before is None or b < before]
    if not done and len([b for b in written_batches(table) if before is None or b < before]) == 1:
        return table.drop(BATCH_ID)
    if done:
        table = table.filter(F.col(BATCH_ID) > done[-1]).unionByName(snapshots.filter(F.col(BATCH_ID) == done[-1]))
    last = F.max(BATCH_ID).over(Window.partitionBy("user_id"))
    return table.withColumn("_last", last).filter(F.col(BATCH_ID) == F.col("_last")).drop("_last", BATCH_ID)


def run_sittings_stream(spark: SparkSession, source_dir: str, output_dir: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Keep ``<out>/sittings`` current: a batch writes all sittings of its users anew.

    The table is partitioned by user bucket, so a batch reads the buckets of its users only.
    Every ``snapshot_every`` batches everybody's sittings are written to ``<out>/snapshots``,
    and nothing before that is read again.
    """
    stream = valid_ratings(file_stream(spark, source_dir, RATINGS_SCHEMA, glob, max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("user_id", "movie_id", "ts")
        if batch_id:
            new.persist()
        # Users are brought together while their rows are narrow.
        sittings = merged_sittings(new.repartition("user_id").select(
            "user_id", F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"),
            F.lit(1).cast("long").alias("ratings"), F.array("movie_id").alias("movies")))
        if batch_id:
            buckets = [r[0] for r in new.select(user_bucket(F.col("user_id"))).distinct().collect()]
            known = (_latest(spark, output_dir, batch_id).filter(F.col("user_bucket").isin(buckets)).drop("user_bucket")
                     .join(new.select("user_id").distinct(), "user_id", "left_semi"))
            sittings = merged_sittings(sittings.unionByName(known))
        write_batch(sittings.withColumn("user_bucket", user_bucket(F.col("user_id"))), f"{output_dir}/sittings", batch_id,
                    extra_partitions=["user_bucket"])
        new.unpersist()
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            write_batch(_latest(spark, output_dir, batch_id + 1), f"{output_dir}/snapshots", batch_id, extra_partitions=["user_bucket"])

    run_until_caught_up(stream, f"{output_dir}/_checkpoint", on_batch)


def current_sittings(spark: SparkSession, output_dir: str) -> DataFrame:
    """``user_id, start_ts, end_ts, ratings, movies`` as of the last batch."""
    return (_latest(spark, output_dir)
            .select("user_id", "start_ts", "end_ts", "ratings", F.size("movies").cast("long").alias("movies")))


def stream_rating_sessions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the ratings of a data folder to completion; return every user's sittings."""
    out = output_dir or fresh_dir(spark, "stream-sittings")
    run_sittings_stream(spark, table_files(data_dir, "ratings"), out)
    return current_sittings(spark, out)


STREAM_RATING_SESSIONS_SQL = """WITH valid AS (
    SELECT user_id, movie_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
),
numbered AS (SELECT *, sum(CASE WHEN pause <= 1800 THEN 0 ELSE 1 END)
                       OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sitting FROM valid)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS ratings, count(DISTINCT movie_id) AS movies
FROM numbered GROUP BY user_id, sitting"""


def paces(rows: DataFrame, seconds: int = SECONDS) -> DataFrame:
    """``user_id, ts, pace``: how many different movies the user rates in the ``seconds`` from each rating on."""
    minute = Window.partitionBy("user_id").orderBy("ts").rangeBetween(0, seconds - 1)
    return rows.select("user_id", "ts", F.size(F.collect_set("movie_id").over(minute)).cast("long").alias("pace"))


def _peaks(bursts: DataFrame) -> DataFrame:
    best = F.max(F.struct("peak_movies", (-F.col("peak_ts")).alias("early"))).alias("best")
    return bursts.groupBy("user_id").agg(best).select("user_id", "best.peak_movies", (-F.col("best.early")).alias("peak_ts"))


def run_bursts_stream(spark: SparkSession, source_dir: str, output_dir: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, least: int = LEAST_MOVIES) -> None:
    """Keep ``<out>/bursts`` current: users who rate ``least`` or more different movies within a minute.

    A new rating can only raise the pace of ratings less than a minute before it.  So of the
    ratings seen earlier, a batch takes those of its users that lie within a minute or two of
    its own.  A user's peak never falls, and the highest one written counts.
    """
    stream = valid_ratings(file_stream(spark, source_dir, RATINGS_SCHEMA, glob, max_files_per_trigger))
    slot = F.floor(F.col("ts") / SECONDS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = (batch.select("user_id", "movie_id", "ts").distinct()
               .withColumn("user_bucket", user_bucket(F.col("user_id"))).persist())
        buckets = [r[0] for r in new.select("user_bucket").distinct().collect()]
        near = new.select("user_id", F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")).distinct()
        seen = (read_batches(spark, f"{output_dir}/seen", SEEN_SCHEMA, before=batch_id)
                .filter(F.col("user_bucket").isin(buckets)).withColumn("slot", slot)
                .join(near, ["user_id", "slot"], "left_semi"))
        fast = paces(new.select("user_id", "movie_id", "ts").union(seen.select("user_id", "movie_id", "ts"))).filter(F.col("pace") >= least)
        write_batch(_peaks(fast.select("user_id", F.col("pace").alias("peak_movies"), F.col("ts").alias("peak_ts"))),
                    f"{output_dir}/bursts", batch_id)
        write_batch(new, f"{output_dir}/seen", batch_id, extra_partitions=["user_bucket"])
        new.unpersist()

    run_until_caught_up(stream, f"{output_dir}/_checkpoint", on_batch)


def current_bursts(spark: SparkSession, output_dir: str) -> DataFrame:
    """``user_id, peak_movies, peak_ts`` of the users flagged so far."""
    return _peaks(read_batches(spark, f"{output_dir}/bursts", BURSTS_SCHEMA))


def stream_rating_bursts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the ratings of a data folder to completion; return the users who rate implausibly fast."""
    out = output_dir or fresh_dir(spark, "stream-bursts")
    run_bursts_stream(spark, table_files(data_dir, "ratings"), out)
    return current_bursts(spark, out)


STREAM_RATING_BURSTS_SQL = """WITH valid AS (
    SELECT DISTINCT user_id, movie_id, ts FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
),
paces AS (SELECT a.user_id, a.ts, count(DISTINCT b.movie_id) AS pace
          FROM (SELECT DISTINCT user_id, ts FROM valid) a JOIN valid b ON a.user_id = b.user_id AND b.ts BETWEEN a.ts AND a.ts + 59
          GROUP BY 1, 2)
SELECT user_id, max(pace) AS peak_movies, arg_min(ts, (-pace, ts)) AS peak_ts FROM paces WHERE pace >= 10 GROUP BY 1"""
