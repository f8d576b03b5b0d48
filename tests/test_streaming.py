"""Streaming jobs fed file by file, stopped and restarted, end where the batch queries end."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinerank.operators import genres as G
from cinerank.operators import leaderboards as L
from cinerank.operators import stats as S
from cinerank.sources.tables import read_movies, read_ratings, valid_ratings
from cinerank.streaming import genre_stats, sittings
from tests.conftest import plan_of, rows_of, sql_rows

PARTS = 4


def write_parts(df, folder: str, order_col: str) -> list[str]:
    """Split a table into PARTS files named in arrival order; return their paths (not yet visible)."""
    staged = []
    bucket = F.ntile(PARTS).over(Window.orderBy(order_col))
    tagged = df.withColumn("_part", bucket)
    for i in range(1, PARTS + 1):
        path = os.path.join(folder, f"_staging_{i}")
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def publish(staged: str, source: str, index: int) -> None:
    """Make one staged part visible in the source folder (an atomic rename, as files arrive)."""
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.rename(os.path.join(staged, part), os.path.join(source, f"part-{index:03d}.parquet"))


@pytest.fixture()
def arrival(tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    return str(source), str(tmp_path / "staging"), str(tmp_path / "out")


def run_in_two_sittings(parts, source, run):
    """Deliver half of the files, run, stop; deliver the rest and run again from the checkpoint."""
    for i in range(PARTS // 2):
        publish(parts[i], source, i)
    run()
    for i in range(PARTS // 2, PARTS):
        publish(parts[i], source, i)
    run()


def test_top_raters_and_stats_stream(spark, sf0001, arrival):
    source, staging, out = arrival
    ratings = read_ratings(spark, sf0001)
    movies = read_movies(spark, sf0001)
    parts = write_parts(ratings, staging, "ts")
    run_in_two_sittings(parts, source, lambda: (
        genre_stats.run_top_raters_stream(spark, source, movies, f"{out}/top", max_files_per_trigger=1),
        genre_stats.run_genre_user_stats_stream(spark, source, movies, f"{out}/stats", max_files_per_trigger=1,
                                                snapshot_every=3)))
    rated = G.rated_genres(valid_ratings(ratings), movies)
    assert rows_of(genre_stats.current_top_raters(spark, f"{out}/top")) == rows_of(L.top_raters(rated))
    assert rows_of(genre_stats.current_genre_user_stats(spark, f"{out}/stats")) == rows_of(S.genre_user_stats(rated))
    batches = spark.read.parquet(f"{out}/top/top").select("batch_id").distinct().count()
    assert batches == PARTS
    assert spark.read.parquet(f"{out}/stats/snapshots").select("batch_id").distinct().count() == 1


def forget_last_commit(checkpoint: str) -> None:
    """Simulate a crash after the sink wrote a batch but before the batch was committed."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_replayed_snapshot_batch(spark, sf0001, arrival):
    source, staging, out = arrival
    ratings = read_ratings(spark, sf0001)
    movies = read_movies(spark, sf0001)
    for i, part in enumerate(write_parts(ratings, staging, "ts")):
        publish(part, source, i)
    # Every batch writes a snapshot; the last one is then replayed over its own snapshot files.
    genre_stats.run_genre_user_stats_stream(spark, source, movies, out, max_files_per_trigger=1, snapshot_every=1)
    forget_last_commit(f"{out}/_checkpoint")
    genre_stats.run_genre_user_stats_stream(spark, source, movies, out, max_files_per_trigger=1, snapshot_every=1)
    rated = G.rated_genres(valid_ratings(ratings), movies)
    assert rows_of(genre_stats.current_genre_user_stats(spark, out)) == rows_of(S.genre_user_stats(rated))


def test_sittings_and_bursts_take_late_rows_at_their_own_time(spark, sf0001, arrival):
    source, staging, out = arrival
    parts = write_parts(read_ratings(spark, sf0001), staging, "movie_id")  # so every file spans all times
    run_in_two_sittings(parts, source, lambda: (
        sittings.run_sittings_stream(spark, source, f"{out}/sittings", max_files_per_trigger=1, snapshot_every=2),
        sittings.run_bursts_stream(spark, source, f"{out}/bursts", max_files_per_trigger=1)))
    assert rows_of(sittings.current_sittings(spark, f"{out}/sittings")) == sql_rows(sf0001, sittings.STREAM_RATING_SESSIONS_SQL)
    assert rows_of(sittings.current_bursts(spark, f"{out}/bursts")) == sql_rows(sf0001, sittings.STREAM_RATING_BURSTS_SQL)
    for job in ("sittings", "bursts"):
        forget_last_commit(f"{out}/{job}/_checkpoint")
    sittings.run_sittings_stream(spark, source, f"{out}/sittings", snapshot_every=2)
    sittings.run_bursts_stream(spark, source, f"{out}/bursts")
    assert rows_of(sittings.current_sittings(spark, f"{out}/sittings")) == sql_rows(sf0001, sittings.STREAM_RATING_SESSIONS_SQL)
    assert rows_of(sittings.current_bursts(spark, f"{out}/bursts")) == sql_rows(sf0001, sittings.STREAM_RATING_BURSTS_SQL)


def test_late_rating_joins_two_sittings(spark):
    rows = [(1, 0, 0, 1, [5]), (1, 3000, 3100, 2, [5, 6]), (2, 0, 0, 1, [5]), (2, 1801, 1801, 1, [5])]
    late = [(1, 1500, 1500, 1, [7]), (1, 60, 60, 1, [5])]
    parts = spark.createDataFrame(rows + late, "user_id long, start_ts long, end_ts long, ratings long, movies array<long>")
    got = sittings.merged_sittings(parts).selectExpr("user_id", "start_ts", "end_ts", "ratings", "array_sort(movies)")
    assert rows_of(got) == [(1, 0, 3100, 5, (5, 6, 7)), (2, 0, 0, 1, (5,)), (2, 1801, 1801, 1, (5,))]


def test_a_single_batch_of_sittings_is_read_as_written(spark, sf0001, tmp_path):
    sittings.stream_rating_sessions(spark, sf0001, str(tmp_path))
    assert "Window" not in plan_of(sittings.current_sittings(spark, str(tmp_path)))


def test_a_single_batch_of_genre_stats_is_read_as_written(spark, sf0001, tmp_path):
    genre_stats.stream_genre_user_stats(spark, sf0001, str(tmp_path))
    assert "Aggregate" not in plan_of(genre_stats.current_genre_user_stats(spark, str(tmp_path)))
