"""Co-rating pairs: two ratings of one user, one per movie.

The number of pairs grows with the square of a user's history, so the self-join
on ``user_id`` goes through ``split_join``: a long history is cut into blocks, and
each pair of blocks is joined on its own.

Where pairs are only summed by movies, they are never shuffled.  Movies are dealt into blocks,
and ``pairs_in_blocks`` sends a user's history once to each block that holds one of its movies;
the pairs are formed there, next to all others of the same two movies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.skew import LEFT_BLOCKS, heavy_keys, split_join
from cinerank.operators.topk import top_k_per_group
from cinerank.session import shuffle_partitions

# Longer histories are cut into blocks of about this many rows.
PAIR_ROWS_PER_SPLIT = 2048
# Pair rows one join task should produce when the join width is sized by the data.
PAIR_ROWS_PER_TASK = 4_000_000
# Movies with more ratings than this are ranked by their number, so that none has too many pairs in its task.
POPULAR_ROWS = 10_000
# The task in which the pairs of a movie are formed and summed.
BLOCK = "block"
# Beyond this many tasks, each task streams more pairs instead.
MOST_TASKS = 20_000


def join_width(spark: SparkSession, pairs: float | None, rows_per_task: int = PAIR_ROWS_PER_TASK) -> int:
    """How many tasks a join should have that yields so many ``pairs``.

    Allows ``rows_per_task`` of them per task, never fewer tasks than the session's
    shuffle width and at most ``MOST_TASKS``.
    """
    return max(shuffle_partitions(spark), min(MOST_TASKS, math.ceil((pairs or 0) / rows_per_task)))


def pair_join_width(valid: DataFrame, rows_per_task: int = PAIR_ROWS_PER_TASK) -> int:
    """A width for the pair self-join sized by its output, not its input.

    Counts the pairs to come, ``sum(n(n-1)/2)`` over users, from a map-side-combined
    count per user (one small job); see ``join_width``.
    """
    n = F.col("_n").cast("double")
    pairs = (valid.groupBy("user_id").agg(F.count("*").alias("_n"))
             .agg(F.sum(n * (n - 1) / 2)).first()[0])
    return join_width(valid.sparkSession, pairs, rows_per_task)


def row_width(df: DataFrame, rows_per_task: int = PAIR_ROWS_PER_TASK) -> int:
    """A width for shuffles of about as many rows as ``df`` has; counts them (one small job)."""
    return join_width(df.sparkSession, df.count(), rows_per_task)


def dealt(df: DataFrame, width: int, *keys: str) -> DataFrame:
    """``df`` hashed on ``keys`` to ``width`` tasks, or to the session's width if that is enough.

    In the latter case adaptive execution may merge small partitions.
    """
    return df.repartition(width, *keys) if width > shuffle_partitions(df.sparkSession) else df.repartition(*keys)


def _side(valid: DataFrame, suffix: str, with_ts: bool = False) -> DataFrame:
    cols = [F.col("user_id"), F.col("movie_id").alias(f"movie_{suffix}"),
            F.col("rating").alias(f"rating_{suffix}")]
    if with_ts:
        cols.append(F.col("ts").alias(f"ts_{suffix}"))
    return valid.select(*cols)


def co_rating_pairs(valid: DataFrame, rows_per_split: int = PAIR_ROWS_PER_SPLIT,
                    width: int | None = None) -> DataFrame:
    """``user_id, movie_a, rating_a, movie_b, rating_b`` for co-rated movies, ``movie_a < movie_b``.

    Every pair of valid rows of one user with different movies appears once;
    repeated rows pair once per copy.  ``width`` is the join's task count
    (default: the session's shuffle width; see ``pair_join_width``).
    """
    a = _side(valid, "a", with_ts=True)
    b = _side(valid, "b")
    pairs = split_join(a, b, ["user_id"], rows_per_split, condition=F.col("movie_a") < F.col("movie_b"),
                       heavy=heavy_keys(valid, None, ["user_id"], rows_per_split),
                       partitions=width or shuffle_partitions(valid.sparkSession))
    return pairs.select("user_id", "movie_a", "rating_a", "movie_b", "rating_b")


def _histories(rated: DataFrame, rows_per_split: int, per_user: tuple[str, ...]) -> DataFrame:
    """``anchors, movies, ratings, lefts``: each user's ratings as lists, anchor movies first, popular ones last.

    A history of more than ``rows_per_split`` rows is cut into parts, with a row for each part and each
    two of them.  In the latter ``lefts`` tells which part a rating is from, since only ratings of
    different parts pair there; elsewhere it is null.
    """
    heavy = heavy_keys(rated, None, ["user_id"], rows_per_split).select("user_id", F.col(LEFT_BLOCKS).alias("_parts"))
    popular = rated.groupBy("movie_id").agg(F.count("*").alias("_popular")).filter(F.col("_popular") > POPULAR_ROWS)
    parts = F.coalesce("_parts", F.lit(1))
    own, other = F.col("_own"), F.col("_other")
    placed = (rated.join(F.broadcast(heavy), "user_id", "left").join(F.broadcast(popular), "movie_id", "left")
              .withColumn("_own", F.pmod(F.xxhash64("movie_id", "rating", "ts"), parts).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1))))
    row = F.struct((~F.col("anchored")).alias("rest"), "_popular", "movie_id", "rating", (own < other).alias("left"))
    cells = (placed.groupBy("user_id", *per_user, F.least(own, other).alias("_low"), F.greatest(own, other).alias("_high"))
             .agg(F.sort_array(F.collect_list(row)).alias("rows"), F.count_if("anchored").cast("int").alias("anchors")))
    return (cells.filter((F.col("anchors") > 0) & (F.size("rows") > 1))
            .select(*per_user, "anchors", F.col("rows.movie_id").alias("movies"), F.col("rows.rating").alias("ratings"),
                    F.when(F.col("_low") < F.col("_high"), F.col("rows.left")).alias("lefts")))


def pairs_in_blocks(valid: DataFrame, width: int | None = None, anchor: DataFrame | None = None,
                    rows_per_split: int = PAIR_ROWS_PER_SPLIT, per_user: tuple[str, ...] = ()) -> DataFrame:
    """``block, movie_a, rating_a, movie_b, rating_b, b_anchored``: the co-rating pairs, each once, dealt by ``movie_a``.

    All pairs of two movies are in one of ``width`` tasks (default: the session's shuffle width), so
    grouping them by ``block`` and movies needs no shuffle.  With ``anchor`` only pairs that touch an
    anchor movie are formed: ``movie_a`` is one, and ``b_anchored`` tells whether ``movie_b`` is too.  Cosine
    similarity involves only co-raters, so sums over these pairs are the full ones.  Otherwise ``movie_a``
    is the less popular movie: a movie that everyone has rated would bring most pairs to its task.
    ``per_user`` names columns that are the same in all rows of a user.
    """
    width = width or shuffle_partitions(valid.sparkSession)
    rated = valid.select("user_id", "movie_id", "rating", "ts", *per_user)
    if anchor is None:
        rated = rated.withColumn("anchored", F.lit(True))
    else:
        anchors = anchor.select("movie_id").distinct().withColumn("anchored", F.lit(True))
        rated = rated.join(anchors, "movie_id", "left").withColumn("anchored", F.coalesce("anchored", F.lit(False)))

    def block_of(movie):
        return F.pmod(F.xxhash64(movie), F.lit(width)).cast("int")

    def onwards(name: str):
        return F.slice(name, F.col("first"), F.size("movies")).alias(name)

    histories = _histories(rated, rows_per_split, per_user)
    # A block needs a history only from its own first movie on.
    sent = (histories.withColumn("blocks", F.transform(F.slice("movies", F.lit(1), F.col("anchors")), block_of))
            .withColumn(BLOCK, F.explode(F.array_distinct("blocks")))
            .withColumn("first", F.array_position("blocks", F.col(BLOCK)).cast("int"))
            .filter(F.col("first") < F.size("movies"))
            .select(BLOCK, *per_user, (F.col("anchors") - F.col("first") + 1).alias("anchors"),
                    onwards("movies"), onwards("ratings"), onwards("lefts"))
            .repartitionById(width, F.col(BLOCK)))
    a, b = F.col("_a"), F.col("_b")
    firsts = (sent.select("*", F.posexplode("movies").alias("_a", "movie_a"))
              .filter((a < F.col("anchors")) & (a < F.size("movies") - 1) & (block_of(F.col("movie_a")) == F.col(BLOCK))))
    return (firsts.select("*", F.explode(F.sequence(a + 1, F.size("movies") - 1)).alias("_b"))
            .filter(F.col("lefts").isNull() | (F.col("lefts")[a] != F.col("lefts")[b]))
            .select(BLOCK, *per_user, "movie_a", F.col("ratings")[a].alias("rating_a"), F.col("movies")[b].alias("movie_b"),
                    F.col("ratings")[b].alias("rating_b"), (b < F.col("anchors")).alias("b_anchored"))
            .filter("movie_a != movie_b"))


def first_rating_pairs(valid: DataFrame) -> DataFrame:
    """Each user's first two rows by ``movie_id, ts, rating`` as one directed pair.

    The per-user top two is a ``WindowGroupLimit``: every task keeps at most two
    rows per user before the shuffle, however long the history.
    """
    order = [F.asc("movie_id"), F.asc("ts"), F.asc("rating")]
    firsts = top_k_per_group(valid.select("user_id", "movie_id", "rating", "ts"), ["user_id"], order, 2)

    def pick(rank: int, col: str):
        return F.max(F.when(F.col("rank") == rank, F.col(col)))

    return (firsts.groupBy("user_id")
            .agg(F.count("*").alias("_n"),
                 pick(1, "movie_id").alias("movie_a"), pick(1, "rating").alias("rating_a"),
                 pick(2, "movie_id").alias("movie_b"), pick(2, "rating").alias("rating_b"))
            .filter(F.col("_n") == 2)
            .select("user_id", "movie_a", "rating_a", "movie_b", "rating_b"))
