"""Item-to-item cosine similarity over co-ratings.

``sim(a, b) = sum(ra * rb) / (sqrt(sum ra^2) * sqrt(sum rb^2))`` over the users
who rated both movies, without mean-centring; ``support`` is the number of
co-ratings.  One co-rating therefore gives 1.0.  Pairs whose norm is zero have
no similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import round_score
from cinerank.operators.pairs import BLOCK, dealt, first_rating_pairs, pairs_in_blocks
from cinerank.operators.topk import top_k_per_group

NEIGHBOURS = 10


def pair_sums(pairs: DataFrame, extra_keys: tuple[str, ...] = (), width: int | None = None) -> DataFrame:
    """Per ``(movie_a, movie_b)``: dot product, both squared norms and the co-rating count.

    Plain sums, so they can be added across batches.  With a ``width`` the pairs are dealt to
    that many tasks before they are summed: most pairs of movies have few co-ratings, so sums
    made before the shuffle are hardly fewer rows than the pairs, and wider ones.
    """
    if width:
        pairs = dealt(pairs.select("movie_a", "rating_a", "movie_b", "rating_b", *extra_keys), width, "movie_a", "movie_b")
    return (pairs.groupBy("movie_a", "movie_b", *extra_keys)
            .agg(F.sum(F.col("rating_a") * F.col("rating_b")).alias("dot"),
                 F.sum(F.col("rating_a") * F.col("rating_a")).alias("norm_a"),
                 F.sum(F.col("rating_b") * F.col("rating_b")).alias("norm_b"),
                 F.count("*").alias("support")))


def cosine_from_sums(sums: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """``movie_a, movie_b, sim, support`` with zero-norm pairs dropped."""
    sim = F.try_divide(F.col("dot"), F.sqrt("norm_a") * F.sqrt("norm_b"))
    return (sums.select("movie_a", "movie_b", sim.alias("sim"), "support", *extra_cols)
            .filter(F.col("sim").isNotNull()))


def mirrored(sims: DataFrame, only_when=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add the reverse orientation of pairs in the same pass (no second aggregation).

    ``only_when`` limits the reversal to rows where it holds; ``carry`` names
    further symmetric columns to keep.
    """
    forward = F.struct(F.col("movie_a").alias("x"), F.col("movie_b").alias("y"))
    backward = F.struct(F.col("movie_b").alias("x"), F.col("movie_a").alias("y"))
    orientations = F.array(forward, backward)
    if only_when is not None:
        orientations = F.when(only_when, orientations).otherwise(F.array(forward))
    both = F.explode(orientations)
    return (sims.select(both.alias("o"), "sim", "support", *carry)
            .select(F.col("o.x").alias("movie_a"), F.col("o.y").alias("movie_b"), "sim", "support", *carry))


def ascending(sims: DataFrame) -> DataFrame:
    """The same pairs with ``movie_a < movie_b``."""
    return sims.withColumns({"movie_a": F.least("movie_a", "movie_b"), "movie_b": F.greatest("movie_a", "movie_b")})


def item_cosine(valid: DataFrame, width: int | None = None, both: bool = True) -> DataFrame:
    """Similarity of every co-rated pair: ``movie_a, movie_b, sim, support``.

    In both orientations, or only with ``movie_a < movie_b``.
    """
    sims = cosine_from_sums(pair_sums(pairs_in_blocks(valid, width), extra_keys=(BLOCK,)))
    return mirrored(sims) if both else ascending(sims)


def anchored_cosine(valid: DataFrame, anchor: DataFrame, width: int | None = None) -> DataFrame:
    """``sim(a, b)`` for every anchor movie ``a`` and every movie ``b`` co-rated with it.

    Equal to the ``item_cosine`` rows whose ``movie_a`` is an anchor movie.
    """
    sums = pair_sums(pairs_in_blocks(valid, width, anchor), extra_keys=(BLOCK, "b_anchored"))
    sims = cosine_from_sums(sums, extra_cols=("b_anchored",))
    return mirrored(sims, only_when=F.col("b_anchored"))


def item_cosine_first_pair(valid: DataFrame) -> DataFrame:
    """Directed similarity from each user's first pair only; ``(a, a)`` pairs are kept."""
    firsts = first_rating_pairs(valid)
    return cosine_from_sums(pair_sums(firsts))


def similarity_lists(sims: DataFrame, width: int | None = None) -> DataFrame:
    """``movie_a, neighbours``: every ``(movie_b, sim, support)`` of a movie, by ``movie_b``.

    With a ``width`` the rows are dealt to that many tasks before they are collected, so that
    lists are built once and no task holds more of them than fit in its memory.
    """
    if width:
        sims = dealt(sims, width, "movie_a")
    return (sims.groupBy("movie_a")
            .agg(F.sort_array(F.collect_list(F.struct("movie_b", "sim", "support"))).alias("neighbours")))


def similar_movies(sims: DataFrame, movies: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k most similar movies of every movie, with the neighbour's title."""
    order = [F.desc(round_score(F.col("sim"))), F.asc("movie_b")]
    top = top_k_per_group(sims, ["movie_a"], order, k)
    titles = movies.select(F.col("movie_id").alias("movie_b"), "title")
    return (top.join(titles, "movie_b", "left")
            .select("movie_a", "rank", "movie_b", "title", "sim", "support"))


def pair_support_counts(valid: DataFrame, width: int | None = None) -> DataFrame:
    """Histogram of co-rating support over unordered pairs (zero norms included).

    Only the count per pair is needed, so the pair aggregate carries no sums.
    """
    support = pairs_in_blocks(valid, width).groupBy(BLOCK, "movie_a", "movie_b").agg(F.count("*").alias("support"))
    return support.groupBy("support").agg(F.count("*").alias("pairs"))
