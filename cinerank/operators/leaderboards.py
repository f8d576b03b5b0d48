"""Genre leaderboards: the most active raters of each genre.

All variants rank users of a genre by their number of ratings in it
(``genre_count``) and differ in the tie-break before the user id: none, the
user's overall count, the rounded genre average, or the rounded overall
average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import round_one_decimal
from cinerank.operators.stats import genre_user_counts, genre_user_stats, user_stats
from cinerank.operators.topk import nest_ranked, top_k_per_group, top_k_with_ties

LEADERS = 5


def top_raters(rated: DataFrame, k: int = LEADERS) -> DataFrame:
    """``genre, rank, user_id, genre_count``: order by count desc, then user id."""
    counts = genre_user_counts(rated)
    return (top_k_per_group(counts, ["genre"], [F.desc("genre_count"), F.asc("user_id")], k)
            .select("genre", "rank", "user_id", "genre_count"))


def top_raters_genre_avg(rated: DataFrame, k: int = LEADERS) -> DataFrame:
    """``genre, rank, user_id, genre_count, genre_avg`` with the rounded genre average as tie-break."""
    stats = genre_user_stats(rated).withColumn("genre_avg", round_one_decimal(F.col("genre_avg")))
    order = [F.desc("genre_count"), F.desc("genre_avg"), F.asc("user_id")]
    return (top_k_per_group(stats, ["genre"], order, k)
            .select("genre", "rank", "user_id", "genre_count", "genre_avg"))


def rank_by_count_and(stats: DataFrame, value_col: str, k: int = LEADERS) -> DataFrame:
    """Rank ``genre, user_id, genre_count, <value_col>`` rows by count, the value, then user id."""
    order = [F.desc("genre_count"), F.desc(value_col), F.asc("user_id")]
    return (top_k_per_group(stats, ["genre"], order, k)
            .select("genre", "rank", "user_id", "genre_count", value_col))


def _top_raters_by_user_value(rated: DataFrame, user_values: DataFrame, value_col: str,
                              k: int) -> DataFrame:
    """Rank by genre count, then by a per-user value, then user id.

    Only users tied with the k-th count of a genre can reach its top k, so the
    per-user values are joined to that short candidate list, never to every
    genre-user row.  The per-user values are aggregated map-side before their
    shuffle, so no single task sees all ratings of a heavy user.
    """
    counts = genre_user_counts(rated)
    candidates = top_k_with_ties(counts, ["genre"], [F.desc("genre_count")], k)
    enriched = candidates.join(user_values.select("user_id", value_col), "user_id")
    order = [F.desc("genre_count"), F.desc(value_col), F.asc("user_id")]
    return (top_k_per_group(enriched, ["genre"], order, k)
            .select("genre", "rank", "user_id", "genre_count", value_col))


def top_raters_total(rated: DataFrame, valid: DataFrame, k: int = LEADERS) -> DataFrame:
    """``genre, rank, user_id, genre_count, total_count``; totals include uncatalogued movies."""
    return _top_raters_by_user_value(rated, user_stats(valid), "total_count", k)


def top_raters_user_avg(rated: DataFrame, valid: DataFrame, k: int = LEADERS) -> DataFrame:
    """``genre, rank, user_id, genre_count, user_avg`` with the rounded overall average."""
    averages = user_stats(valid).withColumn("user_avg", round_one_decimal(F.col("user_avg")))
    return _top_raters_by_user_value(rated, averages, "user_avg", k)


def top_rater_per_genre(rated: DataFrame) -> DataFrame:
    """``genre, user_id, genre_count`` of the single most active rater, smaller id on ties."""
    return top_raters(rated, k=1).select("genre", "user_id", "genre_count")


def nest_leaders(ranked: DataFrame, fields: list[str]) -> DataFrame:
    """``genre, leaders``: the ranked users of each genre as one list in rank order."""
    return nest_ranked(ranked, ["genre"], fields, "leaders")
