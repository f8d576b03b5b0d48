"""Genre statistics and leaderboard queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import genres as G
from cinerank.operators import leaderboards as L
from cinerank.operators import stats as S
from cinerank.operators.pairs import dealt, row_width
from cinerank.plans.sql_common import GENRES_CTE, RATED_CTE, VALID_CTE, round1
from cinerank.session import fresh_dir
from cinerank.functions import round_one_decimal
from cinerank.operators.topk import top_k_with_ties
from cinerank.sources.sinks import materialize, write_json_report
from cinerank.sources.tables import read_movies, read_ratings, valid_ratings


# Ratings whose genres one task should count; most have two or three.
RATINGS_PER_TASK = 1_000_000


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ratings(read_ratings(spark, data_dir))


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.rated_genres(_valid(spark, data_dir), read_movies(spark, data_dir))


def _rated_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated genres with each user's rows of a genre in one task, and tasks that follow the number of ratings.

    Most users have few ratings in a genre, so counts made before the shuffle would be hardly
    fewer rows.
    """
    width = row_width(_valid(spark, data_dir), RATINGS_PER_TASK)
    return dealt(_rated(spark, data_dir), width, "genre", "user_id")


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue movie and genre label."""
    return G.movie_genres(read_movies(spark, data_dir))


MOVIE_GENRES_SQL = f"WITH {GENRES_CTE} SELECT movie_id, genre FROM movie_genres"


def movies_without_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies that can never reach a genre leaderboard."""
    return G.movies_without_genres(read_movies(spark, data_dir))


MOVIES_WITHOUT_GENRES_SQL = f"""WITH {GENRES_CTE}
SELECT movie_id, title, genres FROM movies m
WHERE genres IS NULL OR NOT EXISTS (
    SELECT 1 FROM movie_genres g
    WHERE g.movie_id = m.movie_id AND g.genre <> '' AND g.genre <> '(no genres listed)')"""


def genre_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels that differ only in case: a catalogue quality report."""
    return G.genre_label_variants(read_movies(spark, data_dir))


GENRE_LABEL_VARIANTS_SQL = f"""WITH {GENRES_CTE},
labels AS (SELECT genre, lower(genre) AS genre_key, count(DISTINCT movie_id) AS movies
           FROM movie_genres GROUP BY genre)
SELECT genre_key, genre, movies FROM labels
WHERE genre_key IN (SELECT genre_key FROM labels GROUP BY genre_key HAVING count(*) >= 2)"""


def genre_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and unrounded average of each user's ratings within each genre."""
    return S.genre_user_stats(_rated_by_user(spark, data_dir))


GENRE_USER_STATS_SQL = f"""WITH {RATED_CTE}
SELECT genre, user_id, count(*) AS genre_count, avg(rating) AS genre_avg FROM rated GROUP BY 1, 2"""


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and unrounded average of each user's valid ratings."""
    return S.user_stats(valid_ratings(read_ratings(spark, data_dir)))


USER_STATS_SQL = f"""WITH {VALID_CTE}
SELECT user_id, count(*) AS total_count, avg(rating) AS user_avg FROM valid GROUP BY 1"""


def genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: ratings, distinct raters, distinct movies and mean rating."""
    return S.genre_activity(_rated(spark, data_dir), row_width(_valid(spark, data_dir), RATINGS_PER_TASK))


GENRE_ACTIVITY_SQL = f"""WITH {RATED_CTE}
SELECT genre, count(*) AS ratings, count(DISTINCT user_id) AS raters,
       count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating
FROM rated GROUP BY 1"""


def approx_genre_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct raters per genre (within a few percent)."""
    return S.approx_genre_raters(_rated(spark, data_dir))


def top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most active raters of each genre."""
    return L.top_raters(_rated_by_user(spark, data_dir))


TOP_RATERS_SQL = f"""WITH {RATED_CTE},
c AS (SELECT genre, user_id, count(*) AS genre_count FROM rated GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY genre_count DESC, user_id) AS INTEGER) AS rank FROM c)
SELECT genre, rank, user_id, genre_count FROM r WHERE rank <= 5"""


def top_rater_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most active rater of each genre."""
    return L.top_rater_per_genre(_rated_by_user(spark, data_dir))


TOP_RATER_PER_GENRE_SQL = f"""WITH {RATED_CTE},
c AS (SELECT genre, user_id, count(*) AS genre_count FROM rated GROUP BY 1, 2)
SELECT genre, arg_min(user_id, (-genre_count, user_id)) AS user_id, max(genre_count) AS genre_count
FROM c GROUP BY genre"""


def top_raters_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five per genre, ties broken by the user's overall number of ratings."""
    return L.top_raters_total(_rated_by_user(spark, data_dir), _valid(spark, data_dir))


TOP_RATERS_TOTAL_SQL = f"""WITH {RATED_CTE},
c AS (SELECT genre, user_id, count(*) AS genre_count FROM rated GROUP BY 1, 2),
t AS (SELECT user_id, count(*) AS total_count FROM valid GROUP BY 1),
r AS (SELECT c.*, t.total_count, CAST(row_number() OVER (PARTITION BY genre
        ORDER BY genre_count DESC, total_count DESC, user_id) AS INTEGER) AS rank
      FROM c JOIN t USING (user_id))
SELECT genre, rank, user_id, genre_count, total_count FROM r WHERE rank <= 5"""


def top_raters_genre_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five per genre, ties broken by the rounded average rating within the genre."""
    return L.top_raters_genre_avg(_rated_by_user(spark, data_dir))


TOP_RATERS_GENRE_AVG_SQL = f"""WITH {RATED_CTE},
c AS (SELECT genre, user_id, count(*) AS genre_count, {round1('avg(rating)')} AS genre_avg
      FROM rated GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre
        ORDER BY genre_count DESC, genre_avg DESC, user_id) AS INTEGER) AS rank FROM c)
SELECT genre, rank, user_id, genre_count, genre_avg FROM r WHERE rank <= 5"""


def top_raters_user_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five per genre, ties broken by the rounded overall average rating."""
    return L.top_raters_user_avg(_rated_by_user(spark, data_dir), _valid(spark, data_dir))


TOP_RATERS_USER_AVG_SQL = f"""WITH {RATED_CTE},
c AS (SELECT genre, user_id, count(*) AS genre_count FROM rated GROUP BY 1, 2),
u AS (SELECT user_id, {round1('avg(rating)')} AS user_avg FROM valid GROUP BY 1),
r AS (SELECT c.*, u.user_avg, CAST(row_number() OVER (PARTITION BY genre
        ORDER BY genre_count DESC, user_avg DESC, user_id) AS INTEGER) AS rank
      FROM c JOIN u USING (user_id))
SELECT genre, rank, user_id, genre_count, user_avg FROM r WHERE rank <= 5"""


REPORT_SCHEMAS = {
    "total_count": "genre string, leaders array<struct<user_id:bigint,genre_count:bigint,total_count:bigint>>",
    "genre_avg": "genre string, leaders array<struct<user_id:bigint,genre_count:bigint,genre_avg:double>>",
    "user_avg": "genre string, leaders array<struct<user_id:bigint,genre_count:bigint,user_avg:double>>",
}


def _report(spark: SparkSession, ranked: DataFrame, metric: str, output_dir: str | None) -> DataFrame:
    out = output_dir or fresh_dir(spark, f"leaderboard-{metric}")
    write_json_report(L.nest_leaders(ranked, ["user_id", "genre_count", metric]), out)
    return spark.read.schema(REPORT_SCHEMAS[metric]).json(out)


def leaderboard_report_total(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count leaderboard job: rank five raters per genre, write one JSON line per genre.

    Returns the report as written, read back with its declared schema.
    """
    return _report(spark, top_raters_total(spark, data_dir), "total_count", output_dir)


def leaderboard_report_genre_avg(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Genre-average leaderboard job, written as one JSON line per genre."""
    return _report(spark, top_raters_genre_avg(spark, data_dir), "genre_avg", output_dir)


def leaderboard_report_user_avg(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """User-average leaderboard job, written as one JSON line per genre."""
    return _report(spark, top_raters_user_avg(spark, data_dir), "user_avg", output_dir)


def _report_sql(ranked_sql: str, metric: str) -> str:
    body, final = ranked_sql.rsplit("SELECT genre, rank", 1)
    return (body + f"""SELECT genre, list(struct_pack(user_id := user_id, genre_count := genre_count,
    {metric} := {metric}) ORDER BY rank) AS leaders FROM r WHERE rank <= 5 GROUP BY genre""")


LEADERBOARD_REPORT_TOTAL_SQL = _report_sql(TOP_RATERS_TOTAL_SQL, "total_count")
LEADERBOARD_REPORT_GENRE_AVG_SQL = _report_sql(TOP_RATERS_GENRE_AVG_SQL, "genre_avg")
LEADERBOARD_REPORT_USER_AVG_SQL = _report_sql(TOP_RATERS_USER_AVG_SQL, "user_avg")


def leaderboard_reports(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """All three leaderboard reports from one pass over the ratings.

    Per-genre, per-user counts and averages and per-user totals and averages
    are aggregated once and written to the shared folder; the three rankings
    then read those small tables.  Writes ``<out>/total_count``,
    ``<out>/genre_avg`` and ``<out>/user_avg`` (one JSON-lines file each) and
    returns them as written.
    """
    valid = _valid(spark, data_dir)
    stats = materialize(S.genre_user_stats(_rated_by_user(spark, data_dir)), fresh_dir(spark, "genre-user-stats"))
    candidates = top_k_with_ties(stats, ["genre"], [F.desc("genre_count")], L.LEADERS)
    users = (S.user_stats(valid).join(candidates.select("user_id").distinct(), "user_id", "left_semi")
             .withColumn("user_avg", round_one_decimal(F.col("user_avg"))))
    users = materialize(users, fresh_dir(spark, "leader-user-stats"))
    enriched = candidates.join(users, "user_id")
    ranked = {
        "total_count": L.rank_by_count_and(enriched, "total_count"),
        "genre_avg": L.rank_by_count_and(stats.withColumn("genre_avg", round_one_decimal(F.col("genre_avg"))),
                                         "genre_avg"),
        "user_avg": L.rank_by_count_and(enriched, "user_avg"),
    }
    return {metric: _report(spark, df, metric, f"{output_dir}/{metric}") for metric, df in ranked.items()}
