"""Popularity, genre trend and leaderboard change queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import trends as T
from cinerank.operators.genres import movie_genres
from cinerank.operators.pairs import row_width
from cinerank.plans.ingest import RATING_LINE_FIELDS_CTE
from cinerank.plans.leaderboards import RATINGS_PER_TASK
from cinerank.plans.sql_common import GENRES_CTE, RATED_CTE, VALID_CTE
from cinerank.session import fresh_dir
from cinerank.sources.lines import parse_rating_lines
from cinerank.sources.sinks import materialize
from cinerank.sources.tables import read_movies, read_ratings, read_table, valid_ratings


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean of every catalogue movie, and its rank within its genres."""
    return T.movie_popularity(valid_ratings(read_ratings(spark, data_dir)), read_movies(spark, data_dir))


MOVIE_POPULARITY_SQL = f"""WITH {VALID_CTE}, {GENRES_CTE},
per_movie AS (SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS avg_rating
              FROM valid GROUP BY 1),
rated AS (SELECT m.movie_id, m.title, coalesce(p.ratings, 0) AS ratings, coalesce(p.raters, 0) AS raters, p.avg_rating
          FROM movies m LEFT JOIN per_movie p USING (movie_id)),
places AS (SELECT movie_id, genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank
           FROM (SELECT DISTINCT movie_id, genre FROM movie_genres) JOIN rated USING (movie_id)),
listed AS (SELECT movie_id, list(struct_pack(genre := genre, rank := rank) ORDER BY genre) AS genre_ranks
           FROM places GROUP BY 1)
SELECT rated.*, coalesce(genre_ranks, []) AS genre_ranks FROM rated LEFT JOIN listed USING (movie_id)"""


def genre_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's number of ratings and mean rating by calendar year."""
    return T.genre_rating_trend(valid_ratings(read_ratings(spark, data_dir)), movie_genres(read_movies(spark, data_dir)))


GENRE_RATING_TREND_SQL = f"""WITH {RATED_CTE.replace('v.rating FROM', 'v.rating, v.ts FROM')}
SELECT genre, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, count(*) AS ratings, avg(rating) AS avg_rating
FROM rated GROUP BY 1, 2"""


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who enters, leaves or moves among each genre's five most active raters with a new export.

    The counts per genre and user are written once and ranked twice.
    """
    lines = read_table(spark, data_dir, "rating_lines")
    added = parse_rating_lines(lines).filter("accepted")
    valid = valid_ratings(read_ratings(spark, data_dir))
    width = row_width(valid.select("user_id").union(lines.select("line_no")), RATINGS_PER_TASK)
    counts = T.leader_counts(valid, added, movie_genres(read_movies(spark, data_dir)), width)
    return T.leaderboard_changes(materialize(counts, fresh_dir(spark, "leader-counts")))


LEADERBOARD_CHANGES_SQL = f"""WITH {VALID_CTE}, {GENRES_CTE}, {RATING_LINE_FIELDS_CTE},
rows AS (SELECT user_id, movie_id, 1 AS old FROM valid
         UNION ALL SELECT user_id, movie_id, 0 FROM checked WHERE accepted),
counts AS (SELECT genre, user_id, CAST(sum(old) AS BIGINT) AS old_count, count(*) AS new_count
           FROM rows JOIN movie_genres USING (movie_id) GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY old_count DESC, user_id) AS INTEGER) AS o,
                  CAST(row_number() OVER (PARTITION BY genre ORDER BY new_count DESC, user_id) AS INTEGER) AS n FROM counts),
placed AS (SELECT *, CASE WHEN o <= 5 AND old_count > 0 THEN o END AS old_rank, CASE WHEN n <= 5 THEN n END AS new_rank FROM ranked)
SELECT genre, user_id, old_rank, new_rank, old_count, new_count FROM placed
WHERE old_rank IS NOT NULL OR new_rank IS NOT NULL"""
