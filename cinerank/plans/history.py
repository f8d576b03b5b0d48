"""Queries on how ratings follow each other in time, and on audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import history as H
from cinerank.operators.audience import also_liked_rules as rules_of
from cinerank.operators.audience import genre_audience_overlap as overlap_of
from cinerank.operators.genres import rated_genres
from cinerank.operators.pairs import row_width
from cinerank.plans.sql_common import RATED_CTE, VALID_CTE
from cinerank.session import fresh_dir
from cinerank.sources.sinks import materialize
from cinerank.sources.tables import read_movies, read_ratings, valid_ratings


def rating_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its movie's and its user's mean just before it, to train predictors without looking ahead."""
    valid = valid_ratings(read_ratings(spark, data_dir))
    return H.rating_against_history(valid, row_width(valid))


RATING_AGAINST_HISTORY_SQL = f"""WITH {VALID_CTE}
SELECT user_id, movie_id, rating, ts, count(*) OVER m AS movie_before, avg(rating) OVER m AS movie_avg_before,
       count(*) OVER u AS user_before, avg(rating) OVER u AS user_avg_before
FROM valid WINDOW m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def trending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a movie was trending, with the mean rating then and otherwise."""
    return H.trending_periods(valid_ratings(read_ratings(spark, data_dir)), read_movies(spark, data_dir))


TRENDING_PERIODS_SQL = f"""WITH {VALID_CTE},
weeks AS (SELECT movie_id, CAST(date_trunc('week', make_timestamp(ts * 1000000)) AS DATE) AS monday, count(*) AS n, sum(rating) AS s
          FROM valid GROUP BY 1, 2),
marked AS (SELECT *, n >= 10 AND n >= 2 * avg(n) OVER (PARTITION BY movie_id) AS trending FROM weeks),
runs AS (SELECT *, monday - CAST(7 * row_number() OVER (PARTITION BY movie_id ORDER BY monday) AS INTEGER) AS run FROM marked WHERE trending),
others AS (SELECT movie_id, sum(s) / sum(n) AS other_avg FROM marked WHERE NOT trending GROUP BY 1)
SELECT r.movie_id, any_value(m.title) AS title, min(monday) AS start_date, max(monday) + 6 AS end_date,
       CAST(sum(n) AS BIGINT) AS ratings, sum(s) / sum(n) AS avg_rating, any_value(o.other_avg) AS other_avg
FROM runs r LEFT JOIN movies m USING (movie_id) LEFT JOIN others o USING (movie_id) GROUP BY r.movie_id, run"""


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of their audience any two genres share."""
    rated = rated_genres(valid_ratings(read_ratings(spark, data_dir)), read_movies(spark, data_dir))
    return overlap_of(rated.select("genre", "user_id"))


GENRE_AUDIENCE_OVERLAP_SQL = f"""WITH {RATED_CTE},
raters AS (SELECT DISTINCT genre, user_id FROM rated),
sizes AS (SELECT genre, count(*) AS n FROM raters GROUP BY 1),
shared AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n
           FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.genre < b.genre GROUP BY 1, 2)
SELECT a.genre AS genre_a, b.genre AS genre_b, a.n AS raters_a, b.n AS raters_b, coalesce(s.n, 0) AS shared_raters,
       coalesce(s.n, 0) / (a.n + b.n - coalesce(s.n, 0)) AS overlap
FROM sizes a JOIN sizes b ON a.genre < b.genre LEFT JOIN shared s ON s.genre_a = a.genre AND s.genre_b = b.genre"""


def also_liked_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies liked by those who like a given set of movies, for suggestions without a profile."""
    return rules_of(valid_ratings(read_ratings(spark, data_dir)), lambda df: materialize(df, fresh_dir(spark, "liked")))


ALSO_LIKED_RULES_SQL = f"""WITH RECURSIVE {VALID_CTE},
likes AS (SELECT DISTINCT user_id, movie_id FROM valid WHERE rating >= 4),
total AS (SELECT count(DISTINCT user_id) AS users, greatest(5, users / 1000) AS least FROM likes),
movie_fans AS (SELECT movie_id, list(user_id) AS fans FROM likes GROUP BY 1 HAVING count(*) >= (SELECT least FROM total)),
sets AS (
    SELECT [movie_id] AS movies, fans FROM movie_fans
    UNION ALL
    SELECT list_append(s.movies, m.movie_id), list_intersect(s.fans, m.fans)
    FROM sets s JOIN movie_fans m ON m.movie_id > s.movies[-1]
    WHERE len(list_intersect(s.fans, m.fans)) >= (SELECT least FROM total)
),
sized AS (SELECT movies, len(fans) AS fans FROM sets),
rules AS (SELECT list_filter(movies, lambda m: m <> also_liked) AS liked, also_liked, fans
          FROM (SELECT movies, fans, unnest(movies) AS also_liked FROM sized WHERE len(movies) > 1))
SELECT r.liked, r.also_liked, r.fans, r.fans / l.fans AS confidence, r.fans / l.fans * users / m.fans AS lift
FROM rules r JOIN sized l ON l.movies = r.liked JOIN sized m ON m.movies = [r.also_liked] CROSS JOIN total"""
