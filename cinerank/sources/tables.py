"""Typed readers for the rating service's tables.

Every reader declares its schema; nothing is inferred.  A data folder holds one
Parquet table per name (``<folder>/<name>.parquet``), either a single file or a
directory of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import is_valid_rating

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
PROFILES_SCHEMA = RATINGS_SCHEMA
LINES_SCHEMA = "file_name string, line_no bigint, value string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "profiles": PROFILES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Usable ratings: four non-null fields and a rating that is a number.

    Repeated rows, out-of-range ratings, negative timestamps and movies missing
    from the catalogue are all kept; this is the input of every rating job.  The
    null checks reach the Parquet scan as pushed filters.
    """
    return ratings.filter(is_valid_rating())


def positive_profile_rows(profiles: DataFrame) -> DataFrame:
    """Profile rows with a positive rating; 0.0 means "not seen" and drops out."""
    return profiles.filter(F.col("rating").isNotNull() & ~F.isnan("rating") & (F.col("rating") > 0))
