"""What was known just before each rating.

Counts and sums of all earlier rows of a key are running totals over its whole history.
One movie may hold a tenth of all ratings, so no task takes a long history whole: it is cut
into slots of time, the slots' totals are accumulated, and rows only run inside their slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.pairs import dealt

SLOT_BITS = 17  # a slot is 2**17 seconds, about a day and a half
LONGEST_WHOLE = 200_000  # histories of more rows are cut


def earlier_totals(rows: DataFrame, key: str, name: str, slot_bits: int = SLOT_BITS, longest: int = LONGEST_WHOLE,
                   source: DataFrame | None = None, width: int | None = None) -> DataFrame:
    """``rows`` with ``{name}_before`` and ``{name}_avg_before``: rows of the same ``key`` with a smaller ts, and their mean.

    Rows of one second don't count for each other, so repeated rows get equal values.
    ``source`` may name a table with the same ratings that is cheaper to read than ``rows``:
    long histories are found and summed there.  ``width`` is the number of tasks to use.
    """
    source = rows if source is None else source
    long = F.broadcast(source.groupBy(key).agg(F.count("*").alias("_rows")).filter(F.col("_rows") > longest)
                       .select(key, F.lit(True).alias("_long")))
    slot = F.shiftright("ts", slot_bits)
    slots = source.join(long, key).groupBy(key, slot.alias("_slot")).agg(F.count("*").alias("_n"), F.sum("rating").alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select(key, "_slot", F.sum("_n").over(earlier).alias("_n"), F.sum("_sum").over(earlier).alias("_sum"))
    slotted = rows.join(long, key, "left").withColumn("_slot", F.when(F.col("_long"), slot).otherwise(0)).drop("_long")
    if width:
        slotted = dealt(slotted, width, key, "_slot")
    inside = Window.partitionBy(key, "_slot").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    running = slotted.withColumns({"_own_n": F.count("*").over(inside), "_own_sum": F.sum("rating").over(inside)})
    count = F.coalesce("_n", F.lit(0)) + F.col("_own_n")
    total = F.coalesce("_sum", F.lit(0.0)) + F.coalesce("_own_sum", F.lit(0.0))
    return (running.join(starts, [key, "_slot"], "left")
            .select(*rows.columns, count.alias(f"{name}_before"), F.try_divide(total, count).alias(f"{name}_avg_before")))


def rating_against_history(valid: DataFrame, width: int | None = None) -> DataFrame:
    """Each valid rating beside the number and mean of its movie's and its user's earlier ones."""
    by_movie = earlier_totals(valid, "movie_id", "movie", width=width)
    return earlier_totals(by_movie, "user_id", "user", source=valid, width=width).select(
        "user_id", "movie_id", "rating", "ts", "movie_before", "movie_avg_before", "user_before", "user_avg_before")


def trending_periods(valid: DataFrame, movies: DataFrame, least: int = 10, times: int = 2) -> DataFrame:
    """Runs of weeks in which a movie had ``times`` its usual number of ratings, and at least ``least``.

    Weeks begin on Monday, UTC.  The usual number is the mean over weeks with any rating.  All
    is told from one row per movie and week: ``movie_id, title, start_date, end_date, ratings,
    avg_rating, other_avg``, the last being the mean outside all of the movie's periods.
    """
    week = F.floor((F.floor(F.col("ts") / 86400) + 3) / 7)  # 1970-01-01 was a Thursday
    weeks = valid.groupBy("movie_id", week.alias("week")).agg(F.count("*").alias("n"), F.sum("rating").alias("sum"))
    movie = Window.partitionBy("movie_id")
    trending = F.col("n") * F.count("*").over(movie) >= times * F.sum("n").over(movie)
    marked = weeks.withColumn("trending", trending & (F.col("n") >= least))
    others = {f"other_{c}": F.sum(F.when(~F.col("trending"), F.col(c))).over(movie) for c in ("n", "sum")}
    runs = (marked.withColumns(others).filter("trending")
            .withColumn("run", F.col("week") - F.row_number().over(movie.orderBy("week")))
            .groupBy("movie_id", "run", "other_n", "other_sum")
            .agg(F.min("week").alias("first"), F.max("week").alias("last"), F.sum("n").alias("ratings"), F.sum("sum").alias("sum")))
    day = lambda days: F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    return (runs.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("movie_id", "title", day(F.col("first") * 7 - 3).alias("start_date"), day(F.col("last") * 7 + 3).alias("end_date"),
                    "ratings", (F.col("sum") / F.col("ratings")).alias("avg_rating"),
                    F.try_divide("other_sum", "other_n").alias("other_avg")))
