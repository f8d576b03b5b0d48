"""Scalar column expressions.

All of them compile to Catalyst expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around genre names and CSV fields: space and tab.
BLANKS = " \t"
# Decimal places kept when ranking by a floating-point score or similarity, so
# that summation order cannot reorder near-equal values.
SCORE_DECIMALS = 6


def is_valid_rating(prefix: str = "") -> Column:
    """A rating row is usable when all four fields are present and the rating is a number."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return (c("user_id").isNotNull() & c("movie_id").isNotNull() & c("rating").isNotNull()
            & c("ts").isNotNull() & ~F.isnan(c("rating")))


def blank_trim(col: Column, blanks: str = BLANKS) -> Column:
    """Strip the given blank characters from both ends (``trim`` alone leaves tabs)."""
    return F.btrim(col, F.lit(blanks))


def round_one_decimal(col: Column) -> Column:
    """Round to one decimal the way Python's ``round(x, 1)`` does.

    The rounding works on the exact binary value of the double with ties to even,
    so 3.15 (stored as 3.1499...) gives 3.1 and 3.25 gives 3.2.  Spark's ``round``
    and ``bround`` first convert to a decimal string and disagree on such values;
    ``format_number`` with a pattern formats the binary value directly.
    """
    return F.call_function("format_number", col, F.lit("0.0")).cast("double")


def round_score(col: Column) -> Column:
    """Round a score or similarity to the decimals used for ranking."""
    return F.round(col, SCORE_DECIMALS)


def non_negative_fold(ts: Column, folds: int = 10) -> Column:
    """Fold number 0..folds-1 from a timestamp; negative timestamps wrap (-1 gives 9)."""
    return F.pmod(ts, F.lit(folds)).cast("int")


def ascii_only(col: Column) -> Column:
    """Remove every non-ASCII character (whole code points, not bytes)."""
    return F.regexp_replace(col, r"[^\x00-\x7F]", "")


def rank_line(rank: Column, title: Column) -> Column:
    """A printable line: the rank right-aligned in two characters, ': ', the ASCII title."""
    return F.format_string("%2d: %s", rank, F.coalesce(ascii_only(title), F.lit("")))
