"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cinerank.functions.columns import (
    ascii_only,
    blank_trim,
    is_valid_rating,
    non_negative_fold,
    rank_line,
    round_one_decimal,
    round_score,
)

__all__ = [
    "ascii_only",
    "blank_trim",
    "is_valid_rating",
    "non_negative_fold",
    "rank_line",
    "round_one_decimal",
    "round_score",
]
