"""Bounded top-k per group.

``row_number() <= k`` over a window is planned as a ``WindowGroupLimit``: every
map task keeps only its k best rows per group before the shuffle, so a group
that holds a large share of all rows still moves only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the k first rows of each group in ``order``, numbered 1..k without shared ranks."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int) -> DataFrame:
    """Rows whose ``rank()`` is at most k: the top k plus everything tied with the k-th.

    A cheap, exact candidate filter before a tie-break that needs a join.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn("_tie_rank", F.rank().over(window))
            .filter(F.col("_tie_rank") <= k).drop("_tie_rank"))


def nest_ranked(df: DataFrame, group_cols: Sequence[str], fields: Sequence[str],
                list_col: str, rank_col: str = "rank") -> DataFrame:
    """Collapse ranked rows (at most k per group) into one ordered list of structs per group."""
    ranked = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("_r"), *fields)))
    return (df.groupBy(*group_cols)
            .agg(F.transform(ranked, lambda e: F.struct(*[e[f].alias(f) for f in fields]))
                 .alias(list_col)))
