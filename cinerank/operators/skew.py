"""Joins that stay balanced when one key holds a large share of the rows.

A key with ``a`` rows on one side and ``b`` on the other joins to ``a * b`` pairs.  Where
these are more than ``rows_per_split`` squared, the key is "heavy" and its pairs are laid
out as a grid: each side is cut into blocks of about ``rows_per_split`` rows by a hash of
its own columns, every block is copied to its row or column of the grid, and each cell
joins one block with one other.  So no task forms more than about ``rows_per_split``
squared pairs of one key.  All other keys join as usual, in a single cell.

Whether a key is heavy depends on its own rows only, never on the size of the table.
Heavy keys come from map-side-combined counts.  At most one row in ``rows_per_split`` can
bring one, so they are broadcast, and each side is shuffled once, for the join itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_ROW, GRID_COLUMN = "_grid_row", "_grid_column"
LEFT_BLOCKS, RIGHT_BLOCKS = "_left_blocks", "_right_blocks"


def heavy_keys(left: DataFrame, right: DataFrame | None, keys: Sequence[str], rows_per_split: int) -> DataFrame:
    """Keys that join to more than ``rows_per_split`` squared pairs, and the blocks of either side.

    Without ``right`` the keys are those of a self-join, counted once.
    """
    counts = left.groupBy(*keys).agg(F.count("*").alias("_left"))
    if right is None:
        counts = counts.withColumn("_right", F.col("_left"))
    else:
        counts = counts.join(right.groupBy(*keys).agg(F.count("*").alias("_right")), list(keys))
    pairs = F.col("_left").cast("double") * F.col("_right")
    blocks = [F.ceil(F.col(side) / F.lit(rows_per_split)).cast("int").alias(name)
              for side, name in (("_left", LEFT_BLOCKS), ("_right", RIGHT_BLOCKS))]
    return counts.filter(pairs > float(rows_per_split) ** 2).select(*keys, *blocks)


def _on_grid(side: DataFrame, heavy: DataFrame, keys: Sequence[str], own: tuple[str, str],
             other: tuple[str, str]) -> DataFrame:
    """Rows with their own block's place on the grid, copied along the other side's blocks."""
    (place, blocks), (along, copies) = own, other
    block = F.pmod(F.xxhash64(*side.columns), F.coalesce(F.col(blocks), F.lit(1))).cast("int")
    last = F.coalesce(F.col(copies), F.lit(1)) - 1
    return (side.join(F.broadcast(heavy), list(keys), "left").withColumn(place, block)
            .withColumn(along, F.explode(F.sequence(F.lit(0), last))).drop(LEFT_BLOCKS, RIGHT_BLOCKS))


def split_join(left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_split: int,
               condition: Column | None = None, heavy: DataFrame | None = None,
               partitions: int | None = None) -> DataFrame:
    """Inner equi-join on ``keys`` (plus ``condition``) with heavy keys split across tasks.

    The two sides may share only the key columns.  ``heavy`` defaults to the heavy keys
    of the two sides.  ``partitions`` fixes the width of the join's shuffle: when the
    output is many times the input (a self-join), partitions sized by the input would
    leave most cores idle, so both sides are hash-partitioned on the join keys to that
    width (the join's only shuffle).
    """
    if heavy is None:
        heavy = heavy_keys(left, right, keys, rows_per_split)
    rows, columns = (GRID_ROW, LEFT_BLOCKS), (GRID_COLUMN, RIGHT_BLOCKS)
    left = _on_grid(left, heavy, keys, rows, columns)
    right = _on_grid(right, heavy, keys, columns, rows)
    cell = [*keys, GRID_ROW, GRID_COLUMN]
    if partitions:
        left, right = left.repartition(partitions, *cell), right.repartition(partitions, *cell)
    joined = left.join(right, cell, "inner")
    if condition is not None:
        joined = joined.filter(condition)
    return joined.drop(GRID_ROW, GRID_COLUMN)
