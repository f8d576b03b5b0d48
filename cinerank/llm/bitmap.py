"""A bitmap of 64-bit hashes: tells in any task whether a value may be among many.

Its size follows the number of values up to 16 MB.  Beyond some ten million values more
and more others pass too, so what passes must be looked up exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 27  # as a power of two


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The bitmap of the single column of ``hashes``, whose bits must be evenly spread."""
    (name,) = hashes.columns
    bits = min(MOST_BITS, max(10, (16 * hashes.count()).bit_length()))
    place = F.shiftrightunsigned(F.col(name), 64 - bits)
    rows = (hashes.select(place.alias("place"))
            .selectExpr("place div 64 AS word", "shiftleft(1L, int(place % 64)) AS bit")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    words = np.zeros(1 << bits - 6, np.uint64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return words


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set: true for all values of the bitmap and few others."""
    place = hashes >> np.uint64(64 - (64 * len(bitmap)).bit_length() + 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
