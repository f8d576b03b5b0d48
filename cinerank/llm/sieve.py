"""Picking rows by id without moving the others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cinerank.llm.bitmap import bitmap_of, may_hold


def sifted(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The ``rows`` whose ``key`` is in ``ids``, and few others.

    A join would shuffle every row.  Instead a bitmap of the ids' hashes, of bounded size,
    goes to the rows.  Those whose hash meets another id's pass too, so an exact join
    may follow on what is left.  Null ids never pass.
    """
    sieve = rows.sparkSession.sparkContext.broadcast(bitmap_of(ids.select(F.xxhash64(key).alias("id"))))

    @arrow_udf("boolean")
    def passes(hashes: pa.Array) -> pa.Array:
        return pa.array(may_hold(sieve.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return rows.filter(F.col(key).isNotNull()).filter(passes(F.xxhash64(key)))
