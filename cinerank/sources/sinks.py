"""Writers: small reports and keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_report(df: DataFrame, output_dir: str) -> None:
    """Write a small report as one JSON-lines file into a new folder.

    Refuses to write into an existing folder.  Only bounded results (a few rows
    per group) are written this way, so gathering them into one file is cheap.
    """
    df.coalesce(1).write.mode("errorifexists").json(output_dir)


def write_keyed_table(df: DataFrame, path: str, keys: Sequence[str],
                      partitions: int | None = None, dealt: bool = False) -> None:
    """Write a table hash-partitioned on all its keys and sorted by them in each file.

    Each file is sorted, so row groups carry narrow min/max ranges that readers
    filtering on the keys prune by.  Hashing all key columns spreads a first key
    that holds a large share of the rows over many writer tasks.  Unless
    ``partitions`` fixes their number, files follow the data: small partitions are
    merged and large ones split towards the session's advisory partition size.  Rows that
    are ``dealt`` evenly already, by any hash of the keys, are written without another shuffle.
    (Range partitioning would also give disjoint files, but its sampling pass
    evaluates the whole input twice.)
    """
    if partitions:
        df = df.repartition(partitions, *keys)
    elif not dealt:
        df = df.hint("rebalance", *[F.col(k) for k in keys])
    df.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result to shared storage and read it back.

    Cuts the lineage: later stages that read the result more than once (a join
    and the count of its heavy keys, say) scan the written files instead of
    recomputing the plan, a lost executor costs no recomputation of it, and the
    planner sees the real size of the data.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
