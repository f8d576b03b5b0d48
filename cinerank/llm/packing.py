"""Packing tokenized documents into fixed-length sequences.

How to pack depends only on how many pieces there are of each length, at most one number
for each length up to the sequence's.  The plan is made from these counts, so it takes
the same time for any corpus: starting from the longest piece left, a sequence's gap is
filled exactly by one, two or three lengths whose sum it is; where no such lengths are
left, the longest piece that fits goes in first.  A filling is repeated as often as the
counts allow.  Pieces then find their place by their number among pieces of their length.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from cinerank.llm.tables import keep, read_documents, small_arrow_batches
from cinerank.llm.tokens import word_tokenizer

SEQUENCE = 4096
END_OF_TEXT = 1


class LengthIndex:
    """Available lengths as bit sets, to look up lengths by their sum."""

    def __init__(self, counts: dict[int, int], longest: int):
        self.left, self.longest = Counter(counts), longest
        self.bits = sum(1 << n for n, count in counts.items() if count)
        self.mirrored = sum(1 << (longest - n) for n, count in counts.items() if count)

    def take(self, length: int, count: int) -> None:
        """Take ``count`` pieces out, or put them back if negative."""
        before, now = self.left[length] > 0, self.left[length] - count > 0
        self.left[length] -= count
        if before != now:
            self.bits ^= 1 << length
            self.mirrored ^= 1 << (self.longest - length)

    def longest_upto(self, limit: int) -> int:
        return (self.bits & ((2 << limit) - 1)).bit_length() - 1

    def pair(self, total: int) -> tuple[int, ...]:
        """Two available lengths with this sum, as unequal as possible, or nothing."""
        both = self.bits & (self.mirrored >> (self.longest - total)) if total > 1 else 0
        if total % 2 == 0 and self.left[total // 2] < 2:
            both &= ~(1 << (total // 2))
        return (both.bit_length() - 1, total - both.bit_length() + 1) if both else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths that fill the gap, or nothing."""
        if self.bits >> gap & 1:
            return (gap,)
        if found := self.pair(gap):
            return found
        first = self.longest_upto(gap - 2) if gap > 2 else -1
        while 3 * first >= gap:
            if rest := self.pair(gap - first):
                if max(Counter((first, *rest)).values()) == 1 or all(
                        self.left[n] >= k for n, k in Counter((first, *rest)).items()):
                    return (first, *rest)
            first = self.longest_upto(first - 1)
        return ()


def plan_fillings(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[dict[int, int], int]]:
    """Fillings ({length: pieces}, repeats) that use up all ``counts`` of lengths from 1 to ``sequence``."""
    index, plan = LengthIndex(counts, sequence), []
    while index.bits:
        filling: Counter[int] = Counter()
        gap, parts = sequence, (index.longest_upto(sequence),)
        while parts:
            for length in parts:
                index.take(length, 1)
                filling[length] += 1
                gap -= length
            parts = gap and (index.exact(gap) or ((n,) if (n := index.longest_upto(gap)) > 0 else ()))
        more = min(index.left[n] // used for n, used in filling.items())
        for length, used in filling.items():
            index.take(length, more * used)
        plan.append((dict(filling), more + 1))
    return plan


@dataclass
class Places:
    """For each length, which run of its pieces goes to which sequences and offsets."""

    first: np.ndarray  # length and the number of the run's first piece, as one sortable number
    sequence: np.ndarray
    offset: np.ndarray
    together: np.ndarray  # pieces of this length in each of the sequences

    RANKS = 1 << 48

    @classmethod
    def of(cls, plan: list[tuple[dict[int, int], int]]) -> Places:
        runs, used, sequence = [], Counter(), 0
        for filling, repeats in plan:
            offset = 0
            for length, together in filling.items():
                runs.append((length * cls.RANKS + used[length], sequence, offset, together))
                used[length] += together * repeats
                offset += length * together
            sequence += repeats
        return cls(*np.array(sorted(runs), np.int64).reshape(-1, 4).T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length * self.RANKS + rank
        run = np.searchsorted(self.first, key, side="right") - 1
        sequence, nth = np.divmod(key - self.first[run], self.together[run])
        return self.sequence[run] + sequence, self.offset[run] + nth * length


def tokenized_pieces(docs: DataFrame, definition: str, sequence: int = SEQUENCE, stored: str = "<u4") -> DataFrame:
    """Documents as pieces of at most ``sequence`` tokens: (doc_id, piece, start, length, ids).

    ``docs`` has doc_id and text.  A document is its text's ids and the end-of-text id, so
    a null or empty text is one token.  ``ids`` are numbers of the numpy type ``stored``.
    """
    small_arrow_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), map(tokenizer.encode, batch.column(1).to_pylist())):
                ids += end
                rows += [(doc_id, start // sequence, start, min(sequence, len(ids) // 4 - start),
                          np.frombuffer(ids[4 * start:4 * (start + sequence)], "<u4").astype(stored).tobytes()) for start in range(0, len(ids) // 4, sequence)]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def place_pieces(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the sequence_id and offset at which each is packed.

    ``pieces`` has a length from 1 to ``sequence``; all its columns are kept.  Sequences
    are filled from offset 0 without gaps.  Equal rows are packed as often as they occur.
    """
    pieces = keep(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranges = max(1, math.isqrt(sum(counts.values())))
    places = pieces.sparkSession.sparkContext.broadcast(Places.of(plan_fillings(counts, sequence)))

    ranged = pieces.withColumn("_range", F.pmod(F.xxhash64("_row"), F.lit(ranges)))
    starts = ranged.groupBy("length", "_range").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_range")) - F.col("_n"))
    rank = F.row_number().over(Window.partitionBy("length", "_range").orderBy("_row")) - 1 + F.col("_before")

    @arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = places.value.find(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["sequence_id", "offset"])

    return (ranged.join(starts.drop("_n"), ["length", "_range"]).withColumn("_rank", rank)
            .withColumn("_place", place("length", "_rank"))
            .select(*[c for c in pieces.columns if c != "_row"], "_place.*"))


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text, from ``folder`` or else the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, definition: str, sequence: int = SEQUENCE) -> DataFrame:
    """Training sequences: every piece of every document with its token ids and its place.

    Ids of a vocabulary that fits into 16 bits take two bytes each, others four.
    """
    narrow = Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16
    return place_pieces(tokenized_pieces(docs, definition, sequence, "<u2" if narrow else "<u4"), sequence)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document is packed, with a checksum of its token ids."""
    pieces = tokenized_pieces(read_documents(spark, data_dir), tokenizer_definition())
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
