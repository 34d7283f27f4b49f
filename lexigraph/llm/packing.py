"""Packing of tokenised documents into sequences of fixed capacity.

Only lengths matter for which documents share a sequence, and there are at
most ``capacity`` different ones.  So Spark counts the pieces of each length,
one plan is made from these counts, and every piece finds its place in the
plan by its rank among the pieces of its length.  No list of documents is
ever gathered.

The plan fills sequences from the longest piece down.  For what is missing it
looks up one length, a pair or a triple that sums to exactly the gap in an index
that follows which lengths are left; where no such sum exists, the longest piece
that fits goes in and the smaller gap is looked up again.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.staging import staged
from lexigraph.llm.tokenizing import TEXTS, word_encoder

CAPACITY = 4096
#: Pieces that are ranked together.
RANKED_TOGETHER = 10_000


class LengthSums:
    """How many pieces of each length are left, and an index of the sums of two of them.

    ``pairs[n]``: in how many ways two pieces that are left add up to n.  A triple is a
    length whose complement is in the index.
    """

    def __init__(self, left: np.ndarray) -> None:
        self.left, self.pairs = np.zeros_like(left), np.zeros_like(left)
        for length in np.flatnonzero(left).tolist():
            self.add(length, int(left[length]))

    def add(self, length: int, times: int) -> None:
        """Add ``times`` pieces of this length, or take some away."""
        before = int(self.left[length])
        self.left[length] = after = before + times
        if (before > 1) != (after > 1) and 2 * length < len(self.left):
            self.pairs[2 * length] += 1 if after > 1 else -1
        if (before > 0) != (after > 0):
            other = self.left[:len(self.left) - length] > 0
            other[length:length + 1] = False
            self.pairs[length:] += other if after else -other.astype(np.int64)

    def pair(self, total: int) -> list[int] | None:
        """Two lengths that are left and add up to ``total``, the longer first and as long as possible."""
        if not self.pairs[total]:
            return None
        long = np.arange((total + 1) // 2, total)
        long = int(long[(self.left[long] > 0) & (self.left[total - long] > (long * 2 == total))][-1])
        return [long, total - long]

    def fill(self, gap: int) -> list[int] | None:
        """One, two or three lengths that are left and add up to ``gap``, the longest first; None if there are none."""
        if self.left[gap]:
            return [gap]
        if found := self.pair(gap):
            return found
        longest = np.arange(-(-gap // 3), gap - 1)
        for length in longest[(self.left[longest] > 0) & (self.pairs[gap - longest] > 0)][::-1].tolist():
            self.add(length, -1)  # the pair may need the same length
            rest = self.pair(gap - length)
            self.add(length, 1)
            if rest:
                return sorted([length, *rest], reverse=True)
        return None


@dataclass
class Plan:
    """For each length, runs of ranks that go to consecutive sequences at one offset."""

    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # first rank, first sequence, offset
    sequences: int

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks (from 0)."""
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            first, base, at = self.runs[int(length)]
            run = np.searchsorted(first, ranks[own], side="right") - 1
            sequence[own], offset[own] = base[run] + ranks[own] - first[run], at[run]
        return sequence, offset


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Places for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Every round repeats one combination as often as its pieces allow, so the number
    of rounds follows the number of lengths and not that of pieces.
    """
    given = np.zeros(capacity + 1, np.int64)
    given[list(counts)] = list(counts.values())
    sums = LengthSums(given)
    left = sums.left
    used = np.zeros(capacity + 1, np.int64)
    runs: dict[int, list[tuple[int, int, int]]] = {}
    sequences = 0
    for first in range(capacity, 0, -1):
        while left[first]:
            together, gap = [first], capacity - first
            sums.add(first, -1)
            while gap:
                more = sums.fill(gap)
                if not more:
                    fitting = np.flatnonzero(left[:gap + 1])
                    if not len(fitting):
                        break
                    more = [int(fitting[-1])]
                for length in more:
                    sums.add(length, -1)
                    gap -= length
                together += more
            needs = Counter(together)
            times = min((int(left[length]) + n) // n for length, n in needs.items())
            offset = 0
            for length in together:
                runs.setdefault(length, []).append((int(used[length]), sequences, offset))
                used[length] += times
                offset += length
            for length, n in needs.items():
                sums.add(length, n - n * times)
            sequences += times
    return Plan({k: tuple(np.array(x, np.int64) for x in zip(*v)) for k, v in runs.items()}, sequences)


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``: every document's ids and ``end_id``, cut at ``capacity``.

    A null text counts as empty and is a piece of one id.
    """

    @F.arrow_udf("array<struct<length:int,ids_crc32:long>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end, size = word_encoder(tokenizer_path), end_id.to_bytes(4, "little"), 4 * capacity
        for texts in batches:
            lengths, sums, bounds = [], [], [0]
            for k in range(0, len(texts), TEXTS):
                for ids in encoder.ids(texts.slice(k, TEXTS).to_pylist()):
                    ids += end
                    for a in range(0, len(ids), size):
                        piece = ids[a:a + size]
                        lengths.append(len(piece) // 4)
                        sums.append(zlib.crc32(piece))
                    bounds.append(len(lengths))
            cut = pa.StructArray.from_arrays([pa.array(lengths, pa.int32()), pa.array(sums, pa.int64())], ["length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), cut)

    return docs.select("doc_id", F.posexplode(encode(F.coalesce(F.col("text"), F.lit(""))))).select(
        "doc_id", F.col("pos").alias("piece"), (F.col("pos").cast("long") * capacity).alias("start"),
        F.col("col.length").cast("long").alias("length"), "col.ids_crc32")


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``cut`` (with a ``length`` of 1 to ``capacity``) and their ``sequence_id`` and ``offset``.

    Pieces lie in their sequence without gaps from offset 0.  Ranks are given within
    groups of limited size, so a length that most pieces have is no bottleneck.
    """
    rows = staged(cut.withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = rows.count() // RANKED_TOGETHER + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    sizes = rows.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(sizes.withColumn("ahead", F.coalesce(F.sum("count").over(before), F.lit(0))), "rank-starts")
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    shared = cut.sparkSession.sparkContext.broadcast(plan(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = shared.value.places(lengths.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    within = Window.partitionBy("length", "part").orderBy("row")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).join(
        starts.drop("count"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("ahead"))
    return ranked.withColumn("place", place("length", "rank")).select(*cut.columns, "place.sequence_id", "place.offset")
