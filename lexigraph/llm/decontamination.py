"""Benchmark passages in documents, exact or with a few edits.

By the q-gram lemma a passage of m characters with at most k edits still shares
m - q + 1 - kq of its q-grams with the benchmark item, all of them on neighbouring
diagonals (place in the document minus place in the item).  So the shared
q-grams are counted in overlapping bands of diagonals, bands that reach the
bound are kept, and only these are aligned, within the band.  Short items have
shorter q-grams, so that the bound is never below one.

Texts are compared as UTF-8 with A-Z in lower case and white space collapsed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.session import run_folder

#: Longest q-grams.
Q = 8
#: Edits allowed for each character of an item.
EDIT_SHARE = 0.1
#: Bytes of benchmark text that are searched for at once; more are taken in blocks.
BLOCK_BYTES = 16 << 20
#: Bytes of documents handled at once, apart from a single longer one.
_PORTION = 1 << 18
#: Shared q-grams handled at once; a line of dashes shares each of its own with each of an item's.
_HITS = 1 << 20
_BREAK = b"\xff"  # never part of UTF-8
_SCHEMA = "doc_id long, item_id long, edits int, start long, end long"


def normalised(text: str) -> bytes:
    return b" ".join(text.encode().lower().split())


def codes(raw: np.ndarray, q: int) -> np.ndarray:
    """The ``q`` bytes from every place as one integer."""
    if len(raw) < q:
        return np.empty(0, np.uint64)
    padded = np.append(raw, np.zeros(8 - q, np.uint8))
    return np.ndarray((len(raw) - q + 1,), np.uint64, padded, strides=(1,)) & np.uint64((1 << 8 * q) - 1)


def budget(length: int) -> int:
    """Edits allowed in an item of this length."""
    return int(EDIT_SHARE * length + 1e-9)


def gram_size(length: int) -> int:
    """The longest q-grams of which the lemma asks for one at least."""
    return min(Q, length // (budget(length) + 1))


def align(item: np.ndarray, region: np.ndarray, width: int, most: int) -> tuple[int, int] | None:
    """(edits, end) of the best place of ``item`` in ``region`` on the diagonals 0 to ``width`` - 1.

    None if it takes more than ``most`` edits.  ``region`` is padded to the band's size.
    """
    place, cost = np.arange(width), np.zeros(width, np.int64)
    for j, char in enumerate(item):
        step = cost + (region[j:j + width] != char)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - place) + place
        if cost.min() > most:
            return None
    best = int(cost.argmin())
    return int(cost[best]), len(item) + best


@dataclass
class Index:
    """The q-grams of some benchmark items, all of one size, in order of their codes."""

    ids: list[int]
    items: list[np.ndarray]
    q: int = Q

    def __post_init__(self) -> None:
        lengths = np.array([len(x) for x in self.items], np.int64)
        self.edits = np.array([budget(n) for n in lengths.tolist()], np.int64)
        self.bound = lengths - self.q + 1 - self.edits * self.q
        self.longest = int(lengths.max(initial=0) + 2 * self.edits.max(initial=0)) + 2
        grams = [codes(x, self.q) for x in self.items]
        code = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(code, kind="stable")
        self.code, self.first = np.unique(code[order], return_index=True)
        self.last = np.append(self.first[1:], len(code))
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self._cell(self.code)] = True

    @staticmethod
    def _cell(code: np.ndarray) -> np.ndarray:
        return (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def candidates(self, raw: np.ndarray) -> np.ndarray:
        """(item, band) of every band of diagonals that shares enough q-grams; band b starts at b * (edits + 1)."""
        code = codes(raw, self.q)
        at = np.flatnonzero(self.seen[self._cell(code)])
        k = np.minimum(np.searchsorted(self.code, code[at]), len(self.code) - 1)
        known = self.code[k] == code[at]
        at, k = at[known], k[known]
        times = self.last[k] - self.first[k]
        span = len(raw) + self.longest + 3
        shared_so_far = np.cumsum(times)
        found, keys, counts, start = [np.empty((0, 2), np.int64)], np.empty(0, np.int64), np.empty(0, np.int64), 0
        while start < len(at):
            stop = max(start + 1, int(np.searchsorted(shared_so_far, (shared_so_far[start - 1] if start else 0) + _HITS, "right")))
            here, n = at[start:stop], times[start:stop]
            entry = np.repeat(self.first[k[start:stop]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item = self.item[entry]
            band = (np.repeat(here, n) - self.place[entry]) // (self.edits[item] + 1)
            key = item * (2 * span) + band + span
            key, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)  # bands overlap by half
            keys, place = np.unique(np.concatenate([keys, key]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, shared]), len(keys)).astype(np.int64)
            item, band = keys // (2 * span), keys % (2 * span) - span
            # What comes next may add to bands that are not over yet.
            over = band * (self.edits[item] + 1) + self.longest < at[stop] if stop < len(at) else np.ones(len(keys), bool)
            enough = over & (counts >= self.bound[item])
            found.append(np.stack([item[enough], band[enough]], axis=1))
            keys, counts, start = keys[~over], counts[~over], stop
        found = np.concatenate(found)
        return found[np.lexsort((found[:, 1], found[:, 0]))]

    def matches(self, raws: list[bytes]) -> dict[tuple[int, int], tuple[int, int, int]]:
        """(document, item) -> (edits, start, end) of the best match; start is that of the best diagonal."""
        raw = np.frombuffer(_BREAK.join(raws), np.uint8)
        begins = np.cumsum([0, *(len(r) + 1 for r in raws)])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for n, band in self.candidates(raw).tolist():
            item, most = self.items[n], int(self.edits[n])
            left, width = band * (most + 1), 2 * (most + 1)
            right = left + width + len(item)
            for doc in range(max(0, int(np.searchsorted(begins, left, "right")) - 1), int(np.searchsorted(begins, right))):
                if doc >= len(raws):
                    break
                if best.get((doc, n), (1,))[0] == 0:
                    continue  # later bands hold no better match
                region = np.full(width + len(item), 255, np.uint8)
                a, b = max(left, int(begins[doc])), min(right, int(begins[doc + 1]) - 1)
                if a >= b:
                    continue
                region[a - left:b - left] = raw[a:b]
                if found := align(item, region, width, most):
                    edits, end = found[0], left + found[1] - int(begins[doc])
                    best[doc, n] = min(best.get((doc, n), (most + 1, 0, 0)), (edits, max(0, end - len(item)), end))
        return best


def _search(docs: DataFrame, ids: list[int], texts: list[str]) -> DataFrame:
    kept = [(i, np.frombuffer(r, np.uint8)) for i, t in zip(ids, texts) if (r := normalised(t))]
    shared = docs.sparkSession.sparkContext.broadcast(kept)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = {gram_size(len(x)) for _, x in shared.value}
        indexes = [Index(*zip(*((i, x) for i, x in shared.value if gram_size(len(x)) == q)), q) for q in sorted(sizes)]
        for batch in batches:
            numbers, texts = batch["doc_id"], batch["text"]
            at = 0
            while at < len(texts) and indexes:
                raws, size, first = [], 0, at
                while at < len(texts) and (not raws or size < _PORTION):
                    raws.append(normalised(texts[at].as_py()))
                    size += len(raws[-1])
                    at += 1
                rows = [(numbers[first + d].as_py(), index.ids[n], *m)
                        for index in indexes for (d, n), m in sorted(index.matches(raws).items())]
                if rows:
                    names = ["doc_id", "item_id", "edits", "start", "end"]
                    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").mapInArrow(search, _SCHEMA)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for every document and benchmark item it holds, with at most a tenth of the characters edited.

    ``start`` and ``end`` are byte offsets in the normalised document.  Null texts and
    null or empty items match nothing; other columns are ignored; repeated
    rows each get their rows.  A benchmark above ``BLOCK_BYTES`` is searched for in
    blocks, one pass over the documents each.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    if blocks == 1:
        rows = items.collect()
        return _search(docs, [r["item_id"] for r in rows], [r["text"] for r in rows])
    folder = run_folder(spark, "benchmark-matches")
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        _search(docs, [r["item_id"] for r in rows], [r["text"] for r in rows]).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
