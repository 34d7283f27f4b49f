"""Burrows-Wheeler transforms of string collections, and their merge.

A shard's strings are joined into one circular text of symbols 1 to 255, with
0 after each string.  Its rows are the rotations in sorted order, its transform
is the symbol before each of them.

Merged rows are found by refining an interleave: it starts as one shard after
the other, and each round moves every row to the one that begins a symbol
earlier, which a stable counting sort of the transforms' symbols does.  After n
rounds the rows of all shards stand sorted by their first n symbols.  Rows that
share these symbols form intervals, and an interval of the next round is one
symbol and one interval of this round, so common prefixes come without
comparing any text.  A row that is alone in its interval has no equal, nor have the
rows that begin earlier; it leaves the interleave, which soon holds repeats only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Shard:
    """The sorted rows of one collection."""

    rows: np.ndarray  # where each sorted rotation starts in the joined text
    transform: np.ndarray  # the symbol before it


def joined(strings: list[bytes]) -> np.ndarray:
    """The strings as one text of symbols; no string may hold the byte 255, which UTF-8 never does."""
    text = np.frombuffer(b"\xff".join([*strings, b""]), np.uint8)
    return text + np.uint8(1)  # 255 becomes 0


def build(text: np.ndarray) -> Shard:
    """Sort the rotations of a joined text of different strings by doubling the compared length."""
    size = len(text)
    code = np.zeros(size, np.uint64)
    for k in range(8):
        code = (code << np.uint64(8)) | np.roll(text, -k)
    order = np.argsort(code, kind="stable")
    key, length = code, 8
    while True:
        ranked = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]))
        if rank[order[-1]] == size - 1 or length >= size:
            return Shard(order, text[order - 1])
        key = rank * size + np.roll(rank, -length)
        order = np.argsort(key, kind="stable")
        length *= 2


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All rows that share their first ``depth`` symbols with another, in order of these.

    Returns the row numbers (counted through the shards one after another) and the
    number of the interval of equal prefixes that each belongs to.
    """
    transforms = np.concatenate([s.transform for s in shards])
    before, at = np.empty(len(transforms), np.int32), 0  # the row that begins a symbol earlier
    for shard in shards:
        before[at + np.argsort(shard.transform, kind="stable")] = np.arange(at, at + len(shard.rows))
        at += len(shard.rows)
    row, interval = np.arange(at, dtype=np.int32), np.zeros(at, np.int32)
    for _ in range(depth):
        symbol = transforms[row]
        moved = np.argsort(symbol, kind="stable")
        row, interval, symbol = before[row[moved]], interval[moved], symbol[moved]
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(new[1:] & new[:-1])
        interval = np.cumsum(new[:-1], dtype=np.int32)[shared]
        row = row[shared]
    return row, interval
