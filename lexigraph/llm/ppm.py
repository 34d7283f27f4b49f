"""Prediction by partial matching over bytes.

A trie holds how often each byte followed each context of up to ``ORDER`` bytes.  A
byte is predicted from the longest context that is known.  If it never
followed there, the model escapes to the next shorter context, at a cost, and
leaves out the bytes that the longer one has just ruled out.  Behind the empty
context all remaining bytes are equally likely.

The trie is stored by depth: all contexts with the bytes that follow them
as sorted integers, so a portion of text is scored by looking up its different
byte sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

ORDER = 5
#: Bytes of text handled at once.
PORTION = 1 << 21
#: Stands before and, as a symbol, behind every text; never part of UTF-8.
EDGE = b"\xff"


def sequences(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, last ``ORDER`` + 1 bytes as one integer) for every byte and the end of each text, in portions."""
    parts, owners, sizes, held = [], [], [], 0

    def portion() -> tuple[np.ndarray, np.ndarray]:
        raw = b"".join([*parts, bytes(8)])
        begins = np.cumsum([0, *(n + ORDER for n in sizes[:-1])])
        place = np.arange(sum(sizes)) + np.repeat(begins - np.cumsum([0, *sizes[:-1]]), sizes)
        code = np.ndarray((len(raw) - 7,), ">u8", raw, strides=(1,))[place].astype(np.uint64)
        return np.repeat(owners, sizes), code >> np.uint64(8 * (7 - ORDER))

    for n, text in enumerate(texts):
        for at in range(0, len(text) + 1, PORTION):
            body = text[at:at + PORTION] + (EDGE if at + PORTION > len(text) else b"")
            parts += [(EDGE * ORDER + text[max(0, at - ORDER):at])[-ORDER:], body]
            owners.append(n)
            sizes.append(len(body))
            held += len(body)
            if held >= PORTION:
                yield portion()
                parts, owners, sizes, held = [], [], [], 0
    if parts:
        yield portion()


def _last(code: np.ndarray, size: int) -> np.ndarray:
    return code & np.uint64((1 << 8 * size) - 1)


def find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in the sorted ``values``; -1 if nowhere."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


@dataclass
class Depth:
    """Contexts of one length, and natural logarithms of their counts.

    ``total`` and ``escape`` hold for a context that is the longest known; ``next_total`` and
    ``next_escape`` for the one shorter by a byte, without the bytes that follow this one.
    """

    sequences: np.ndarray
    count: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    escape: np.ndarray
    next_total: np.ndarray = field(default_factory=lambda: np.empty(0))
    next_escape: np.ndarray = field(default_factory=lambda: np.empty(0))


def _log(x: np.ndarray) -> np.ndarray:
    """0 where nothing is left, which makes an escape certain."""
    return np.log(np.maximum(x, 1)).astype(np.float32)


class Model:
    """A trie from the counts of byte sequences of each length from 1 to ``ORDER`` + 1.

    ``counts[k]``: sorted sequences of k + 1 bytes and how often each occurs.  Rare
    ones may be missing if all that end in them are missing too; what followed a context
    without being listed counts towards its escapes.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.depths: list[Depth] = []
        before = None
        for size, (code, n) in enumerate(counts):
            context = code >> np.uint64(8)
            first = np.flatnonzero(np.append(True, context[1:] != context[:-1])[:len(code)])
            contexts = context[first]
            listed = np.add.reduceat(n, first) if len(n) else n
            kinds = np.diff(np.append(first, len(code)))
            total = listed.copy()
            if size:
                shorter_codes, shorter_n, shorter = before
                # A context was followed by something each time it occurred, unless a text ended with it.
                seen = find(shorter_codes, contexts)
                inner = (seen >= 0) & (_last(contexts, 1) != EDGE[0])
                total[inner] = np.maximum(total[inner], shorter_n[seen[inner]])
            depth = Depth(code, _log(n), contexts, _log(total + kinds), _log(total - listed + kinds))
            if size:
                ruled_out = np.add.reduceat(shorter_n[find(shorter_codes, _last(code, size))], first) if len(n) else n
                up = find(shorter["contexts"], _last(contexts, size - 1))
                left = shorter["total"][up] - ruled_out + shorter["kinds"][up] - kinds
                depth.next_total = _log(left)
                depth.next_escape = _log(shorter["total"][up] - shorter["listed"][up] + shorter["kinds"][up] - kinds)
            before = code, n, {"contexts": contexts, "total": total, "listed": listed, "kinds": kinds}
            self.depths.append(depth)

    def log_probability(self, code: np.ndarray) -> np.ndarray:
        """The natural logarithm of the probability of each sequence's last byte after the others."""
        result = np.zeros(len(code))
        left, longer = np.arange(len(code)), np.full(len(code), -1)
        for size in range(len(self.depths) - 1, -1, -1):
            depth, own = self.depths[size], code[left]
            context = find(depth.contexts, _last(own >> np.uint64(8), size))
            known = context >= 0
            at, found, after = left[known], context[known], longer[left[known]]
            total, escape = depth.total[found], depth.escape[found]
            if size + 1 < len(self.depths):
                inside = after >= 0
                total[inside] = self.depths[size + 1].next_total[after[inside]]
                escape[inside] = self.depths[size + 1].next_escape[after[inside]]
            place = find(depth.sequences, _last(own[known], size + 1))
            hit = place >= 0
            result[at] += np.where(hit, depth.count[place] if len(depth.count) else 0, escape) - total
            longer[at] = found
            open_ = np.ones(len(left), bool)
            open_[np.flatnonzero(known)[hit]] = False
            left = left[open_]
        result[left] -= np.log(256 - (len(self.depths[0].sequences) if self.depths else 0))
        return result

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The base-10 logarithm of the probability of each text, its end included."""
        result = np.zeros(len(texts))
        for owner, code in sequences(texts):
            different, place = np.unique(code, return_inverse=True)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            np.add.at(result, owner[first], np.add.reduceat(self.log_probability(different)[place], first))
        return result / np.log(10)
