"""Counts of word sequences in a HAT-trie: hash containers under a shallow trie of word numbers.

The trie counts the four words from every place of a text (fewer where a piece of
text ends).  Its root deals them to containers, plain hash tables, by the first
word; neighbouring word numbers share one until it grows too large and bursts
into one for each word.  When the trie is full, the largest subtrees leave
it as sorted runs.

A run belongs to one partition of prefixes, and equal runs of words meet in
the same partition wherever they were counted.  Pairs of words go by both, longer
sequences by their first three, and each sequence comes once from every spill, so no
frequent word fills a partition alone.  Merging a partition's runs gives the final
counts of its pairs, triples and quadruples.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bits of a word number, and of one within a shared container.
WORD_BITS, SHARED_BITS = 19, 6
#: Entries after which a shared container bursts, and after which the trie gives out half of its entries.
BURST, FULL = 1 << 14, 1 << 20
#: Words to number and count at a time.
STEP = 1 << 17
_SHARED = 1 << (WORD_BITS - SHARED_BITS)
_MASK, _LOW = (1 << WORD_BITS) - 1, (1 << 32) - 1


def _planes(entries: np.ndarray) -> bytes:
    """32-bit columns, the first as differences, with all first bytes before the second ones; this compresses much better."""
    entries[0, 1:] = np.diff(entries[0])
    return np.ascontiguousarray(entries.view(np.uint8).reshape(len(entries), -1, 4).transpose(0, 2, 1)).tobytes()


def _entries(planes: bytes) -> np.ndarray:
    """The five columns that ``_planes`` has laid out."""
    entries = np.frombuffer(planes, np.uint8).reshape(5, 4, -1).transpose(0, 2, 1).copy().view(np.uint32)[..., 0]
    entries[0] = np.cumsum(entries[0], dtype=np.uint32)
    return entries


def _pack(raw: bytes) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


class Vocabulary(dict):
    """Numbers from 1 for words in order of appearance; 0 for words that ``wanted`` refuses."""

    def __init__(self, wanted: Callable[[bytes], bool]) -> None:
        super().__init__()
        self.wanted, self.words = wanted, [b""]

    def __missing__(self, word: bytes) -> int:
        number = 0
        if self.wanted(word):
            number = len(self.words)
            self.words.append(word)
        self[word] = number
        return number

    @property
    def full(self) -> bool:
        """Whether the next ``STEP`` words may not fit; refused words count, as they take memory too."""
        return len(self) > _MASK - STEP


class HatTrie:
    """Counts of windows of up to four word numbers below 2 ** ``WORD_BITS``."""

    def __init__(self) -> None:
        self.containers: dict[int, Counter] = defaultdict(Counter)
        self.burst = np.zeros(_SHARED, bool)
        self.entries = 0

    def add(self, words: np.ndarray, starts: int) -> None:
        """Count the windows that begin at the first ``starts`` words; 0 separates pieces of text, and single words are left out."""
        padded = np.concatenate([words, np.zeros(3, np.int64)])
        first, second, third, fourth = (padded[k:k + len(words)] for k in range(4))
        third = np.where(second > 0, third, 0)
        fourth = np.where(third > 0, fourth, 0)
        own = np.flatnonzero((first[:starts] > 0) & (second[:starts] > 0))
        first = first[own]
        rest = (second[own] << 2 * WORD_BITS) | (third[own] << WORD_BITS) | fourth[own]
        key = ((first & ((1 << SHARED_BITS) - 1)) << 3 * WORD_BITS) | rest
        place = np.where(self.burst[first >> SHARED_BITS], _SHARED + first, first >> SHARED_BITS)
        order = np.argsort(place, kind="stable")
        place, keys = place[order], key[order].tolist()
        edges = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            number = int(place[a])
            held = self.containers[number]
            before = len(held)
            held.update(keys[a:b])
            self.entries += len(held) - before
            if number < _SHARED and len(held) > BURST:
                self._burst(number)

    def _burst(self, number: int) -> None:
        """Deal a shared container's entries to one container for each first word."""
        self.burst[number] = True
        for key, n in self.containers.pop(number).items():
            word = (number << SHARED_BITS) | (key >> 3 * WORD_BITS)
            self.containers[_SHARED + word][key] = n

    def take(self, left: int = 0) -> np.ndarray:
        """Remove the largest subtrees until at most ``left`` entries stay; columns: four words and the count."""
        parts = [np.empty((5, 0), np.int64)]
        for number in sorted(self.containers, key=lambda c: -len(self.containers[c])):
            if self.entries <= left:
                break
            held = self.containers.pop(number)
            self.entries -= len(held)
            key = np.fromiter(held.keys(), np.int64, len(held))
            block = (number - _SHARED) >> SHARED_BITS if number >= _SHARED else number
            first = (block << SHARED_BITS) | (key >> 3 * WORD_BITS)
            words = [first, *((key >> s * WORD_BITS) & _MASK for s in (2, 1, 0))]
            parts.append(np.stack([*words, np.fromiter(held.values(), np.int64, len(held))]))
        return np.concatenate(parts, axis=1)


def sorted_runs(taken: np.ndarray, words: list[bytes], partitions: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(partition, words, entries) of what left a trie: pairs with their totals, and all longer windows."""
    if not taken.shape[1]:
        return
    alphabetic = np.array(sorted(range(len(words)), key=words.__getitem__))  # 0, no word, stays first
    rank = np.empty(len(words), np.int64)
    rank[alphabetic] = np.arange(len(words))
    high, low = (rank[taken[0]] << 32) | rank[taken[1]], (rank[taken[2]] << 32) | rank[taken[3]]
    order = np.lexsort((low, high))
    high, low, count = high[order], low[order], taken[4, order]
    lead = np.flatnonzero(np.diff(high, prepend=-1))
    longer = low > 0
    count = np.concatenate([np.add.reduceat(count, lead), count[longer]]).astype(np.uint32)
    high, low = np.concatenate([high[lead], high[longer]]), np.concatenate([np.zeros(len(lead), np.int64), low[longer]])
    mixed = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))[alphabetic]
    key = np.zeros(len(high), np.uint64)
    for word in (high >> 32, high & _LOW, low >> 32):
        key = (key ^ mixed[word]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    part = (key % np.uint64(partitions)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    local = np.empty(len(words), np.uint32)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        own = order[a:b]
        ids = np.stack([high[own] >> 32, high[own] & _LOW, low[own] >> 32, low[own] & _LOW])
        used = np.unique(np.append(ids, 0))
        local[used] = np.arange(len(used))
        entries = np.concatenate([local[ids], count[own][None, :]])
        yield int(part[own[0]]), _pack(b" ".join([words[i] for i in alphabetic[used].tolist()])), _pack(_planes(entries))


def merged_counts(packed: list[tuple[bytes, bytes]], least: int) -> Iterator[tuple[int, str, int]]:
    """(words, phrase, count) of what a partition's runs hold ``least`` times or more together."""
    runs = [(_unpack(words).split(b" "), _entries(_unpack(rows))) for words, rows in packed]
    spelled = sorted(set().union(*(words for words, _ in runs)))
    number = {w: i for i, w in enumerate(spelled)}
    highs, lows = [], []
    for words, entries in runs:
        rank = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        highs.append((rank[entries[0]] << 32) | rank[entries[1]])
        lows.append((rank[entries[2]] << 32) | rank[entries[3]])
    high, low = np.concatenate(highs), np.concatenate(lows)
    order = np.lexsort((low, high))
    high, low, count = high[order], low[order], np.concatenate([entries[4] for _, entries in runs])[order].astype(np.int64)
    for size, own, ending in ((2, low == 0, low), (3, low > 0, low >> 32), (4, low & _LOW > 0, low)):
        first, last, n = high[own], ending[own], count[own]
        lead = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (last[1:] != last[:-1]))[:len(n)])
        total = np.add.reduceat(n, lead) if len(n) else n
        often = np.flatnonzero(total >= least)
        for a, b, n in zip(high[own][lead[often]].tolist(), low[own][lead[often]].tolist(), total[often].tolist()):
            yield size, b" ".join([spelled[i] for i in (a >> 32, a & _LOW, b >> 32, b & _LOW)[:size]]).decode(), n
