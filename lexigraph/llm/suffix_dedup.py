"""Removal of byte strings that a document with a smaller id already holds.

A byte goes if a ``LENGTH``-byte string that covers it also starts in a document
with a smaller ``doc_id``.  Every such string (a window) is dealt with exactly once:

1. The least hash among a window's ``ANCHOR``-byte pieces is its anchor, so equal
   windows have equal anchors wherever they stand.  Neighbouring windows with one
   anchor travel together, as one stretch of text, to the block of that anchor.
2. A block merges equal stretches, sets aside those that share too little with
   any other, builds a Burrows-Wheeler transform for each shard of the rest, and
   merges the transforms to intervals of equal windows (see ``bwt``).  The smallest
   document of an interval keeps the window.
3. The removed spans are joined with the documents.

Tasks hold one portion of the texts or one block.  Equal stretches are merged
before they travel too, so a passage that most documents share is sent once for
each portion.  Both portions and blocks grow in number with the texts, so what
several portions have for a block is collected and travels as one parcel.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm import bwt
from lexigraph.llm.spans import merged_runs, remove_spans

LENGTH, ANCHOR = 50, 12
#: Bytes of text handled at once, bytes of stretches in a block on average, and symbols in a shard.
PORTION, BLOCK, SHARD = 1 << 22, 12 << 20, 1 << 20
#: Bytes of stretches that a task collects before it sends them, and bytes of parcels that leave it at once.
COLLECTED, _SENT = 48 << 20, 4 << 20
#: Bytes of stretches sent for each byte of text, about.
_SPREAD = 3.5
_BREAK = b"\xff"  # never part of UTF-8
_KINDS = dict(docs=np.int64, starts=np.int64, sizes=np.uint8, anchors=np.uint8, gone_docs=np.int64, gone_starts=np.int64, gone_sizes=np.uint8)
_COLUMNS = (*_KINDS, "text")
_CODEC = pa.Codec("zstd")
_SPANS = "doc_id long, start long, stop long"


def pack(parts: list[dict[str, bytes]]) -> bytes:
    """What some portions have for one block as one compressed parcel; ids and places are stored as differences."""
    columns = [b"".join([part[c] for part in parts]) for c in _COLUMNS]
    columns = [np.diff(np.frombuffer(raw, np.int64), prepend=0).tobytes() if _KINDS.get(c) is np.int64 else raw
               for c, raw in zip(_COLUMNS, columns)]
    raw = b"".join([np.array(list(map(len, columns)), np.int64).tobytes(), *columns])
    return len(raw).to_bytes(8, "little") + _CODEC.compress(raw, asbytes=True)


def unpack(parcel: bytes) -> dict[str, np.ndarray | bytes]:
    """The columns of a parcel."""
    raw = _CODEC.decompress(parcel[8:], int.from_bytes(parcel[:8], "little"), asbytes=True)
    at, out = 8 * len(_COLUMNS), {}
    for c, size in zip(_COLUMNS, np.frombuffer(raw, np.int64, len(_COLUMNS)).tolist()):
        column, at = raw[at:at + size], at + size
        if c in _KINDS:
            column = np.frombuffer(column, _KINDS[c])
            column = np.cumsum(column) if _KINDS[c] is np.int64 else column
        out[c] = column
    return out


def stretches(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, size, place of the anchor in it, anchor hash) of the stretches that hold all windows of ``raw``.

    No window spans a break byte.
    """
    text = np.frombuffer(raw, np.uint8)
    if len(text) < LENGTH:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    code = np.ndarray((len(text) - 7,), np.uint64, raw, strides=(1,))
    count = len(text) - ANCHOR + 1
    mixed = code[:count] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= (code[ANCHOR - 8:ANCHOR - 8 + count] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64((1 << 24) - 1)
    least = (mixed & ~low) | np.arange(count, dtype=np.uint64)  # the leftmost of equal hashes
    wide, reach = LENGTH - ANCHOR + 1, 1
    while reach * 2 <= wide:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < wide:
        least = np.minimum(least[:reach - wide], least[wide - reach:])
    breaks = np.flatnonzero(text == 255)
    whole = np.ones(len(least) + 1, bool)
    whole[-1] = False
    for b in breaks.tolist():
        whole[max(0, b - LENGTH + 1):b + 1] = False
    change = np.flatnonzero((least[1:] != least[:-1]) | (whole[1:-1] != whole[:-2])) + 1
    first = np.concatenate([[0], change])
    last = np.append(change, len(least))
    kept = whole[first]
    first, last = first[kept], last[kept]
    anchor = (least[first] & low).astype(np.int64)
    return first, last - first + LENGTH - 1, anchor - first, mixed[anchor]


def _smallest(strings: list[bytes], docs: np.ndarray) -> tuple[dict[bytes, int], np.ndarray]:
    """The smallest document of each string, and for each entry whether another document is smaller; ``docs`` ascends."""
    first = dict(zip(reversed(strings), reversed(docs.tolist())))
    return first, np.fromiter(map(first.__getitem__, strings), np.int64, len(strings)) < docs


def cut_portion(docs: list[int], offsets: list[int], texts: list[bytes], blocks: int) -> Iterator[tuple[int, dict[str, bytes]]]:
    """The stretches of some texts by block.  ``offsets``: where each text starts in its document."""
    order = sorted(range(len(docs)), key=docs.__getitem__)
    raw = _BREAK.join([texts[i] for i in order])
    begins = np.cumsum([0, *(len(texts[i]) + 1 for i in order)])[:-1]
    first, size, anchor, key = stretches(raw)
    owner = np.searchsorted(begins, first, side="right") - 1
    doc = np.array([docs[i] for i in order], np.int64)[owner]
    start = first - begins[owner] + np.array([offsets[i] for i in order], np.int64)[owner]
    strings = list(map(raw.__getitem__, map(slice, first.tolist(), (first + size).tolist())))
    _, later = _smallest(strings, doc)
    block = (key >> np.uint64(32)) % np.uint64(blocks)
    by = np.argsort(block, kind="stable")
    edges = np.flatnonzero(np.diff(block[by].astype(np.int64), prepend=-1, append=-1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        own = by[a:b]
        sent, gone = own[~later[own]], own[later[own]]
        fields = dict(docs=doc[sent], starts=start[sent], sizes=size[sent], anchors=anchor[sent],
                      gone_docs=doc[gone], gone_starts=start[gone], gone_sizes=size[gone])
        columns = {k: v.astype(_KINDS[k]).tobytes() for k, v in fields.items()}
        yield int(block[own[0]]), columns | {"text": b"".join([strings[i] for i in sent.tolist()])}


def _portions(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Documents, offsets in them and texts of about ``least`` bytes at a time; parts of a huge text overlap by less than a window."""
    ids, offsets, texts, size = [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"]):
            raw = text.as_py().encode()
            for at in range(0, max(1, len(raw) - LENGTH + 1), least):
                part = raw[at:at + least + LENGTH - 1]
                ids.append(doc.as_py())
                offsets.append(at)
                texts.append(part)
                size += len(part)
                if size >= least:
                    yield ids, offsets, texts
                    ids, offsets, texts, size = [], [], [], 0
    if ids:
        yield ids, offsets, texts


def parcels(batches: Iterator[pa.RecordBatch], blocks: int, portion: int, collected: int) -> Iterator[pa.RecordBatch]:
    """(``block``, ``parcel``) for the stretches of all texts, cut by the ``portion`` and sent once ``collected`` bytes are held."""
    held, size = {}, 0

    def sent() -> Iterator[pa.RecordBatch]:
        numbers, packed = [], []
        while held:
            block, parts = held.popitem()
            numbers.append(block)
            packed.append(pack(parts))
            if not held or sum(map(len, packed)) >= _SENT:
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(packed, pa.binary())], ["block", "parcel"])
                numbers, packed = [], []

    for texts in _portions(batches, portion):
        for block, part in cut_portion(*texts, blocks):
            held.setdefault(block, []).append(part)
            size += sum(map(len, part.values()))
        if size >= collected:
            yield from sent()
            size = 0
    yield from sent()


def repeated_windows(strings: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each of these different strings, which of its windows a smaller document of ``docs`` also holds."""
    shards, owners, places, at = [], [], [], 0
    while at < len(strings):
        size, first = 0, at
        while at < len(strings) and (size < SHARD or at - first < 2):
            size += len(strings[at]) + 1
            at += 1
        shard = bwt.build(bwt.joined(strings[first:at]))
        sizes = np.array([len(s) + 1 for s in strings[first:at]])
        begins = np.cumsum(sizes) - sizes
        string = np.repeat(np.arange(first, at), sizes)[shard.rows]
        shards.append(shard)
        owners.append(string)
        places.append(shard.rows - begins[string - first])
    row, interval = bwt.merge(shards, LENGTH)
    string, place = np.concatenate(owners)[row], np.concatenate(places)[row]
    sizes = np.array([len(s) for s in strings])
    window = place + LENGTH <= sizes[string]
    doc = np.where(window, docs[string], np.iinfo(np.int64).max)
    first = np.diff(interval, prepend=-1) != 0
    least = np.minimum.reduceat(doc, np.flatnonzero(first))[np.cumsum(first) - 1] if len(doc) else doc
    out = [np.zeros(max(0, n - LENGTH + 1), bool) for n in sizes.tolist()]
    hit = np.flatnonzero(window & (least < doc))
    for s, p in zip(string[hit].tolist(), place[hit].tolist()):
        out[s][p] = True
    return out


def resolve_block(parcels: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, stop) of the removed spans of one block, from what all tasks sent to it."""
    parts = list(map(unpack, parcels))
    fields = {k: np.concatenate([part[k] for part in parts]) for k in _KINDS}
    text = b"".join([part["text"] for part in parts])
    del parts
    docs, starts, sizes = fields["docs"], fields["starts"], fields["sizes"].astype(np.int64)
    ends = np.cumsum(sizes)
    order = np.argsort(docs, kind="stable")
    strings = list(map(text.__getitem__, map(slice, (ends - sizes)[order].tolist(), ends[order].tolist())))
    docs, starts, sizes, anchors = docs[order], starts[order], sizes[order], fields["anchors"][order].tolist()
    first, later = _smallest(strings, docs)
    spans = [(fields["gone_docs"], fields["gone_starts"], fields["gone_starts"] + fields["gone_sizes"]),
             (docs[later], starts[later], (starts + sizes)[later])]

    # Equal windows agree on half of what surrounds the anchor, before or after it.
    half = (LENGTH - ANCHOR + 1) // 2
    different = dict(zip(strings, anchors))
    after = [s[a:a + ANCHOR + half] for s, a in different.items()]
    before = [s[max(0, a - half):a + ANCHOR] for s, a in different.items()]
    n_after, n_before = Counter(after), Counter(before)
    left = [s for s, x, y in zip(different, after, before) if n_after[x] > 1 or n_before[y] > 1]
    if len(left) > 1:
        found = dict(zip(left, repeated_windows(left, np.array([first[s] for s in left], np.int64))))
        rows = [], [], []
        for i in np.flatnonzero(~later).tolist():
            hit = found.get(strings[i])
            if hit is not None and hit.any():
                edge = np.flatnonzero(np.diff(hit, prepend=False, append=False))
                for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
                    rows[0].append(docs[i])
                    rows[1].append(starts[i] + a)
                    rows[2].append(starts[i] + b + LENGTH - 1)
        spans.append(tuple(np.array(r, np.int64) for r in rows))
    return tuple(np.concatenate(c) for c in zip(*spans))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``spans``): the maximal removed runs of every document that has any, as (start, stop) in UTF-8 bytes."""
    rows = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH)).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total * _SPREAD / BLOCK))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parcels(batches, blocks, PORTION, COLLECTED)

    def resolve(block: pa.Table) -> pa.Table:
        found = resolve_block(block["parcel"].to_pylist())
        return pa.table(dict(zip(("doc_id", "start", "stop"), found)))

    sent = rows.mapInArrow(cut, "block long, parcel binary")
    return merged_runs(sent.repartition(blocks, "block").groupBy("block").applyInArrow(resolve, _SPANS))


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """Every document without the strings that a smaller ``doc_id`` holds; columns as in ``remove_spans``.

    Strings are judged on the input, not on what is left.  A row without an id stays whole
    and removes nothing; rows that repeat an id count as one document.
    """
    return remove_spans(docs, repeated_spans(docs))
