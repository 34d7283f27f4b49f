"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over each text; where its leading bits are zero, a chunk
ends.  The cut depends on the bytes before it only, so text that is inserted
somewhere shifts the chunks behind it without changing them.  Of equal chunks,
by digest, the one in the smallest document stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.spans import merged_runs

#: Bytes of a chunk; the average is about ``LEAST`` + 2 ** ``BITS``.  A last chunk below ``LEAST`` always stays.
LEAST, MOST, BITS = 32, 512, 5
#: Bytes whose hash is computed at once, apart from a single longer text.
_PORTION = 1 << 22
#: One random 32-bit number for each byte value.
GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 32, 256, np.uint32)
_BREAK = b"\xff" * 32  # never part of UTF-8; as long as the hash looks back


def cut_places(raw: bytes) -> np.ndarray:
    """Where a chunk may end in texts joined by ``_BREAK``: behind every byte whose gear hash has leading zeros."""
    text = np.frombuffer(raw, np.uint8)
    rolling = GEAR[text]
    rolling[text == 255] = 0
    for reach in (1, 2, 4, 8, 16):  # now the hash of the last ``reach`` bytes, then of twice as many
        longer = rolling.copy()
        longer[reach:] += rolling[:-reach] << np.uint32(reach)
        rolling = longer
    return np.flatnonzero((rolling >> np.uint32(32 - BITS) == 0) & (text != 255)) + 1


def chunk_ends(raw: bytes, places: list[int]) -> list[int]:
    """The ends of a text's chunks, from the possible ones; never inside a character."""
    ends, start = [], 0
    for place in [*places, len(raw)]:
        while place - start > MOST:
            end = start + MOST
            while raw[end] & 0xC0 == 0x80:
                end -= 1
            ends.append(end)
            start = end
        while place < len(raw) and raw[place] & 0xC0 == 0x80:
            place += 1
        if place - start >= LEAST or place == len(raw) > start:
            ends.append(place)
            start = place
    return ends


def chunks(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``start``, ``stop``, ``high``, ``low``, ``again``) of every chunk with ``LEAST`` bytes or more.

    ``high`` and ``low`` are a 128-bit digest; ``again``: the same chunk stands earlier in the document.
    """
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    names = ["doc_id", "start", "stop", "high", "low", "again"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        def portion(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
            places = cut_places(_BREAK.join(texts))
            owner, starts, stops, digests, again, at = [], [], [], [], [], 0
            for doc, raw in zip(ids, texts):
                a, b = np.searchsorted(places, [at + 1, at + len(raw)])
                seen, start = set(), 0
                for end in chunk_ends(raw, (places[a:b] - at).tolist()):
                    if end - start >= LEAST:
                        digest = xxhash.xxh3_128_digest(raw[start:end])
                        owner.append(doc)
                        starts.append(start)
                        stops.append(end)
                        digests.append(digest)
                        again.append(digest in seen)
                        seen.add(digest)
                    start = end
                at += len(raw) + len(_BREAK)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            columns = [owner, starts, stops, halves[:, 0], halves[:, 1], again]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc.as_py())
                texts.append(text.as_py().encode())
                size += len(texts[-1])
                if size >= _PORTION:
                    yield portion(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield portion(ids, texts)

    rows = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LEAST))
    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, start long, stop long, high long, low long, again boolean")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``spans``): the runs of repeated chunks of every document that has any, as (start, stop) in UTF-8 bytes.

    A chunk is repeated if it stands earlier in its document or in one with a smaller
    ``doc_id``.  Rows without an id or text have none; rows that repeat an id count as one document.
    """
    found = chunks(docs)
    first = found.where("NOT again").groupBy("high", "low").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    later = found.where("NOT again").join(first, ["high", "low"]).where("doc_id > first_doc")
    spans = later.select("doc_id", "start", "stop").union(found.where("again").select("doc_id", "start", "stop"))
    return merged_runs(spans)
