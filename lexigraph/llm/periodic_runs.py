"""Runs of periodically repeated words, such as generated loops, and their removal.

A run is a stretch of words in which every word equals the one a period
before it, at least ``LEAST_TIMES`` periods and ``LEAST_WORDS`` words long and not
extendable.  Its period is the smallest possible.

Periods are searched for by octave, from a power of two up to the next.  For each
octave a document is laid out in overlapping tiles, long enough for four of the
periods, and each tile is solved on its own: at boundaries one octave apart, the
nearest repetition of the words that follow gives the only period a run
can have there, and counting equal words to both sides (the values of a
Z-function at the boundary) gives how far it holds within the tile.  These
fragments are shuffled by document and period, where touching ones become one.

Memory follows the longest document.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.staging import staged

LEAST_TIMES, LEAST_WORDS = 4, 6
#: Words in a tile of the shortest periods; longer periods have longer tiles.
TILE = 8192
#: Words compared at once, and bytes of text in a portion of documents.
_CELLS, _PORTION = 1 << 20, 1 << 21
_WHITE = re.compile(rb"[\x20\x09-\x0D]")
_RUNS = "array<struct<start:long,period:long,length:long>>"


def word_numbers(raw: bytes, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The number of each word between ASCII white space; equal words have equal numbers."""
    parts, at = [np.empty(0, np.int64)], 0
    while at < len(raw):
        cut = _WHITE.search(raw, at + _PORTION)
        end = cut.start() if cut else len(raw)
        words = raw[at:end].split()
        parts.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
        at = end
    return np.concatenate(parts)


def tiles(words: np.ndarray, size: int = TILE) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(least octave, last octave, place, words) of overlapping tiles; an octave is named by its smallest period.

    Tiles overlap by five times the octave, so each part of a run lies in a tile that
    holds enough of the run to find it.
    """
    if len(words) <= size:
        yield 1, max(1, len(words) // LEAST_TIMES), 0, words
        return
    first = 1
    while first * LEAST_TIMES <= len(words):
        last = size // 16
        for at in range(0, max(1, len(words) - 5 * last), size - 5 * last):
            yield first, last, at, words[at:at + size]
        first, size = 2 * last, 2 * size


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (a ^ (a >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _octave(text: np.ndarray, code: np.ndarray, octave: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(start, stop, period) of places that equal the place a period later, for periods from ``octave`` to twice that.

    ``code`` identifies the ``2 * octave`` words from each place.
    """
    ahead = np.lib.stride_tricks.sliding_window_view(np.append(code, np.zeros(2 * octave, np.uint64)), 2 * octave)
    boundaries = np.arange(0, len(code), octave)
    around = np.arange(-octave, 3 * octave)
    rows = max(1, _CELLS // (4 * octave))
    for k in range(0, len(boundaries), rows):
        b = boundaries[k:k + rows]
        same = ahead[b][:, 1:] == code[b][:, None]
        period = same.argmax(axis=1) + 1
        hit = np.flatnonzero(same[np.arange(len(b)), period - 1] & (period >= octave))
        if not len(hit):
            continue
        b, period = b[hit], period[hit]
        here = b[:, None] + around
        equal = text.take(here, mode="clip") == text.take(here + period[:, None], mode="clip")
        stop = np.zeros((len(b), 1), bool)
        forward = np.hstack([equal[:, octave:], stop]).argmin(axis=1)
        back = np.hstack([equal[:, octave - 1::-1], stop]).argmin(axis=1)
        yield b - back, b + forward, period


def fragments(parts: list[np.ndarray], first: int, last: int) -> np.ndarray:
    """Rows (tile, period, start, stop) for the octaves ``first`` to ``last`` of some tiles, touching ones joined."""
    order = sorted(range(len(parts)), key=lambda i: -len(parts[i]))
    sizes = np.array([len(parts[i]) for i in order])
    begins = np.cumsum(sizes + 1) - sizes
    text = np.full(int(begins[-1] + sizes[-1]) + 1, -1, np.int64)
    text[begins - 1] = -1 - np.arange(len(order))  # no two gaps are equal
    text[-1] = -1 - len(order)
    for i, at in zip(order, begins.tolist()):
        text[at:at + len(parts[i])] = parts[i]
    code, reach, octave, found = _mix(text.view(np.uint64), np.uint64(1)), 1, first, []
    while octave <= last:
        fitting = int((sizes >= max(LEAST_WORDS, LEAST_TIMES * octave)).sum())
        if not fitting:
            break
        end = int(begins[fitting - 1] + sizes[fitting - 1]) + 1
        while reach < 2 * octave:
            code = _mix(code[:-reach], code[reach:])
            reach *= 2
        code = code[:end - reach + 1]
        found += _octave(text[:end], code, octave)
        octave *= 2
    if not found:
        return np.empty((0, 4), np.int64)
    start, stop, period = (np.concatenate(c) for c in zip(*found))
    by = np.lexsort((start, period))
    start, stop, period = start[by], stop[by], period[by]
    place = period * len(text)  # periods lie apart from each other
    lead = np.flatnonzero(np.append(True, (start + place)[1:] > np.maximum.accumulate(stop + place)[:-1]))
    stop = np.maximum.reduceat(stop, lead)
    start, period = start[lead], period[lead]
    tile = np.searchsorted(begins, start, side="right") - 1
    return np.stack([np.array(order)[tile], period, start - begins[tile], stop - begins[tile]], axis=1)


def document_fragments(documents: list[np.ndarray], size: int = TILE) -> list[np.ndarray]:
    """For each document, rows (period, start, stop): words ``start`` to ``stop`` equal those a period later."""
    groups = defaultdict(list)
    for n, words in enumerate(documents):
        if len(words) >= LEAST_WORDS:
            for first, last, at, part in tiles(words, size):
                groups[first, last if len(words) > size else None].append((n, at, part))
    rows = [np.empty((0, 4), np.int64)]
    for (first, last), own in groups.items():
        found = fragments([part for _, _, part in own], first, last or size)
        owner = np.array([(n, at) for n, at, _ in own])[found[:, 0]].reshape(-1, 2)
        rows.append(np.stack([owner[:, 0], found[:, 1], found[:, 2] + owner[:, 1], found[:, 3] + owner[:, 1]], axis=1))
    rows = np.concatenate(rows)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    edges = np.searchsorted(rows[:, 0], np.arange(len(documents) + 1))
    return [rows[a:b, 1:] for a, b in zip(edges[:-1], edges[1:])]


def _scan(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``row``, ``sha256``, ``text`` and ``parts``; text and fragments only where there are any, else the digest."""
    kind = "array<struct<period:long,start:long,stop:long>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def portion(some: pa.RecordBatch) -> pa.RecordBatch:
            vocabulary = defaultdict(count().__next__)
            raws = [t.encode() for t in some["text"].to_pylist()]
            found = document_fragments([word_numbers(r, vocabulary) for r in raws], size)
            digests = [None if len(f) else hashlib.sha256(b" ".join(r.split())).hexdigest() for r, f in zip(raws, found)]
            bounds = np.cumsum([0, *map(len, found)])
            flat = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], ["period", "start", "stop"])
            texts = pa.array([r.decode() if len(f) else None for r, f in zip(raws, found)], pa.string())
            return pa.RecordBatch.from_arrays(
                [some["doc_id"], some["row"], pa.array(digests, pa.string()), texts, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)],
                ["doc_id", "row", "sha256", "text", "parts"])

        for batch in batches:
            ends = np.cumsum(pa.compute.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _PORTION, side="right")))
                yield portion(batch.slice(at, end - at))
                at = end

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {doc_id}, row long, sha256 string, text string, parts {kind}")


def stitched(parts: DataFrame) -> DataFrame:
    """(``row``, ``runs``) from fragments (``row``, ``period``, ``start``, ``stop``): a document's runs by start, then period."""
    ahead = Window.partitionBy("row", "period").orderBy("start", "stop")
    reached = F.max("stop").over(ahead.rowsBetween(Window.unboundedPreceding, -1))
    marked = parts.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1))
    joined = marked.withColumn("part", F.sum("new").over(ahead.rowsBetween(Window.unboundedPreceding, 0))).groupBy("row", "period", "part").agg(
        F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
    # A run with a smaller period that divides this one covers the same words.
    runs = joined.where((F.col("length") >= LEAST_TIMES * F.col("period")) & (F.col("length") >= LEAST_WORDS)).groupBy(
        "row", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapse_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """``doc_id``, ``runs``, ``text`` and ``sha256`` of every document with its runs cut down to one period each.

    Words lie between ASCII white space and are numbered from 0; a word goes if it
    stands behind the first period of any run.  ``text`` is what stays, joined by single
    blanks, and ``sha256`` its digest; where no word repeats in this way, ``text`` is null
    (the document stands as it is) and ``runs`` is empty.  Null texts count as empty,
    repeated rows each get their row, and other columns are ignored.
    """
    scanned = staged(_scan(docs, tile), "periodic-parts")
    runs = stitched(scanned.select("row", F.explode("parts").alias("part")).select("row", "part.*"))

    @F.arrow_udf("struct<text:string,sha256:string>")
    def collapse(texts: pa.Array, column: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, column):
            words = text.as_py().encode().split()
            gone = np.zeros(len(words), bool)
            for run in found.as_py() or ():
                gone[run["start"] + run["period"]:run["start"] + run["length"]] = True
            kept = b" ".join([words[i] for i in np.flatnonzero(~gone).tolist()])
            out.append({"text": kept.decode() if gone.any() else None, "sha256": hashlib.sha256(kept).hexdigest()})
        return pa.array(out, pa.struct([("text", pa.string()), ("sha256", pa.string())]))

    none = F.array().cast(_RUNS)
    quiet = scanned.where("text IS NULL").select("doc_id", none.alias("runs"), F.lit(None).cast("string").alias("text"), "sha256")
    # Only the documents with fragments are moved to their runs.
    loud = scanned.where("text IS NOT NULL").select("doc_id", "row", "text").join(runs, "row", "left")
    cut = loud.select("doc_id", F.coalesce("runs", none).alias("runs"), collapse("text", "runs").alias("left"))
    return quiet.unionByName(cut.select("doc_id", "runs", "left.text", "left.sha256"))


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most repetitions, and digests of all runs and of the text that stays."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r["length"].alias("length"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    rows = collapsed.select("doc_id", "runs", "sha256", best.alias("best"))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.a")).alias("start"), "best.length",
        (-F.col("best.b")).alias("period"), F.expr("1000 * best.length div -best.b").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.col("sha256").alias("collapsed_sha256"))
