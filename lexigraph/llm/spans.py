"""Byte spans of documents: merging them and cutting them out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.staging import staged

#: Size up to which the spans of all documents may be copied to every executor.
BROADCAST_BYTES = 64 << 20


def merged_runs(spans: DataFrame) -> DataFrame:
    """(``doc_id``, ``spans``) from rows of (``doc_id``, ``start``, ``stop``): spans that touch or overlap become one."""

    @F.arrow_udf("array<struct<start:long,stop:long>>")
    def join(column: pa.Array) -> pa.Array:
        flat, at, bounds, starts, stops = column.flatten(), 0, [0], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        start, stop = flat.field("start").to_numpy(), flat.field("stop").to_numpy()
        for n in column.value_lengths().to_pylist():
            a, b = start[at:at + n], np.maximum.accumulate(stop[at:at + n])
            new = np.flatnonzero(np.append(True, a[1:] > b[:-1]))
            starts.append(a[new])
            stops.append(b[np.append(new[1:], n) - 1])
            bounds.append(bounds[-1] + len(new))
            at += n
        runs = pa.StructArray.from_arrays([pa.array(np.concatenate(starts)), pa.array(np.concatenate(stops))], ["start", "stop"])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs)

    listed = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("found"))
    return listed.select("doc_id", join("found").alias("spans"))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the struct ``doc``, with the removed ``spans`` and the remaining UTF-8 bytes as ``kept``.

    Documents without spans keep all bytes and have a null in ``spans``; a null text
    counts as empty.  The spans are staged and measured: a small table is broadcast, so
    the texts stay where they are; a larger one is joined by a shuffle.
    """
    found = staged(spans.select(F.col("doc_id").alias("span_doc"), "spans"), "spans")
    rows, runs = found.agg(F.count("*"), F.sum(F.size("spans"))).first()
    if 64 * rows + 24 * (runs or 0) <= BROADCAST_BYTES:
        found = F.broadcast(found)

    @F.arrow_udf("binary")
    def keep(texts: pa.Array, column: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, column):
            raw, parts, at = text.as_py().encode(), [], 0
            for span in gone.as_py() or ():
                parts.append(raw[at:span["start"]])
                at = span["stop"]
            out.append(b"".join([*parts, raw[at:]]))
        return pa.array(out, pa.binary())

    joined = docs.select(F.struct("*").alias("doc")).join(found, F.col("doc")["doc_id"] == F.col("span_doc"), "left")
    return joined.select("doc", "spans", keep(F.coalesce(F.col("doc")["text"], F.lit("")), "spans").alias("kept"))
