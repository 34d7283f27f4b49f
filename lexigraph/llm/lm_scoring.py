"""How likely documents are under language models learned from other documents.

Two models are used: prediction by partial matching over bytes (see ``ppm``), which
knows spelling, and single words with additive smoothing, as a baseline.

Counts come from all training texts, and scores are exact.  A task gets those byte
sequences and words that make up more than a fixed share of the corpus, of which there
can only be so many; that bounds its memory for any input.  Rarer words are sent to
their counts, and rarer byte sequences to the part of the byte model that knows them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm import ppm
from lexigraph.llm.phrases import word_counts
from lexigraph.llm.staging import staged

#: Byte sequences of each length in a model from ``train``; scored sequences, and words, that a task holds at most.
SEQUENCES, SCORED, WORDS = 1 << 19, 1 << 22, 1 << 18
#: Byte sequences in a part of the byte model on average.
PART = 1 << 19
#: Different byte sequences that are counted before they leave a task, and texts scored at once.
_COUNTED, _TEXTS = 1 << 21, 500


def _words(texts: list[str]) -> list[bytes]:
    return "\n".join(texts).encode().lower().split()


def sequence_counts(docs: DataFrame) -> DataFrame:
    """(``code``, ``n``) of every sequence of ``ppm.ORDER`` + 1 bytes in column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(held: list) -> tuple[np.ndarray, np.ndarray]:
            code, n = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(code)
            first = np.flatnonzero(np.diff(code[order], prepend=np.uint64(1 << 63)))
            return code[order][first], np.add.reduceat(n[order], first)

        def row(code: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], ["code", "n"])

        held = []
        for batch in batches:
            for _, code in ppm.sequences([t.as_py().encode() for t in batch["text"]]):
                held.append(np.unique(code, return_counts=True))
                if sum(len(c) for c, _ in held) > _COUNTED:
                    held = [merged(held)]
                    if len(held[0][0]) > _COUNTED // 2:
                        yield row(*held.pop())
        if held:
            yield row(*merged(held))

    return docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, most: int = SEQUENCES) -> ppm.Model:
    """A byte model of column ``text`` for use in one process, with at most ``most`` sequences of each length; null texts are left out.

    A sequence is kept if it makes up more than one in ``most`` of all; in a corpus of fewer bytes all are.
    """
    longest = staged(sequence_counts(docs.where("text IS NOT NULL")), "byte-sequences")
    total = longest.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * most > total
    shorter = longest.select("n", F.explode(F.array(*[
        F.struct(F.lit(k).alias("size"), F.col("code").bitwiseAND((1 << 8 * k) - 1).alias("code")) for k in range(1, ppm.ORDER + 1)])).alias("s"))
    counted = shorter.groupBy("s.size", "s.code").agg(F.sum("n").alias("n")).where(frequent)
    rows = counted.unionByName(longest.where(frequent).withColumn("size", F.lit(ppm.ORDER + 1))).toArrow()
    size, code, n = (rows[c].to_numpy() for c in ("size", "code", "n"))
    order = np.lexsort((code, size))
    size, code, n = size[order], code[order].view(np.uint64), n[order]
    edges = np.searchsorted(size, np.arange(1, ppm.ORDER + 3))
    return ppm.Model([(code[a:b], n[a:b]) for a, b in zip(edges[:-1], edges[1:])])


def log_probabilities(wanted: DataFrame, longest: DataFrame) -> DataFrame:
    """(``code``, ``log``): the base-10 logarithm of the probability of each last byte in column ``code`` after the others.

    ``longest`` holds all ``sequence_counts``.  A part of the model has every sequence
    whose contexts end in some pairs of bytes.  Sequences of one and two bytes, of which
    there are few, are in all parts, so each part knows all that its contexts need.
    """
    sizes = F.explode(F.array(*[F.struct(F.lit(k).alias("size"), F.col("code").bitwiseAND((1 << 8 * k) - 1).alias("code")) for k in (1, 2)]))
    rows = longest.select("n", sizes.alias("s")).groupBy("s.size", "s.code").agg(F.sum("n").alias("n")).orderBy("size", "code").toArrow()
    size, code, n = (rows[c].to_numpy() for c in ("size", "code", "n"))
    short = wanted.sparkSession.sparkContext.broadcast([(code[size == k].astype(np.uint64), n[size == k]) for k in (1, 2)])
    parts = max(1, math.ceil(longest.count() / PART))

    def evaluate(part: pa.Table) -> pa.Table:
        code, known = part["code"].to_numpy().astype(np.uint64), part["n"].is_valid().to_numpy()
        asked, listed, n = code[~known], code[known], part["n"].drop_null().to_numpy()
        counts = list(short.value)
        for k in range(3, ppm.ORDER + 2):
            different, place = np.unique(listed & np.uint64((1 << 8 * k) - 1), return_inverse=True)
            total = np.zeros(len(different), np.int64)
            np.add.at(total, place, n)
            counts.append((different, total))
        return pa.table({"code": asked.astype(np.int64), "log": ppm.Model(counts).log_probability(asked) / np.log(10)})

    both = longest.select("code", "n").unionByName(wanted.select("code", F.lit(None).cast("long").alias("n")))
    ending = F.shiftrightunsigned("code", 8).bitwiseAND(0xFFFF)
    return both.groupBy(F.pmod(F.xxhash64(ending), F.lit(parts)).alias("part")).applyInArrow(evaluate, "code long, log double")


def score_sequences(texts: list[bytes], codes: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sum of ``logs`` over each text's sequences in the sorted ``codes``; text number, code and times of all others."""
    score, rare = np.zeros(len(texts)), [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for owner, code in ppm.sequences(texts):
        different, place = np.unique(code, return_inverse=True)
        at = ppm.find(codes, different)
        value = np.where(at >= 0, logs[at] if len(logs) else 0.0, 0.0)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        np.add.at(score, owner[first], np.add.reduceat(value[place], first))
        other = np.flatnonzero(at[place] < 0)
        pair, times = np.unique(owner[other] * len(different) + place[other], return_counts=True)
        rare.append((pair // len(different), different[pair % len(different)], times))
    return score, [np.concatenate(c) for c in zip(*rare)]


def _scan(docs: DataFrame, scored: Broadcast, frequent: Broadcast) -> DataFrame:
    """``row``, ``doc_id``, ``n_words``, sums over frequent byte sequences and words, and all others with their numbers."""

    @F.arrow_udf("struct<score:double,n_words:long,n_known:long,base:double,rare:array<struct<word:string,times:int>>,"
                 "codes:array<struct<code:long,times:long>>>")
    def scan(texts: pa.Array) -> pa.Array:
        out, of, codes, owners = [], frequent.value.get, [], [np.empty(0, np.int64)]
        for k in range(0, len(texts), _TEXTS):
            raws = [t.as_py().encode() for t in texts.slice(k, _TEXTS)]
            scores, (owner, code, times) = score_sequences(raws, *scored.value)
            owners.append(owner + k)
            codes.append(pa.StructArray.from_arrays([pa.array(code.astype(np.int64)), pa.array(times)], ["code", "times"]))
            for raw, score in zip(raws, scores.tolist()):
                words = raw.lower().split()
                found = list(map(of, words))
                rare = Counter([w for w, f in zip(words, found) if f is None])
                known = [f for f in found if f is not None]
                out.append((score, len(words), len(known), sum(known), rare))
        score, n_words, n_known, base, rare = zip(*out) if out else ((),) * 5
        bounds = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
        words = pa.array([w for r in rare for w in r], pa.binary()).cast(pa.string())
        times = pa.array([n for r in rare for n in r.values()], pa.int32())
        lists = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([words, times], ["word", "times"]))
        ends = np.searchsorted(np.concatenate(owners), np.arange(len(texts) + 1))
        kind = pa.struct([("code", pa.int64()), ("times", pa.int64())])
        sequences = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays([pa.array([], kind), *codes]))
        return pa.StructArray.from_arrays(
            [pa.array(score, pa.float64()), pa.array(n_words, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()), lists, sequences],
            ["score", "n_words", "n_known", "base", "rare", "codes"])

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scan(F.coalesce(F.col("text"), F.lit(""))).alias("found"))
    return rows.select("doc_id", "row", "found.*")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row of ``docs``.

    ``score`` is the base-10 logarithm of the text's probability under the byte model.
    ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over the words, A-Z in
    lower case and ASCII white space between them, and an end token: c counts a token
    among the N of ``training``, V are different, and ``n_known`` tokens of the document
    have c > 0.  Null texts are empty and end at once; repeated rows each get their
    row; other columns are ignored.  Without training rows all bytes are equally likely.
    """
    spark = docs.sparkSession
    longest = staged(sequence_counts(training.select(F.coalesce("text", F.lit("")).alias("text"))), "byte-sequences")
    positions = longest.agg(F.sum("n")).first()[0] or 0
    table = log_probabilities(longest.where(F.col("n") * SCORED > positions), longest).orderBy("code").toArrow()
    scored = spark.sparkContext.broadcast((table["code"].to_numpy().astype(np.uint64), table["log"].to_numpy()))
    texts = training.select(F.lit("").alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = staged(word_counts(texts, _words).select(F.col("phrase").alias("word"), F.col("n").alias("c")), "training-words")
    ends = training.count()
    different, total = counts.agg(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
    total, different = total + ends, different + (ends > 0)
    smoothed = total + 0.5 * (different + 1)
    common = counts.where(F.col("c") * WORDS > total).toArrow()
    logs = np.log10((common["c"].to_numpy() + 0.5) / smoothed)
    frequent = spark.sparkContext.broadcast(dict(zip([w.encode() for w in common["word"].to_pylist()], logs.tolist())))

    scanned = staged(_scan(docs, scored, frequent), "scored-texts")
    rare = scanned.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "word", "left")
    c = F.coalesce("c", F.lit(0))
    sums = rare.groupBy("row").agg(F.sum(F.col("times") * F.log10((c + 0.5) / F.lit(smoothed))).alias("rare_base"),
                                   F.sum(F.when(c > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    codes = scanned.select("row", F.explode("codes").alias("c")).select("row", "c.*")
    logs = log_probabilities(codes.select("code").distinct(), longest)
    spelled = codes.join(logs, "code").groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("rare_score"))
    end = float(np.log10((ends + 0.5) / smoothed))
    return scanned.drop("rare", "codes").join(sums, "row", "left").join(spelled, "row", "left").select(
        "doc_id", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + end).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))
