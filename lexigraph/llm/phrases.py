"""Collocations: phrases whose words stand together more often than their parts would suggest.

Words are counted first.  A phrase is no more frequent than its rarest word, so
rarer words than the least count only separate phrases; a bitmap of fixed size, which
lets some of them through but refuses no frequent word, tells them apart.  The same holds
for pairs of neighbouring words: most of them are rare, so they are counted next, by a
hash, and phrases don't go on across a rare pair either.  The phrases that are left
are counted in HAT-tries (see ``hat_trie``), whose sorted runs are merged for each
partition of prefixes.  What follows works on frequent phrases only.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.hat_trie import FULL, STEP, HatTrie, Vocabulary, merged_counts, sorted_runs
from lexigraph.llm.staging import staged

LONGEST, LEAST_COUNT = 4, 30
#: A phrase goes if a longer one around it has at least this many of its occurrences, in hundredths.
COVERED = 80
#: Bits in the bitmaps of frequent words and of frequent pairs; beyond about as many different ones they only save less.
WORD_FILTER, PAIR_FILTER = 1 << 25, 1 << 27
#: Bytes of text counted at once, different words and pairs in a row counted before they leave a task, and bytes of text for each partition.
_PORTION, _WORDS, _PAIRS, _PARTITION = 1 << 20, 1 << 18, 1 << 23, 16 << 20
_SPLIT = re.compile(rb"[.,;:!?\x0A-\x0D]+")
_GAP = b"\xff"  # never part of UTF-8


def tokens(texts: list[str]) -> list[bytes]:
    """The words of some texts, A-Z in lower case, with ``_GAP`` wherever no phrase continues."""
    raw = "\n".join(texts).encode().lower()
    return _SPLIT.sub(b" " + _GAP + b" ", raw).split()


def _portions(batches: Iterator[pa.RecordBatch], split: Callable[[list[str]], list[bytes]] = tokens) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words) of portions of texts."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            held[lang].append(text.as_py())
            size += len(held[lang][-1])
            if size >= _PORTION:
                yield from ((k, split(v)) for k, v in held.items())
                held, size = defaultdict(list), 0
    yield from ((k, split(v)) for k, v in held.items())


def word_counts(texts: DataFrame, split: Callable[[list[str]], list[bytes]] = tokens) -> DataFrame:
    """(``lang``, ``phrase``, ``n``) of every word that ``split`` finds in (``lang``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                counts.pop(_GAP, None)
                words = pa.array(list(counts), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), words, pa.array(list(counts.values()), pa.int64())],
                                                 ["lang", "phrase", "n"])
            held.clear()

        for lang, words in _portions(batches, split):
            held[lang].update(words)
            if sum(map(len, held.values())) > _WORDS:
                yield from rows()
        yield from rows()

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bitmap(hashes: DataFrame, size: int) -> np.ndarray:
    """``size`` bits, a power of 2, of which those at the only column of ``hashes``, modulo ``size``, are set."""
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(size)) + 1  # Spark counts bits from 1
    blocks = hashes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    bits = np.zeros((size >> 15, 4096), np.uint8)
    for block in blocks:
        bits[block["block"] - 1] = np.frombuffer(block["bits"], np.uint8)
    return bits.ravel()


class FrequentWords(Vocabulary):
    """Numbers for the words of a language that a bitmap has, and hashes for pairs of them."""

    def __init__(self, lang: str, bits: np.ndarray) -> None:
        from xxhash import xxh64_intdigest

        lead, self.hashes = lang.encode() + b" ", array("I", [0])

        def frequent(word: bytes) -> bool:
            digest = xxh64_intdigest(lead + word, 42)  # as Spark's xxhash64
            bit = digest % WORD_FILTER
            found = word != _GAP and bool(bits[bit >> 3] >> (bit & 7) & 1)
            if found:
                self.hashes.append(digest & 0xFFFFFFFF)
            return found

        super().__init__(frequent)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def pairs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where two numbered words stand next to each other, and a hash of every such pair."""
        places = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        hashes = np.array(self.hashes, np.uint32)
        return places, hashes[numbers[places]] * np.uint32(3) + hashes[numbers[places + 1]]


def frequent_pairs(texts: DataFrame, bits: Broadcast[np.ndarray], least: int, partitions: int) -> DataFrame:
    """Hashes (``pair``) of all pairs of neighbouring words in ``bits`` that occur ``least`` times or more.

    Pairs of one hash count together, so a few rarer pairs may be among them, but no frequent one is missing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = {}, [np.empty(0, np.uint32)], 0

        def rows() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int32)), pa.array(n)], ["pair", "n"])

        for lang, found in _portions(batches):
            for k in range(0, len(found), STEP):
                if lang not in known or known[lang].full:
                    known[lang] = FrequentWords(lang, bits.value)
                held.append(known[lang].pairs(known[lang].numbers(found[k:k + STEP + 1]))[1])
                size += len(held[-1])
                if size > _PAIRS:
                    yield rows()
                    held, size = held[:1], 0
        yield rows()

    # A task has already summed its pairs, so they are dealt out before Spark groups them, not grouped in the task as well.
    counts = texts.mapInArrow(count, "pair int, n long").repartition(partitions, "pair")
    return counts.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("pair")


def phrase_counts(texts: DataFrame, words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(``lang``, ``phrase``, ``size``, ``n``) of all phrases of 2 to 4 words that occur ``least`` times or more.

    ``words``: the words that do.
    """
    context = texts.sparkSession.sparkContext
    word_bits = context.broadcast(_bitmap(words.select(F.xxhash64(F.concat_ws(" ", "lang", "phrase"))), WORD_FILTER))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(total // _PARTITION + 1)
    pair_bits = context.broadcast(_bitmap(frequent_pairs(texts, word_bits, least, partitions), PAIR_FILTER))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, tries, known = pair_bits.value, defaultdict(HatTrie), {}

        def spill(lang: str, left: int) -> Iterator[pa.RecordBatch]:
            for part, spelled, entries in sorted_runs(tries[lang].take(left), known[lang].words, partitions):
                yield pa.RecordBatch.from_pydict({"lang": [lang], "part": [part], "words": [spelled], "entries": [entries]})

        for lang, found in _portions(batches):
            for k in range(0, len(found), STEP):
                if lang not in known:
                    known[lang] = FrequentWords(lang, word_bits.value)
                numbers = known[lang].numbers(found[k:k + STEP + LONGEST - 1])
                places, pairs = known[lang].pairs(numbers)
                bit = pairs % np.uint32(PAIR_FILTER)
                rare = places[bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 0] + 1
                # A 0 between the words of a rare pair ends the phrases there.
                tries[lang].add(np.insert(numbers, rare, 0), STEP + int(np.searchsorted(rare, STEP)))
                if known[lang].full:
                    yield from spill(lang, 0)
                    del tries[lang], known[lang]
            if sum(t.entries for t in tries.values()) > FULL:
                largest = max(tries, key=lambda x: tries[x].entries)
                yield from spill(largest, tries[largest].entries // 2)
        for lang in list(tries):
            yield from spill(lang, 0)

    def merge(group: pa.Table) -> pa.Table:
        found = list(merged_counts(list(zip(group["words"].to_pylist(), group["entries"].to_pylist())), least))
        size, phrase, n = zip(*found) if found else ((), (), ())
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(found), pa.string()), "phrase": pa.array(phrase, pa.string()),
                         "size": pa.array(size, pa.int32()), "n": pa.array(n, pa.int64())})

    runs = texts.mapInArrow(count, "lang string, part long, words binary, entries binary")
    return runs.repartition(partitions, "lang", "part").groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, size int, n long")


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases have 2 to 4 words, A-Z in lower case, and don't cross punctuation or line
    ends.  ``a``, ``l`` and ``r`` count the phrase, its first part and the rest, cut
    where ``score``, 2,000,000 a / (l + r) rounded down, is lowest; ``n`` counts all
    words of the language.  Phrases below ``least`` occurrences are left out, and so
    are those that mostly stand in a longer phrase.  A null language is ``und``, null
    texts are empty, repeated rows count each time, other columns are ignored.
    """
    texts = docs.where(F.col("text").isNotNull()).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = staged(word_counts(texts), "word-counts")
    totals = words.groupBy(F.col("lang").alias("tongue")).agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least)
    found = staged(phrase_counts(texts, frequent, least), "phrase-counts")
    counts = found.select("lang", "phrase", "n").union(frequent.select("lang", "phrase", "n"))

    phrases = found.withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size")).alias("rest"))
    left, right = counts.toDF("lang", "first", "l"), counts.toDF("lang", "rest", "r")
    exact = F.expr("2000000 * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("best"))

    inner = phrases.where("size > 2").select("lang", "n", "size", "words", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> struct(i, k))))")).alias("at"))
    around = inner.select("lang", part(F.col("at.i"), F.col("at.k")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a")))
    order = F.desc("best.score"), F.desc("a"), F.col("phrase")
    # The best of each of 64 parts come first, so that the last step has few rows for any language.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("place", F.row_number().over(parts)).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, F.col("lang") == F.col("tongue")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
