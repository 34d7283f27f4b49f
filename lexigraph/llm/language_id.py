"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language on the executors and brings one bounded
table (languages x ``BUCKETS``) to the driver.  Scoring looks up a whole batch
of texts in the log-probability matrix with numpy, in slices of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: Labelled documents to learn from per language, about; the sample is spread by a hash of the id.
TRAINING_ROWS = 20_000
#: Prediction for a text without any letter.
UNDETERMINED = "und"
#: Texts and characters handled at once.
_TEXTS, _SLICE = 200, 1 << 18
_MIX = np.uint32(0x9E3779B1)


def grams(texts: list[str], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, text numbers) of all n-grams of one order, slice by slice.

    Texts are lower-cased and each is preceded by a blank, so an n-gram never
    spans two texts.
    """
    lowered = [" " + t.lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in lowered])
    for at in range(0, len(codes), _SLICE):
        part = codes[at:at + _SLICE + order - 1]
        n = min(_SLICE, len(part) - order + 1)
        if n <= 0:
            return
        mixed = np.full(n, order, np.uint32)
        for k in range(order):
            mixed = (mixed ^ part[k:k + n]) * _MIX
            mixed ^= mixed >> np.uint32(15)
        places = np.arange(at, at + n)
        owner = np.searchsorted(ends, places, side="right")
        whole = places + order <= ends[owner]
        yield (mixed & np.uint32(BUCKETS - 1))[whole], owner[whole]


@dataclass
class Model:
    """Languages in name order and the log probability of every bucket in each."""

    languages: list[str]
    log_prob: np.ndarray  # BUCKETS x languages, float32

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability, all languages being equally likely before."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        total = np.zeros((len(texts), len(self.languages)))
        for order in ORDERS:
            for buckets, owner in grams(texts, order):
                if len(owner):
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    total[owner[first]] += np.add.reduceat(self.log_prob[buckets], first, axis=0, dtype=np.float64)
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = [any(map(str.isalpha, t)) for t in texts]
        return ([self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter)],
                np.where(has_letter, score, 0.0))


def train(docs: DataFrame, rows_per_language: int = TRAINING_ROWS) -> Model:
    """A model from the rows of ``docs`` with a text and a ``lang``.

    At most about ``rows_per_language`` documents of each language are used, taken
    by a hash of ``doc_id``.  Without any labelled row every text is undetermined.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))]) \
        if sizes else F.lit(None)
    if not sizes:
        return Model([], np.zeros((BUCKETS, 0), np.float32))
    place = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1_000_003)) / 1_000_003
    languages = sorted(sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(k, _TEXTS)
                texts, numbers = part["text"].to_pylist(), np.searchsorted(languages, part["lang"].to_pylist())
                for order in ORDERS:
                    for buckets, owner in grams(texts, order):
                        found = np.bincount(numbers[owner] * BUCKETS + buckets, minlength=counts.size)
                        counts += found.reshape(counts.shape)
        label, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label, pa.int32()), pa.array(bucket, pa.int32()), pa.array(counts[label, bucket])],
            ["label", "bucket", "n"])

    partial = labelled.where(place < share[F.col("lang")]).mapInArrow(count, "label int, bucket int, n long")
    found = partial.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["bucket"], found["label"]] = found["n"]
    return Model(languages, np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` as the struct ``doc``, with ``lang_pred`` and ``score`` (0 to 1) beside it.

    A null text or one without letters is ``und`` with score 0.  The struct keeps
    every column of ``docs`` apart from the new ones, whatever its name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for k in range(0, len(texts), _TEXTS):
            lang, score = shared.value.predict(texts.slice(k, _TEXTS).to_pylist())
            languages += lang
            scores += score.tolist()
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Exploding an array of one keeps a filter on the prediction from being moved below it, which would predict twice.
    guessed = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.explode(F.array(predict(F.coalesce(F.col("doc")["text"], F.lit(""))))).alias("guess"))
    return guessed.select("doc", "guess.lang_pred", "guess.score")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is kept from training; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0
