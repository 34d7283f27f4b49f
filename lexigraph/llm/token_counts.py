"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A text of up to ``huge`` characters is encoded directly.  A longer one is
encoded chunk by chunk: each chunk starts a little before the previous one
ends, and the two encodings are spliced at a place where both begin a new
word.  Such a place is proven stable: what the earlier chunk found up to there
does not depend on anything close to its end, and a tokenizer that has just
begun a word there continues in the same way whatever came before.  If the
overlap holds no such place, it is widened.  Memory follows the chunk, not
the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.tokenizing import TEXTS, byte_level_counter

HUGE, CHUNK, OVERLAP = 50_000, 20_000, 200
#: Characters before a chunk's end whose words may still change: more than a contraction or special string has.
UNSETTLED = 32


def word_starts(encoding, at: int) -> tuple[list[int], list[int]]:
    """Where words begin in the text, and the number of tokens before each; ``at``: the chunk's place."""
    starts, before, last = [], [], object()
    for n, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word is None or word != last:  # a special string has no word number
            starts.append(at + start)
            before.append(n)
        last = word
    return starts, before


def count_in_chunks(text: str, encode: Callable, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, equal to ``len(encode(text))``, from encodings of about ``chunk`` characters."""
    total, begin, end = 0, 0, min(chunk, len(text))  # begin: a place where a word is known to start
    encoding = encode(text[begin:end])
    starts, before = word_starts(encoding, begin)
    skip = 0  # tokens of this encoding that lie before ``begin``
    while end < len(text):
        width = overlap
        while True:
            left = max(begin, end - width)
            right = min(len(text), end + chunk)
            following = encode(text[left:right])
            next_starts, next_before = word_starts(following, left)
            settled = starts[bisect_left(starts, max(left, begin + 1)):bisect_left(starts, end - UNSETTLED)]
            common = next((p for p in settled
                           if (k := bisect_left(next_starts, p)) < len(next_starts) and next_starts[k] == p), None)
            if common is not None:
                total += before[bisect_left(starts, common)] - skip
                skip, begin = next_before[bisect_left(next_starts, common)], common
                break
            if left == begin:  # the new chunk starts where a word does, so it replaces the old one
                skip = 0
                break
            width *= 2
        encoding, starts, before, end = following, next_starts, next_before, right
    return total + len(encoding) - skip


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512, huge: int = HUGE) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    ``tokenizer_path`` is a byte-level BPE ``.json`` file that the executors can
    read.  A null text counts as empty and has no tokens; other columns are
    ignored; repeated rows each get their row.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = byte_level_counter(tokenizer_path)
        for column in batches:
            out = []
            for k in range(0, len(column), TEXTS):
                texts = column.slice(k, TEXTS).to_pylist()
                short = iter(counter.counts([t for t in texts if len(t) <= huge]))
                out += [count_in_chunks(t, counter.encode) if len(t) > huge else next(short) for t in texts]
            yield pa.array(out, pa.int64())

    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
