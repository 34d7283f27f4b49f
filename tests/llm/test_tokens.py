"""Token counts and packing against the tokenizer library's own results on whole texts."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from itertools import combinations

import numpy as np
import pytest

from lexigraph.llm import packing, token_counts
from lexigraph.llm.tokenizing import ByteLevelCounter, WordEncoder, load

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts: blanks of every kind, contractions, special strings, combining marks, long words.
ODD = [
    "", " ", "  \n\t ", "a", " a", "a ", "a  b   c", "a \n b\n\n c\r\nd", "we're they'll it's '", "x<|endoftext|> y <|endoftext|>",
    "<|startoftext|>a", "é è é ́x", "tab\tword nbsp em 　ideographic", "東京 は 大きい。", "1234 5 67,890.5",
    "a" * 300, "!!! ??? ...", "İstanbul ΣΑΣ ß", "\x1c\x1d a \x1f b", "👩‍👩‍👧 ok", "a​ b", "end with spaces   ", "_under_score__ x_y",
    "Word's, (Words) a1b2 x-y'll A.B.C. don't!?don't", "e\u0301a, e,\u0301 a\u0301.", "ab<|endoftext|>cd ab|cd endoftext|>", "NASA,NASA 'TIS o'clock's",
]


def mixed(seed: int, n: int) -> str:
    r = random.Random(seed)
    parts = ["word", "it's", "don", "'re", "  ", "\n\n", "é", "東京", "12", "3.5", "<|endoftext|>", "...", " \t ", "x" * 40, "'", "'l", "l"]
    return "".join(r.choice(parts) + r.choice(["", " ", " ", " "]) for _ in range(n))


@pytest.mark.parametrize("text", ODD + [mixed(s, 400) for s in range(5)])
def test_pieces_give_the_whole_texts_tokens(text):
    whole = load(BYTE_LEVEL).encode(text, add_special_tokens=False)
    assert ByteLevelCounter(BYTE_LEVEL).counts([text]) == [len(whole.ids)]
    ids = load(WORD_LEVEL).encode(text, add_special_tokens=False).ids
    assert WordEncoder(WORD_LEVEL).ids([text]) == [array("I", ids).tobytes()]


@pytest.mark.parametrize("text", ODD + [mixed(s, 3000) for s in range(12)] + ["a" * 3000, "ab " + "c" * 900 + " d" * 500, " " * 2000 + "x"])
@pytest.mark.parametrize("chunk, overlap", [(150, 40), (500, 64)])
def test_spliced_chunks_give_the_whole_texts_tokens(text, chunk, overlap):
    encode = ByteLevelCounter(BYTE_LEVEL).encode
    assert token_counts.count_in_chunks(text, encode, chunk, overlap) == len(encode(text))


def test_token_counts_of_a_table(spark):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, mixed(1, 20_000)])] + [(3, ODD[3], "x"), (None, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, token_counts.token_counts(docs, BYTE_LEVEL, limit=5, huge=10_000).collect()), key=str)
    size = lambda t: len(load(BYTE_LEVEL).encode(t or "", add_special_tokens=False).ids)
    assert got == sorted(((i, len((t or "").encode()), size(t), size(t) > 5) for i, t, _ in rows), key=str)
    assert token_counts.token_counts(docs.limit(0), BYTE_LEVEL).count() == 0


def check_packing(rows, capacity):
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for items in places.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_packing_keeps_every_id(spark):
    texts = [*ODD, None, *(mixed(s, 5 * s) for s in range(60))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack(packing.pieces(docs, WORD_LEVEL, capacity=64), capacity=64).collect()
    check_packing(rows, 64)
    for i, text in enumerate(texts):
        ids = np.array([*load(WORD_LEVEL).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 64)) and [r["piece"] for r in own] == list(range(len(own)))
        assert [(r["length"], r["ids_crc32"]) for r in own] == [
            (len(ids[a:a + 64]), zlib.crc32(ids[a:a + 64].tobytes())) for a in range(0, len(ids), 64)]
    assert packing.pack(packing.pieces(docs.limit(0), WORD_LEVEL)).count() == 0


def test_plan_is_close_to_the_least_number_of_sequences():
    r = np.random.default_rng(1)
    lengths = np.clip(r.lognormal(5.5, 1.2, 20_000).astype(int), 1, 4096)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = packing.plan(counts, 4096)
    assert plan.sequences <= -(-lengths.sum() // 4096) + 1
    ranks = np.zeros(len(lengths), np.int64)
    seen = {}
    for i, x in enumerate(lengths.tolist()):
        ranks[i] = seen[x] = seen.get(x, -1) + 1
    sequence, offset = plan.places(lengths, ranks)
    check_packing([{"sequence_id": a, "offset": b, "length": c} for a, b, c in zip(sequence, offset, lengths.tolist())], 4096)


def test_exact_sums_are_found():
    left = np.zeros(101, np.int64)
    left[[60, 30, 10]] = 1
    sums = packing.LengthSums(left)
    assert sums.fill(60) == [60]
    assert sums.fill(90) == [60, 30]
    assert sums.fill(100) == [60, 30, 10]
    assert sums.fill(20) is None  # there is only one piece of 10
    sums.add(10, 1)
    assert sums.fill(20) == [10, 10]


def test_sums_follow_what_is_left():
    r = np.random.default_rng(2)
    sums = packing.LengthSums(r.integers(0, 3, 61) * (np.arange(61) > 0))
    for _ in range(300):
        length = int(r.integers(1, 61))
        sums.add(length, int(r.integers(-sums.left[length], 3)))
        pieces = [int(x) for x in np.repeat(np.arange(61), np.minimum(sums.left, 3))]
        gap = int(r.integers(1, 61))
        found = sums.fill(gap)
        possible = any(sum(c) == gap for k in (1, 2, 3) for c in combinations(pieces, k)) if len(pieces) < 40 else found
        assert bool(found) == bool(possible)
        if found:
            assert sum(found) == gap and found == sorted(found, reverse=True)
            assert all(found.count(x) <= sums.left[x] for x in found)
