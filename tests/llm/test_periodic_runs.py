"""Periodic runs against a plain search over all places and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from lexigraph.llm import periodic_runs


def plain_runs(words):
    """(start, period, length) of all runs, by extending every place and period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            stop = i
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            if stop - i + q >= max(6, 4 * q):
                found.setdefault((i, stop - i + q), q)
            i = max(stop, i) + 1
    return sorted((a, q, n) for (a, n), q in found.items())


def made_up(r):
    """Made-up words with loops of every length, nested and one after the other."""
    words = []
    for _ in range(r.randint(1, 8)):
        loop = [r.choice("abc") for _ in range(r.choice([1, 2, 3, 5, 9, 17, 40]))]
        if r.random() < 0.3:
            loop = loop * 5 + ["x"]
        words += loop * r.choice([1, 3, 4, 5, 9])
        words = words[:-1] if r.random() < 0.3 and words else words
    return words


@pytest.mark.parametrize("tile", [32, 64, 8192])
def test_runs_equal_a_plain_search(spark, tile):
    r = random.Random(tile)
    texts = [" ".join(made_up(r)) for _ in range(80)] + ["", "  ", "a", "a " * 6, "a\x0b" * 700, "a b " * 1500, None, "a b c d"]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(3, texts[3], None, 1), (None, "b b b b b b", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row int")
    got = sorted(map(tuple, periodic_runs.collapse_runs(docs, tile).collect()), key=str)
    want = []
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {k for a, q, n in runs for k in range(a + q, a + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((i, runs, kept if gone else None, hashlib.sha256(kept.encode()).hexdigest()))
    assert [(a, [tuple(x) for x in b], c, d) for a, b, c, d in got] == sorted(want, key=str)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_a_long_document_is_found_across_tiles():
    r = np.random.default_rng(3)
    words = r.integers(0, 1000, 60_000)
    words[20_000:50_000] = np.resize(words[20_000:25_000], 30_000)  # six periods of 5,000 words
    found = np.array(sorted(map(tuple, periodic_runs.document_fragments([words], 1024)[0])))
    assert set(found[:, 0]) == {5000} and found[0, 1] <= 20_000 and found[:, 2].max() >= 45_000
    assert (found[1:, 1] <= np.maximum.accumulate(found[:, 2])[:-1]).all()


def test_report_names_the_run_with_most_repetitions(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 7), (2, "plain text")], "doc_id long, text string")
    one, two = sorted(map(tuple, periodic_runs.run_report(periodic_runs.collapse_runs(docs)).collect()))
    listed = hashlib.sha256(b"1,8,2\n9,7,1\n").hexdigest()
    assert one == (1, 2, 9, 7, 1, 7000, listed, hashlib.sha256(b"x a b c").hexdigest())
    assert two == (2, 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"plain text").hexdigest())
