"""Collocations against a plain version, and the trie against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lexigraph.llm import hat_trie, phrases


def plain_collocations(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in good.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in good.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return out


@pytest.mark.parametrize("least, burst, full", [(3, 1 << 14, 1 << 20), (5, 4, 50)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, least, burst, full):
    r = random.Random(least)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "é", "the", "THE", "x\u00a0y", "a|b"]  # made-up words
    text = lambda n: "".join(r.choice(vocabulary[:r.choice([5, 36])]) + r.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"]) for _ in range(n))
    rows = [(r.choice(["en", "de", None]), text(r.randint(0, 120))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("und", "..."), ("xx", "new york city " * 40), rows[0], rows[0]]
    monkeypatch.setattr(phrases, "_PORTION", 2000)
    monkeypatch.setattr(phrases, "_PARTITION", 5000)
    monkeypatch.setattr(phrases, "FULL", full)
    docs = spark.createDataFrame([(a, b, 0, "x") for a, b in rows], "lang string, text string, n int, phrase string").repartition(3)
    got = sorted(map(tuple, phrases.collocations(docs, top=40, least=least).collect()))
    assert got == sorted(plain_collocations(rows, least, 40))
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_only_phrases_without_a_rare_pair_leave_the_tasks(spark, monkeypatch):
    r = random.Random(2)
    words = [f"w{i}" for i in range(100)] * 40 + ["new york city"] * 40  # made-up words, each frequent, in pairs that are not
    r.shuffle(words)

    def runs(taken, *rest):
        assert taken.shape[1] <= 2, "windows besides 'new york city' and 'york city'"
        return hat_trie.sorted_runs(taken, *rest)

    monkeypatch.setattr(phrases, "sorted_runs", runs)
    monkeypatch.setattr(phrases, "_PAIRS", 500)
    docs = spark.createDataFrame([("en", " ".join(words[i::4])) for i in range(4)], "lang string, text string")
    assert [(x.phrase, x.a) for x in phrases.collocations(docs).collect()] == [("new york city", 40)]


def test_a_trie_that_bursts_and_spills_keeps_every_count(monkeypatch):
    monkeypatch.setattr(hat_trie, "BURST", 20)
    r = np.random.default_rng(5)
    words = [b"", *(b"%05d" % i for i in r.permutation(500))]
    trie, runs, want = hat_trie.HatTrie(), [], Counter()
    for _ in range(6):
        text = np.minimum(r.zipf(1.3, 4000), 500) * (r.random(4000) > 0.1)
        trie.add(text, len(text))
        assert trie.entries == sum(map(len, trie.containers.values()))
        for part, *run in hat_trie.sorted_runs(trie.take(trie.entries // 2), words, 3):
            runs.append((part, tuple(run)))
        for size in (2, 3, 4):
            for window in np.lib.stride_tricks.sliding_window_view(text, size):
                if window.all():
                    want[b" ".join([words[i] for i in window]).decode()] += 1
    assert trie.burst.any()
    runs += [(part, tuple(run)) for part, *run in hat_trie.sorted_runs(trie.take(), words, 3)]
    assert trie.entries == 0
    got = Counter()
    for part in range(3):
        for size, phrase, n in hat_trie.merged_counts([run for p, run in runs if p == part], 2):
            assert phrase not in got and phrase.count(" ") == size - 1
            got[phrase] = n
    assert got == {p: n for p, n in want.items() if n > 1}
