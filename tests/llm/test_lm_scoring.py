"""The byte model against a plain trie, the baseline against plain counts, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from lexigraph.llm import lm_scoring, ppm


def plain_score(train, text):
    """PPM with symbol exclusion, one byte at a time; the escape counts as often as there are different bytes."""
    edge = b"\xff" * ppm.ORDER
    seen = {}
    for t in train:
        padded = edge + t + b"\xff"
        for i in range(ppm.ORDER, len(padded)):
            for k in range(ppm.ORDER + 1):
                seen.setdefault(padded[i - k:i], Counter())[padded[i]] += 1
    total, padded = 0.0, edge + text + b"\xff"
    for i in range(ppm.ORDER, len(padded)):
        out = set()
        for k in range(ppm.ORDER, -1, -1):
            counts = {b: n for b, n in seen.get(padded[i - k:i], {}).items() if b not in out}
            if not counts:
                continue
            size = sum(counts.values()) + len(counts)
            if padded[i] in counts:
                total += math.log10(counts[padded[i]] / size)
                break
            total += math.log10(len(counts) / size)
            out |= set(counts)
        else:
            total -= math.log10(256 - len(out))
    return total


def made_up(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices(["the", "ing", "é", "an", "qu"], k=r.randint(1, 3))) for _ in range(n))


@pytest.mark.parametrize("portion", [7, 1 << 21])
def test_scores_equal_plain_models(spark, monkeypatch, portion):
    monkeypatch.setattr(ppm, "PORTION", portion)
    texts = [made_up(i, 3 * i) for i in range(12)] + ["", None, "The THE the", "   ", "a" * 300]
    train = [t for t in texts if t is not None] + [""]
    more = [*texts, "zebra \x00 東京", "the the xyz xyz"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(more)] + [(None, "the", 1, None)] * 2,
                                 "doc_id long, text string, n_words int, row string")
    words = Counter(w for t in train for w in t.encode().lower().split())
    words["end"] = len(train)  # no text holds this word
    size = sum(words.values())
    for held in (1 << 18, 3):
        monkeypatch.setattr(lm_scoring, "WORDS", held)
        rows = lm_scoring.score_documents(docs, docs.where(f"doc_id < {len(texts)}")).collect()
        assert len(rows) == len(more) + 2
        for row in rows:
            text = "the" if row["doc_id"] is None else more[row["doc_id"]] or ""
            tokens = [*text.encode().lower().split(), "end"]
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(words[t] > 0 for t in tokens), size)
            base = sum(math.log10((words[t] + 0.5) / (size + 0.5 * (len(words) + 1))) for t in tokens)
            assert row["base_score"] == pytest.approx(base, rel=1e-9)
            assert row["score"] == pytest.approx(plain_score([t.encode() for t in train], text.encode()), rel=1e-4)


def test_rare_sequences_are_scored_by_the_whole_model(spark, monkeypatch):
    texts = [made_up(i, 40) for i in range(20)] + ["zebra quay", "zebu", "", "東京 an"]
    docs = spark.createDataFrame(list(enumerate([*texts, "zebra then zebu", "xyz"])), "doc_id long, text string")
    want = {i: plain_score([t.encode() for t in texts], t.encode()) for i, t in docs.collect()}
    monkeypatch.setattr(lm_scoring, "PART", 200)
    for held in (100, 1):
        monkeypatch.setattr(lm_scoring, "SCORED", held)
        rows = lm_scoring.score_documents(docs, docs.where(f"doc_id < {len(texts)}")).collect()
        assert {r["doc_id"]: r["score"] for r in rows} == pytest.approx(want, rel=1e-4)


def test_probabilities_sum_to_one_in_a_thinned_trie(spark):
    docs = spark.createDataFrame([(made_up(i, 50),) for i in range(40)], "text string")
    for most in (1 << 19, 100):
        model = lm_scoring.train(docs, most)
        assert all(len(d.sequences) <= most for d in model.depths)
        for context in (b"\xff" * 5, b"e the", b"zzzzz", b"zzzth", b"\xff\xff\xffan"):
            code = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
            assert np.exp(model.log_probability(code)).sum() == pytest.approx(1, abs=1e-5)


def test_held_out_texts_of_the_same_kind_are_likelier(spark):
    model = lm_scoring.train(spark.createDataFrame([(made_up(i, 80),) for i in range(60)], "text string"))
    r = random.Random(0)
    same = made_up(1000, 200).encode()
    shuffled = bytes(r.sample(same, len(same)))
    own, other = model.score([same, shuffled])
    entropy = 200 * (math.log10(3) + 2 * math.log10(5))  # of 200 words with one to three of five parts
    assert own > 0.2 * other and -own < 1.15 * entropy


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm_scoring.score_documents(none, none).count() == 0
    row, = lm_scoring.score_documents(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), none).collect()
    assert row["score"] == pytest.approx(-3 * math.log10(256)) and row["n_known"] == 0
