"""Repeated strings, repeated chunks and benchmark passages against brute force."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lexigraph.llm import bwt, chunk_dedup, decontamination, spans, suffix_dedup

LENGTH = suffix_dedup.LENGTH


def made_up_texts(seed: int, n: int) -> list[str]:
    """Texts of random words that share passages, whole copies and odd characters."""
    r = random.Random(seed)
    words = ["the", "of", "and", "é", "東京", "a", "repeat", "line", "\n", "\x00"] + [f"w{i}" for i in range(60)]
    passages = [" ".join(r.choices(words, k=r.randint(5, 60))) for _ in range(8)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 120]
    while len(texts) < n:
        parts = [r.choice(passages) if r.random() < 0.4 else " ".join(r.choices(words, k=r.randint(1, 40))) for _ in range(r.randint(1, 6))]
        texts.append(r.choice(texts[3:]) if r.random() < 0.15 else "".join(parts))
    return texts


def plain_removal(rows: list[tuple[int, str]]) -> dict[int, tuple[bytes, int]]:
    first: dict[bytes, int] = {}
    for i, t in rows:
        raw = (t or "").encode()
        for k in range(len(raw) - LENGTH + 1):
            s = raw[k:k + LENGTH]
            first[s] = min(i, first.get(s, i))
    out = {}
    for i, t in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - LENGTH + 1):
            if first[raw[k:k + LENGTH]] < i:
                gone[k:k + LENGTH] = b"\1" * LENGTH
        out[i] = bytes(b for b, g in zip(raw, gone) if not g), len([1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1])])
    return out


@pytest.mark.parametrize("portion, block", [(1 << 22, 12 << 20), (700, 3000)])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, portion, block):
    texts = made_up_texts(4, 150)
    ids = random.Random(1).sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(None, texts[-1], "x", 1)], "doc_id long, text string, spans string, start int")
    monkeypatch.setattr(suffix_dedup, "PORTION", portion)
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)
    got = {r["doc"]["doc_id"]: r for r in suffix_dedup.drop_repeated_strings(docs.repartition(5)).collect()}
    want = plain_removal(rows)
    assert bytes(got.pop(None)["kept"]) == texts[-1].encode()
    assert {i: (bytes(r["kept"]), len(r["spans"] or ())) for i, r in got.items()} == want
    assert sum(len(k) for k, _ in want.values()) < 0.7 * sum(len((t or "").encode()) for t in texts)


def test_portions_share_their_parcels():
    texts = [t or "" for t in made_up_texts(9, 200)]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    few, = suffix_dedup.parcels(iter([batch]), 20, 700, 1 << 30)
    assert sorted(few["block"].to_pylist()) == list(range(20))
    many = [b for b in suffix_dedup.parcels(iter([batch]), 20, 700, 1)]
    assert sum(b.num_rows for b in many) > 200
    whole = {(d, s, n) for p in few["parcel"].to_pylist() for x in [suffix_dedup.unpack(p)] for d, s, n in zip(x["docs"], x["starts"], x["sizes"])}
    assert whole == {(d, s, n) for b in many for p in b["parcel"].to_pylist() for x in [suffix_dedup.unpack(p)]
                     for d, s, n in zip(x["docs"], x["starts"], x["sizes"])}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some benchmark item")], "item_id long, text string")
    assert suffix_dedup.drop_repeated_strings(docs).count() == 0
    assert chunk_dedup.repeated_chunks(docs).count() == 0
    assert decontamination.benchmark_matches(docs, items).count() == 0


def test_merged_transforms_equal_sorted_rotations(monkeypatch):
    r = random.Random(8)
    shards = [list({"".join(r.choices("ab", k=r.randint(3, 30))).encode() for _ in range(20)}) for _ in range(4)]
    texts = [bwt.joined(s) for s in shards]
    row, interval = bwt.merge([bwt.build(t) for t in texts], 6)
    rows = [bytes(np.roll(t, -int(p))[:6]) for t in texts for p in bwt.build(t).rows]
    merged = [rows[r] for r in row.tolist()]
    assert len(set(row.tolist())) == len(row) and merged == sorted(p for p in rows if rows.count(p) > 1)
    assert [a == b for a, b in zip(merged, merged[1:])] == (np.diff(interval) == 0).tolist()


def test_windows_in_many_shards(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD", 300)
    r = random.Random(2)
    base = "".join(r.choices("abcd", k=400)).encode()
    strings = list({base[a:a + r.randint(50, 88)] for a in range(0, 300, 3)})
    docs = np.array([r.randint(0, 30) for _ in strings])
    first = {}
    for s, d in zip(strings, docs):
        for k in range(len(s) - LENGTH + 1):
            first[s[k:k + LENGTH]] = min(d, first.get(s[k:k + LENGTH], d))
    want = [[first[s[k:k + LENGTH]] < d for k in range(len(s) - LENGTH + 1)] for s, d in zip(strings, docs)]
    assert [x.tolist() for x in suffix_dedup.repeated_windows(strings, docs)] == want


def test_chunks_resist_insertions_and_keep_the_first_copy(spark):
    r = random.Random(6)
    fresh = lambda n: " ".join("".join(r.choices("abcdeéfghij", k=r.randint(2, 9))) for _ in range(n))
    passage = fresh(90)
    rows = [(i, fresh(60) + " " + passage + " " + fresh(40) if i % 3 == 0 else fresh(80)) for i in range(1, 31)]
    rows += [(40, None), (41, ""), (42, passage + passage), (None, passage), (43, "é" * 3000), (5, rows[4][1])]
    docs = spark.createDataFrame([(*x, 0) for x in rows], "doc_id long, text string, start int")
    out = spans.remove_spans(docs, chunk_dedup.repeated_chunks(docs)).collect()
    assert len(out) == len(rows)
    for x in out:
        text, kept, i = x["doc"]["text"] or "", bytes(x["kept"]).decode(), x["doc"]["doc_id"]
        if i in (None, 3, 40, 41) or i % 3 and i < 40:
            assert kept == text
        elif i < 40:
            assert len(text) - len(kept) > len(passage) / 3 and passage not in kept and text[:200] in kept


def test_few_repeated_passages_of_51_words_escape(spark):
    r = random.Random(12)
    fresh = lambda n: " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(2, 9))) for _ in range(n))
    passages = [fresh(51) for _ in range(600)]
    rows = [(i, f"{fresh(r.randint(20, 60))} {p} {fresh(20)}") for i, p in enumerate(passages * 2)]
    found = chunk_dedup.repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.count() > 0.97 * len(passages)


def test_chunks_cover_the_text():
    for text in made_up_texts(3, 80)[1:]:
        raw = text.encode() * 9
        ends = chunk_dedup.chunk_ends(raw, chunk_dedup.cut_places(raw).tolist())
        assert ends[-1:] == ([len(raw)] if raw else [])
        sizes = np.diff([0, *ends])
        assert (sizes <= chunk_dedup.MOST + 4).all() and (sizes[:-1] >= chunk_dedup.LEAST).all()
        for a, b in zip([0, *ends], ends):
            raw[a:b].decode()


def edits(item: bytes, text: bytes) -> int:
    """Least edits that turn the item into some part of the text."""
    cost = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        above, cost[0] = cost[0], i
        for j, d in enumerate(text, 1):
            above, cost[j] = cost[j], min(above + (c != d), cost[j] + 1, cost[j - 1] + 1)
    return min(cost)


def test_benchmark_matches_equal_alignment_of_everything(spark, monkeypatch):
    r = random.Random(9)
    words = ["alpha", "beta", "is", "the", "of", "gamma", "Ünder", "x", "answer", "which"] + [f"q{i}" for i in range(30)]
    items = [" ".join(r.choices(words, k=n)) for n in (2, 3, 8, 15, 25, 40)] + [None, "", "abc", "x", "the of  The OF", "gamma beta", "q1 is alpha which is", "answer which is the of gamma x"]
    texts = [None, "", "the"]
    for _ in range(60):
        item = bytearray(r.choice(items[:6]).encode("ascii", "ignore"))
        for _ in range(r.choice([0, 0, 1, 3, len(item) // 10, len(item) // 5])):
            at = r.randrange(len(item))
            item[at:at + r.randint(0, 1)] = r.choice([b"", b"z", b" "])
        texts.append(" ".join(r.choices(words, k=r.randint(0, 30))) + " " + item.decode() + "\n\t" + " ".join(r.choices(words, k=r.randint(0, 30))))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id int, text string, doc_id int")
    want = {}
    for i, t in enumerate(texts):
        for k, x in enumerate(items):
            a, b = decontamination.normalised(x or ""), decontamination.normalised(t or "")
            if a and (n := edits(a, b)) <= len(a) // 10:  # a tenth, whatever the length
                want[i, k] = n
    assert len(want) > 30 and any(want.values())
    found = lambda: {(x["doc_id"], x["item_id"]): x["edits"] for x in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found() == want
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    assert found() == want


def test_lines_of_dashes_take_fixed_memory():
    item, text = b"-" * 1000, b"start " + b"-" * 20_000 + b" end"
    index = decontamination.Index([7], [np.frombuffer(item, np.uint8)])
    tracemalloc.start()
    found = index.matches([b"other", text, b"-" * 900, b"-" * 899])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {k: v[0] for k, v in found.items()} == {(1, 0): 0, (2, 0): 100}
    assert peak < 200 << 20


def plain_chunks(raw: bytes) -> list[tuple[int, int]]:
    """Chunks cut byte by byte."""
    rolling, start, found = 0, 0, []
    for i, byte in enumerate(raw, 1):
        rolling = (2 * rolling + int(chunk_dedup.GEAR[byte])) % 2 ** 32
        if i - start > chunk_dedup.MOST:
            end = start + chunk_dedup.MOST
            while 128 <= raw[end] < 192:
                end -= 1
            found.append((start, end))
            start = end
        if rolling < 2 ** (32 - chunk_dedup.BITS) or i == len(raw):
            end = i
            while end < len(raw) and 128 <= raw[end] < 192:
                end += 1
            if end - start >= chunk_dedup.LEAST or end == len(raw) > start:
                found.append((start, end))
                start = end
    return found


def test_repeated_chunks_equal_a_search_byte_by_byte(spark):
    r = random.Random(8)
    fresh = lambda n: " ".join("".join(r.choices("abcdeéfgh漢", k=r.randint(2, 9))) for _ in range(n))
    shared = [fresh(60) for _ in range(5)] + ["é" * 900, "-" * 1500]
    texts = {i: " ".join(r.choice(shared) if r.random() < 0.4 else fresh(r.randint(1, 50)) for _ in range(6)) for i in range(40)}
    seen, want = set(), {}
    for doc, text in texts.items():
        raw, gone = text.encode(), []
        for start, end in plain_chunks(raw):
            if end - start >= chunk_dedup.LEAST and raw[start:end] in seen:
                if gone and gone[-1][1] == start:
                    start = gone.pop()[0]
                gone.append((start, end))
            elif end - start >= chunk_dedup.LEAST:
                seen.add(raw[start:end])
        if gone:
            want[doc] = gone
    found = chunk_dedup.repeated_chunks(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(want) > 20
    assert {x["doc_id"]: [tuple(s) for s in x["spans"]] for x in found} == want
