"""Secret scanning and language identification."""

from __future__ import annotations

import random
import re
import zlib

from lexigraph.llm import language_id
from lexigraph.llm.secrets import BASE62, Scanner, find_secrets, secret_report

PLAIN = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def plain_spans(text: str):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in pattern.finditer(text):
            if (len(m[2]) >= 8 if kind == "assign" else len(m[0]) >= (16 if kind == "access" else 32)):
                out.append((m.start(), k, kind, m.end()))
    return [(kind, s, e) for s, _, kind, e in sorted(out)]


def test_spans_equal_those_of_plain_patterns():
    # Made-up fragments; none of them is a real credential.
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "=", ": ", '"', "'", " ", "\n", "é", "東", "AKIA", "AKIAAKIA", "abcdef01",
             "deadbeef" * 4, "0" * 31, "short", "LongEnough123", "ABCDEFGH12345678", "ſecret", "toKen"]
    r, scan = random.Random(1), Scanner()
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randint(0, 14)))
        assert [s for s in scan.spans(text) if s[0] != "checked"] == plain_spans(text), text


def test_checksums_decide(spark):
    body = "a1B2c3D4e5" * 3  # made up for this test
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, d = divmod(value, 62)
        digits = chr(BASE62[d]) + digits
    good = f"ghp_{body}{digits}"
    bad = good[:-1] + ("0" if good[-1] != "0" else "1")
    rows = [(1, f"é {good}.", 0), (2, bad, 0), (3, None, 0), (4, "", 0), (5, f"token = {good}", 0), (1, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    report = secret_report(find_secrets(docs)).collect()
    assert len(report) == len(rows)
    by = {r["doc_id"]: r for r in report if r["doc_id"] != 1}
    assert ["checked:2:42"] == [r["spans"] for r in report if r["doc_id"] == 1 and r["spans"]]
    assert by[2]["n_checked"] == by[3]["n_checked"] == 0 and by[3]["spans"] == by[4]["spans"] == ""
    assert by[5]["spans"] == "assign:0:48,checked:8:48" and by[5]["n_assign"] == 1
    assert find_secrets(docs.limit(0)).count() == 0


def test_held_out_languages_are_predicted(spark):
    r = random.Random(2)
    kinds = {"aa": ["the", "and", "tion", "ing", "er"], "bb": ["ión", "los", "que", "ando", "es"], "cc": ["sch", "und", "keit", "ü", "er"]}
    rows = [(i, " ".join("".join(r.choices(kinds[k], k=3)) for _ in range(r.randint(5, 60))), k, "x") for i, k in enumerate(r.choices(list(kinds), k=400))]
    odd = [(1000, None, "aa", "x"), (1001, "123 !!", "bb", "x"), (1002, "", None, "x"), (1003, "the", None, "x"), (None, "und", "cc", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    held = language_id.held_out
    model = language_id.train(docs.where(~held(docs["doc_id"])))
    out = language_id.identify(docs, model).select("doc.doc_id", "doc.lang", "lang_pred").toPandas()
    assert len(out) == len(rows) + len(odd)
    tested = out[out["doc_id"].map(lambda i: i < 1000 and zlib.crc32(str(int(i)).encode()) % 5 == 0)]
    assert len(tested) > 50 and (tested["lang"] == tested["lang_pred"]).mean() > 0.97
    odd_ids = out[out["doc_id"].isin([1000, 1001, 1002])]
    assert set(odd_ids["lang_pred"]) == {"und"}
    assert language_id.identify(docs.limit(0), model).count() == 0
    nothing = language_id.train(docs.limit(0))
    assert {x["lang_pred"] for x in language_id.identify(docs, nothing).collect()} == {"und"}


def test_slices_do_not_change_ngrams(monkeypatch):
    texts = ["Hello wörld", "", "a", "xyz" * 20]
    whole = [sorted((int(b), int(o)) for part in language_id.grams(texts, n) for b, o in zip(*part)) for n in (1, 2, 3)]
    monkeypatch.setattr(language_id, "_SLICE", 7)
    assert whole == [sorted((int(b), int(o)) for part in language_id.grams(texts, n) for b, o in zip(*part)) for n in (1, 2, 3)]
    assert [len(x) for x in whole] == [sum(max(0, len(t) + 2 - n) for t in texts) for n in (1, 2, 3)]
