"""Plain-Python versions of the page, link, rank and search rules, for small inputs.

They follow the written rules directly, row by row, and serve as the
brute-force side of the comparisons in the tests.
"""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

MARKERS = ("#redirect", "-stub}}", "{{disambig}}", "{{disambiguation}}")
PERSON = re.compile(r"\[\[Category:[0-9]+[ \t\n\x0b\f\r]+[Bb]irths\]\]")
SPAN = re.compile(r"\[\[[^:]+?\]\]")
TARGET = re.compile(r"\[\[([^|#,\]]+)")
TOKEN = re.compile(r"[A-Za-z0-9_]+")
SPACE = "[ \t\n\x0b\f\r]+"
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def ascii_lower(s: str) -> str:
    return s.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def parse(xml: str):
    """(title, text, corrupt) of one record."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None, None, True
    t = root.find("title")
    title = "".join(t.itertext()) if t is not None else ""
    text = "".join("".join(x.itertext()) for rev in root.findall("revision") for x in rev.findall("text"))
    return title, text, False


def is_article(text) -> bool:
    return text is not None and not any(m in text.lower() for m in MARKERS)


def articles(rows):
    """(path, title, text) of the article rows of (path, xml) rows."""
    out = []
    for path, xml in rows:
        title, text, bad = parse(xml)
        if not bad and is_article(text):
            out.append((path, title, text))
    return out


def targets(text: str) -> list[str]:
    return [t for span in SPAN.findall(text) for t in TARGET.findall(span.replace("]]", ""))]


def graph(arts) -> dict[str, list[str]]:
    """Pooled link lists per title, each distinct (title, text) once."""
    g: dict[str, list[str]] = {}
    for title, text in sorted({(t, x) for _, t, x in arts}):
        g.setdefault(title, []).extend(targets(text))
    return g


def pagerank(g: dict[str, list[str]], rounds: int, topic=None) -> dict[str, float]:
    ranks = {t: 1.0 for t in g}
    for _ in range(rounds):
        s: dict[str, float] = defaultdict(float)
        for u, links in g.items():
            if u in ranks and links:
                for v in links:
                    s[v] += ranks[u] / len(links)
        if topic is None:
            ranks = {v: 0.15 + 0.85 * x for v, x in s.items()}
        else:
            ranks = {v: (0.15 if v in topic else 0.0) + 0.85 * x for v, x in s.items()}
    return ranks


def validate(query, weights):
    """(valid, terms, weights) of one query row."""
    if query is None or weights is None:
        return False, None, None
    q = re.sub("^" + SPACE + "|" + SPACE + r"\Z", "", query)
    terms = [] if q == "" else re.split(SPACE, q)
    ws = []
    for p in weights.split(","):
        p = re.sub("^" + SPACE + "|" + SPACE + r"\Z", "", p)
        if not DECIMAL.fullmatch(p) or not math.isfinite(float(p)):
            return False, None, None
        ws.append(float(p))
    ok = len(terms) >= 1 and len(terms) == len(ws) and len({ascii_lower(t) for t in terms}) == len(terms)
    return (True, terms, ws) if ok else (False, None, None)


def cosines(arts, queries) -> dict[tuple[int, str], float]:
    """Largest cosine per (query_id, title) over distinct article texts."""
    out: dict[tuple[int, str], float] = {}
    docs = {(t, x) for _, t, x in arts}
    for qid, terms, ws in queries:
        low = [ascii_lower(t) for t in terms]
        for title, text in docs:
            toks = [ascii_lower(w) for w in TOKEN.findall(text)]
            tf = [toks.count(t) for t in low]
            den = math.sqrt(sum(x * x for x in tf) * sum(w * w for w in ws))
            if den > 0:
                c = sum(a * b for a, b in zip(tf, ws)) / den
                key = (qid, title)
                out[key] = max(out.get(key, c), c)
    return out


def normalize(ranks: list[tuple[str, float]]) -> dict[str, float]:
    lo = min(r for _, r in ranks)
    hi = max(r for _, r in ranks)
    best: dict[str, float] = {}
    for t, r in ranks:
        best[t] = max(best.get(t, r), r)
    return {t: 0.0 if hi == lo else (r - lo) / (hi - lo) for t, r in best.items()}


def top10(cos: dict, norm: dict) -> list[tuple[int, int, str, float]]:
    by_q: dict[int, list] = defaultdict(list)
    for (qid, title), c in cos.items():
        if title in norm:
            by_q[qid].append((title, 0.6 * c + 0.4 * norm[title]))
    out = []
    for qid, hits in by_q.items():
        hits.sort(key=lambda h: (-round(h[1], 9), h[0].encode("utf-8")))
        out += [(qid, i + 1, t, s) for i, (t, s) in enumerate(hits[:10])]
    return out
