"""Link labels, infobox facts and click distances against plain Python and hand-made cases."""

from __future__ import annotations

import re
from collections import Counter

import brute
import pytest
from conftest import bag, data_dir

from lexigraph.operators.distances import click_distances
from lexigraph.operators.infobox import infobox_facts
from lexigraph.operators.links import label_shares, label_targets


def articles(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/page_lines.parquet").select("path", "xml").collect()
    return {(title, text) for _, title, text in brute.articles(map(tuple, rows))}


def labels(text):
    """(label, target) of every link of a text."""
    for span in brute.SPAN.findall(text):
        span = span.replace("]]", "")
        found = list(brute.TARGET.finditer(span))
        for m, after in zip(found, [*[n.start() for n in found[1:]], len(span)]):
            part = span[m.start() + 2:after]
            yield part.split("|", 1)[-1], m[1]


def test_labels_of_odd_links(spark):
    texts = ["[[A#B|c]] [[A#B]]", "[[A|x [[B]]", "[[A|]] [[|x]] [[A|x [[|y [[[B|z]]", "[[A [[B]] [[File:C|d]]", "none", ""]
    rows = spark.createDataFrame([("t", x) for x in [*texts, texts[0]]], "title string, text string")
    got = {(r.label, r.target): r.n_links for r in label_targets(rows).collect()}
    assert got == Counter(pair for x in texts for pair in labels(x))
    assert got["c", "A"] == got["A#B", "A"] == got["x ", "A"] == got["B", "B"] == got["", "A"] == 1


def test_label_shares_of_nothing(spark):
    assert label_shares(label_targets(spark.createDataFrame([], "title string, text string"))).count() == 0


CASES = {
    "{{Infobox person\n| name = A | born=[[1900|x=y]] |= no name| flag | empty = }}": [
        ("person", "name", "A"), ("person", "born", "[[1900|x=y]]"), ("person", "empty", "")],
    "{{INFOBOX a|b={{c|d=e}}|f=1=2}}": [("a", "b", "{{c|d=e}}"), ("a", "f", "1=2")],
    "{{x|{{infobox in|a=1}}}} {{infobox|a=1|a=2|a=2}}": [("in", "a", "1"), ("", "a", "1"), ("", "a", "2")],
    "{{infobox out|a={{infobox in|b=1}}|c=2}}": [("out", "a", "{{infobox in|b=1}}"), ("out", "c", "2")],
    "{{infobox open|a=1 {{infobox closed|[[b=2|c=3}}": [("closed", "[[b", "2"), ("closed", "c", "3")],
    "{{infobox k|a=[[x {{y]]|z}}|b=1}} }} {{ infobox no|a=1}}": [("k", "a", "[[x {{y]]|z}}"), ("k", "b", "1")],
    "{{infobox never closed|a=1": [],
    "": [],
}


def test_infobox_cases(spark):
    rows = spark.createDataFrame([(str(i), x) for i, x in enumerate(CASES)] + [("null", None)], "title string, text string")
    want = {(str(i), *fact) for i, facts in enumerate(CASES.values()) for fact in facts}
    assert bag(infobox_facts(rows.union(rows)).collect()) == bag(want)


def distances(graph, starts):
    found, edge = dict.fromkeys(starts, 0), list(starts)
    while edge:
        ahead = {v for u in edge for v in graph.get(u, ()) if v not in found}
        found |= dict.fromkeys(ahead, found[edge[0]] + 1)
        edge = list(ahead)
    return found


def test_click_distances_along_a_chain(spark, tmp_path):
    graph = spark.createDataFrame([("a", ["b", "b", "a"]), ("b", ["c"]), ("c", ["d"]), ("x", []), ("y", ["", "a"])],
                                  "title string, links array<string>")
    topics = spark.createDataFrame([("p", "a"), ("p", "c"), ("p", "nowhere"), ("q", "x"), ("r", ""), ("s", "nowhere")],
                                   "path string, title string")
    got = {tuple(r) for r in click_distances(spark, graph, topics, str(tmp_path / "run")).collect()}
    assert got == {("p", "a", 0), ("p", "c", 0), ("p", "b", 1), ("p", "d", 1), ("q", "x", 0)}
