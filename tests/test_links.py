"""Link extraction, the per-title graph and its summaries."""

from __future__ import annotations

import re
from collections import Counter

import brute
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from lexigraph.operators import links as ops
from lexigraph.plans import graph_jobs

LINK_CASES = [
    ("[[A]] [[A]] [[a]]", ["A", "A", "a"]),
    ("[[A|label]] [[B#sec]]", ["A", "B"]),
    ("[[Washington, D.C.]]", ["Washington"]),
    ("[[#sec]] [[Category:X]] [[A|b: c]]", []),
    ("[[File:x.jpg|see [[B]] here]]", ["B"]),
    ("[[A|x [[B]]", ["A", "B"]),
    ("[[A [[B]]", ["A [[B"]),
    ("[[ A ]]", [" A "]),
]


@pytest.mark.parametrize("text,want", LINK_CASES)
def test_link_targets(spark, text, want):
    df = spark.createDataFrame([("T", text)], "title string, text string")
    got = [r.target for r in ops.extract_links(df).orderBy("pos").collect()]
    assert got == want


def test_graph_pools_distinct_records(spark):
    df = spark.createDataFrame(
        [("A", "[[B]] [[C]]"), ("A", "[[B]] [[C]]"), ("A", "[[D]]"), ("E", "no links"), ("F", "[[F]]")],
        "title string, text string",
    )
    g = {r.title: (sorted(r.links), r.out_degree) for r in ops.link_graph(df).collect()}
    assert g == {"A": (["B", "C", "D"], 3), "E": ([], 0), "F": (["F"], 1)}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_graph_queries_match_brute_force(spark, scale):
    folder = data_dir(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/page_lines.parquet").collect()]
    arts = brute.articles(rows)
    g = brute.graph(arts)
    got = {r.title: (sorted(r.links), r.out_degree) for r in graph_jobs.link_graph_job(spark, folder).collect()}
    assert got == {t: (sorted(ls), len(ls)) for t, ls in g.items()}

    occ = Counter(v for ls in g.values() for v in ls)
    sources = Counter(v for ls in g.values() for v in set(ls))
    assert {tuple(r) for r in graph_jobs.link_in_degree(spark, folder).collect()} == {
        (v, n, sources[v]) for v, n in occ.items()
    }
    assert {tuple(r) for r in graph_jobs.dangling_link_targets(spark, folder).collect()} == {
        (v, n) for v, n in occ.items() if v not in g
    }
    assert {r.title for r in graph_jobs.articles_without_links(spark, folder).collect()} == {
        t for t, ls in g.items() if not ls
    }
    pairs = Counter((t, v) for t, ls in g.items() for v in ls)
    assert {tuple(r) for r in graph_jobs.distinct_link_pairs(spark, folder).collect()} == {
        (t, v, n) for (t, v), n in pairs.items()
    }
    s = graph_jobs.link_graph_summary(spark, folder).first()
    assert tuple(s) == (
        len(g), sum(len(ls) for ls in g.values()), len(pairs),
        sum(1 for ls in g.values() if not ls), len(occ), sum(1 for v in occ if v not in g),
    )
    dist = Counter(len(ls) for ls in g.values())
    assert {tuple(r) for r in graph_jobs.out_degree_distribution(spark, folder).collect()} == set(dist.items())
    lines = Counter(
        (r.title, r.pos, r.target) for r in graph_jobs.extract_links(spark, folder).collect()
    )
    assert lines == Counter(
        (t, i + 1, v) for _, t, x in arts for i, v in enumerate(brute.targets(x))
    )


def test_out_degrees_sum_to_link_occurrences(spark):
    folder = data_dir("sf0.001")
    g = graph_jobs.page_graph(spark, folder)
    assert g.agg(F.sum("out_degree")).first()[0] == ops.link_occurrences(g).count()


def test_reciprocal_links_and_categories(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/page_lines.parquet").collect()]
    arts = brute.articles(rows)
    g = brute.graph(arts)
    pairs = Counter((t, v) for t, ls in g.items() for v in ls if t != v)
    want = {
        (a, b, n, pairs[(b, a)]) for (a, b), n in pairs.items() if (b, a) in pairs and a.encode() < b.encode()
    }
    assert {tuple(r) for r in graph_jobs.reciprocal_links(spark, folder).collect()} == want
    cat = re.compile(r"\[\[Category:([^\]|]+)")
    links = Counter(c for _, _, x in arts for c in cat.findall(x))
    titles = {}
    for _, t, x in arts:
        for c in cat.findall(x):
            titles.setdefault(c, set()).add(t)
    got = {tuple(r) for r in graph_jobs.category_sizes(spark, folder).collect()}
    assert got == {(c, len(titles[c]), n) for c, n in links.items()}
    assert got


def test_out_degree_min_one(spark):
    g = spark.createDataFrame([("A", ["B", "B"]), ("F", [])], "title string, links array<string>")
    assert sorted(tuple(r) for r in ops.out_degree(g).collect()) == [("A", 2), ("F", 0)]
    assert sorted(tuple(r) for r in ops.out_degree(g, min_one=True).collect()) == [("A", 2), ("F", 1)]


def test_adjacency_lists_from_edges(spark):
    titles = spark.createDataFrame([("A",), ("B",), ("F",)], "title string")
    edges = spark.createDataFrame([("A", 2, "C"), ("A", 1, "B"), ("A", 3, "B"), ("B", 1, "A")], "title string, pos int, target string")
    got = {r.title: (r.links, r.out_degree) for r in ops.adjacency_lists(titles, edges).collect()}
    assert got == {"A": (["B", "C", "B"], 3), "B": (["A"], 1), "F": ([], 0)}
