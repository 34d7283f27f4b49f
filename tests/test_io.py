"""Readers and writers: round trips of every line format."""

from __future__ import annotations

import gzip
import os

from lexigraph.plans import graph_jobs
from lexigraph.sources import readers, writers

TITLES = ["Washington, D.C.", "Mercury (planet)", "(Untitled)", "Empty", "Alone"]


def test_article_lines_round_trip(spark, tmp_path):
    rows = [("Washington, D.C.", "a\tb (c)"), ("Mercury (planet)", "line one\nline two\r\n"),
            ("(Untitled)", "(starts and ends)"), ("Empty", "")]
    df = spark.createDataFrame(rows, "title string, text string")
    path = str(tmp_path / "articles")
    writers.write_tsv(df, path, writers.article_line())
    got = sorted(tuple(r) for r in readers.read_articles(spark, path).collect())
    want = sorted((t, x.replace("\r", " ").replace("\n", " ")) for t, x in rows)
    assert got == want


def test_adjacency_round_trip(spark, tmp_path):
    rows = [("Washington, D.C.", ["Mercury (planet)", "A [[B", " A ", "x"]), ("Mercury (planet)", ["(Untitled)"]),
            ("(Untitled)", []), ("Alone", ["Alone", "Alone"])]
    df = spark.createDataFrame(rows, "title string, links array<string>")
    path = str(tmp_path / "adjacency")
    writers.write_adjacency(df, path, "gzip")
    assert any(n.endswith(".gz") for n in os.listdir(path))
    got = sorted((r.title, r.links) for r in readers.read_adjacency(spark, path).collect())
    assert got == sorted(rows)


def test_adjacency_parser_rules(spark):
    lines = [
        "(A, B,[[x]]\t\t[[y]])",  # the title keeps its comma; empty items drop
        "(A,)",
        "(,)",
        "(A,B,)",
        "A\t[[x]]",  # not a tuple
        "",
        "(A,[[x]])\r",  # trailing carriage return: not a tuple
        "(A,[[x]],[[y]])",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.title, r.links) for r in readers.parse_adjacency_lines(df).collect()]
    assert got == [("A, B", ["x", "y"]), ("A", []), ("", []), ("A,B", []), ("A", ["x]],[[y"])]


def test_rank_lines_round_trip_and_rules(spark, tmp_path):
    ranks = [("Washington, D.C.", 0.15), ("Mercury (planet)", 1.0e-5), ("(Untitled)", 3100.123456789),
             ("Big", 1.2345678901234567e300)]
    df = spark.createDataFrame(ranks, "title string, rank double")
    path = str(tmp_path / "ranks")
    writers.write_tsv(df, path, writers.rank_line(), "gzip")
    assert sorted(tuple(r) for r in readers.read_ranks(spark, path).collect()) == sorted(ranks)
    bad = ["[[A]]\tNaN", "[[A]]\tn/a", "[[A]]\tInfinity", "[[A]]\t", "[[A]] 1.0", "A\t1.0", "[[A]]\t1e999", "[[A]]\t.5"]
    good = ["[[A]]\t-2", "[[A]]\t1.0E-5", "[[B]]\t+3.5e2"]
    lines = spark.createDataFrame([(x,) for x in bad + good], "line string")
    assert sorted(tuple(r) for r in readers.parse_rank_lines(lines).collect()) == [
        ("A", -2.0), ("A", 1.0e-5), ("B", 350.0)
    ]


def test_text_folder_reader(spark, tmp_path):
    root = tmp_path / "texts"
    (root / "one").mkdir(parents=True)
    (root / "two" / "x").mkdir(parents=True)
    (root / "one" / "a.txt").write_bytes(b"first\r\n\r\nmid\rdle\n\n")
    with gzip.open(root / "two" / "x" / "b.txt.gz", "wb") as fh:
        fh.write("café\n  \n".encode())
    got = sorted(tuple(r) for r in readers.read_text_lines(spark, str(root)).collect())
    assert got == sorted([
        ("one/a.txt", "first"), ("one/a.txt", ""), ("one/a.txt", "mid\rdle"), ("one/a.txt", ""),
        ("two/x/b.txt", "café"), ("two/x/b.txt", "  "),
    ])


def test_page_lines_and_topic_sets(spark, tmp_path):
    pages = spark.createDataFrame([("<page><title>A</title></page>",)] * 2, "xml string")
    path = str(tmp_path / "pages")
    writers.write_page_lines(pages, path)
    assert spark.read.text(path).count() == 2
    topics = spark.createDataFrame([("t", "A"), ("t", "A"), ("t", "A "), ("t", ""), ("u", "a")], "path string, title string")
    assert sorted(tuple(r) for r in readers.topic_sets(topics).collect()) == [("t", ""), ("t", "A"), ("t", "A "), ("u", "a")]


def test_word_count_lines(spark, tmp_path):
    df = spark.createDataFrame([("", 80), ("banner", 1)], "word string, n bigint")
    path = str(tmp_path / "counts")
    writers.write_tuple_text(df, path, "word", "n")
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["(,80)", "(banner,1)"]


def test_dump_file_reader(spark, tmp_path):
    text = "<mediawiki>\n<page>\nlost\n  <page>\n    <title>A</title>\n<revision><text>one\n two</text></revision>\n</page>\n</page>\n<page>\ncut"
    (tmp_path / "dump.xml").write_text(text)
    with gzip.open(tmp_path / "dump2.xml.gz", "wt") as fh:
        fh.write(text.replace("A", "B"))
    got = sorted(r.xml for r in readers.read_dump_pages(spark, str(tmp_path)).collect())
    assert got == [
        "<page><title>A</title><revision><text>onetwo</text></revision></page>",
        "<page><title>B</title><revision><text>onetwo</text></revision></page>",
    ]


def test_link_and_rank_jobs_save_what_they_return(spark, tmp_path):
    articles = spark.createDataFrame(
        [("A", "[[B]] [[B]] [[C]]"), ("B", "[[A]]"), ("C", "none"), ("D", "[[A]] [[C]]")], "title string, text string")
    graph = graph_jobs.run_link_graph(spark, articles, f"{tmp_path}/links")
    degrees = {"A": 3, "B": 1, "C": 0, "D": 2}
    saved = readers.read_adjacency(spark, f"{tmp_path}/links/adjacency").collect()
    assert {r.title: sorted(r.links) for r in saved} == {r.title: sorted(r.links) for r in graph.collect()}
    assert {r.title: len(r.links) for r in saved} == degrees
    counts = sorted(r.value for r in spark.read.text(f"{tmp_path}/links/link_counts").collect())
    assert counts == [f"({t},{n})" for t, n in degrees.items()]

    persons = spark.createDataFrame([("C",), ("Z",)], "title string")
    ranks = {r.title: r["rank"] for r in graph_jobs.run_pagerank_job(spark, graph, persons, f"{tmp_path}/ranks").collect()}
    saved = [tuple(r) for r in readers.read_ranks(spark, f"{tmp_path}/ranks/pageranks").collect()]
    assert dict(saved) == ranks and len(saved) == len(ranks)
    lines = [r.value for r in spark.read.text(f"{tmp_path}/ranks/personranks").collect()]
    assert [(t, float(x)) for t, x in (line.split("\t") for line in lines)] == [("C", ranks["C"])]
