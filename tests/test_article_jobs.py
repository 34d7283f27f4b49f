"""Phrase search, link triangles and the calendar of articles against plain Python."""

from __future__ import annotations

import datetime
import random
import re
from collections import Counter
from itertools import combinations

import brute
import pytest
from conftest import bag, data_dir

from lexigraph.operators.links import link_triangles
from lexigraph.operators.patterns import days_mentioned
from lexigraph.operators.search import phrase_hits
from lexigraph.plans import search_jobs
from lexigraph.session import run_folder

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "June", "July", "Aug", "Sept", "Oct", "Nov", "Dec"]
DATE = re.compile("(" + "|".join(MONTHS) + r")(?:[a-z]+)? ([0-9]{1,2})[^0-9]( [0-9]{4})?")


def texts(spark, folder) -> set[tuple[str, str]]:
    rows = spark.read.parquet(f"{folder}/page_lines.parquet").select("path", "xml").collect()
    return {(t, x) for _, t, x in brute.articles([tuple(r) for r in rows])}


def phrases(records, queries) -> Counter:
    hits = Counter()
    for title, text in records:
        words = brute.TOKEN.findall(brute.ascii_lower(text))
        for number, query in queries:
            terms = brute.TOKEN.findall(brute.ascii_lower(query or ""))
            n = sum(words[i:i + len(terms)] == terms for i in range(len(words) - len(terms) + 1)) if terms else 0
            if n:
                hits[number, title] += n
    return hits


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_phrases_of_pages(spark, scale):
    folder = data_dir(scale)
    queries = [(r.query_id, r.query) for r in spark.read.parquet(f"{folder}/search_queries.parquet").collect()]
    want = phrases(texts(spark, folder), queries)
    assert bag(search_jobs.phrase_search_job(spark, folder).collect()) == bag((q, t, n) for (q, t), n in want.items())


def test_phrases_that_overlap(spark):
    records = [("a", "x X x, x y"), ("a", "x X x, x y"), ("a", "x\ny"), ("b", "y x"), ("c", ""), ("d", "café x [[y]] x y")]
    queries = [(1, "x x"), (2, "X"), (3, "x y x"), (4, None), (5, " - "), (6, "x x x"), (7, "caf x"), (8, "y x y")]
    got = phrase_hits(spark.createDataFrame(records, "title string, text string"),
                      spark.createDataFrame(queries, "query_id long, query string"))
    want = phrases(set(records), queries)
    assert want[1, "a"] == 3 and want[7, "d"] == 1
    assert bag(got.collect()) == bag((q, t, n) for (q, t), n in want.items())


def triangles(graph) -> Counter:
    near = {t: set() for t in graph}
    for title, links in graph.items():
        for other in set(links) & graph.keys() - {title}:
            near[title].add(other)
            near[other].add(title)
    rows = []
    for title, others in near.items():
        n, pairs = sum(b in near[a] for a, b in combinations(others, 2)), len(others) * (len(others) - 1) // 2
        rows.append((title, len(others), n, n / pairs if pairs else 0.0))
    return bag(rows)


def test_triangles_around_a_hub(spark):
    rng = random.Random(3)
    names = [f"n{i}" for i in range(60)]
    graph = {n: ["hub", n, "nowhere", *rng.choices(names, k=4)] for n in names} | {"hub": names[:5], "alone": []}
    table = spark.createDataFrame(list(graph.items()), "title string, links array<string>")
    assert bag(link_triangles(table, run_folder(spark, "triangle-test")).collect()) == triangles(graph)


def calendar(records) -> Counter:
    days = Counter()
    for title, text in records:
        for month, day, year in DATE.findall(text):
            try:
                days[datetime.date(int(year or 0), MONTHS.index(month) + 1, int(day)), title] += 1
            except ValueError:
                continue
    return bag((d, t, n) for (d, t), n in days.items())


def test_days_that_do_not_exist(spark):
    text = ("June 31, 2014 Feb 29, 2012 February 29, 1900 Feb 29, 0004 Mayor 5, 1990 Sept 9\n 1999 Dec 0, 1999 "
            "Jan 1, 0000 Oct 5, Oct 5. 1582 October 5, 1582 May 123, 2000 Aug 12 , 1950")
    records = [("a", text), ("a", text), ("b", "no date"), ("a", "Feb 29, 2012")]
    got = bag(days_mentioned(spark.createDataFrame(records, "title string, text string")).collect())
    assert got == calendar(set(records))
    assert got[(datetime.date(2012, 2, 29), "a", 2)] == 1 and got[(datetime.date(1582, 10, 5), "a", 2)] == 1
