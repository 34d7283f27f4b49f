"""Query validation, term counts, cosine, blending and top ten."""

from __future__ import annotations

import brute
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from lexigraph.operators import ranking
from lexigraph.operators import search as ops
from lexigraph.plans import graph_jobs, search_jobs

ARTICLES = [
    ("A", "Football colleague football."),
    ("B", "A colleague, football_club"),
    ("E", "FOOTBALL!"),
    ("C", "nothing"),
    ("D", "football"),
]
RANKS = [("A", 3.0), ("B", 5.0), ("E", 2.0), ("C", 4.0), ("X", 1.0)]


@pytest.fixture(scope="module")
def fixture(spark):
    arts = spark.createDataFrame(ARTICLES, "title string, text string")
    ranks = spark.createDataFrame(RANKS, "title string, rank double")
    queries = spark.createDataFrame([(1, "colleague football", "1.0,1.8")], "query_id bigint, query string, weights string")
    return arts, ranks, ops.valid_queries(ops.validate_queries(queries))


def test_term_counts_and_cosines(spark, fixture):
    arts, _, valid = fixture
    tf = {r.title: r.tf for r in ops.query_term_counts(arts, valid).collect()}
    assert tf == {"A": [1, 2], "B": [1, 0], "E": [0, 1], "C": [0, 0], "D": [0, 1]}
    cos = {r.title: round(r.cosine, 6) for r in ops.cosine_scores(arts, valid).collect()}
    assert cos == {"A": 0.999056, "B": 0.485643, "E": 0.874157, "D": 0.874157}


def test_repeated_and_empty_records_keep_their_counts(spark, fixture):
    rows = [("A", "football FOOTBALL colleague footballs"), ("A", "Football"), ("B", None), ("C", ""), (None, "football"), ("D", "colleague")]
    arts = spark.createDataFrame(rows + rows[:2] * 3, "title string, text string").repartition(4)
    got = sorted((str(r.title), r.term, r.n) for r in ops.term_counts(arts, fixture[2]).collect())
    assert got == [("A", "colleague", 1), ("A", "football", 1), ("A", "football", 2), ("D", "colleague", 1), ("None", "football", 1)]
    tf = sorted((str(r.title), r.tf) for r in ops.query_term_counts(arts, fixture[2]).collect())
    assert [x for x in tf if x[0] in "ABCD"] == [("A", [0, 1]), ("A", [1, 2]), ("B", [0, 0]), ("C", [0, 0]), ("D", [1, 0])]


def test_blend_and_top_k(spark, fixture):
    arts, ranks, valid = fixture
    norm = {r.title: r.norm_rank for r in ranking.normalize_ranks(ranks).collect()}
    assert norm == {"A": 0.5, "B": 1.0, "E": 0.25, "C": 0.75, "X": 0.0}
    scores = ops.blend_scores(ops.cosine_scores(arts, valid), ranking.normalize_ranks(ranks))
    hits = [(r.position, r.title, round(r.score, 6)) for r in ops.search_top_k(scores).orderBy("position").collect()]
    assert hits == [(1, "A", 0.799434), (2, "B", 0.691386), (3, "E", 0.624494)]


def test_validation_rules(spark):
    rows = [
        (1, "  Zepago   HECAFE ", "1.9, 1.3"),
        (2, "hovoli HOVOLI", "1.0,1.0"),
        (3, "logeri zahi", "1.0"),
        (4, "gapi casi", None),
        (5, None, "1.0"),
        (6, "pore mateki", "x,1.0"),
        (7, "", "1.0"),
        (8, "a_b café", "1.0,2.0"),
        (9, "one", "NaN"),
        (10, "one", "1e400"),
    ]
    df = spark.createDataFrame(rows, "query_id bigint, query string, weights string")
    got = {r.query_id: (r.valid, r.terms, r.weights) for r in ops.validate_queries(df).collect()}
    for qid, q, w in rows:
        assert got[qid] == brute.validate(q, w), qid
    assert got[1] == (True, ["Zepago", "HECAFE"], [1.9, 1.3])
    assert [q for q, (ok, _, _) in got.items() if ok] == [1, 8]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_search_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/page_lines.parquet").collect()]
    arts = brute.articles(rows)
    qrows = spark.read.parquet(f"{folder}/search_queries.parquet").collect()
    checked = [(r.query_id, *brute.validate(r.query, r.weights)) for r in qrows]
    got = {r.query_id: (r.valid, r.terms, r.weights) for r in search_jobs.validate_search_queries(spark, folder).collect()}
    assert got == {q: (ok, t, w) for q, ok, t, w in checked}
    valid = [(q, t, w) for q, ok, t, w in checked if ok]
    cos = brute.cosines(arts, valid)
    spark_cos = {(r.query_id, r.title): r.cosine for r in search_jobs.cosine_scores(spark, folder).collect()}
    assert spark_cos.keys() == cos.keys()
    assert all(abs(spark_cos[k] - v) < 1e-9 for k, v in cos.items())
    rank_rows = [(r.title, r.rank) for r in search_jobs.given_ranks(spark, folder).collect()]
    want = brute.top10(cos, brute.normalize(rank_rows))
    hits = [(r.query_id, r.position, r.title, r.score) for r in search_jobs.search_engine_job(spark, folder).collect()]
    assert sorted((q, p, t) for q, p, t, _ in hits) == sorted((q, p, t) for q, p, t, _ in want)


def test_term_counts_cover_every_pair(spark):
    folder = data_dir("sf0.001")
    n_docs = search_jobs.articles_of(spark, folder).select("title", F.sha2("text", 256)).distinct().count()
    n_valid = search_jobs.validate_search_queries(spark, folder).where("valid").count()
    assert search_jobs.query_term_counts(spark, folder).count() == n_docs * n_valid


def test_flagship_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/page_lines.parquet").collect()]
    arts = brute.articles(rows)
    ranks = brute.pagerank(brute.graph(arts), 21)
    got_ranks = {r.title: r.rank for r in ranking.pagerank(spark, graph_jobs.page_graph(spark, folder)).collect()}
    assert got_ranks.keys() == ranks.keys()
    assert all(abs(got_ranks[t] - v) < 1e-9 for t, v in ranks.items())
    qrows = spark.read.parquet(f"{folder}/search_queries.parquet").collect()
    valid = [(r.query_id, t, w) for r in qrows for ok, t, w in [brute.validate(r.query, r.weights)] if ok]
    want = brute.top10(brute.cosines(arts, valid), brute.normalize(list(ranks.items())))
    got = [(r.query_id, r.position, r.title) for r in search_jobs.flagship_search(spark, folder).collect()]
    assert sorted(got) == sorted((q, p, t) for q, p, t, _ in want)


def test_query_coverage(spark):
    folder = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/page_lines.parquet").collect()]
    docs = {(t, x) for _, t, x in brute.articles(rows)}
    qrows = spark.read.parquet(f"{folder}/search_queries.parquet").collect()
    want = {}
    for r in qrows:
        ok, terms, _ = brute.validate(r.query, r.weights)
        if not ok:
            continue
        low = [brute.ascii_lower(t) for t in terms]
        any_n = all_n = 0
        for _, text in docs:
            toks = {brute.ascii_lower(w) for w in brute.TOKEN.findall(text)}
            hit = [t in toks for t in low]
            any_n += any(hit)
            all_n += all(hit)
        want[r.query_id] = (any_n, all_n)
    got = {r.query_id: (r.n_any, r.n_all) for r in search_jobs.search_query_coverage(spark, folder).collect()}
    assert got == want
