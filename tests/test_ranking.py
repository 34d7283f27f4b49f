"""PageRank and topic PageRank on the hand graph and against DuckDB SQL."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql, data_dir
from pyspark.sql import functions as F

from lexigraph.operators import ranking
from lexigraph.plans import graph_jobs

# A to F with X not an article; F has no links.
HAND = [("A", ["B", "B", "C"]), ("B", ["C", "X"]), ("C", ["A", "F"]), ("D", ["E"]), ("E", ["A"]), ("F", [])]

EXPECTED = {
    1: {"A": 1.425, "B": 0.716667, "C": 0.858333, "E": 1.0, "F": 0.575, "X": 0.575},
    2: {"A": 1.364792, "B": 0.9575, "C": 0.858333, "F": 0.514792, "X": 0.454583},
    20: {"A": 0.309891, "B": 0.325612, "C": 0.376197, "F": 0.309891, "X": 0.288391},
    21: {"A": 0.309884, "B": 0.325605, "C": 0.376188, "F": 0.309884, "X": 0.288385},
}
TOPIC = {
    1: {"A": 1.425, "B": 0.566667, "C": 0.708333, "E": 0.85, "F": 0.425, "X": 0.425},
    11: {"A": 0.19623, "B": 0.113039, "C": 0.105478, "F": 0.04623, "X": 0.048959},
}


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(HAND, "title string, links array<string>").withColumn(
        "out_degree", F.size("links").cast("bigint")
    )


def as_dict(df):
    return {r.title: round(r.rank, 6) for r in df.collect()}


@pytest.mark.parametrize("rounds", sorted(EXPECTED))
def test_hand_graph(spark, hand, rounds):
    assert as_dict(ranking.pagerank(spark, hand, rounds=rounds)) == EXPECTED[rounds]


@pytest.mark.parametrize("rounds", sorted(TOPIC))
def test_hand_graph_topic(spark, hand, rounds):
    topics = spark.createDataFrame([("A",), ("D",)], "title string")
    assert as_dict(ranking.topic_pagerank(spark, hand, topics, rounds=rounds)) == TOPIC[rounds]


def test_topic_with_every_node_equals_plain(spark, hand):
    every = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("E",), ("F",), ("X",)], "title string")
    assert as_dict(ranking.topic_pagerank(spark, hand, every, rounds=6)) == as_dict(
        ranking.pagerank(spark, hand, rounds=6)
    )


def test_topics_in_several_loops(spark, hand, monkeypatch):
    monkeypatch.setattr(ranking, "TOPICS_TOGETHER", 2)
    sets = {"p": ["A", "D"], "q": ["A"], "r": ["nowhere"]}
    topics = spark.createDataFrame([(p, t) for p, titles in sets.items() for t in titles], "path string, title string")
    got = ranking.topic_pageranks(spark, hand, topics, rounds=3).collect()
    for path in sets:
        alone = ranking.topic_pagerank(spark, hand, topics.where(F.col("path") == path), rounds=3)
        assert {r.title: round(r.rank, 6) for r in got if r.path == path} == as_dict(alone)


def test_restart_resumes_from_saved_round(spark, hand, tmp_path):
    state = str(tmp_path / "state")
    partial = ranking.pagerank(spark, hand, state_dir=state, save_every=1, stop_after=7)
    assert partial.count() > 0
    resumed = ranking.pagerank(spark, hand, state_dir=state, save_every=1)
    assert as_dict(resumed) == EXPECTED[21]


@pytest.mark.parametrize(
    "fn,sql",
    [
        (graph_jobs.parse_adjacency_lines, graph_jobs.PARSE_ADJACENCY_LINES_SQL),
        (graph_jobs.pagerank, graph_jobs.PAGERANK_SQL),
        (graph_jobs.sorted_ranks, graph_jobs.SORTED_RANKS_SQL),
        (graph_jobs.top_ranked_titles, graph_jobs.TOP_RANKED_TITLES_SQL),
        (graph_jobs.top_linked_targets, graph_jobs.TOP_LINKED_TARGETS_SQL),
        (graph_jobs.parse_rank_lines, graph_jobs.PARSE_RANK_LINES_SQL),
        (graph_jobs.normalize_ranks, graph_jobs.NORMALIZE_RANKS_SQL),
        (graph_jobs.rank_contributions, graph_jobs.RANK_CONTRIBUTIONS_SQL),
        (graph_jobs.load_topic_sets, graph_jobs.LOAD_TOPIC_SETS_SQL),
        (graph_jobs.topic_pagerank_job, graph_jobs.TOPIC_PAGERANK_JOB_SQL),
        (graph_jobs.topic_pagerank_per_topic, graph_jobs.TOPIC_PAGERANK_PER_TOPIC_SQL),
        (graph_jobs.pagerank_restart, graph_jobs.PAGERANK_SQL),
        (graph_jobs.write_rank_tsv_roundtrip, graph_jobs.PAGERANK_SQL),
    ],
)
def test_rank_jobs_match_duckdb_sql(spark, duck_small, fn, sql):
    assert_matches_sql(fn(spark, data_dir("sf0.01")), duck_small, sql)


def test_rank_text_round_trip_is_bit_identical(spark):
    folder = data_dir("sf0.001")
    want = {(r.title, r.rank) for r in graph_jobs.pagerank(spark, folder).collect()}
    got = {(r.title, r.rank) for r in graph_jobs.write_rank_tsv_roundtrip(spark, folder).collect()}
    assert got == want


def test_person_ranks_are_global_ranks(spark):
    folder = data_dir("sf0.01")
    ranks = {r.title: r.rank for r in graph_jobs.pagerank(spark, folder).collect()}
    persons = {r.title for r in graph_jobs.person_titles(spark, folder).collect()}
    got = {(r.title, r.rank) for r in graph_jobs.person_ranks(spark, folder).collect()}
    assert got == {(t, ranks[t]) for t in persons if t in ranks}


def test_rank_changes_per_round(spark, hand, tmp_path):
    import brute

    state = str(tmp_path / "state")
    ranking.pagerank(spark, hand, rounds=5, state_dir=state, save_every=1)
    got = sorted(tuple(r) for r in ranking.rank_changes(spark, state, hand.select("title")).collect())
    g = {r.title: r.links for r in hand.collect()}
    prev = {t: 1.0 for t in g}
    want = []
    for k in range(1, 6):
        cur = brute.pagerank(g, k)
        keys = set(prev) | set(cur)
        want.append((k, max(abs(cur.get(t, 0.0) - prev.get(t, 0.0)) for t in keys), len(cur)))
        prev = cur
    assert [(k, round(m, 9), n) for k, m, n in got] == [(k, round(m, 9), n) for k, m, n in want]
