"""Property checks: word, pattern and link rules against Python's ``re`` on random text."""

from __future__ import annotations

import re
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexigraph.functions import patterns as P
from lexigraph.operators import patterns, text
from lexigraph.operators.links import extract_links
from lexigraph.operators.order import global_position, score_order
from lexigraph.sources import readers, writers

# Pieces chosen to hit the rules' edges: month names and near misses, digits,
# quotes, separators, and letters whose full Unicode lower-casing is ASCII.
PIECES = [
    "June", "Jun", "July", "Sept", "Sep", "May", "Mayor", "Oct", "Dec", " ", "  ", "\t", "\r",
    ",", ".", "?", '"', "'", "_", "-", "1", "16", "2014", "123456789", "a", "B", "café",
    "İ", "K", "\U0001F600", "é", "x y",
]

line = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
batch = st.lists(line, min_size=1, max_size=40)


def words(s: str) -> list[str]:
    scrubbed = re.sub(r"[^A-Za-z0-9 ]", " ", s).lower()
    if scrubbed == "":
        return [""]
    found = re.findall(r"[^ ]+", scrubbed)
    return ([""] + found) if scrubbed.startswith(" ") and found else found


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch)
def test_word_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no bigint, line string")
    got = {}
    for r in text.tokenize(df, keep=("line_no",)).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, s in enumerate(lines):
        assert [w for _, w in sorted(got.get(i, []))] == words(s), repr(s)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch)
def test_pattern_rules(spark, lines):
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "path string, line_no bigint, line string")
    for fn, pattern in (
        (patterns.extract_quotations, P.QUOTE),
        (patterns.extract_years, P.YEAR),
        (patterns.extract_dates, P.DATE),
        (patterns.extract_date_ranges, P.DATE_RANGE),
    ):
        got = {}
        for r in fn(df).collect():
            got.setdefault(r.line_no, []).append((r.pos, r.mention))
        for i, s in enumerate(lines):
            want = [m.group(0) for m in re.finditer(pattern, s)]
            assert [m for _, m in sorted(got.get(i, []))] == want, (pattern, repr(s))


LINK_PIECES = ["[[", "]]", "[", "]", "|", "#", ",", ":", "A", "b c", " ", "File:", "Category:", "\n", "ö"]
markup = st.lists(st.sampled_from(LINK_PIECES), max_size=14).map("".join)


def targets(s: str) -> list[str]:
    return [t for span in re.findall(P.LINK_SPAN, s) for t in re.findall(P.LINK_TARGET, span.replace("]]", ""))]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(markup, min_size=1, max_size=40))
def test_link_rule(spark, texts):
    df = spark.createDataFrame([(str(i), s) for i, s in enumerate(texts)], "title string, text string")
    got = {}
    for r in extract_links(df).collect():
        got.setdefault(int(r.title), []).append((r.pos, r.target))
    for i, s in enumerate(texts):
        assert [t for _, t in sorted(got.get(i, []))] == targets(s), repr(s)


NAME_PIECES = ["A", "b", " ", ",", "(", ")", "[[", "]]", "[", "]", "ö", "&", "|"]
name = st.lists(st.sampled_from(NAME_PIECES), max_size=8).map("".join)
title = name.filter(lambda t: ",[[" not in t)
rows = st.lists(st.tuples(title, st.lists(name, max_size=5)), min_size=1, max_size=20, unique_by=lambda r: r[0])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_adjacency_round_trip(spark, graph_rows):
    folder = tempfile.mkdtemp(prefix="adjacency-")
    df = spark.createDataFrame(graph_rows, "title string, links array<string>")
    writers.write_adjacency(df, f"{folder}/out")
    got = sorted((r.title, r.links) for r in readers.read_adjacency(spark, f"{folder}/out").collect())
    assert got == sorted(graph_rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(title, st.floats(allow_nan=False, allow_infinity=False)), min_size=1, max_size=30))
def test_rank_lines_round_trip_bit_identical(spark, ranks):
    folder = tempfile.mkdtemp(prefix="ranks-")
    df = spark.createDataFrame(ranks, "title string, rank double")
    writers.write_tsv(df, f"{folder}/out", writers.rank_line(), "gzip")
    got = sorted((r.title, r.rank) for r in readers.read_ranks(spark, f"{folder}/out").collect())
    assert got == sorted((t, float(r)) for t, r in ranks)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(name, st.sampled_from([0.1, 0.5, 1.0, 2.0, 1.0000000001])), min_size=1, max_size=60))
def test_global_positions_are_dense_and_ordered(spark, rows):
    df = spark.createDataFrame(rows, "title string, rank double").repartition(5)
    got = sorted((r.position, r.title, r.rank) for r in global_position(spark, df, score_order("rank", "title")).collect())
    want = sorted(rows, key=lambda r: (-round(r[1], 9), r[0].encode("utf-8")))
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    # Rows equal in title and rounded rank may come in either order.
    assert [(t, round(r, 9)) for _, t, r in got] == [(t, round(r, 9)) for t, r in want]
