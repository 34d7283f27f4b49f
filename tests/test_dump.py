"""Cutting dump lines into page records, inside tasks and across them."""

from __future__ import annotations

from collections import Counter

import brute
import pytest
from conftest import assert_matches_sql, bag, data_dir, duck

from lexigraph.operators import dump as ops
from lexigraph.operators.pages import parse_pages
from lexigraph.plans import dump_jobs
from lexigraph.sources.readers import read_dump_pages

DUMP = [
    "<mediawiki>", "<page>", "lost", "  <page>", "    <title>A</title>",
    "<revision><text>one", " two</text></revision>", "</page>", "</page>", "<page>", "cut",
]


@pytest.fixture(scope="module")
def dump(spark):
    return spark.createDataFrame(
        [("d.xml", i + 1, line) for i, line in enumerate(DUMP)], "path string, line_no bigint, line string"
    )


@pytest.mark.parametrize("chunks", [1, 2, 3, 5, 11])
def test_hand_dump(spark, dump, chunks):
    recs = [r.xml for r in ops.dump_page_records(dump, chunks).collect()]
    assert recs == ["<page><title>A</title><revision><text>onetwo</text></revision></page>"]
    parsed = parse_pages(ops.dump_page_records(dump, chunks)).first()
    assert (parsed.title, parsed.text) == ("A", "onetwo")
    assert ops.count_dump_pages(dump).first().n_pages == 3


def test_tags_split_across_lines_and_tasks(spark):
    lines = ["x<pa", "ge>a</pa", "ge><page>b</page>", "<page>c", "", "</page>"]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "path string, line_no bigint, line string")
    for chunks in (1, 2, 3, 6):
        got = sorted(r.xml for r in ops.dump_page_records(df, chunks).collect())
        assert got == ["<page>a</page>", "<page>b</page>", "<page>c</page>"], chunks


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("chunks", [4, 37])
def test_records_match_duckdb_sql(spark, scale, chunks):
    con = duck(data_dir(scale))
    lines = spark.read.parquet(f"{data_dir(scale)}/dump_lines.parquet")
    want = bag(con.execute(ops.DUMP_TO_PAGE_RECORDS_SQL).fetchall())
    assert bag(ops.dump_page_records(lines, chunks).collect()) == want


@pytest.mark.parametrize("least", [8, 13, 24])
def test_records_do_not_depend_on_partition_sizes(spark, least):
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(least),
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    con = duck(data_dir("sf0.1"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = bag(dump_jobs.write_page_lines_roundtrip(spark, data_dir("sf0.1")).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    assert got == bag(con.execute(ops.WRITE_PAGE_LINES_ROUNDTRIP_SQL).fetchall())


def test_one_file_in_many_chunks(spark, monkeypatch):
    """One file over many tasks is stitched in runs that hold a few pieces each."""
    lines = [t for i in range(300) for t in ("<page>", f"<title>{i}</title>", "x" * (i % 7), "</pa", "ge>")]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "path string, line_no bigint, line string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        scanned = ops.scan_dump_chunks(df, 40).toPandas()
        records = ops.dump_page_records(df, 40).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(r.xml for r in records) == sorted(f"<page><title>{i}</title>{'x' * (i % 7)}</page>" for i in range(300))
    pieces = scanned[scanned["kind"] == "piece"]
    assert pieces["wall"].sum() > 30 and pieces["text"].str.len().max() < 60


def test_dump_jobs_match_duckdb_sql(spark, duck_small):
    folder = data_dir("sf0.01")
    assert_matches_sql(dump_jobs.count_dump_pages(spark, folder), duck_small, ops.COUNT_DUMP_PAGES_SQL)
    assert_matches_sql(dump_jobs.dump_to_page_records(spark, folder), duck_small, ops.DUMP_TO_PAGE_RECORDS_SQL)
    assert_matches_sql(
        dump_jobs.write_page_lines_roundtrip(spark, folder), duck_small, ops.WRITE_PAGE_LINES_ROUNDTRIP_SQL
    )


def test_dump_to_ranked_search(spark):
    folder = data_dir("sf0.01")
    hits = dump_jobs.dump_to_ranked_search(spark, folder).collect()
    articles = brute.articles(duck(folder).execute(ops.DUMP_TO_PAGE_RECORDS_SQL).fetchall())
    queries = spark.read.parquet(f"{folder}/search_queries.parquet").collect()
    valid = [(r.query_id, t, w) for r in queries for ok, t, w in [brute.validate(r.query, r.weights)] if ok]
    ranks = brute.normalize(list(brute.pagerank(brute.graph(articles), 21).items()))
    want = brute.top10(brute.cosines(articles, valid), ranks)
    assert hits and sorted((r.query_id, r.position, r.title) for r in hits) == sorted((q, p, t) for q, p, t, _ in want)
    scores = {(q, p): s for q, p, _, s in want}
    assert all(abs(r.score - scores[r.query_id, r.position]) < 1e-9 for r in hits)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_file_reader_matches_table_cutter(spark, tmp_path, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/dump_lines.parquet")
    files = {}
    for r in lines.orderBy("path", "line_no").collect():
        files.setdefault(r.path, []).append(r.line)
    for i, (path, rows) in enumerate(sorted(files.items())):
        (tmp_path / f"dump{i}.xml").write_text("\n".join(rows) + "\n")
    got = Counter(r.xml for r in read_dump_pages(spark, str(tmp_path)).collect())
    want = Counter(r.xml for r in ops.dump_page_records(lines).collect())
    assert got == want
