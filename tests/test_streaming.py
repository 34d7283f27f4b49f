"""Streams stopped and restarted between micro-batches give the batch results."""

from __future__ import annotations

import pytest
from conftest import bag, data_dir
from pyspark.sql import functions as F

from lexigraph.operators import dump as dump_ops
from lexigraph.operators import patterns, text
from lexigraph.plans import dump_jobs, page_jobs, pattern_jobs, stream_jobs, text_jobs
from lexigraph.streaming import jobs as S


def split_into_files(df, folder: str, n: int, order=None) -> list[str]:
    """Write ``df`` as ``n`` Parquet parts, one folder per part, in arrival order."""
    parts = []
    keyed = df.withColumn("_part", (F.col(order) % n) if order else (F.abs(F.hash(*df.columns)) % n))
    for i in range(n):
        path = f"{folder}/part{i:02d}"
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def feed(spark, parts, inbox):
    """Copy prepared parts into the watched folder (one file each)."""
    for p in parts:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(inbox)


def test_article_stream_with_restart(spark, tmp_path):
    pages = spark.read.parquet(f"{data_dir('odd')}/page_lines.parquet")
    parts = split_into_files(pages, str(tmp_path / "parts"), 4)
    inbox, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    feed(spark, parts[:2], inbox)
    S.stream_articles(S.read_stream(spark, inbox, S.PAGE_LINES_SCHEMA, max_files_per_trigger=1), out, ck)
    feed(spark, parts[2:], inbox)
    S.stream_articles(S.read_stream(spark, inbox, S.PAGE_LINES_SCHEMA, max_files_per_trigger=1), out, ck)
    want = page_jobs.filter_articles(spark, data_dir("odd"))
    assert bag(spark.read.parquet(out).collect()) == bag(want.collect())


@pytest.mark.parametrize("chunks", [None, 7])
def test_dump_stream_keeps_open_pages_across_batches(spark, tmp_path, chunks):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/dump_lines.parquet")
    # Lines arrive in line_no order: part i holds one band of line numbers.
    top = lines.agg(F.max("line_no")).first()[0] + 1
    banded = lines.withColumn("_band", (F.col("line_no") * 5 / top).cast("int"))
    inbox, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for band in range(5):
        banded.where(F.col("_band") == band).drop("_band").coalesce(1).write.mode("append").parquet(inbox)
        S.stream_dump_records(S.read_stream(spark, inbox, S.DUMP_LINES_SCHEMA), out, ck, n_chunks=chunks)
    want = dump_ops.dump_page_records(lines)
    assert bag(S.dump_records(spark, out).collect()) == bag(want.collect())


def test_dump_stream_joins_tags_and_skips_saved_batches(spark, tmp_path):
    inbox, out = str(tmp_path / "in"), str(tmp_path / "out")
    assert S.dump_records(spark, out).collect() == []
    batches = [["x<pa"], ["ge>a</pa", "ge> <page>b", "c"], ["d"], ["</page><page>e</page", ">f</page>"], ["<page>lost", "<page>g</page>"]]
    n = 0
    for i, texts in enumerate(batches):
        rows = [(p, n + k, t) for k, t in enumerate(texts) for p in ("one", "two") if p == "one" or i != 2]
        n += len(texts)
        spark.createDataFrame(rows, S.DUMP_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        S.stream_dump_records(S.read_stream(spark, inbox, S.DUMP_LINES_SCHEMA), out, str(tmp_path / "ck"), n_chunks=3)
    texts = {"one": ["a", "bcd", "e", "g"], "two": ["a", "bc", "e", "g"]}
    want = bag((p, f"<page>{t}</page>") for p, found in texts.items() for t in found)
    assert bag(S.dump_records(spark, out).collect()) == want
    # A lost checkpoint hands the first batch out again; what is saved under its number stays as it is.
    S.stream_dump_records(S.read_stream(spark, inbox, S.DUMP_LINES_SCHEMA), out, str(tmp_path / "new"))
    assert bag(S.dump_records(spark, out).collect()) == want


def test_a_large_file_is_cut_in_several_tasks(spark):
    rows = [("big", i, f"<page>{i}</page>" * 20) for i in range(400)]
    lines = spark.createDataFrame(rows, S.DUMP_LINES_SCHEMA)
    assert dump_ops.scan_dump_chunks(lines, 6).select("part").distinct().count() == 6


@pytest.mark.parametrize("name,batch", [
    ("streaming_article_filter", page_jobs.filter_articles),
    ("streaming_dump_ingest", dump_jobs.dump_to_page_records),
    ("streaming_pattern_counts", pattern_jobs.pattern_count_job),
    ("streaming_word_frequencies", text_jobs.word_frequencies),
])
def test_stream_jobs_equal_batch_jobs(spark, name, batch):
    folder = data_dir("odd")
    assert bag(getattr(stream_jobs, name)(spark, folder).collect()) == bag(batch(spark, folder).collect())


@pytest.mark.parametrize("kind", ["patterns", "words"])
def test_running_counts_with_restart(spark, tmp_path, kind):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/text_lines.parquet")
    parts = split_into_files(lines, str(tmp_path / "parts"), 3)
    inbox, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    run = S.stream_pattern_counts if kind == "patterns" else S.stream_word_frequencies
    for i in range(3):
        feed(spark, parts[i : i + 1], inbox)
        run(S.read_stream(spark, inbox, S.TEXT_LINES_SCHEMA), out, ck)
    if kind == "patterns":
        got = S.current_pattern_counts(spark, out)
        want = patterns.count_patterns(lines)
    else:
        got = S.current_word_frequencies(spark, out)
        want = text.word_frequencies(lines)
    assert bag(got.collect()) == bag(want.collect())


def test_counts_before_any_input(spark, tmp_path):
    assert tuple(S.current_pattern_counts(spark, str(tmp_path / "none")).first()) == (0, 0, 0)


def test_compaction_keeps_the_current_table(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/text_lines.parquet")
    parts = split_into_files(lines, str(tmp_path / "parts"), 3)
    inbox, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(2):
        feed(spark, parts[i : i + 1], inbox)
        S.stream_word_frequencies(S.read_stream(spark, inbox, S.TEXT_LINES_SCHEMA), out, ck)
    S.compact_deltas(spark, out, ["word"], S.WORD_COUNT_SCHEMA)
    feed(spark, parts[2:], inbox)
    S.stream_word_frequencies(S.read_stream(spark, inbox, S.TEXT_LINES_SCHEMA), out, ck)
    assert bag(S.current_word_frequencies(spark, out).collect()) == bag(text.word_frequencies(lines).collect())
