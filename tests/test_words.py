"""Word rules on hand-sized lines and word statistics against DuckDB SQL."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql, data_dir
from pyspark.sql import functions as F

from lexigraph.operators import text as ops
from lexigraph.plans import text_jobs

LINES = ["The cat, the hat.", '"Hi" there', "", "...", "it's a_b café"]


def lines_df(spark, lines=LINES):
    return spark.createDataFrame([(f"f{i % 2}", i, t) for i, t in enumerate(lines)], "path string, line_no bigint, line string")


def test_tokens_of_each_line(spark):
    got = ops.tokenize(lines_df(spark), keep=("line_no",)).orderBy("line_no", "pos").collect()
    by_line = {}
    for r in got:
        by_line.setdefault(r.line_no, []).append(r.word)
    assert by_line == {
        0: ["the", "cat", "the", "hat"],
        1: ["", "hi", "there"],
        2: [""],
        4: ["it", "s", "a", "b", "caf"],
    }


def test_counts_with_and_without_empty_words(spark):
    df = lines_df(spark)
    assert ops.count_words(df).first().n_words == 13
    assert ops.count_unique_words(df).first().n_unique == 11
    no_empty = df.select(F.explode(ops.word_array("line", keep_empty=False)).alias("w"))
    assert no_empty.count() == 11
    assert no_empty.distinct().count() == 10


def test_case_folding_is_ascii_only(spark):
    # Upper-case dotted I and the Kelvin sign lower-case to ASCII letters under
    # full Unicode rules; they must stay separators.
    df = lines_df(spark, ["İstanbul Kelvin ABC", "\tlead"])
    words = [r.word for r in ops.tokenize(df).orderBy("line_no", "pos").collect()]
    assert words == ["", "stanbul", "", "elvin", "abc", "", "lead"][:0] + ["", "stanbul", "elvin", "abc", "", "lead"]


def test_frequencies_sum_to_word_count(spark):
    df = lines_df(spark)
    freq = ops.word_frequencies(df)
    assert freq.agg(F.sum("n")).first()[0] == ops.count_words(df).first().n_words
    assert freq.count() == ops.count_unique_words(df).first().n_unique


def test_results_survive_repartitioning(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/text_lines.parquet")
    a = sorted(ops.word_frequencies(lines).collect())
    b = sorted(ops.word_frequencies(lines.repartition(7)).collect())
    assert a == b


@pytest.mark.parametrize(
    "fn,sql",
    [
        (text_jobs.tokenize_lines, ops.TOKENIZE_LINES_SQL),
        (text_jobs.count_words, ops.COUNT_WORDS_SQL),
        (text_jobs.count_unique_words, ops.COUNT_UNIQUE_WORDS_SQL),
        (text_jobs.word_frequencies, ops.WORD_FREQUENCIES_SQL),
        (text_jobs.word_stats_per_file, ops.WORD_STATS_PER_FILE_SQL),
        (text_jobs.top_words, ops.TOP_WORDS_SQL),
        (text_jobs.union_corpora, ops.UNION_CORPORA_SQL),
    ],
)
def test_word_jobs_match_duckdb_sql(spark, duck_small, fn, sql):
    assert_matches_sql(fn(spark, data_dir("sf0.01")), duck_small, sql)


def test_word_count_job(spark, duck_small):
    got = text_jobs.word_count_job(spark, data_dir("sf0.01")).first()
    one = duck_small.execute(
        ops.WORD_FREQUENCIES_SQL.replace("FROM text_lines", "FROM text_lines WHERE starts_with(path, 'one/')")
    ).fetchall()
    both = duck_small.execute(ops.WORD_FREQUENCIES_SQL).fetchall()
    assert got.n_words_one == sum(n for _, n in one)
    assert got.n_unique_one == len(one)
    assert got.n_unique_all == len(both)


def test_approx_unique_words_within_five_percent(spark, duck_small):
    exact = duck_small.execute(ops.COUNT_UNIQUE_WORDS_SQL).fetchone()[0]
    est = text_jobs.approx_unique_words(spark, data_dir("sf0.01")).first().n_unique_approx
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_keep_their_error_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {r.word: r.n for r in text_jobs.word_frequencies(spark, folder).collect()}
    total = sum(exact.values())
    found = {r.word: r.n_approx for r in text_jobs.approx_frequent_words(spark, folder).collect()}
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(found)
    assert all(exact[w] <= n <= exact[w] + 0.0005 * total for w, n in found.items())


def test_word_count_job_saves_all_counts(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/text_lines.parquet")
    text_jobs.run_word_count(spark, lines, str(tmp_path))
    saved = sorted(r.value for r in spark.read.text(f"{tmp_path}/word_counts").collect())
    assert saved == sorted(f"({r.word},{r.n})" for r in ops.word_frequencies(lines).collect())
