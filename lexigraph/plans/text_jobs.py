"""Table-backed word-statistics jobs over a ``text_lines`` table.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame.  Jobs that save files write them under a fresh folder
in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigraph.operators import text as ops
from lexigraph.operators.frequent import approx_frequent_words as frequent_words
from lexigraph.session import load_table, run_folder
from lexigraph.sources.writers import write_tuple_text


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "text_lines")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of every line with its line key and 1-based position."""
    return ops.tokenize(_lines(spark, tables_dir), keep=("path", "line_no"))


def count_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total number of words, the empty word included."""
    return ops.count_words(_lines(spark, tables_dir))


def count_unique_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct lower-cased words."""
    return ops.count_unique_words(_lines(spark, tables_dir))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct word."""
    return ops.word_frequencies(_lines(spark, tables_dir))


def word_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line, word and distinct-word counts of every file."""
    return ops.word_stats_per_file(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words."""
    return ops.top_words(_lines(spark, tables_dir), 100)


def union_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus one and corpus two as one bag of lines."""
    lines = _lines(spark, tables_dir).select("path", "line_no", "line")
    return ops.union_corpora(ops.corpus(lines, "one/"), ops.corpus(lines, "two/"))


def approx_unique_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return ops.approx_unique_words(_lines(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least a thousandth of all words, counts within 0.0005 N."""
    return frequent_words(_lines(spark, tables_dir), support=0.001, eps=0.0005)


WORD_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("n_words_one", T.LongType()),
        T.StructField("n_unique_one", T.LongType()),
        T.StructField("n_unique_all", T.LongType()),
    ]
)


def run_word_count(
    spark: SparkSession, lines: DataFrame, out_dir: str, one: str = "one/", two: str = "two/"
) -> DataFrame:
    """Save word frequencies of two corpora and report corpus-one statistics.

    Frequencies go to ``<out_dir>/word_counts`` as ``(word,n)`` lines.  The
    three totals are observed while that file is written, so the corpora are
    tokenised and aggregated once.
    """
    counts = ops.corpus_word_counts(lines, one, two)
    obs = Observation("word_count_job")
    observed = counts.observe(
        obs,
        F.coalesce(F.sum("n_one"), F.lit(0)).cast("bigint").alias("n_words_one"),
        F.count_if(F.col("n_one") > 0).cast("bigint").alias("n_unique_one"),
        F.count(F.lit(1)).cast("bigint").alias("n_unique_all"),
    )
    write_tuple_text(observed, f"{out_dir}/word_counts", "word", "n")
    got = obs.get
    row = (int(got["n_words_one"]), int(got["n_unique_one"]), int(got["n_unique_all"]))
    return spark.createDataFrame([row], WORD_COUNT_SCHEMA)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count job over the two corpora of ``text_lines``."""
    return run_word_count(spark, _lines(spark, tables_dir), run_folder(spark, "word-count"))
