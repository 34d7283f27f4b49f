"""Streaming jobs run to completion over the tables, each with fresh folders.

Each job reads its table as a file stream, processes everything available
in micro-batches (``availableNow``), and returns the table the stream built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigraph.session import run_folder
from lexigraph.streaming import jobs as S


def streaming_article_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles appended by a stream over the page records."""
    run = run_folder(spark, "stream-articles")
    src = S.table_stream(spark, tables_dir, "page_lines", S.PAGE_LINES_SCHEMA)
    S.stream_articles(src, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def streaming_dump_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page records cut from a stream of dump lines, each once its end has arrived."""
    run = run_folder(spark, "stream-dump")
    src = S.table_stream(spark, tables_dir, "dump_lines", S.DUMP_LINES_SCHEMA)
    S.stream_dump_records(src, f"{run}/out", f"{run}/checkpoint")
    return S.dump_records(spark, f"{run}/out")


def streaming_pattern_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running pattern totals kept by a stream over the text lines."""
    run = run_folder(spark, "stream-patterns")
    src = S.table_stream(spark, tables_dir, "text_lines", S.TEXT_LINES_SCHEMA)
    S.stream_pattern_counts(src, f"{run}/out", f"{run}/checkpoint")
    return S.current_pattern_counts(spark, f"{run}/out")


def streaming_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts kept by a stream over the text lines."""
    run = run_folder(spark, "stream-words")
    src = S.table_stream(spark, tables_dir, "text_lines", S.TEXT_LINES_SCHEMA)
    S.stream_word_frequencies(src, f"{run}/out", f"{run}/checkpoint")
    return S.current_word_frequencies(spark, f"{run}/out")
