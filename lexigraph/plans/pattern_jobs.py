"""Table-backed pattern jobs over a ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigraph.operators import patterns as ops
from lexigraph.session import load_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "text_lines")


def extract_quotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quotation of every line."""
    return ops.extract_quotations(_lines(spark, tables_dir))


def extract_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every four-digit run of every line."""
    return ops.extract_years(_lines(spark, tables_dir))


def extract_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month-name date of every line."""
    return ops.extract_dates(_lines(spark, tables_dir))


def extract_date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month-name day range of every line."""
    return ops.extract_date_ranges(_lines(spark, tables_dir))


def pattern_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotation, year and date counts over every line of both corpora as one bag."""
    return ops.count_patterns(_lines(spark, tables_dir).select("line"))


def pattern_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotation, year and date counts of every file."""
    return ops.pattern_counts_per_file(_lines(spark, tables_dir))


def quotation_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct quotation."""
    return ops.quotation_frequencies(_lines(spark, tables_dir))


def year_mention_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct four-digit run."""
    return ops.year_mention_frequencies(_lines(spark, tables_dir))


def date_mentions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and range mentions per month name."""
    return ops.date_mentions_by_month(_lines(spark, tables_dir))
