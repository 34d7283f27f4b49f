"""Table-backed page jobs over a ``page_lines`` table of one-line XML records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigraph.operators import pages as ops
from lexigraph.operators.text import word_frequencies
from lexigraph.session import load_table, run_folder
from lexigraph.sources.readers import parse_article_lines, read_lines
from lexigraph.sources.writers import flat_text, write_lines, write_tuple_text


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "page_lines")


def parsed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_pages(_pages(spark, tables_dir))


def articles_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows ``path``, ``title``, ``text`` of the page table."""
    return ops.filter_articles(parsed_pages(spark, tables_dir)).select("path", "title", "text")


def parse_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, concatenated revision text and corrupt flag of every record."""
    return parsed_pages(spark, tables_dir)


def filter_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that are real articles."""
    return articles_of(spark, tables_dir)


def select_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles of person articles."""
    return ops.select_persons(articles_of(spark, tables_dir))


def duplicate_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles held by more than one well-formed record."""
    return ops.duplicate_page_titles(parsed_pages(spark, tables_dir))


def page_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts by kind."""
    return ops.page_kind_counts(parsed_pages(spark, tables_dir))


def article_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over the ``title TAB text`` lines of all articles."""
    return word_frequencies(ops.article_lines(articles_of(spark, tables_dir)))


def article_tsv_line(title: str = "title", text: str = "text"):
    """``title TAB text`` with line breaks written as spaces."""
    return F.concat_ws("\t", flat_text(title), flat_text(text))


def run_quarantine(page_xml: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Save all records by whether they are malformed and return (good, bad).

    One pass writes both kinds to ``<out_dir>/records``, in the folders
    ``malformed=false`` (the rows unchanged, for the jobs that follow) and
    ``malformed=true`` (with a ``reason``, for repair).
    """
    ops.flag_bad_records(page_xml).write.partitionBy("malformed").mode("errorifexists").parquet(f"{out_dir}/records")
    saved = page_xml.sparkSession.read.parquet(f"{out_dir}/records")
    is_bad = F.col("malformed").cast("boolean")
    return saved.where(~is_bad).select(*page_xml.columns), saved.where(is_bad).drop("malformed")


def quarantine_bad_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records, kept as given with the reason they were set aside."""
    out = run_folder(spark, "quarantine")
    _, bad = run_quarantine(_pages(spark, tables_dir), out)
    return bad.select("path", "xml", "reason")


def read_article_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles written as ``title TAB text`` lines and read back."""
    out = run_folder(spark, "article-tsv")
    write_lines(articles_of(spark, tables_dir), article_tsv_line(), f"{out}/articles")
    return parse_article_lines(read_lines(spark, f"{out}/articles"))


WIKI_SCHEMA = T.StructType(
    [
        T.StructField("n_articles", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("n_unique", T.LongType()),
    ]
)


def run_wiki_articles(spark: SparkSession, page_xml: DataFrame, out_dir: str) -> DataFrame:
    """Parse records, save articles and their word frequencies, report the totals.

    Articles go to ``<out_dir>/articles`` as ``title TAB text`` lines and are
    counted while written.  Word frequencies are computed from the written
    lines, which cuts the lineage back to the XML, and go to
    ``<out_dir>/word_counts`` as ``(word,n)`` lines; their sum and number are
    observed during that write.
    """
    articles = ops.filter_articles(ops.parse_pages(page_xml))
    seen = Observation("articles")
    write_lines(
        articles.observe(seen, F.count(F.lit(1)).alias("n")),
        article_tsv_line(),
        f"{out_dir}/articles",
    )
    freq = word_frequencies(read_lines(spark, f"{out_dir}/articles"))
    words = Observation("article_words")
    write_tuple_text(
        freq.observe(
            words,
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_words"),
            F.count(F.lit(1)).alias("n_unique"),
        ),
        f"{out_dir}/word_counts",
        "word",
        "n",
    )
    row = (int(seen.get["n"]), int(words.get["n_words"]), int(words.get["n_unique"]))
    return spark.createDataFrame([row], WIKI_SCHEMA)


def wiki_article_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article selection and article word statistics of the page table."""
    return run_wiki_articles(spark, _pages(spark, tables_dir), run_folder(spark, "wiki-articles"))
