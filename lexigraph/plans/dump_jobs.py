"""Table-backed dump jobs over a ``dump_lines`` table, up to ranked search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import dump as ops
from lexigraph.operators import links as link_ops
from lexigraph.operators import ranking
from lexigraph.operators.order import score_order
from lexigraph.operators.pages import filter_articles, parse_pages
from lexigraph.plans.page_jobs import article_tsv_line
from lexigraph.plans.search_jobs import run_search
from lexigraph.session import load_table, run_folder
from lexigraph.sources.writers import (
    rank_line,
    tuple_line,
    write_adjacency,
    write_lines,
    write_page_lines,
)


def _dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The chunk scan range-partitions the lines itself.
    return load_table(spark, tables_dir, "dump_lines", spread=False)


def count_dump_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-opening lines of every dump file."""
    return ops.count_dump_pages(_dump(spark, tables_dir))


def run_dump_records(spark: SparkSession, dump_lines: DataFrame, out_dir: str) -> DataFrame:
    """Cut dump lines into records and save them one per line.

    The chunk scan is staged as Parquet under ``<out_dir>/scan`` and the
    records under ``<out_dir>/records``; the records are also written as text
    lines to ``<out_dir>/pages`` and the per-file page-opening counts as
    ``(path,n)`` lines to ``<out_dir>/page_counts``.
    """
    ops.scan_dump_chunks(dump_lines).write.mode("errorifexists").parquet(f"{out_dir}/scan")
    records = ops.stitch_records(spark.read.parquet(f"{out_dir}/scan"))
    records.write.mode("errorifexists").parquet(f"{out_dir}/records")
    staged = spark.read.parquet(f"{out_dir}/records")
    write_page_lines(staged, f"{out_dir}/pages")
    counts = ops.count_dump_pages(dump_lines)
    write_lines(counts, tuple_line(F.col("path"), F.col("n_pages")), f"{out_dir}/page_counts")
    return staged


def dump_to_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page record per row, cut from the dump files."""
    return run_dump_records(spark, _dump(spark, tables_dir), run_folder(spark, "dump-records"))


def write_page_lines_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump records written one per line and read back."""
    out = run_folder(spark, "page-lines")
    records = ops.dump_page_records(_dump(spark, tables_dir))
    write_page_lines(records, f"{out}/pages")
    return spark.read.option("lineSep", "\n").text(f"{out}/pages").select(F.col("value").alias("xml"))


def run_dump_to_search(
    spark: SparkSession, dump_lines: DataFrame, queries: DataFrame, out_dir: str
) -> DataFrame:
    """Dump lines to the ten best articles per query, every stage saved.

    Saves page records, articles (``title TAB text``), gzip adjacency lists
    and gzip sorted ranks under ``out_dir``; ranks are PageRank over the
    dump's own links.
    """
    records = run_dump_records(spark, dump_lines, f"{out_dir}/dump")
    articles = filter_articles(parse_pages(records)).select("title", "text")
    articles.write.mode("errorifexists").parquet(f"{out_dir}/articles_staged")
    articles = spark.read.parquet(f"{out_dir}/articles_staged")
    write_lines(articles, article_tsv_line(), f"{out_dir}/articles")
    link_ops.link_graph(articles).write.mode("errorifexists").parquet(f"{out_dir}/graph")
    graph = spark.read.parquet(f"{out_dir}/graph")
    write_adjacency(graph, f"{out_dir}/adjacency", "gzip")
    ranks = ranking.pagerank(spark, graph, state_dir=f"{out_dir}/rank_state")
    write_lines(ranks.orderBy(*score_order("rank", "title")), rank_line(), f"{out_dir}/ranks", "gzip")
    return run_search(articles, queries, ranks, f"{out_dir}/search")


def dump_to_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain from raw dump lines to ranked search hits."""
    return run_dump_to_search(
        spark,
        _dump(spark, tables_dir),
        load_table(spark, tables_dir, "search_queries"),
        run_folder(spark, "dump-search"),
    )
