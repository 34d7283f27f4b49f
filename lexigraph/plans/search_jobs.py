"""Table-backed search jobs: weighted keyword queries over the page articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigraph.operators import ranking
from lexigraph.operators import search as ops
from lexigraph.operators.links import link_graph
from lexigraph.plans.graph_jobs import given_ranks
from lexigraph.plans.page_jobs import articles_of
from lexigraph.session import load_table, run_folder


def checked_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.validate_queries(load_table(spark, tables_dir, "search_queries"))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.valid_queries(checked_queries(spark, tables_dir))


def validate_search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every query row with its validity, terms and weights; the invalid ones are also saved for repair."""
    queries = load_table(spark, tables_dir, "search_queries")
    return set_invalid_aside(queries, run_folder(spark, "queries"))


def set_invalid_aside(queries: DataFrame, out_dir: str) -> DataFrame:
    """The checked queries; the rows of invalid ones are saved unchanged to ``<out_dir>/invalid_queries``."""
    checked = ops.validate_queries(queries)
    invalid = checked.where(~checked["valid"]).select("query_id").distinct()
    queries.join(invalid, "query_id", "left_semi").write.mode("errorifexists").parquet(f"{out_dir}/invalid_queries")
    return checked


def query_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts of every valid query in every distinct article.

    The articles feed both the record list and the term hits, so they are
    parsed once and staged.
    """
    folder = run_folder(spark, "term-counts")
    articles_of(spark, tables_dir).select("title", "text").write.mode("errorifexists").parquet(folder)
    return ops.query_term_counts(spark.read.parquet(folder), _valid(spark, tables_dir))


def cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of every valid query against every matching article title."""
    return ops.cosine_scores(articles_of(spark, tables_dir), _valid(spark, tables_dir))


def search_query_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct articles holding any and all terms of every valid query."""
    return ops.query_coverage(articles_of(spark, tables_dir), _valid(spark, tables_dir))


def blend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine blended with the normalised given ranks."""
    norm = ranking.normalize_ranks(given_ranks(spark, tables_dir))
    return ops.blend_scores(cosine_scores(spark, tables_dir), norm)


def run_search(
    articles: DataFrame, queries: DataFrame, ranks: DataFrame, out_dir: str, k: int = 10
) -> DataFrame:
    """Validate queries (invalid ones saved to ``<out_dir>/invalid_queries``) and rank hits.

    ``ranks`` (``title``, ``rank``) are normalised over all their rows.
    """
    valid = ops.valid_queries(set_invalid_aside(queries, out_dir))
    scores = ops.blend_scores(ops.cosine_scores(articles, valid), ranking.normalize_ranks(ranks))
    return ops.search_top_k(scores, k)


def search_engine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best articles per valid query, blending cosine with given ranks."""
    return run_search(
        articles_of(spark, tables_dir),
        load_table(spark, tables_dir, "search_queries"),
        given_ranks(spark, tables_dir),
        run_folder(spark, "search"),
    )


def flagship_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best articles per query, ranking pages by PageRank over their own links.

    The articles are parsed once and staged as Parquet; the link graph and
    the term scoring both read the staged rows.
    """
    out = run_folder(spark, "flagship")
    articles_of(spark, tables_dir).select("title", "text").write.mode("errorifexists").parquet(
        f"{out}/articles"
    )
    articles = spark.read.parquet(f"{out}/articles")
    ranks = ranking.pagerank(spark, link_graph(articles), state_dir=f"{out}/rank_state")
    return run_search(articles, load_table(spark, tables_dir, "search_queries"), ranks, out)


def phrase_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles that hold the words of a query next to each other and in order, with their hits."""
    return ops.phrase_hits(articles_of(spark, tables_dir), load_table(spark, tables_dir, "search_queries"))
