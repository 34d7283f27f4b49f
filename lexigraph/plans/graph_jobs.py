"""Table-backed link-graph and ranking jobs.

Graphs come either from the articles of ``page_lines`` (their own links) or
from the tuple text of ``adjacency_lines``; ranks from ``rank_lines`` are the
given ranks used by search and contributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import links as link_ops
from lexigraph.operators import ranking
from lexigraph.operators.order import global_position, score_order, top_k
from lexigraph.operators.pages import select_persons
from lexigraph.plans.page_jobs import articles_of
from lexigraph.session import load_table, run_folder
from lexigraph.sources.readers import (
    parse_adjacency_lines as parse_adjacency,
    parse_rank_lines as parse_ranks,
    read_adjacency,
    read_ranks,
    topic_sets,
)
from lexigraph.sources.writers import rank_line, tuple_line, write_adjacency, write_lines

FOOTBALL = "topics/football.txt"


# ---- graph of the page table's own links -------------------------------------


def page_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_ops.link_graph(articles_of(spark, tables_dir))


def staged_page_graph(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """The page graph written once to a fresh folder and read back.

    Jobs that use the graph several times read the written rows, so the XML
    is parsed once whatever the plan reuses.
    """
    folder = run_folder(spark, label)
    page_graph(spark, tables_dir).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets of every article row in text order."""
    return link_ops.extract_links(articles_of(spark, tables_dir))


def run_link_graph(spark: SparkSession, articles: DataFrame, out_dir: str) -> DataFrame:
    """Build the graph once, save it as gzip tuple text, and return it.

    The graph is staged as Parquet in ``out_dir`` so the two text outputs
    (``adjacency`` and ``link_counts``) and the returned rows share one
    computation.
    """
    link_ops.link_graph(articles).write.mode("errorifexists").parquet(f"{out_dir}/graph")
    graph = spark.read.parquet(f"{out_dir}/graph")
    write_adjacency(graph, f"{out_dir}/adjacency", "gzip")
    write_lines(graph, tuple_line(F.col("title"), F.col("out_degree")), f"{out_dir}/link_counts", "gzip")
    return graph


def link_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lists and link counts of the page table's articles."""
    return run_link_graph(spark, articles_of(spark, tables_dir), run_folder(spark, "link-graph"))


def link_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-links of every target: occurrences and distinct linking titles."""
    return link_ops.link_in_degree(page_graph(spark, tables_dir))


def dangling_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets that are not article titles, with their occurrences."""
    return link_ops.dangling_link_targets(staged_page_graph(spark, tables_dir, "dangling"))


def articles_without_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article titles with no out-links."""
    return link_ops.articles_without_links(page_graph(spark, tables_dir))


def distinct_link_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (title, target) pairs with their multiplicities."""
    return link_ops.distinct_link_pairs(page_graph(spark, tables_dir))


def link_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of page-graph counts."""
    return link_ops.link_graph_summary(staged_page_graph(spark, tables_dir, "graph-summary"))


def out_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of article titles per out-degree."""
    return link_ops.out_degree_distribution(page_graph(spark, tables_dir))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article pairs of the page graph that link to each other."""
    return link_ops.reciprocal_links(staged_page_graph(spark, tables_dir, "reciprocal"))


def category_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles and category links per category name."""
    return link_ops.category_sizes(articles_of(spark, tables_dir))


def write_tuple_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page graph saved as gzip tuple text and parsed back."""
    out = run_folder(spark, "tuple-text")
    write_adjacency(page_graph(spark, tables_dir), f"{out}/adjacency", "gzip")
    return read_adjacency(spark, f"{out}/adjacency").select("title", "links")


def pagerank_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """21 rounds of PageRank over the page table's own links."""
    return ranking.pagerank(spark, page_graph(spark, tables_dir))


# ---- the given graph of adjacency_lines ---------------------------------------


def adjacency_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled nodes of ``adjacency_lines``: ``title``, ``links``, ``out_degree``."""
    lines = load_table(spark, tables_dir, "adjacency_lines")
    return ranking.pooled_adjacency(parse_adjacency(lines, keep=("line",)))


def parse_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and link list of every valid tuple line."""
    return parse_adjacency(load_table(spark, tables_dir, "adjacency_lines"), keep=("path",))


def given_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_ranks(load_table(spark, tables_dir, "rank_lines"))


def parse_rank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and rank of every valid rank line."""
    return given_ranks(spark, tables_dir)


def normalize_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given ranks scaled to 0..1 over all rank rows."""
    return ranking.normalize_ranks(given_ranks(spark, tables_dir))


def load_topic_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles of every topic file."""
    return topic_sets(load_table(spark, tables_dir, "topic_titles"))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """21 rounds of PageRank over the given graph."""
    return ranking.pagerank(spark, adjacency_graph(spark, tables_dir))


def sorted_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rank of the given graph with its position in score order."""
    ranks = pagerank(spark, tables_dir)
    return global_position(spark, ranks, score_order("rank", "title")).select(
        "position", "title", "rank"
    )


def top_ranked_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred highest-ranked nodes of the given graph."""
    return top_k(pagerank(spark, tables_dir), score_order("rank", "title"), 100).select(
        "position", "title", "rank"
    )


def top_linked_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most linked targets of the given graph."""
    counts = link_ops.target_counts(adjacency_graph(spark, tables_dir))
    best = top_k(counts, [F.col("n_links").desc(), F.col("target").asc()], 100)
    return best.select("position", "target", "n_links")


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link's share of its source's given rank."""
    ranks = ranking.best_rank_per_title(given_ranks(spark, tables_dir))
    return ranking.rank_contributions(adjacency_graph(spark, tables_dir), ranks)


def person_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_persons(articles_of(spark, tables_dir))


def person_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global ranks of the person pages, unchanged."""
    return ranking.person_ranks(pagerank(spark, tables_dir), person_titles(spark, tables_dir))


def pagerank_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank stopped after round 7, then resumed from its saved state."""
    graph = adjacency_graph(spark, tables_dir)
    state = run_folder(spark, "pagerank-restart")
    ranking.pagerank(spark, graph, state_dir=state, save_every=1, stop_after=7)
    return ranking.pagerank(spark, graph, state_dir=state, save_every=1)


def rank_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest per-node rank change of every PageRank round over the given graph."""
    graph = adjacency_graph(spark, tables_dir)
    state = run_folder(spark, "rank-convergence")
    ranking.pagerank(spark, graph, state_dir=state, save_every=1)
    return ranking.rank_changes(spark, state, graph.select("title"))


def write_rank_tsv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks saved as sorted gzip ``[[title]] TAB rank`` lines and read back."""
    out = run_folder(spark, "rank-tsv")
    ranks = pagerank(spark, tables_dir).orderBy(*score_order("rank", "title"))
    write_lines(ranks, rank_line(), f"{out}/ranks", "gzip")
    return read_ranks(spark, f"{out}/ranks")


def run_pagerank_job(
    spark: SparkSession, graph: DataFrame, persons: DataFrame, out_dir: str
) -> DataFrame:
    """Rank the graph, save sorted global ranks (gzip) and sorted person ranks."""
    ranks = ranking.pagerank(spark, graph, state_dir=f"{out_dir}/state")
    order = score_order("rank", "title")
    write_lines(ranks.orderBy(*order), rank_line(), f"{out_dir}/pageranks", "gzip")
    people = ranks.join(persons, "title", "left_semi").orderBy(*order)
    write_lines(people, F.concat_ws("\t", "title", F.col("rank").cast("string")), f"{out_dir}/personranks")
    return ranks


def pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the given graph with saved global and person ranks."""
    return run_pagerank_job(
        spark,
        adjacency_graph(spark, tables_dir),
        person_titles(spark, tables_dir),
        run_folder(spark, "pagerank-job"),
    )


def topic_pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic-sensitive PageRank for the football topic, saved sorted and gzipped."""
    out = run_folder(spark, "topic-pagerank")
    topics = load_table(spark, tables_dir, "topic_titles").where(F.col("path") == FOOTBALL)
    ranks = ranking.topic_pagerank(
        spark, adjacency_graph(spark, tables_dir), topics.select("title"), state_dir=f"{out}/state"
    )
    write_lines(ranks.orderBy(*score_order("rank", "title")), rank_line(), f"{out}/ranks", "gzip")
    return ranks


def topic_pagerank_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic-sensitive PageRank for every topic file in one loop."""
    sets = topic_sets(load_table(spark, tables_dir, "topic_titles"))
    return ranking.topic_pageranks(spark, adjacency_graph(spark, tables_dir), sets)


# ---- DuckDB SQL over views of the tables ------------------------------

_ADJ = r"(?s)^\((.*?),(\[\[.*\]\])?\)$"
_STRIP = r"regexp_replace(regexp_replace(x, '^\[\[', ''), '\]\]$', '')"

PARSE_ADJACENCY_LINES_SQL = f"""
SELECT path, regexp_extract(line, '{_ADJ}', 1) AS title,
  list_transform(
    list_filter(string_split(regexp_extract(line, '{_ADJ}', 2), chr(9)), lambda x: x <> ''),
    lambda x: {_STRIP}
  ) AS links
FROM adjacency_lines WHERE regexp_full_match(line, '{_ADJ}')
"""

_GRAPH = f"""
  parsed AS (
    SELECT line, regexp_extract(line, '{_ADJ}', 1) AS title,
      list_transform(
        list_filter(string_split(regexp_extract(line, '{_ADJ}', 2), chr(9)), lambda x: x <> ''),
        lambda x: {_STRIP}
      ) AS links
    FROM (SELECT DISTINCT line FROM adjacency_lines) WHERE regexp_full_match(line, '{_ADJ}')),
  g AS (SELECT title, flatten(list(links ORDER BY line)) AS links FROM parsed GROUP BY title),
  edges AS (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM g WHERE len(links) > 0)
"""

PAGERANK_SQL = f"""
WITH RECURSIVE {_GRAPH},
r(i, title, rank) AS (
  SELECT 0, title, 1.0::DOUBLE FROM g
  UNION ALL
  SELECT i + 1, dst, 0.15::DOUBLE + 0.85::DOUBLE * sum(rank / deg)
  FROM r JOIN edges ON title = src WHERE i < 21 GROUP BY i, dst)
SELECT title, rank FROM r WHERE i = 21
"""

SORTED_RANKS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(rank, 9) DESC, title) AS position, title, rank
FROM ({PAGERANK_SQL})
"""

TOP_RANKED_TITLES_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, title, rank FROM ({SORTED_RANKS_SQL})
WHERE position <= 100
"""

TOP_LINKED_TARGETS_SQL = f"""
WITH {_GRAPH}, c AS (SELECT dst AS target, count(*)::BIGINT AS n_links FROM edges GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY n_links DESC, target) AS INTEGER) AS position, target, n_links
FROM c ORDER BY n_links DESC, target LIMIT 100
"""

PARSE_RANK_LINES_SQL = r"""
SELECT h[3:length(h) - 2] AS title, TRY_CAST(t AS DOUBLE) AS rank
FROM (SELECT line[1:strpos(line, chr(9)) - 1] AS h, line[strpos(line, chr(9)) + 1:] AS t
      FROM rank_lines WHERE strpos(line, chr(9)) > 0)
WHERE prefix(h, '[[') AND suffix(h, ']]') AND length(h) >= 4
  AND regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(t AS DOUBLE))
"""

NORMALIZE_RANKS_SQL = f"""
WITH p AS ({PARSE_RANK_LINES_SQL}), b AS (SELECT min(rank) AS lo, max(rank) AS hi FROM p)
SELECT title, CASE WHEN hi = lo THEN 0.0 ELSE (max(rank) - lo) / (hi - lo) END AS norm_rank
FROM p, b GROUP BY title, lo, hi
"""

RANK_CONTRIBUTIONS_SQL = f"""
WITH {_GRAPH}, rk AS (SELECT title, max(rank) AS rank FROM ({PARSE_RANK_LINES_SQL}) GROUP BY title)
SELECT src, dst, rank / deg AS contribution FROM edges JOIN rk ON src = rk.title
"""

LOAD_TOPIC_SETS_SQL = "SELECT DISTINCT path, title FROM topic_titles"

TOPIC_PAGERANK_JOB_SQL = f"""
WITH RECURSIVE {_GRAPH},
topic AS (SELECT DISTINCT title FROM topic_titles WHERE path = '{FOOTBALL}'),
r(i, title, rank) AS (
  SELECT 0, title, 1.0::DOUBLE FROM g
  UNION ALL
  SELECT i + 1, dst,
    CASE WHEN dst IN (SELECT title FROM topic) THEN 0.15::DOUBLE + 0.85::DOUBLE * sum(rank / deg)
         ELSE 0.85::DOUBLE * sum(rank / deg) END
  FROM r JOIN edges ON title = src WHERE i < 11 GROUP BY i, dst)
SELECT title, rank FROM r WHERE i = 11
"""

TOPIC_PAGERANK_PER_TOPIC_SQL = f"""
WITH RECURSIVE {_GRAPH},
topic AS (SELECT DISTINCT path, title FROM topic_titles),
r(path, i, title, rank) AS (
  SELECT p.path, 0, g.title, 1.0::DOUBLE FROM (SELECT DISTINCT path FROM topic) p, g
  UNION ALL
  SELECT r.path, i + 1, dst,
    CASE WHEN (r.path, dst) IN (SELECT (path, title) FROM topic)
         THEN 0.15::DOUBLE + 0.85::DOUBLE * sum(rank / deg)
         ELSE 0.85::DOUBLE * sum(rank / deg) END
  FROM r JOIN edges ON r.title = src WHERE i < 11 GROUP BY r.path, i, dst)
SELECT path, title, rank FROM r WHERE i = 11
"""
