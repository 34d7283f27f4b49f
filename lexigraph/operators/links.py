"""Wiki links: extraction from article text and the per-title link graph.

Targets are extracted with native regular-expression and higher-order
functions, so no text leaves the JVM.  Records of one title are pooled with
one shuffle keyed by title; identical records are recognised by a SHA-256
digest of their text, so page texts are never shuffled.  Statistics per
target aggregate before any join, so a target that receives a large share of
all links is one row by the time it meets another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions import patterns as P
from lexigraph.functions.text import all_matches, link_targets


def extract_links(articles: DataFrame, cut_at_comma: bool = True) -> DataFrame:
    """One row per link occurrence: ``title``, ``pos`` (1-based), ``target``."""
    return articles.select(
        "title", F.posexplode(link_targets("text", cut_at_comma)).alias("pos", "target")
    ).withColumn("pos", F.col("pos") + 1)


def link_graph(articles: DataFrame, cut_at_comma: bool = True) -> DataFrame:
    """One row per distinct article title: ``title``, ``links``, ``out_degree``.

    ``links`` holds the targets of each distinct record of the title once, in
    text order within a record.  Titles without links get an empty list.
    """
    records = articles.select(
        "title",
        F.struct(
            F.sha2(F.col("text"), 256).alias("digest"),
            link_targets("text", cut_at_comma).alias("links"),
        ).alias("rec"),
    )
    pooled = records.groupBy("title").agg(F.collect_set("rec").alias("recs"))
    links = F.flatten(F.transform(F.array_sort(F.col("recs")), lambda r: r["links"]))
    return pooled.select(
        "title", links.alias("links"), F.size(links).cast("bigint").alias("out_degree")
    )


def link_occurrences(graph: DataFrame) -> DataFrame:
    """One row per entry of every list: ``title``, ``target``."""
    return graph.select("title", F.explode("links").alias("target"))


def target_counts(graph: DataFrame) -> DataFrame:
    """Per distinct target: ``target``, ``n_links`` (occurrences)."""
    return link_occurrences(graph).groupBy("target").agg(F.count(F.lit(1)).alias("n_links"))


def link_in_degree(graph: DataFrame) -> DataFrame:
    """Per target: occurrences and distinct linking titles."""
    return (
        link_occurrences(graph)
        .groupBy("target", "title")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("target")
        .agg(F.sum("c").cast("bigint").alias("n_links"), F.count(F.lit(1)).alias("n_sources"))
    )


def distinct_link_pairs(graph: DataFrame) -> DataFrame:
    """Distinct ``(title, target)`` pairs with their multiplicity ``n_links``."""
    return link_occurrences(graph).groupBy("title", "target").agg(F.count(F.lit(1)).alias("n_links"))


def dangling_link_targets(graph: DataFrame) -> DataFrame:
    """Targets that are not the title of any row, with their occurrences."""
    titles = graph.select(F.col("title").alias("target"))
    return target_counts(graph).join(titles, "target", "left_anti")


def articles_without_links(graph: DataFrame) -> DataFrame:
    """Titles whose pooled list is empty."""
    return graph.where(F.col("out_degree") == 0).select("title")


def out_degree_distribution(graph: DataFrame) -> DataFrame:
    """Number of titles per out-degree value."""
    return graph.groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_titles"))


def link_graph_summary(graph: DataFrame) -> DataFrame:
    """One row of graph counts, each from an aggregate over bounded-size rows."""
    rows = graph.agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("n_links"),
        F.count_if(F.col("out_degree") == 0).cast("bigint").alias("n_no_links"),
    )
    pairs = distinct_link_pairs(graph).agg(F.count(F.lit(1)).alias("n_pairs"))
    titles = graph.select(F.col("title").alias("target"), F.lit(True).alias("_is_title"))
    targets = (
        target_counts(graph)
        .join(titles, "target", "left")
        .agg(
            F.count(F.lit(1)).alias("n_targets"),
            F.count_if(F.col("_is_title").isNull()).cast("bigint").alias("n_dangling"),
        )
    )
    # Each side is a one-row aggregate.
    return rows.crossJoin(pairs).crossJoin(targets).select(
        "n_titles", "n_links", "n_pairs", "n_no_links", "n_targets", "n_dangling"
    )


def reciprocal_links(graph: DataFrame) -> DataFrame:
    """Title pairs that link to each other: ``title_a < title_b`` (binary order),
    with ``n_ab`` and ``n_ba``, the link occurrences each way.

    The distinct pairs meet their mirror images in one join keyed by the pair,
    so a popular target spreads over as many keys as it has sources.
    """
    pairs = distinct_link_pairs(graph).where(F.col("title") != F.col("target"))
    ab = pairs.select(F.col("title").alias("title_a"), F.col("target").alias("title_b"), F.col("n_links").alias("n_ab"))
    ba = pairs.select(F.col("target").alias("title_a"), F.col("title").alias("title_b"), F.col("n_links").alias("n_ba"))
    return ab.join(ba, ["title_a", "title_b"]).where(F.col("title_a") < F.col("title_b"))


# A category link and its name, up to a label or the closing brackets.
CATEGORY = r"\[\[Category:([^\]|]+)"


def category_sizes(articles: DataFrame) -> DataFrame:
    """Per category name: ``n_articles`` (distinct titles) and ``n_links`` (occurrences)."""
    cats = articles.select(
        "title", F.explode(F.regexp_extract_all(F.col("text"), F.lit(CATEGORY), 1)).alias("category")
    )
    return (
        cats.groupBy("category", "title")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_articles"), F.sum("c").cast("bigint").alias("n_links"))
    )


def label_targets(articles: DataFrame) -> DataFrame:
    """Occurrences of every link label with every target: ``label``, ``target``, ``n_links``.

    The label is what follows the first ``|`` of a link, or all of a link without
    one.  Identical records count once; only their links are shuffled.
    """
    parts = F.flatten(F.transform(
        all_matches("text", P.LINK_SPAN), lambda s: F.regexp_extract_all(F.replace(s, F.lit("]]"), F.lit("")), F.lit(P.LINK_PART), 0)
    ))
    records = articles.select("title", F.sha2("text", 256).alias("digest"), parts.alias("parts"))
    links = records.dropDuplicates(["title", "digest"]).select(F.explode("parts").alias("part"))
    shown = F.col("part").substr(F.lit(3), F.length("part"))
    return links.select(
        shown.substr(F.locate("|", shown) + 1, F.length(shown)).alias("label"),
        F.regexp_extract("part", P.LINK_TARGET, 1).alias("target"),
    ).groupBy("label", "target").agg(F.count(F.lit(1)).alias("n_links"))


def label_shares(counts: DataFrame) -> DataFrame:
    """``counts`` with ``share``: the part of the label's occurrences that lead to the target."""
    totals = counts.groupBy("label").agg(F.sum("n_links").alias("_total"))
    return counts.join(totals, "label").select("label", "target", "n_links", (F.col("n_links") / F.col("_total")).alias("share"))


def out_degree(graph: DataFrame, min_one: bool = False) -> DataFrame:
    """``title``, ``out_degree`` per row; ``min_one`` counts an empty list as one link."""
    n = F.size("links").cast("bigint")
    return graph.select("title", (F.greatest(n, F.lit(1)) if min_one else n).alias("out_degree"))


def adjacency_lists(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """Each title's targets in ``pos`` order from ``title, pos, target`` rows.

    Titles without edges get an empty list; ``out_degree`` counts the entries.
    """
    lists = edges.groupBy("title").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "target"))), lambda e: e["target"]).alias(
            "links"
        )
    )
    joined = titles.select("title").distinct().join(lists, "title", "left")
    links = F.coalesce(F.col("links"), F.array().cast("array<string>"))
    return joined.select("title", links.alias("links"), F.size(links).cast("bigint").alias("out_degree"))


def link_triangles(graph: DataFrame, folder: str) -> DataFrame:
    """How closely the neighbours of each title are linked: ``n_neighbours``, ``n_triangles``, ``closeness``.

    Titles are neighbours if one links to the other; a triangle is three titles that
    all are.  Every link is kept at its end with fewer neighbours, so even a page
    that all others link to has a short list, at most the root of twice the number
    of links, and a triangle is found once, as what the lists of a link's two ends
    share.  Intermediate tables are saved under ``folder``.
    """
    spark = graph.sparkSession
    known = graph.select(F.col("title").alias("target"))
    links = link_occurrences(graph).where("title != target").join(known, "target", "left_semi")
    links.select(F.least("title", "target").alias("a"), F.greatest("title", "target").alias("b")).distinct().write.mode(
        "errorifexists").parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    sizes = links.select(F.explode(F.array("a", "b")).alias("title")).groupBy("title").agg(F.count("*").alias("n"))

    sized = links.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    a, b = F.struct(F.col("n_a").alias("n"), F.col("a").alias("title")), F.struct(F.col("n_b").alias("n"), F.col("b").alias("title"))
    kept = sized.select(F.least(a, b)["title"].alias("low"), F.greatest(a, b)["title"].alias("high"))
    kept.groupBy("low").agg(F.collect_list("high").alias("highs")).write.mode("errorifexists").parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    ends = lists.select("low", "highs", F.explode("highs").alias("high"))
    shared = ends.join(lists.toDF("high", "others"), "high").select(
        "low", "high", F.array_intersect("highs", "others").alias("third")).where(F.size("third") > 0)
    size = F.size("third").cast("bigint")
    corners = F.concat(
        F.array(F.struct(F.col("low").alias("title"), size.alias("n")), F.struct(F.col("high").alias("title"), size.alias("n"))),
        F.transform("third", lambda t: F.struct(t.alias("title"), F.lit(1).cast("bigint").alias("n"))))
    triangles = shared.select(F.inline(corners)).groupBy("title").agg(F.sum("n").alias("n_triangles"))

    counts = graph.select("title").join(sizes, "title", "left").join(triangles, "title", "left").select(
        "title", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_neighbours"),
        F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles"))
    pairs = F.col("n_neighbours") * (F.col("n_neighbours") - 1) / 2
    return counts.withColumn("closeness", F.when(F.col("n_neighbours") < 2, 0.0).otherwise(F.col("n_triangles") / pairs))
