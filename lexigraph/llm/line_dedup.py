"""Removal of boilerplate lines by how many of a site's pages hold them.

Pages are grouped by host.  For every line the different pages that contain it
are counted and divided by the host's number of different pages; lines above a
ratio are dropped from all pages of that host.  Menus, notices and footers go,
and a line that is common on one site stays on the others.  Copies of a page
count once, so a page does not become boilerplate by being repeated.  All of it
is Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.staging import small, staged

#: A line is boilerplate on a host if it is on more than this share of the different pages and on this many of them at least.
RATIO, LEAST_PAGES = 0.1, 3


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(``host``, ``keys``): the hashes of the boilerplate lines of every host that has any.

    A page counts once for each line, outer blanks and empty lines aside, and pages
    with the same lines in the same order count as one.  A host has at most
    1/``ratio`` times as many such lines as its pages have lines on average.
    A null host is a host of its own.
    """
    keys = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), _line_key))
    pages = docs.select(F.col(host).alias("host"), keys.alias("keys")).distinct()
    totals = pages.groupBy("host").count().toDF("site", "pages")
    # The outer form adds no filter below, so both counts read the same shuffled pages.
    lines = pages.select("host", F.explode_outer("keys").alias("key")).where("key IS NOT NULL")
    on_pages = lines.groupBy("host", "key").agg(F.count("*").alias("n"))
    return on_pages.where(F.col("n") >= least_pages).join(totals, F.col("host").eqNullSafe(F.col("site"))).where(
        F.col("n") > ratio * F.col("pages")).groupBy("host").agg(F.collect_list("key").alias("keys"))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The rows of ``docs`` as the struct ``doc``, with ``clean_text`` and the numbers ``n_lines`` and ``n_dropped``.

    Every row stays: a page of nothing but boilerplate becomes empty, and a null text
    stays null with no lines.  The struct keeps all columns of ``docs`` apart from the new ones.
    """
    found = staged(boilerplate_lines(docs, host, ratio, least_pages), "boilerplate")
    size = found.agg(F.count("*"), F.sum(F.size("keys"))).first()
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(small(found, size[0] + (size[1] or 0)), F.col("doc")[host].eqNullSafe(F.col("host")), "left")
    text = F.col("doc")["text"]
    kept = F.filter(_lines(text), lambda x: ~F.array_contains("keys", _line_key(x)))
    cleaned = joined.select("doc", "keys", text.alias("text"), F.when(F.col("keys").isNotNull(), kept).alias("kept"))
    n_lines = F.coalesce(F.size(_lines(F.col("text"))), F.lit(0))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(n_lines)
    return cleaned.select(
        "doc", F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("clean_text"),
        n_lines.alias("n_lines"), F.when(F.col("kept").isNull(), 0).otherwise(n_lines - F.size("kept")).alias("n_dropped"))
