"""Readers and line parsers for text inputs.

File readers use Spark's text data source (plain or gzip, a file, folder or
glob).  Parsers take a DataFrame with a ``line`` column, so the same rules
apply to lines read from files and to lines already held in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.text import parse_decimal, strip_brackets


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toUri().toString()).rstrip("/")


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: ``path`` (relative, no ``.gz``), ``line``.

    Only ``\\n`` ends a line; a ``\\r`` directly before it belongs to the
    terminator, so CRLF files read like LF files and no line is split.
    """
    base = _qualified(spark, root)
    if base.startswith("file:"):
        base = "file:/" + base[len("file:"):].lstrip("/")
    file_path = F.col("_metadata.file_path")
    file_path = F.regexp_replace(file_path, "^file:/+", "file:/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(root)
        .select("value", file_path.alias("_file"))
    )
    # Spark names files as URLs, in which a plus sign stands for itself.
    rel = F.url_decode(F.replace(F.substring(F.col("_file"), len(base) + 2, 1 << 30), F.lit("+"), F.lit("%2B")))
    return raw.select(
        F.regexp_replace(rel, r"\.gz\z", "").alias("path"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A file, folder or glob of text as a ``line`` column; only ``\\n`` ends a line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def parse_article_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``title TAB text`` lines: split at the first tab, nothing stripped."""
    parts = F.split(F.col(line_col), "\t", 2)
    return lines.select(
        F.get(parts, 0).alias("title"), F.coalesce(F.get(parts, 1), F.lit("")).alias("text")
    )


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Articles saved as ``title TAB text`` lines."""
    return parse_article_lines(read_lines(spark, path))


def parse_adjacency_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(title,[[a]] TAB [[b]])`` lines as ``title`` and ``links``; others are dropped.

    A line is ``(`` + title + ``,`` + links + ``)`` with links empty or a
    ``[[...]]`` run, the title being the shortest prefix that lets the rest
    fit, so titles keep their commas and parentheses.  That title ends at the
    last comma when the line ends in ``,)``, and at the first ``,[[`` when it
    ends in ``]])``; plain string functions find both without backtracking.
    Empty items between tabs are dropped and each item loses one ``[[`` and
    one ``]]``.
    """
    line = F.col(line_col)
    n = F.length(line)
    cut = F.locate(",[[", line)
    empty = line.startswith("(") & line.endswith(",)")
    linked = line.startswith("(") & line.endswith("]])") & (cut > 1) & (n - cut - 1 >= 4)
    title = F.when(empty, line.substr(F.lit(2), n - 3)).otherwise(line.substr(F.lit(2), cut - 2))
    body = F.when(empty, F.lit("")).otherwise(line.substr(cut + 1, n - cut - 1))
    items = F.filter(F.split(body, "\t"), lambda x: x != "")
    links = F.transform(items, strip_brackets)
    return lines.where(empty | linked).select(*keep, title.alias("title"), links.alias("links"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """A saved adjacency list as ``title``, ``links``."""
    return parse_adjacency_lines(read_lines(spark, path))


def parse_rank_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``[[title]] TAB rank`` lines as ``title``, ``rank``; lines that do not parse drop out."""
    parts = F.split(F.col(line_col), "\t", 2)
    head = F.get(parts, 0)
    tail = F.get(parts, 1)
    rank = parse_decimal(tail)
    ok = (
        (F.size(parts) == 2)
        & head.startswith("[[")
        & head.endswith("]]")
        & (F.length(head) >= 4)
        & rank.isNotNull()
    )
    return lines.where(ok).select(
        head.substr(F.lit(3), F.length(head) - 4).alias("title"), rank.alias("rank")
    )


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Saved ``[[title]] TAB rank`` lines as ``title``, ``rank``."""
    return parse_rank_lines(read_lines(spark, path))


def topic_sets(topics: DataFrame, path_col: str = "path", title_col: str = "title") -> DataFrame:
    """Distinct ``(path, title)`` pairs, titles exactly as written."""
    return topics.select(F.col(path_col).alias("path"), F.col(title_col).alias("title")).distinct()


def read_topic_titles(spark: SparkSession, path: str) -> DataFrame:
    """One title per line as a set of distinct ``title`` values."""
    return read_lines(spark, path).select(F.col("line").alias("title")).distinct()


def read_dump_pages(spark: SparkSession, path: str) -> DataFrame:
    """Page records ``path``, ``xml`` straight from dump files (plain or gzip).

    The files are split at every ``<page>`` (Spark's text source with that
    separator, so a large plain file is read in parallel splits); a chunk
    holding a ``</page>`` yields ``<page>`` + its text up to the first
    ``</page>`` + ``</page>``, with every run of control characters and
    spaces around a line break removed, which joins the trimmed lines with no
    separator.  Text before a file's first ``<page>`` is skipped.  Tags split
    across lines are found by the table-based
    ``operators.dump.dump_page_records`` instead.
    """
    chunks = (
        spark.read.option("lineSep", "<page>")
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("_place"),
        )
    )
    # A file's first chunk stands before its first page.
    first = chunks.groupBy("path").agg(F.min("_place").alias("_place"))
    raw = chunks.join(first, ["path", "_place"], "left_anti")
    body = F.substring_index(F.col("value"), "</page>", 1)
    joined = F.regexp_replace(body, r"[\x00-\x20]*[\r\n][\x00-\x20]*", "")
    return raw.where(F.col("value").contains("</page>")).select(
        "path", F.concat(F.lit("<page>"), joined, F.lit("</page>")).alias("xml")
    )
