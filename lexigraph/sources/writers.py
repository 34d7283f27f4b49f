"""Writers for the line formats the jobs exchange.

Each writer formats one string column with native expressions and hands it to
Spark's text data source, so files are written in parallel, one part file
per task, optionally gzip-compressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import wrap_brackets


def write_lines(df: DataFrame, line: Column, path: str, compression: str | None = None) -> None:
    """Write one text line per row; ``path`` must not exist yet."""
    writer = df.select(line.alias("value")).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_page_lines(page_xml: DataFrame, path: str, xml_col: str = "xml") -> None:
    """Save page records one per line."""
    write_lines(page_xml, F.col(xml_col), path)


def flat_text(c: str | Column) -> Column:
    """Text with every carriage return and line feed written as a space."""
    return F.translate(F.col(c) if isinstance(c, str) else c, "\r\n", "  ")


def article_line(title: str = "title", text: str = "text") -> Column:
    """``title TAB text`` with line breaks in the text written as spaces."""
    return F.concat_ws("\t", F.col(title), flat_text(text))


def rank_line(title: str = "title", rank: str = "rank") -> Column:
    """``[[title]] TAB rank``, the rank in a form that reads back bit-identically."""
    return F.concat(wrap_brackets(title), F.lit("\t"), F.col(rank).cast("string"))


def tuple_line(key: Column, value: Column) -> Column:
    """``(key,value)``."""
    return F.concat(F.lit("("), key, F.lit(","), value.cast("string"), F.lit(")"))


def adjacency_line(title: str = "title", links: str = "links") -> Column:
    """``(title,[[a]] TAB [[b]] ...)``, or ``(title,)`` with no links."""
    wrapped = F.array_join(F.transform(F.col(links), wrap_brackets), "\t")
    return tuple_line(F.col(title), wrapped)


def write_tsv(
    df: DataFrame, path: str, line: Column, compression: str | None = None
) -> None:
    """Save ``key TAB value`` lines built by ``article_line`` or ``rank_line``."""
    write_lines(df, line, path, compression)


def write_tuple_text(
    df: DataFrame, path: str, key: str, value: str, compression: str | None = None
) -> None:
    """Save ``(key,value)`` lines such as word or link counts."""
    write_lines(df, tuple_line(F.col(key), F.col(value)), path, compression)


def write_adjacency(df: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """Save adjacency lists as tuple text, gzip-compressed by default."""
    write_lines(df, adjacency_line(), path, compression)
