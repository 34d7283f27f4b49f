"""Page records: parsing, article selection and page-level summaries.

``parse_pages`` uses Spark's native ``from_xml`` in permissive mode: every
well-formed record yields its ``title`` child and the concatenated ``text``
children of its ``revision`` children with entities decoded and white space
kept, and every record that is not well-formed is flagged ``corrupt`` with a
NULL title and text, without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions import patterns as P
from lexigraph.operators.text import word_frequencies

PAGE_SCHEMA = "title string, revision array<struct<text:array<string>>>, _corrupt_record string"
PAGE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}
# A title or text that holds more than characters: elements, comments or CDATA.
_MARKUP_INSIDE = r"<(title|text)(?:\s[^>]*)?(?<!/)>[^<]*<(?!/\1\s*>)"
# Parts in which tags are only characters: comments and instructions, or CDATA.
_UNPARSED = r"(?s)(<!--.*?-->|<\?.*?\?>)|(<!\[CDATA\[.*?\]\]>)"


def _with_page(page_xml: DataFrame, xml_col: str) -> DataFrame:
    """The rows with their parsed record as ``_page`` and whether it is malformed as ``_bad``.

    The record is parsed behind an ``explode``, which filters are not pushed
    through, so it is parsed once whatever is asked of it later.
    """
    x = F.col(xml_col)
    parsed = page_xml.withColumn("_page", F.explode(F.array(F.from_xml(x, PAGE_SCHEMA, PAGE_OPTIONS))))
    # The parser stops at the end of the first page, where the record must end too.
    tags = F.when(x.contains("<!") | x.contains("<?"), F.regexp_replace(x, _UNPARSED, "")).otherwise(x)
    more = tags.contains("</page>") & F.substring_index(tags, "</page>", -1).rlike(r"[^ \t\r\n]")
    first = F.substring_index(tags, "</page>", 1)
    second = (F.length(first) + 7 < F.length(F.rtrim(tags))) & (F.size(F.split(first, r"<page[\s>]")) == 2) & (
        F.size(F.split(tags, "</page>")) > 2)
    return parsed.withColumn("_bad", F.col("_page._corrupt_record").isNotNull() | F.coalesce(more | second, F.lit(False)))


def parse_pages(page_xml: DataFrame, xml_col: str = "xml", keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per record: the kept columns, ``title``, ``text``, ``corrupt``."""
    parsed = _with_page(page_xml.select(*keep, F.col(xml_col).alias("_xml")), "_xml").withColumnRenamed("_page", "_p")
    corrupt = F.col("_bad")
    text = F.array_join(F.flatten(F.transform("_p.revision", lambda r: F.coalesce(r["text"], F.array()))), "")
    marked = ~corrupt & F.col("_xml").rlike(_MARKUP_INSIDE)

    # XPath gives only the first of adjoining characters and CDATA, so they are set apart.
    apart = F.regexp_replace("_xml", _UNPARSED, "$1<?_?>$2<?_?>")

    def content(path: str) -> Column:
        return F.array_join(F.xpath(apart, F.lit(f"{path}//text()")), "")

    title = F.when(marked, content("/page/title")).otherwise(F.col("_p.title"))
    text = F.when(marked, content("/page/revision/text")).otherwise(text)
    return parsed.select(
        *keep,
        F.when(~corrupt, F.coalesce(title, F.lit(""))).alias("title"),
        F.when(~corrupt, F.coalesce(text, F.lit(""))).alias("text"),
        corrupt.alias("corrupt"),
    )


def _lowered(text: str) -> Column:
    return F.lower(F.col(text))


def is_redirect(text: str = "text") -> Column:
    return _lowered(text).contains(P.REDIRECT_MARKER)


def is_stub(text: str = "text") -> Column:
    return _lowered(text).contains(P.STUB_MARKER)


def is_disambiguation(text: str = "text") -> Column:
    low = _lowered(text)
    return low.contains(P.DISAMBIGUATION_MARKERS[0]) | low.contains(P.DISAMBIGUATION_MARKERS[1])


def is_article(text: str = "text") -> Column:
    """Non-null text free of redirect, stub and disambiguation markers."""
    low = _lowered(text)
    marked = (
        low.contains(P.REDIRECT_MARKER)
        | low.contains(P.STUB_MARKER)
        | low.contains(P.DISAMBIGUATION_MARKERS[0])
        | low.contains(P.DISAMBIGUATION_MARKERS[1])
    )
    return F.col(text).isNotNull() & ~marked


def is_person(text: str = "text") -> Column:
    """Text holding a plain birth-year category."""
    return F.col(text).rlike(P.PERSON)


def filter_articles(wiki: DataFrame, text: str = "text") -> DataFrame:
    """Keep the parsed pages that are real articles; identical records stay."""
    return wiki.where(is_article(text))


def select_persons(articles: DataFrame) -> DataFrame:
    """Distinct titles of articles in a birth-year category."""
    return articles.where(is_person()).select("title").distinct()


def page_kind_counts(parsed: DataFrame) -> DataFrame:
    """One row of record counts by kind, from a single aggregate."""
    ok = ~F.col("corrupt")

    def n(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    return parsed.agg(
        F.count(F.lit(1)).alias("n_records"),
        n(F.col("corrupt")).alias("n_corrupt"),
        n(ok & is_redirect()).alias("n_redirect"),
        n(ok & is_stub()).alias("n_stub"),
        n(ok & is_disambiguation()).alias("n_disambiguation"),
        n(ok & is_article()).alias("n_articles"),
        n(ok & is_article() & is_person()).alias("n_persons"),
    )


def duplicate_page_titles(parsed: DataFrame) -> DataFrame:
    """Titles in two or more well-formed records, with record and distinct-text counts.

    Texts are compared through a SHA-256 digest, so only titles and digests
    are shuffled, never the page texts themselves.
    """
    return (
        parsed.where(~F.col("corrupt"))
        .select("title", F.sha2(F.col("text"), 256).alias("_digest"))
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("_digest").alias("n_texts"))
        .where(F.col("n_records") >= 2)
    )


_BAD_ENTITY = r"&(?![A-Za-z_][A-Za-z0-9._-]*;|#[0-9]+;|#x[0-9A-Fa-f]+;)"


def defect_reason(xml: str = "xml") -> Column:
    """A short description of why a record is not well-formed."""
    x = F.col(xml)
    body = F.regexp_replace(x, r"[ \t\r\n]+\z", "")
    return (
        F.when(~body.endswith("</page>"), F.lit("truncated record: no closing </page>"))
        .when(x.rlike(_BAD_ENTITY), F.lit("unescaped '&' or malformed entity reference"))
        .when(x.rlike(r"<title>[^<]*<(?!/title>)"), F.lit("unclosed <title> element"))
        .when(F.size(F.split(x, "</page>")) > 2, F.lit("more than one page"))
        .otherwise(F.lit("mismatched or unclosed element"))
    )


def split_bad_records(page_xml: DataFrame, xml_col: str = "xml") -> tuple[DataFrame, DataFrame]:
    """Split records into (well-formed rows unchanged, bad rows with a ``reason``)."""
    flagged = flag_bad_records(page_xml, xml_col)
    return flagged.where("NOT malformed").drop("malformed", "reason"), flagged.where("malformed").drop("malformed")


def flag_bad_records(page_xml: DataFrame, xml_col: str = "xml") -> DataFrame:
    """The rows unchanged, with ``malformed`` and, where that is true, a ``reason``."""
    return _with_page(page_xml, xml_col).drop("_page").withColumnRenamed("_bad", "malformed").withColumn(
        "reason", F.when(F.col("malformed"), defect_reason(xml_col)))


def article_lines(articles: DataFrame) -> DataFrame:
    """Each article as the single line ``title TAB text``."""
    return articles.select(F.concat_ws("\t", "title", "text").alias("line"))


def count_articles(wiki: DataFrame) -> DataFrame:
    """One row: ``n_articles``, the parsed pages that are real articles."""
    return wiki.agg(F.count_if(is_article()).cast("bigint").alias("n_articles"))


def article_word_stats(articles: DataFrame) -> DataFrame:
    """One row: ``n_words`` and ``n_unique`` over the ``title TAB text`` lines."""
    return word_frequencies(article_lines(articles)).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_words"),
        F.count(F.lit(1)).alias("n_unique"),
    )
