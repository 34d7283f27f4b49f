"""Pattern mentions in text lines: quotations, years, dates and date ranges.

Mentions are the leftmost, non-overlapping, case-sensitive matches of one
Java regular expression per line.  Counting uses ``regexp_count`` inside a
single aggregate, so all patterns share one scan; listing uses
``regexp_extract_all`` and ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions import patterns as P
from lexigraph.functions.text import all_matches, match_count


def extract(lines: DataFrame, pattern: str, keep: tuple[str, ...] = ("path", "line_no"), line_col: str = "line") -> DataFrame:
    """One row per match: the kept columns, ``pos`` (1-based), ``mention``."""
    return lines.select(
        *keep, F.posexplode(all_matches(line_col, pattern)).alias("pos", "mention")
    ).withColumn("pos", F.col("pos") + 1)


def extract_quotations(lines: DataFrame, **kw) -> DataFrame:
    """Double-quoted spans, quotes included."""
    return extract(lines, P.QUOTE, **kw)


def extract_years(lines: DataFrame, **kw) -> DataFrame:
    """Runs of four ASCII digits."""
    return extract(lines, P.YEAR, **kw)


def extract_dates(lines: DataFrame, **kw) -> DataFrame:
    """Month-name dates with a day and an optional year."""
    return extract(lines, P.DATE, **kw)


def extract_date_ranges(lines: DataFrame, **kw) -> DataFrame:
    """Month-name day ranges written with a literal question mark."""
    return extract(lines, P.DATE_RANGE, **kw)


def _count_columns(line_col: str = "line"):
    return [
        F.sum(match_count(line_col, P.QUOTE)).cast("bigint").alias("n_quotations"),
        F.sum(match_count(line_col, P.YEAR)).cast("bigint").alias("n_years"),
        F.sum(match_count(line_col, P.DATE) + match_count(line_col, P.DATE_RANGE))
        .cast("bigint")
        .alias("n_dates"),
    ]


def count_patterns(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: quotation, year and date counts; a range counts as a date too."""
    agg = lines.agg(*_count_columns(line_col))
    return agg.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in agg.columns])


def pattern_counts_per_file(lines: DataFrame, line_col: str = "line", path_col: str = "path") -> DataFrame:
    """The counts of ``count_patterns`` for every file."""
    return lines.groupBy(path_col).agg(*_count_columns(line_col))


def mention_frequencies(lines: DataFrame, pattern: str, name: str, line_col: str = "line") -> DataFrame:
    """Occurrences of each distinct mention of ``pattern``: ``name``, ``n``."""
    return (
        lines.select(F.explode(all_matches(line_col, pattern)).alias(name))
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def quotation_frequencies(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each distinct quotation."""
    return mention_frequencies(lines, P.QUOTE, "quotation", line_col)


def year_mention_frequencies(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each distinct four-digit run."""
    return mention_frequencies(lines, P.YEAR, "year", line_col)


def date_mentions_by_month(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Date and date-range mentions per matched month name, from one scan."""
    dates = F.transform(
        all_matches(line_col, P.DATE, 1),
        lambda m: F.struct(m.alias("month"), F.lit(1).alias("d"), F.lit(0).alias("r")),
    )
    ranges = F.transform(
        all_matches(line_col, P.DATE_RANGE, 1),
        lambda m: F.struct(m.alias("month"), F.lit(0).alias("d"), F.lit(1).alias("r")),
    )
    return (
        lines.select(F.explode(F.concat(dates, ranges)).alias("m"))
        .groupBy(F.col("m.month").alias("month"))
        .agg(
            F.sum("m.d").cast("bigint").alias("n_dates"),
            F.sum("m.r").cast("bigint").alias("n_ranges"),
        )
    )


def days_mentioned(articles: DataFrame) -> DataFrame:
    """The days that articles mention: ``day``, ``title``, ``n_mentions``.

    A mention is a date with a year in the text; days that the Gregorian calendar
    does not have are left out, and so is the year 0.  Dates are counted within each
    record before anything moves, and identical records count once.
    """
    dates = F.filter(all_matches("text", P.DATE), lambda d: d.rlike(r"[0-9]\z"))
    found = articles.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "title", F.sha2("text", 256).alias("digest"), F.explode(dates).alias("date"))
    # Three letters tell the months apart.
    month = (F.position(F.left("date", F.lit(3)), F.lit("JanFebMarAprMayJunJulAugSepOctNovDec")) + 2) / 3
    day = F.regexp_extract("date", r" ([0-9]{1,2})[^0-9] [0-9]{4}\z", 1).cast("int")
    first = F.make_date(F.right("date", F.lit(4)).cast("int"), month.cast("int"), F.lit(1))
    days = found.select("row", "title", "digest", first.alias("first"), day.alias("n")).where(
        (F.year("first") > 0) & F.col("n").between(1, F.dayofmonth(F.last_day("first"))))
    return (
        days.groupBy("row", "title", "digest", F.date_add("first", F.col("n") - 1).alias("day")).agg(F.count("*").alias("n"))
        .groupBy("title", "digest", "day").agg(F.max("n").alias("n"))
        .groupBy("day", "title").agg(F.sum("n").alias("n_mentions"))
    )


_DUCK_DATE = (
    "(Jan|Feb|Mar|Apr|May|June|July|Aug|Sept|Oct|Nov|Dec)([a-z]+)? ([0-9]{1,2}[^0-9])( [0-9]{4})?"
)
_DUCK_RANGE = "(Jan|Feb|Mar|Apr|May|June|July|Aug|Sept|Oct|Nov|Dec)([a-z]+)? [0-9]{2}\\?[0-9]{2}"


def _extract_sql(pattern: str) -> str:
    return f"""
WITH m AS (SELECT path, line_no, regexp_extract_all(line, '{pattern}') AS ms FROM text_lines)
SELECT path, line_no, CAST(i AS INTEGER) AS pos, ms[i] AS mention
FROM m, range(1, len(ms) + 1) AS r(i)
"""


# DuckDB SQL over a view ``text_lines``.
EXTRACT_QUOTATIONS_SQL = _extract_sql('"[^"]*"')
EXTRACT_YEARS_SQL = _extract_sql("[0-9]{4}")
EXTRACT_DATES_SQL = _extract_sql(_DUCK_DATE)
EXTRACT_DATE_RANGES_SQL = _extract_sql(_DUCK_RANGE)

_COUNTS = f"""
  coalesce(sum(len(regexp_extract_all(line, '"[^"]*"'))), 0)::BIGINT AS n_quotations,
  coalesce(sum(len(regexp_extract_all(line, '[0-9]{{4}}'))), 0)::BIGINT AS n_years,
  coalesce(sum(len(regexp_extract_all(line, '{_DUCK_DATE}'))
             + len(regexp_extract_all(line, '{_DUCK_RANGE}'))), 0)::BIGINT AS n_dates
"""

PATTERN_COUNT_SQL = f"SELECT {_COUNTS} FROM text_lines"

PATTERN_COUNTS_PER_FILE_SQL = f"SELECT path, {_COUNTS} FROM text_lines GROUP BY path"

QUOTATION_FREQUENCIES_SQL = """
SELECT quotation, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '"[^"]*"')) AS quotation FROM text_lines)
GROUP BY quotation
"""

YEAR_MENTION_FREQUENCIES_SQL = """
SELECT year, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[0-9]{4}')) AS year FROM text_lines)
GROUP BY year
"""

DATE_MENTIONS_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT unnest(regexp_extract_all(line, '{_DUCK_DATE}', 1)) AS month, 1 AS d, 0 AS r FROM text_lines
  UNION ALL
  SELECT unnest(regexp_extract_all(line, '{_DUCK_RANGE}', 1)), 0, 1 FROM text_lines)
SELECT month, sum(d)::BIGINT AS n_dates, sum(r)::BIGINT AS n_ranges FROM m GROUP BY month
"""
