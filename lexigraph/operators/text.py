"""Word statistics over tables of text lines.

A line's words follow one rule everywhere (see ``functions.text.word_array``):
non-alphanumeric ASCII and every non-ASCII character become spaces, the
result is lower-cased, and runs of non-spaces are words, with the empty-word
rule for empty lines and lines that start with a separator.

Counts that need no per-word rows (``count_words``) sum array sizes instead of
exploding; per-word results explode once and aggregate with partial
(map-side) aggregation, which absorbs very common words before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import word_array
from lexigraph.operators.order import top_k


def tokenize(
    lines: DataFrame,
    line_col: str = "line",
    keep: tuple[str, ...] | None = None,
    lowercase: bool = True,
    keep_empty: bool = True,
) -> DataFrame:
    """One row per word: the kept columns, ``pos`` (1-based) and ``word``."""
    keep = tuple(c for c in lines.columns if c != line_col) if keep is None else keep
    return lines.select(
        *keep,
        F.posexplode(word_array(line_col, lowercase, keep_empty)).alias("pos", "word"),
    ).withColumn("pos", F.col("pos") + 1)


def words_only(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Just the ``word`` column of every word of every line."""
    return lines.select(F.explode(word_array(line_col)).alias("word"))


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: ``n_words``, the number of words over all lines."""
    return lines.agg(
        F.coalesce(F.sum(F.size(word_array(line_col))), F.lit(0)).cast("bigint").alias("n_words")
    )


def count_unique_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: ``n_unique``, the exact number of distinct words."""
    return words_only(lines, line_col).agg(F.count_distinct("word").alias("n_unique"))


def word_frequencies(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per distinct word: ``word``, ``n``."""
    return words_only(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 100, line_col: str = "line") -> DataFrame:
    """The ``k`` most frequent words: ``position``, ``word``, ``n``."""
    freq = word_frequencies(lines, line_col)
    best = top_k(freq, [F.col("n").desc(), F.col("word").asc()], k)
    return best.select("position", "word", "n")


def word_stats_per_file(lines: DataFrame, line_col: str = "line", path_col: str = "path") -> DataFrame:
    """Per file: ``n_lines``, ``n_words`` and ``n_unique``."""
    per_word = (
        lines.select(path_col, F.explode(word_array(line_col)).alias("word"))
        .groupBy(path_col, "word")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy(path_col)
        .agg(F.sum("c").alias("n_words"), F.count(F.lit(1)).alias("n_unique"))
    )
    n_lines = lines.groupBy(path_col).agg(F.count(F.lit(1)).alias("n_lines"))
    return n_lines.join(per_word, path_col, "left").select(
        path_col,
        "n_lines",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
    )


def corpus(lines: DataFrame, prefix: str, path_col: str = "path") -> DataFrame:
    """The lines whose path starts with ``prefix``; the filter reaches the scan."""
    return lines.where(F.col(path_col).startswith(prefix))


def union_corpora(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def corpus_word_counts(
    lines: DataFrame, one: str, two: str, path_col: str = "path", line_col: str = "line"
) -> DataFrame:
    """Per distinct word of two corpora: ``word``, ``n`` (both) and ``n_one``.

    The corpora are the lines whose path starts with ``one`` and with ``two``;
    both come from one scan.
    """
    path = F.col(path_col)
    both = lines.where(path.startswith(one) | path.startswith(two))
    return (
        both.select(F.explode(word_array(line_col)).alias("word"), path.startswith(one).cast("int").alias("_one"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_one").cast("bigint").alias("n_one"))
    )


def approx_unique_words(lines: DataFrame, rsd: float = 0.01, line_col: str = "line") -> DataFrame:
    """One row: ``n_unique_approx``, a HyperLogLog++ estimate of the distinct words."""
    return words_only(lines, line_col).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_unique_approx")
    )


# DuckDB SQL over a view ``text_lines``.  ``WORDS`` gives the word
# list of each line by the same rule as ``word_array``.
WORDS_SQL = """
  SELECT *, CASE WHEN s = '' THEN ['']
                 WHEN s LIKE ' %' AND len(regexp_extract_all(s, '[a-z0-9]+')) > 0
                   THEN list_prepend('', regexp_extract_all(s, '[a-z0-9]+'))
                 ELSE regexp_extract_all(s, '[a-z0-9]+') END AS words
  FROM (SELECT *, lower(regexp_replace(line, '[^A-Za-z0-9 ]', ' ', 'g')) AS s FROM text_lines)
"""

TOKENIZE_LINES_SQL = f"""
WITH w AS ({WORDS_SQL})
SELECT path, line_no, CAST(i AS INTEGER) AS pos, words[i] AS word
FROM w, range(1, len(words) + 1) AS r(i)
"""

WORD_FREQUENCIES_SQL = f"""
WITH w AS ({WORDS_SQL})
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(words) AS word FROM w) GROUP BY word
"""

COUNT_WORDS_SQL = f"""
WITH w AS ({WORDS_SQL})
SELECT coalesce(sum(len(words)), 0)::BIGINT AS n_words FROM w
"""

COUNT_UNIQUE_WORDS_SQL = f"""
WITH w AS ({WORDS_SQL})
SELECT count(DISTINCT word)::BIGINT AS n_unique FROM (SELECT unnest(words) AS word FROM w)
"""

TOP_WORDS_SQL = f"""
WITH f AS ({WORD_FREQUENCIES_SQL})
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position, word, n
FROM f ORDER BY n DESC, word LIMIT 100
"""

WORD_STATS_PER_FILE_SQL = f"""
WITH w AS ({WORDS_SQL}),
t AS (SELECT path, unnest(words) AS word FROM w)
SELECT l.path, l.n_lines, coalesce(t.n_words, 0)::BIGINT AS n_words,
       coalesce(t.n_unique, 0)::BIGINT AS n_unique
FROM (SELECT path, count(*)::BIGINT AS n_lines FROM text_lines GROUP BY path) l
LEFT JOIN (SELECT path, count(*) AS n_words, count(DISTINCT word) AS n_unique FROM t GROUP BY path) t
  ON l.path = t.path
"""

UNION_CORPORA_SQL = """
SELECT path, line_no, line FROM text_lines WHERE starts_with(path, 'one/')
UNION ALL
SELECT path, line_no, line FROM text_lines WHERE starts_with(path, 'two/')
"""
