"""Column expressions built only from Spark's native functions.

Every helper returns a ``Column`` so callers can combine them inside one
projection and keep the work in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexigraph.functions import patterns as P


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: str | Column) -> Column:
    """Drop leading and trailing characters U+0000 to U+0020."""
    return F.regexp_replace(_col(c), P.EDGE_CONTROL, "")


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as is."""
    return F.translate(_col(c), P.UPPER_ASCII, P.LOWER_ASCII)


def word_array(c: str | Column, lowercase: bool = True, keep_empty: bool = True) -> Column:
    """The words of one line as an array, in order.

    The rule: every character but an ASCII letter, digit or space becomes a
    space, the result is lower-cased, and each maximal run of non-spaces is a
    word.  An empty line is one empty word; a line whose scrubbed form starts
    with a space and holds a word begins with one empty word; a line of only
    separators has none.  ``keep_empty=False`` drops the empty words.

    Scrubbing only turns separators into spaces, so the words are exactly the
    maximal ASCII letter-and-digit runs of the line itself; they are taken
    directly, after lower-casing ASCII letters only (``lower`` would turn
    some non-ASCII letters into ASCII ones).
    """
    line = _col(c)
    source = ascii_lower(line) if lowercase else line
    toks = F.regexp_extract_all(source, F.lit(P.WORD if lowercase else "[A-Za-z0-9]+"), 0)
    if not keep_empty:
        return toks
    leading_separator = ~F.substring(line, 1, 1).rlike("^[A-Za-z0-9]")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(leading_separator & (F.size(toks) > 0), F.array_prepend(toks, F.lit("")))
        .otherwise(toks)
    )


def all_matches(c: str | Column, pattern: str, group: int = 0) -> Column:
    """Leftmost, non-overlapping matches of ``pattern`` (or one group of them)."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), group)


def match_count(c: str | Column, pattern: str) -> Column:
    """Number of leftmost, non-overlapping matches of ``pattern``."""
    return F.regexp_count(_col(c), F.lit(pattern))


def link_targets(text: str | Column, cut_at_comma: bool = True) -> Column:
    """Wiki link targets of a text, in order, duplicates kept.

    Spans are ``[[`` + the shortest colon-free run + ``]]``.  Each span loses
    every ``]]`` and yields every ``[[`` followed by the longest run free of
    ``|``, ``#``, ``]`` and (by default) ``,``.
    """
    target = P.LINK_TARGET if cut_at_comma else r"\[\[([^|#\]]+)"
    spans = F.regexp_extract_all(_col(text), F.lit(P.LINK_SPAN), 0)
    return F.flatten(
        F.transform(
            spans,
            lambda s: F.regexp_extract_all(F.replace(s, F.lit("]]"), F.lit("")), F.lit(target), 1),
        )
    )


def parse_decimal(c: str | Column) -> Column:
    """A finite double from decimal text, or NULL when the text is not one."""
    c = _col(c)
    v = c.try_cast("double")
    return F.when(c.rlike(P.DECIMAL) & (F.abs(v) < F.lit(float("inf"))), v)


def strip_brackets(c: str | Column) -> Column:
    """Remove one leading ``[[`` and one trailing ``]]`` where present."""
    c = _col(c)
    no_head = F.when(c.startswith("[["), c.substr(F.lit(3), F.length(c))).otherwise(c)
    return F.when(no_head.endswith("]]"), no_head.substr(F.lit(1), F.length(no_head) - 2)).otherwise(
        no_head
    )


def wrap_brackets(c: str | Column) -> Column:
    """``[[`` + value + ``]]``."""
    return F.concat(F.lit("[["), _col(c), F.lit("]]"))
