"""Frequent words with bounded error, from Spark's mergeable frequent-items sketch.

A sketch that tracks ``m`` items has room for at least ``m / 0.75`` counters and
overestimates a count by at most 3.5 times the number of words divided by that
room.  Each task sends one sketch, however large the vocabulary is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.text import words_only


def approx_frequent_words(lines: DataFrame, support: float = 0.001, eps: float = 0.0005,
                          line_col: str = "line") -> DataFrame:
    """Words with at least ``support * N`` occurrences, with counts within ``eps * N``.

    Every word at or above the support is returned, none below
    ``support - eps`` of the ``N`` words, and ``n_approx`` is never below the true count.
    """
    tracked = math.ceil(0.75 * 3.5 / eps)
    most = min(tracked, math.ceil(1 / (support - eps)))
    found = words_only(lines, line_col).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(tracked)).alias("top"),
    )
    return found.select("n_words", F.inline("top").alias("word", "n_approx")).where(
        F.col("n_approx") >= support * F.col("n_words")
    ).select("word", "n_approx")
