"""Weighted keyword search: query validation, term counts, cosine and blending.

Term hits are found by an equi-join of article tokens to the (small) table of
query terms, so the work grows with the number of tokens, not with articles
times queries.  Identical ``(title, text)`` records are recognised by a
SHA-256 digest, and hits are counted within each record before they move, so
neither texts nor single hits are shuffled.  Only ``query_term_counts``, whose
result holds every query-article pair with zeros included, pairs all
articles with all queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions import patterns as P
from lexigraph.functions.text import all_matches, ascii_lower, parse_decimal
from lexigraph.operators.order import score_order, top_k_per_group

TEXT_WEIGHT = 0.6
RANK_WEIGHT = 0.4


def _trim_space(c: Column) -> Column:
    return F.regexp_replace(c, "^" + P.SPACE_RUN + "|" + P.SPACE_RUN + r"\z", "")


def validate_queries(queries: DataFrame) -> DataFrame:
    """``query_id``, ``valid``, ``terms``, ``weights`` for every query row.

    Terms are the white-space separated words of the trimmed query; weights
    the comma-separated, trimmed finite decimals.  A query is valid with at
    least one term, one weight per term, every weight a number and no term
    repeated under ASCII case folding.  Terms and weights are NULL otherwise.
    """
    q = _trim_space(F.col("query"))
    terms = F.when(q == "", F.array().cast("array<string>")).otherwise(F.split(q, P.SPACE_RUN))
    weights = F.transform(F.split(F.col("weights"), ","), lambda p: parse_decimal(_trim_space(p)))
    valid = (
        F.col("query").isNotNull()
        & F.col("weights").isNotNull()
        & (F.size(terms) >= 1)
        & (F.size(terms) == F.size(weights))
        & F.forall(weights, lambda w: w.isNotNull())
        & (F.size(F.array_distinct(F.transform(terms, ascii_lower))) == F.size(terms))
    )
    valid = F.coalesce(valid, F.lit(False))
    return queries.select(
        "query_id",
        valid.alias("valid"),
        F.when(valid, terms).alias("terms"),
        F.when(valid, weights).alias("weights"),
    )


def valid_queries(checked: DataFrame) -> DataFrame:
    return checked.where("valid").select("query_id", "terms", "weights")


def query_terms(valid: DataFrame) -> DataFrame:
    """One row per query term: ``query_id``, ``idx`` (0-based), ``term`` (ASCII lower-cased)."""
    return valid.select("query_id", F.posexplode("terms").alias("idx", "term")).select(
        "query_id", "idx", ascii_lower("term").alias("term")
    )


def _records(articles: DataFrame) -> DataFrame:
    return articles.select("title", "text", F.unhex(F.sha2(F.col("text"), 256)).alias("digest"))


def term_counts(articles: DataFrame, valid: DataFrame) -> DataFrame:
    """Per distinct record and query term in it: ``title``, ``digest``, ``term``, ``n``.

    Equal words are neighbours in the sorted words of a text, so their first and last
    place tell how many there are.  Identical records have identical places, so
    these are combined within each task, whatever article row they come from.
    """
    words = F.sort_array(all_matches(ascii_lower("text"), P.SEARCH_WORD))
    places = _records(articles).select("title", "digest", F.posexplode(words).alias("place", "term"))
    return (
        places.join(query_terms(valid).select("term").distinct(), "term")
        .groupBy("title", "digest", "term")
        .agg((F.max("place") - F.min("place") + 1).cast("bigint").alias("n"))
    )


def term_hits(articles: DataFrame, valid: DataFrame) -> DataFrame:
    """Per query and distinct record with a hit: ``query_id``, ``title``, ``digest``, ``counts``.

    ``counts`` maps a term index to its number of token matches.  Each record's
    terms are brought together before they meet the (small) table of query terms, so
    its rows for the single queries need not be shuffled.
    """
    return (
        term_counts(articles, valid)
        .repartition("title", "digest")
        .join(query_terms(valid), "term")
        .groupBy("query_id", "title", "digest")
        .agg(F.map_from_entries(F.collect_list(F.struct("idx", "n"))).alias("counts"))
    )


def _tf_array(counts: Column, n_terms: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), n_terms - 1),
        lambda i: F.coalesce(F.element_at(counts, i), F.lit(0).cast("bigint")),
    )


def query_term_counts(articles: DataFrame, valid: DataFrame) -> DataFrame:
    """Every valid query and distinct record: ``query_id``, ``title``, ``tf``, zeros included.

    Each record gets one map of all its term counts, and only then meets the
    queries, so the pairs, which the result consists of, are never shuffled.
    """
    docs = _records(articles).select("title", "digest").distinct()
    counts = term_counts(articles, valid).groupBy("title", "digest").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "n"))).alias("counts")
    )
    queries = valid.select("query_id", F.transform("terms", ascii_lower).alias("terms"))
    known = F.coalesce(F.col("counts"), F.create_map().cast("map<string,bigint>"))
    return docs.join(counts, ["title", "digest"], "left").crossJoin(queries).select(
        "query_id",
        "title",
        F.transform("terms", lambda t: F.coalesce(F.try_element_at(known, t), F.lit(0).cast("bigint"))).alias("tf"),
    )


def cosine_scores(articles: DataFrame, valid: DataFrame) -> DataFrame:
    """``query_id``, ``title``, ``cosine`` for records with a non-null cosine.

    cosine = sum(tf*w) / sqrt(sum(tf^2) * sum(w^2)) over the query's terms,
    summed in term order.  A title with several texts keeps its largest.
    """
    hits = term_hits(articles, valid).join(valid, "query_id")
    tf = _tf_array(F.col("counts"), F.size("weights"))
    dot = F.aggregate(F.zip_with(tf, F.col("weights"), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    tt = F.aggregate(tf, F.lit(0.0), lambda s, x: s + x * x)
    ww = F.aggregate(F.col("weights"), F.lit(0.0), lambda s, x: s + x * x)
    denom = F.sqrt(tt * ww)
    cosine = F.when(denom > 0, dot / denom)
    scored = hits.select("query_id", "title", cosine.alias("cosine")).where(F.col("cosine").isNotNull())
    return scored.groupBy("query_id", "title").agg(F.max("cosine").alias("cosine"))


def blend_scores(
    cosines: DataFrame,
    norm_ranks: DataFrame,
    text_weight: float = TEXT_WEIGHT,
    rank_weight: float = RANK_WEIGHT,
) -> DataFrame:
    """``text_weight * cosine + rank_weight * norm_rank`` for titles in both inputs."""
    return cosines.join(norm_ranks, "title").select(
        "query_id",
        "title",
        (F.lit(text_weight) * F.col("cosine") + F.lit(rank_weight) * F.col("norm_rank")).alias("score"),
    )


def search_top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best titles of every query: ``query_id``, ``position``, ``title``, ``score``."""
    best = top_k_per_group(scores, "query_id", score_order("score", "title"), k)
    return best.select("query_id", "position", "title", "score")


def query_coverage(articles: DataFrame, valid: DataFrame) -> DataFrame:
    """Per valid query: ``n_any`` and ``n_all``, the distinct article records
    holding at least one of its terms and holding every one of them."""
    hits = term_hits(articles, valid).join(valid.select("query_id", F.size("terms").alias("_n")), "query_id")
    counted = hits.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_any"),
        F.count_if(F.size("counts") == F.col("_n")).cast("bigint").alias("n_all"),
    )
    return valid.select("query_id").join(counted, "query_id", "left").select(
        "query_id",
        F.coalesce("n_any", F.lit(0)).cast("bigint").alias("n_any"),
        F.coalesce("n_all", F.lit(0)).cast("bigint").alias("n_all"),
    )


def phrase_hits(articles: DataFrame, queries: DataFrame) -> DataFrame:
    """Places where all words of a query follow each other: ``query_id``, ``title``, ``n_hits``.

    Case does not matter and everything but words only separates.  A text's word
    meets a query's word only if the next words agree as well, so frequent words
    alone move nothing.  Identical records count once, hits may overlap, and
    queries without words have no row.
    """
    terms = queries.select("query_id", all_matches(ascii_lower("query"), P.SEARCH_WORD).alias("terms")).where(F.size("terms") > 0)
    pairs = F.arrays_zip(F.col("terms").alias("word"), F.slice("terms", 2, F.size("terms")).alias("next"))
    # The last word of several is already compared as the one before it is met.
    needed = F.greatest(F.size("terms") - 1, F.lit(1))
    steps = terms.select("query_id", needed.alias("needed"), F.posexplode(F.slice(pairs, F.lit(1), needed)).alias("step", "q")).select(
        "query_id", "needed", "step", F.col("q.word").alias("word"), F.col("q.next").alias("then"))

    words = _records(articles).select(
        F.monotonically_increasing_id().alias("row"), "title", "digest", all_matches(ascii_lower("text"), P.SEARCH_WORD).alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next"))
    places = words.select("row", "title", "digest", F.posexplode(pairs).alias("place", "t")).select(
        "row", "title", "digest", "place", F.col("t.word").alias("word"), F.col("t.next").alias("next"))
    met = places.join(steps, "word").where(F.col("then").isNull() | (F.col("next") == F.col("then")))
    whole = met.groupBy("row", "title", "digest", "query_id", "needed", (F.col("place") - F.col("step")).alias("start")).agg(
        F.count("*").alias("n")).where("n = needed")
    return (
        whole.groupBy("row", "title", "digest", "query_id").agg(F.count("*").alias("n"))
        .groupBy("title", "digest", "query_id").agg(F.max("n").alias("n"))
        .groupBy("query_id", "title").agg(F.sum("n").alias("n_hits"))
    )
