"""Articles that are linked together: the best partners of every article by shared citing titles.

Two articles are as close as the cosine of the sets of titles that cite them.
Counting every pair of links of every list would make a page of 100,000 links
cost ten billion pairs, so only short lists are paired whole.  Their counts give
each article a score that its partners have to reach, and with it two bounds:

* a partner shares a least number of citing titles with the article, so the
  longest lists that cite it, fewer than that number, need not be searched;
* a partner's own number of citing titles lies within a range.

What is found is then completed from the lists left out.  Articles cited by
exactly the same titles, such as all those that only one list names, have the
same partners and are searched for once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lists up to this many different articles are paired whole; longer ones only where the bounds ask for it.
SHORT_LIST = 64
#: Scores this close may be equal once rounded to nine places.
_MARGIN = 2e-9


def _score(n_both: str, n: str, n_other: str) -> Column:
    return F.col(n_both) / F.sqrt(F.col(n).cast("double") * F.col(n_other))


def _level(size: Column) -> Column:
    """The binary order of magnitude of a count."""
    return F.length(F.bin(size.cast("long")))


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _first(df: DataFrame, key: str, order: list[Column], row: Column) -> DataFrame:
    """The rows whose number within their ``key`` meets ``row``; Spark cuts each task's share down before the shuffle."""
    return df.withColumn("_row", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(row).drop("_row")


def _twins(cites: DataFrame, keep: int) -> DataFrame:
    """Every cited title with ``n``, its citing titles, and ``rep`` and ``names``, the first titles that are cited by the same."""
    sets = cites.groupBy("target").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("title")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "title")).alias("y")).select("target", F.struct("n", "x", "y").alias("cited_by"))
    first = _first(sets, "cited_by", [F.col("target")], F.col("_row") <= keep + 1)
    names = first.groupBy("cited_by").agg(F.sort_array(F.collect_list("target")).alias("names"))
    return sets.join(names, "cited_by").select("target", F.col("cited_by.n").alias("n"), F.col("names")[0].alias("rep"), "names")


def _short_pairs(lists: DataFrame) -> DataFrame:
    """``n_both`` of the articles that stand together in short lists."""
    whole = lists.groupBy("title").agg(F.collect_list(F.struct("rep", "n")).alias("all"))
    pairs = whole.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where("a.rep != b.rep")
    return pairs.groupBy(F.col("a.rep").alias("rep"), F.col("a.n").alias("n"), F.col("b.rep").alias("other"),
                         F.col("b.n").alias("n_other")).agg(F.count("*").alias("n_both"))


def _least_scores(pairs: DataFrame, lists: DataFrame, keep: int) -> DataFrame:
    """(``rep``, ``least``): a score that ``keep`` others reach at least, for the articles in long lists.

    It comes from the short lists' counts, or from the least cited articles of a
    long list, which share that list at least.
    """
    counted = _first(pairs.select("rep", _score("n_both", "n", "n_other").alias("least")), "rep",
                     [F.desc("least")], F.col("_row") == keep)
    rare = _first(lists.select("title", F.col("n").alias("n_rare")), "title", [F.col("n_rare")], F.col("_row") == keep + 1)
    listed = lists.join(rare, "title", "left").select(
        "rep", F.coalesce(1 / F.sqrt(F.col("n").cast("double") * F.col("n_rare")), F.lit(0.0)).alias("least"))
    both = listed.unionByName(counted.join(lists.select("rep"), "rep", "left_semi"))
    return both.groupBy("rep").agg(F.greatest(F.max("least") - _MARGIN, F.lit(0.0)).alias("least"))


def _long_pairs(pairs: DataFrame, lists: DataFrame, keep: int, folder: str) -> DataFrame:
    """What long ``lists`` add to the counts of ``pairs``, for all pairs that can be among the best."""
    least = _least_scores(pairs, lists, keep)
    # Whole magnitudes of list lengths are left out, longest first, while too few lists are in them to hold a partner.
    magnitudes = lists.groupBy("rep", "n", _level(F.col("length")).alias("level")).agg(F.count("*").alias("lists")).join(least, "rep")
    longest = Window.partitionBy("rep").orderBy(F.desc("level"))
    magnitudes = magnitudes.withColumn("so_far", F.sum("lists").over(longest)).withColumn(
        "left_out", F.col("so_far") < F.col("least") * F.col("least") * F.col("n"))
    cited = _saved(lists.withColumn("level", _level(F.col("length"))).join(
        magnitudes.select("rep", "level", "least", "left_out"), ["rep", "level"]), f"{folder}/long-lists")

    square = F.col("least") * F.col("least")
    lowest = _level(F.greatest(F.floor(square * F.col("n")), F.lit(1)))
    highest = F.when(square * (1 << 40) > F.col("n"), _level(F.ceil(F.col("n") / square))).otherwise(41)
    searched = cited.where("NOT left_out").select("title", "rep", "n", F.explode(F.sequence(lowest, highest)).alias("size"))
    others = lists.select("title", F.col("rep").alias("other"), F.col("n").alias("n_other"), _level(F.col("n")).alias("size"))
    found = searched.join(others, ["title", "size"]).where("rep != other").groupBy("rep", "n", "other", "n_other").agg(
        F.count("*").alias("n_both"))
    found = _saved(found, f"{folder}/found")

    skipped = cited.where("left_out")
    missing = skipped.groupBy("rep", "least").agg(F.count("*").alias("missing"))
    open_pairs = pairs.unionByName(found).groupBy("rep", "n", "other", "n_other").agg(F.sum("n_both").alias("n_both")).join(
        missing, "rep").withColumn("n_both", F.least(F.col("n_both") + F.col("missing"), "n", "n_other")).where(
        _score("n_both", "n", "n_other") >= F.col("least")).select("rep", "n", "other", "n_other")
    rest = open_pairs.join(skipped.select("rep", "title"), "rep").join(others.select("title", "other"), ["title", "other"])
    return found.unionByName(rest.groupBy("rep", "n", "other", "n_other").agg(F.count("*").alias("n_both")))


def related_articles(graph: DataFrame, folder: str, keep: int = 10, short_list: int = SHORT_LIST) -> DataFrame:
    """The ``keep`` articles that are most often linked together with each article.

    ``graph`` has one row per article: ``title`` and ``links``.  The score is the
    number of titles that link to both, ``n_both``, divided by the root of the
    product of both articles' numbers of linking titles.  Of equal scores (to nine
    places) the higher ``n_both`` comes first, then the title.  Returns ``title``,
    ``position`` from 1, ``related``, ``n_both``, ``score``.  The result is exact for
    every ``short_list``.  Intermediate tables are saved under ``folder``.
    """
    titles = graph.select(F.col("title").alias("target"))
    cites = _saved(graph.select("title", F.explode(F.array_distinct("links")).alias("target")).join(
        titles, "target", "left_semi"), f"{folder}/cites")
    twins = _saved(_twins(cites, keep), f"{folder}/twins")
    reps = twins.where("target = rep")
    lists = cites.join(reps.select("target", "rep", "n"), "target").select("title", "rep", "n")
    lengths = lists.groupBy("title").agg(F.count("*").alias("length"))
    lists = _saved(lists.join(lengths, "title"), f"{folder}/lists")

    pairs = _saved(_short_pairs(lists.where(F.col("length") <= short_list)), f"{folder}/short-pairs")
    more = _long_pairs(pairs, lists.where(F.col("length") > short_list), keep, folder)
    itself = reps.select("rep", "n", F.col("rep").alias("other"), F.col("n").alias("n_other"), F.col("n").alias("n_both"))
    counts = pairs.unionByName(more).unionByName(itself).groupBy("rep", "n", "other", "n_other").agg(F.sum("n_both").alias("n_both"))

    scored = counts.select("rep", "other", "n_both", _score("n_both", "n", "n_other").alias("score"))
    order = [F.desc(F.round("score", 9)), F.desc("n_both")]
    best = _first(scored, "rep", [*order, F.col("other")], F.col("_row") <= keep + 1)
    named = best.join(reps.select(F.col("rep").alias("other"), "names"), "other").select(
        "rep", F.explode("names").alias("related"), "n_both", "score")
    named = _first(named, "rep", [*order, F.col("related")], F.col("_row") <= keep + 1)
    ranked = named.groupBy("rep").agg(F.sort_array(F.collect_list(F.struct(
        (-F.round("score", 9)).alias("by_score"), (-F.col("n_both")).alias("by_count"), "related", "n_both", "score"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["related"] != F.col("target")), 1, keep)
    rows = twins.select("target", "rep").join(ranked, "rep").select(F.col("target").alias("title"), F.posexplode(others).alias("at", "b"))
    return rows.select("title", (F.col("at") + 1).alias("position"), "b.related", "b.n_both", "b.score")
