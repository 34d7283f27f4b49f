"""Iterative link ranking: PageRank and topic-sensitive PageRank.

The rule, per round: ``S(v)`` sums ``rank(u) / out_degree(u)`` over link
occurrences ``u -> v`` whose source was ranked in the previous round, and
``v`` gets ``reset(v) + damping * S(v)``.  Every node starts at 1.0; a node
that receives nothing has no row; nothing is normalised.

Execution plan:

* The graph is reduced once to weighted distinct edges ``(src, dst, w)`` with
  ``w = multiplicity / out_degree(src)``.  The graph rows are partitioned by
  title once, so the edges come out hash-partitioned by ``src`` without a
  second exchange, and are cached sorted by ``src``.  The rank vector leaves each round's aggregation hash-partitioned
  by node, so the next round's sort-merge join moves neither side: a round
  shuffles only the partially aggregated contributions (and, after a save,
  the rank vector once), never the edges.
* Every ``save_every`` rounds the lineage is cut: with a ``state_dir`` the
  rank vector is written there (``round=NNNN.<token>``, a new folder per
  save), so a stopped run resumes from the last completed save instead of
  round 0; without one it is checkpointed to the session's shared
  checkpoint folder.
* Topic resets join the per-node sums after aggregation, so the topic table
  never meets a skewed key.  Several topics rank the same nodes, so they run
  in the same loop as further rank columns of each node.
"""

from __future__ import annotations

import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators.order import score_order
from lexigraph.session import checkpoint_root, list_children, path_exists

RESET = 0.15
DAMPING = 0.85
# Edges per cached partition of the rank loop.
EDGES_PER_PARTITION = 1_000_000
# Topics that are ranked in one loop, as columns of one row per node.
TOPICS_TOGETHER = 50


def pooled_adjacency(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """One node per title pooling the links of its distinct lines.

    ``parsed`` holds ``title``, ``links`` and the source ``line``; lines with
    equal text count once.  Output: ``title``, ``links``, ``out_degree``.
    """
    recs = parsed.select(
        "title",
        F.struct(F.sha2(F.col(line_col), 256).alias("digest"), F.col("links").alias("links")).alias("rec"),
    )
    pooled = recs.groupBy("title").agg(F.collect_set("rec").alias("recs"))
    links = F.flatten(F.transform(F.array_sort(F.col("recs")), lambda r: r["links"]))
    return pooled.select(
        "title", links.alias("links"), F.size(links).cast("bigint").alias("out_degree")
    )


def weighted_edges(graph: DataFrame) -> DataFrame:
    """Distinct edges ``src``, ``dst``, ``w`` (multiplicity over out-degree).

    The graph rows are hash-partitioned by title (adaptive execution sizes
    that shuffle) before their lists are exploded, so the edge aggregation
    needs no further exchange.
    """
    occ = (
        graph.where(F.col("out_degree") > 0)
        .repartition("title")
        .select(F.col("title").alias("src"), F.explode("links").alias("dst"), "out_degree")
    )
    return occ.groupBy("src", "dst").agg(
        (F.count(F.lit(1)) / F.first("out_degree")).alias("w")
    )


def rank_contributions(graph: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row per link occurrence of a ranked source: ``src``, ``dst``, ``contribution``.

    ``ranks`` holds one row per title.  Lists are joined before they are
    exploded, so the join moves one row per source.
    """
    joined = graph.where(F.col("out_degree") > 0).join(ranks, "title")
    return joined.select(
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        (F.col("rank") / F.col("out_degree")).alias("contribution"),
    )


def _saved(spark: SparkSession, state_dir: str, prefix: str) -> list[tuple[int, str]]:
    """Completed saves ``<prefix>=NNNN.<token>`` under ``state_dir``, oldest first."""
    done = []
    for name in list_children(spark, state_dir):
        m = re.fullmatch(prefix + r"=(\d+)\.[0-9a-f]+", name)
        if m and path_exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            done.append((int(m.group(1)), f"{state_dir}/{name}"))
    return sorted(done)


def _save(df: DataFrame, state_dir: str, prefix: str, n: int) -> DataFrame:
    """Write ``df`` to a new folder for save ``n`` and read it back."""
    path = f"{state_dir}/{prefix}={n:04d}.{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def iterate_ranks(
    spark: SparkSession,
    edges: DataFrame,
    start: DataFrame | None,
    rounds: int,
    damping: float = DAMPING,
    reset: float = RESET,
    resets: DataFrame | None = None,
    vectors: tuple[str, ...] = ("rank",),
    state_dir: str | None = None,
    save_every: int = 5,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the rank rounds and return ``title`` and the rank columns ``vectors`` after the last one.

    ``edges``: ``src``, ``dst``, ``w``.  ``start``: ``title`` of the nodes
    ranked 1.0 at round 0, or ``None`` for the sources of ``edges`` (which gives
    the same ranks after one or more rounds).  Every ranked node gets ``reset``,
    or with ``resets`` (one row per ``title``, a column for each of ``vectors``)
    the value given there, 0 where there is none.  ``stop_after`` ends the run
    after that round, as an interruption would, leaving the saved state behind.

    With ``state_dir`` every save is a Parquet folder there, and a later call
    with the same folder resumes from the last completed one.  Without it the
    lineage is cut by ``checkpoint()`` into the session's checkpoint folder,
    which keeps the rank vector partitioned by node for the next round.
    """
    resumable = state_dir is not None
    if not resumable:
        checkpoint_root(spark)
    last = rounds if stop_after is None else min(rounds, stop_after)
    # A save of a later round than asked for is of no use here.
    done = [s for s in _saved(spark, state_dir, "round") if s[0] <= last] if resumable else []
    if done:
        current, path = done[-1]
        ranks = spark.read.parquet(path)
    # The edges are counted once and cached hash-partitioned by ``src`` into a
    # number of partitions sized from that count; the rounds run with the
    # same number of shuffle partitions, so every round's aggregation leaves
    # the rank vector partitioned like the edges.  A lost cached partition is
    # recomputed from the graph.
    staged = edges.select("src", "dst", "w").persist(StorageLevel.MEMORY_AND_DISK)
    n_edges = staged.count()
    n_parts = max(spark.sparkContext.defaultParallelism, -(-n_edges // EDGES_PER_PARTITION))
    cached = (
        staged.repartition(n_parts, "src")
        .sortWithinPartitions("src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cached.count()
    staged.unpersist()
    # An adaptive plan does not tell how its rows are partitioned, so after each
    # checkpoint the rank vector would be shuffled and sorted again.
    settings = {"spark.sql.shuffle.partitions": str(n_parts), "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        if not done:
            current = 0
            if start is None:
                # Nodes without out-links give nothing to round 1, so the sources of
                # the cached edges are all the round-0 nodes that matter; they are
                # already partitioned by node.
                start = cached.select(F.col("src").alias("title")).distinct()
            ranks = start.select("title").distinct().select("title", *[F.lit(1.0).alias(v) for v in vectors])
        if resets is not None:
            given = resets.select(F.col("title").alias("dst"), *[F.col(v).alias(f"_reset_{v}") for v in vectors])

        while current < last:
            current += 1
            # A sort-merge join against the edges cached by ``src``: the rank
            # vector of the previous round is already hash-partitioned by node,
            # so neither side is shuffled and each round has one exchange, the
            # partially aggregated contributions.
            prev = ranks.withColumnRenamed("title", "src").hint("merge")
            contrib = cached.join(prev, "src").select("dst", *[(F.col(v) * F.col("w")).alias(v) for v in vectors])
            sums = contrib.groupBy("dst").agg(*[F.sum(v).alias(v) for v in vectors])
            if resets is not None:
                sums = sums.join(given, "dst", "left")
            ranks = sums.select(F.col("dst").alias("title"), *[
                ((F.lit(reset) if resets is None else F.coalesce(f"_reset_{v}", F.lit(0.0))) + F.lit(damping) * F.col(v)).alias(v)
                for v in vectors
            ])
            if current % save_every == 0 or current == last:
                if resumable:
                    ranks = _save(ranks, state_dir, "round", current)
                else:
                    ranks = ranks.checkpoint(eager=True)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
        cached.unpersist()
    return ranks


def pagerank(
    spark: SparkSession,
    graph: DataFrame,
    rounds: int = 21,
    damping: float = DAMPING,
    reset: float = RESET,
    state_dir: str | None = None,
    save_every: int = 5,
    stop_after: int | None = None,
) -> DataFrame:
    """Unnormalised PageRank of a ``title, links, out_degree`` graph."""
    return iterate_ranks(
        spark,
        weighted_edges(graph),
        graph.select("title") if rounds == 0 else None,
        rounds,
        damping,
        reset,
        state_dir=state_dir,
        save_every=save_every,
        stop_after=stop_after,
    )


def topic_pagerank(
    spark: SparkSession,
    graph: DataFrame,
    topics: DataFrame,
    rounds: int = 11,
    damping: float = DAMPING,
    reset: float = RESET,
    state_dir: str | None = None,
    save_every: int = 5,
) -> DataFrame:
    """PageRank in which only the titles of ``topics`` get ``reset``."""
    return iterate_ranks(
        spark,
        weighted_edges(graph),
        graph.select("title") if rounds == 0 else None,
        rounds,
        damping,
        resets=topics.select("title").distinct().withColumn("rank", F.lit(reset)),
        state_dir=state_dir,
        save_every=save_every,
    )


def topic_pageranks(
    spark: SparkSession,
    graph: DataFrame,
    topics: DataFrame,
    rounds: int = 11,
    damping: float = DAMPING,
    reset: float = RESET,
) -> DataFrame:
    """``topic_pagerank`` for each ``path`` of ``topics``: ``path``, ``title``, ``rank``.

    Only the names of the topics come to the driver.  ``TOPICS_TOGETHER`` of them
    at a time share one loop, in which a node is one row with a rank for each.
    """
    paths = sorted(r["path"] for r in topics.select("path").distinct().collect())
    ranked = spark.createDataFrame([], "path string, title string, rank double")
    for at in range(0, len(paths), TOPICS_TOGETHER):
        names = {f"rank{i}": path for i, path in enumerate(paths[at:at + TOPICS_TOGETHER])}
        resets = topics.groupBy("title").agg(
            *[F.max(F.when(F.col("path") == path, F.lit(reset))).alias(v) for v, path in names.items()]
        )
        ranks = iterate_ranks(
            spark, weighted_edges(graph), graph.select("title") if rounds == 0 else None, rounds, damping,
            resets=resets, vectors=tuple(names),
        )
        each = F.array(*[F.struct(F.lit(path).alias("path"), F.col(v).alias("rank")) for v, path in names.items()])
        ranked = ranked.union(ranks.select("title", F.explode(each).alias("r")).select("r.path", "title", "r.rank"))
    return ranked


def normalize_ranks(ranks: DataFrame) -> DataFrame:
    """``(rank - min) / (max - min)`` per title (its largest rank), 0.0 when max = min."""
    bounds = ranks.agg(F.min("rank").alias("_lo"), F.max("rank").alias("_hi"))
    best = ranks.groupBy("title").agg(F.max("rank").alias("rank"))
    # ``bounds`` is a one-row aggregate.
    return best.crossJoin(F.broadcast(bounds)).select(
        "title",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
        .otherwise((F.col("rank") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
        .alias("norm_rank"),
    )


def best_rank_per_title(ranks: DataFrame) -> DataFrame:
    return ranks.groupBy("title").agg(F.max("rank").alias("rank"))


def person_ranks(ranks: DataFrame, persons: DataFrame) -> DataFrame:
    """The ranks of the person titles, unchanged."""
    return ranks.join(persons.select("title"), "title", "left_semi")


def sort_by_score(df: DataFrame, score: str = "rank", key: str = "title") -> DataFrame:
    """The whole table in descending score order (rounded to 9 places), ties by key."""
    return df.orderBy(*score_order(score, key))


def rank_changes(spark: SparkSession, state_dir: str, start: DataFrame) -> DataFrame:
    """Per saved round k: ``round``, ``max_change`` and ``n_ranked``.

    ``max_change`` is the largest ``|rank_k(v) - rank_{k-1}(v)|`` over nodes
    ranked in either round, a missing rank counting as 0; round 0 is
    ``start`` (``title``) at 1.0.  Reads the rounds saved under ``state_dir``
    by ``iterate_ranks(..., save_every=1)``.
    """
    saved = dict(_saved(spark, state_dir, "round"))
    prev = start.select("title").distinct().withColumn("rank", F.lit(1.0))
    parts = []
    for k in sorted(saved):
        cur = spark.read.parquet(saved[k])
        if k - 1 in saved:
            prev = spark.read.parquet(saved[k - 1])
        elif k != 1:
            continue
        diff = prev.withColumnRenamed("rank", "_prev").join(cur, "title", "full_outer")
        parts.append(
            diff.agg(
                F.lit(k).alias("round"),
                F.max(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("_prev", F.lit(0.0)))).alias(
                    "max_change"
                ),
                F.count("rank").alias("n_ranked"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "round int, max_change double, n_ranked bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
