"""Click distances: how many links away each node is from a set of titles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "path string, title string, n_clicks int"


def click_distances(spark: SparkSession, graph: DataFrame, topics: DataFrame, state_dir: str) -> DataFrame:
    """Smallest number of links from any title of a topic to each node: ``path``, ``title``, ``n_clicks``.

    ``graph``: ``title`` (one row each) and ``links``; ``topics``: ``path`` and
    ``title``, of which those that are no node, and '', count for nothing.  All
    topics advance together, one click per step.  Every step writes the nodes it
    reaches first to a folder of its own under ``state_dir``, and the next step
    starts from these files.  The links stay cached by source, so a step moves only
    newly reached nodes; a node that many links lead to is one row before any join.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A title without links keeps one row, with a null target.
    links = graph.select(F.col("title").alias("src"), F.explode_outer(F.array_distinct("links")).alias("dst"))
    links = links.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = links.select(F.col("src").alias("title")).union(links.select("dst"))
    new = nodes.join(topics.where("title != ''").select("path", "title").distinct(), "title").select("path", "title").distinct()
    folders: list[str] = []
    while True:
        folders.append(f"{state_dir}/clicks-{len(folders):06d}")
        new.select("path", "title", F.lit(len(folders) - 1).alias("n_clicks")).write.parquet(folders[-1])
        latest = spark.read.schema(SCHEMA).parquet(folders[-1])
        reached = spark.read.schema(SCHEMA).parquet(*folders)
        if latest.isEmpty():
            links.unpersist()
            return reached
        ahead = latest.join(links.where("dst IS NOT NULL"), F.col("title") == F.col("src"))
        new = ahead.select("path", F.col("dst").alias("title")).distinct().join(reached, ["path", "title"], "left_anti")
