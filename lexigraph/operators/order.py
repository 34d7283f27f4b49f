"""Ordering helpers: top-k with positions and distributed global positions.

``top_k`` relies on Spark's ``TakeOrderedAndProject`` (each task keeps its own
best k before one bounded merge), so only k rows per task move.  A position
over a whole table is computed without a single-partition window: the sorted
rows are written once, each task's row count becomes an offset, and the
offsets (one row per task) are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.session import run_folder


def score_order(score: str, key: str) -> list[Column]:
    """Descending score rounded to 9 places, then the key in binary order."""
    return [F.round(F.col(score), 9).desc(), F.col(key).asc()]


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1."""
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is fine.
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: str, order: list[Column], k: int, position: str = "position"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1 within the group.

    Spark plans a ``WindowGroupLimit`` below the shuffle, so each task sends at
    most k rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def global_position(
    spark: SparkSession, df: DataFrame, order: list[Column], position: str = "position"
) -> DataFrame:
    """Number every row of ``df`` from 1 in ``order``, as a ``bigint`` column.

    The range-partitioned sort is written to the shared checkpoint folder with a
    per-task row id, so the numbering is fixed even if a task is retried.
    """
    folder = run_folder(spark, "positions")
    (
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .write.mode("errorifexists")
        .parquet(folder)
    )
    rows = spark.read.parquet(folder)
    part = F.shiftright(F.col("_row_id"), 33)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    # One row per written task: a size bound fixed by the partition count.
    return (
        rows.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(position, (local + F.col("_offset") + 1).cast("bigint"))
        .drop("_part", "_offset", "_row_id")
    )
