"""Intermediate tables in the session's shared folder, and size-checked joins."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.session import run_folder

#: Rows of an id or key table that may be copied to every executor (about 100 MB as a hash table).
BROADCAST_ROWS = 1_000_000
#: Rows that Python gets at a time; each may hold a whole text.
ROWS_TO_PYTHON = 1000


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """While it lasts, Python gets at most ``ROWS_TO_PYTHON`` rows at a time; the session's setting comes back after."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    spark.conf.set(name, min(before, ROWS_TO_PYTHON) if before > 0 else ROWS_TO_PYTHON)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    What follows starts from these files, so a lost executor repeats no earlier
    work and a table that is used twice is computed once.
    """
    path = run_folder(df.sparkSession, label)
    with short_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its counted ``rows`` are within ``limit``, else as it is."""
    return F.broadcast(df) if rows <= limit else df


def drop_documents(docs: DataFrame, gone: DataFrame, key: Column) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in the only column of ``gone``; a null key is never dropped.

    The keys are staged and counted: few enough are broadcast, so the texts stay
    where they are; more are joined by a shuffle.
    """
    keys = staged(gone.toDF("gone_key").distinct(), "dropped-keys")
    return docs.join(small(keys, keys.count()), F.col("gone_key") == key, "left_anti")
