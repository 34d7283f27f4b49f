"""Structured Streaming variants of the batch jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off and each input row counts once:

* ``stream_articles`` appends the real articles of arriving page records to a
  Parquet file sink (exactly-once through the sink's commit log).
* ``stream_dump_records`` cuts each micro-batch of dump lines into page records
  in parallel and hands every file's open end on to the next batch (the text from
  a still-open ``<page>``, or the last few characters, for tags split across
  batches), so a page may span any number of micro-batches.
* ``stream_pattern_counts`` and ``stream_word_frequencies`` keep running
  aggregates in the state store.  Each micro-batch writes only the keys it
  changed, to a new folder named after its batch id; the current table is,
  per key, the row of the latest batch, so a replayed batch changes nothing.
  ``compact_deltas`` folds the deltas into one table that later reads start
  from.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigraph.functions.text import word_array
from lexigraph.operators.dump import open_ends, scan_dump_chunks, stitch_records
from lexigraph.operators.pages import filter_articles, parse_pages
from lexigraph.operators.patterns import _count_columns
from lexigraph.session import list_children, path_exists, run_folder

PAGE_LINES_SCHEMA = "path string, xml string"
DUMP_LINES_SCHEMA = "path string, line_no bigint, line string"
TEXT_LINES_SCHEMA = "path string, line_no bigint, line string"


def read_stream(spark: SparkSession, folder: str, schema: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` (optionally only files matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        return reader.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{pattern}")
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """The one-file table ``<tables_dir>/<name>.parquet`` read as a stream."""
    return read_stream(spark, tables_dir, schema, pattern=f"{name}[.]parquet")


def _run(query_writer, available_now: bool = True):
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ---- articles -----------------------------------------------------------------


def stream_articles(pages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Append the articles of a stream of page records to ``out_dir``."""
    arts = filter_articles(parse_pages(pages)).select("path", "title", "text")
    return _run(
        arts.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append"),
        available_now,
    )


# ---- dump ingest -----------------------------------------------------------------


#: Sorts a file's open end before its next lines.
_BEFORE_ALL_LINES = -(2**63)


def stream_dump_records(dump_lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                        n_chunks: int | None = None):
    """Append page records cut from a stream of dump lines to ``out_dir``; ``dump_records`` reads them.

    Lines of one file must arrive in ``line_no`` order across micro-batches;
    within a batch they are sorted.  A batch is cut in chunks like a whole dump,
    so a large file takes many tasks.  With its records each batch saves, in the
    same write, the open end of every file so far: a few characters, or all of a
    page that is still open.  The next batch puts it before the file's new lines.
    A page still open at the end of its file yields nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _completed(spark, out_dir, "b")
        if any(b == batch_id for b, _ in done):
            return  # saved before a stop, and now handed out again
        lines = batch.select("path", "line_no", "line")
        if done:
            ends = spark.read.parquet(done[-1][1]).where("kind = 'open'")
            lines = lines.unionByName(
                ends.select("path", F.lit(_BEFORE_ALL_LINES).alias("line_no"), F.col("xml").alias("line")))
        scan = run_folder(spark, "dump-scan")
        scan_dump_chunks(lines, n_chunks).write.mode("errorifexists").parquet(scan)
        scanned = spark.read.parquet(scan)
        records = stitch_records(scanned).withColumn("kind", F.lit("record"))
        ends = open_ends(scanned).select("path", F.col("line").alias("xml"), F.lit("open").alias("kind"))
        records.unionByName(ends).write.mode("errorifexists").parquet(_batch_folder(out_dir, batch_id))

    return _run(dump_lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def dump_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """``path``, ``xml`` of all page records that a stream of dump lines has completed."""
    folders = [p for _, p in _completed(spark, out_dir, "b")]
    if not folders:
        return spark.createDataFrame([], "path string, xml string")
    return spark.read.parquet(*folders).where("kind = 'record'").select("path", "xml")


# ---- running aggregates ------------------------------------------------------------


def _batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/b{batch_id:010d}-{uuid.uuid4().hex[:8]}"


def _delta_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
            .write.mode("errorifexists")
            .parquet(_batch_folder(out_dir, batch_id))
        )

    return write


def _completed(spark: SparkSession, out_dir: str, kind: str) -> list[tuple[int, str]]:
    """Completed ``<kind><batch id>-<token>`` folders under ``out_dir`` as (batch id, path)."""
    found = []
    for n in list_children(spark, out_dir):
        m = re.fullmatch(kind + r"(\d{10})-[0-9a-f]+", n)
        if m and path_exists(spark, f"{out_dir}/{n}/_SUCCESS"):
            found.append((int(m.group(1)), f"{out_dir}/{n}"))
    return sorted(found)


def read_latest(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current table of a delta folder: per key, the row of the latest batch.

    Reading starts from the newest compaction (see ``compact_deltas``), if
    any, and applies only the deltas of later batches.
    """
    compactions = _completed(spark, out_dir, "c")
    since = compactions[-1][0] if compactions else -1
    folders = [p for b, p in _completed(spark, out_dir, "b") if b > since]
    if compactions:
        folders.append(compactions[-1][1])
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*folders)
    values = [f.name for f in schema.fields if f.name not in keys]
    if keys:
        latest = rows.groupBy(*keys).agg(
            *[F.max_by(F.col(v), F.col("_batch")).alias(v) for v in values]
        )
    else:
        top = rows.agg(F.max("_batch").alias("_top"))
        # ``top`` is a one-row aggregate.
        latest = rows.join(F.broadcast(top), F.col("_batch") == F.col("_top")).limit(1)
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def compact_deltas(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType) -> None:
    """Write the current table once, tagged with the latest batch id.

    Later reads start from it instead of replaying every delta; nothing is
    removed, so the older folders stay until their owner deletes them.
    """
    deltas = _completed(spark, out_dir, "b")
    if not deltas:
        return
    upto = deltas[-1][0]
    current = read_latest(spark, out_dir, keys, schema).withColumn("_batch", F.lit(upto).cast("bigint"))
    current.write.mode("errorifexists").parquet(f"{out_dir}/c{upto:010d}-{uuid.uuid4().hex[:8]}")


PATTERN_COUNT_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_quotations", "n_years", "n_dates")]
)
WORD_COUNT_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]
)


def stream_pattern_counts(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Keep quotation, year and date totals of a stream of text lines."""
    totals = lines.agg(*_count_columns("line"))
    return _run(
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_delta_writer(out_dir)),
        available_now,
    )


def stream_word_frequencies(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Keep per-word counts of a stream of text lines."""
    counts = lines.select(F.explode(word_array("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_delta_writer(out_dir)),
        available_now,
    )


def current_pattern_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest totals, or a row of zeros before any line has arrived."""
    got = read_latest(spark, out_dir, [], PATTERN_COUNT_SCHEMA)
    zeros = spark.createDataFrame([(0, 0, 0)], PATTERN_COUNT_SCHEMA)
    # At most one row each: the latest totals win over the zero row.
    got = got.withColumn("_o", F.lit(0)).unionByName(zeros.withColumn("_o", F.lit(1)))
    got = got.orderBy("_o").limit(1).drop("_o")
    return got.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in got.columns])


def current_word_frequencies(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["word"], WORD_COUNT_SCHEMA)
