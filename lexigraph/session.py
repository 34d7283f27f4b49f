"""Session-level helpers: table loading and shared scratch folders.

Jobs that cut lineage, save intermediate state or write their outputs need a
folder that every executor can reach.  That folder is the checkpoint
directory the session names (``spark.checkpoint.dir`` or the one set on the
SparkContext).  Only a local-mode session without one gets a private folder
of its own; on a cluster a missing setting is an error, never a fallback to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: An input of so few splits is small (a gigabyte at Spark's usual split size) and may be shuffled whole.
SMALL_SPLITS = 8


def load_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``.

    With ``spread`` a small input, such as a file of one row group, is spread
    over more cores, so the regular-expression and parsing work that follows
    runs in parallel.  A larger input is never moved for that.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread_input(df) if spread else df


def spread_input(df: DataFrame) -> DataFrame:
    """Deal ``df`` out over the session's cores if it has at most ``SMALL_SPLITS`` partitions and fewer than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SPLITS + 1):
        return df.repartition(min(cores, 8 * SMALL_SPLITS))
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one in local mode only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="lexigraph-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lexigraph-{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
