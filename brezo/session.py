"""Session-level helpers: table loading, work folders and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one stored table ``<data_dir>/<name>.parquet`` with its own types."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Jobs that write (lakes, stores, stream checkpoints) put their files below
    it, so every executor and a restarted driver see the same files.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name: a private
        # temporary folder is the shared folder of this one JVM.
        folder = tempfile.mkdtemp(prefix="brezo-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir (a folder every "
        "executor can reach) before running jobs that write or checkpoint"
    )


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a pattern, in whatever store it names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = location.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(location)
    return [f.getPath().toString() for f in found or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(matching_paths(spark, path))


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/brezo-work/{job}/{uuid.uuid4().hex}"


def checked_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the
    join to a shuffle (and to adaptive execution, which may still broadcast it
    from runtime statistics).

    Reference tables (categories, currencies, rates, lexicons, class grids)
    are tiny; the count is one cheap job over them.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_below(df: DataFrame, row_bytes: Column, most: int = 32_000_000) -> DataFrame:
    """Broadcast ``df`` if its rows add up to at most ``most`` bytes, else leave
    the join to a shuffle.  Computes ``df`` once more for the sum."""
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= most else df


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder (eagerly).

    Cuts the lineage so a lost executor does not recompute the whole plan,
    and lets a result be both written and returned without recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
