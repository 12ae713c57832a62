"""Where jobs keep their intermediate files.

Jobs that cut lineage or land a stream write under the shared folder the
session names in ``spark.checkpoint.dir`` (or the SparkContext checkpoint
folder).  Only when neither is set and the session runs in local mode, as in
a test, a fresh temporary folder is made and registered; a cluster session
without a shared folder is an error, since a machine-local folder would not
survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="hourcast-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/hourcast/{name}-{uuid.uuid4().hex[:12]}"


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in ``spark.sql.shuffle.partitions`` parts by ``keys``, for steps that hold all groups of a part in memory.

    Spark would merge parts until there is one for each core, however many rows that is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def cut_lineage(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used where one intermediate table feeds several downstream jobs; the
    written copy also means a lost executor does not replay the raw scan.
    With ``free_shuffles``, Spark deletes what it shuffled for ``df`` at once,
    not when the session ends or next collects garbage.
    """
    checkpoint_root(df.sparkSession)
    if not free_shuffles:
        return df.checkpoint(eager=True)
    with _setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        return df.select("*").checkpoint(eager=True)  # the setting holds for a new query only


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, Spark lists many folders or files in four tasks for each core at most.

    Else each of up to 10,000 gets a task of its own, which takes far longer to start than to list it.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = min(int(spark.conf.get(name)), 4 * spark.sparkContext.defaultParallelism)
    with _setting(spark, name, str(tasks)):
        yield
