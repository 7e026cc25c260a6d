"""Session helpers: the shared working folder and a few planner settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Stored snapshots, manifests and lineage cuts live under it, so every
    executor can read what another wrote and later runs find earlier results.
    The configured folder is used as is (Spark's own checkpoints go to a
    per-context subfolder of it). Only a local-mode session without the
    setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: a cluster run needs a shared folder for "
            "snapshots and lineage cuts")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-"))
    return sc.getCheckpointDir().rstrip("/")


def stored_dir(spark: SparkSession, purpose: str) -> str:
    """A stable folder under the shared folder for results reused across runs."""
    return f"{shared_dir(spark)}/wardline/{purpose}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run's intermediate output."""
    return f"{shared_dir(spark)}/wardline/runs/{purpose}-{uuid.uuid4().hex}"


#: Stage copies that this process wrote.
_stage_copies: list[str] = []


def cut_lineage(df):
    """Write ``df`` as Parquet under the shared folder and continue from the stored copy.

    The stored copy survives executor loss (unlike a local checkpoint), is
    computed once (a reliable RDD checkpoint computes twice unless cached),
    and starts a fresh plan with file statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "lineage")
    df.write.mode("errorifexists").parquet(path)
    _stage_copies.append(path)
    return spark.read.parquet(path)


def remove_stage_copies(spark: SparkSession) -> None:
    """Remove the copies that ``cut_lineage`` wrote in this process.

    Call it when the results of all jobs are stored: a frame that still reads
    from a copy can't be evaluated afterwards.
    """
    while _stage_copies:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_stage_copies.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ship_by_value(module) -> None:
    """Pickle a module's functions by value, so executors need no installed copy.

    Used by the modules whose kernels run in Python workers (grouped-map and
    stateful functions).
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
