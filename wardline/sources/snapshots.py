"""Stored datasets: atomic replace, append-only batches, compute-or-reuse snapshots.

A dataset is a folder holding Parquet data folders and a ``_commits`` folder.
Every write goes to a data folder of its own; only after Spark's job commit
finishes is a small commit file published naming the data folders of the new
state. Readers follow the newest commit, so they see a complete old or a
complete new state; a failed write publishes nothing. Nothing is deleted:
superseded data folders stay until an operator prunes them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources import storage


def input_version(df: DataFrame) -> str:
    """A fingerprint of a frame's input, by which stored results are found again.

    A whole table read from files is known by its schema and their paths, sizes
    and modification times, without reading them. Any other frame, also one
    filtered or selected from such a table, is known by its schema, its row count
    and the sum of row hashes; each value is hashed with its NULL flag, so a value
    that moves to another column changes the sum.
    """
    schema = df.schema.json()
    whole = df._jdf.queryExecution().analyzed().children().isEmpty()
    files = sorted(df.inputFiles()) if whole else []
    if files:
        listing = "\n".join([schema, *(f"{f} {size} {time}" for f, (size, time) in
                                       zip(files, storage.file_states(df.sparkSession, files)))])
        return f"files-{hashlib.sha256(listing.encode()).hexdigest()[:32]}"
    values = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    h = F.xxhash64(*values).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("s")).first()
    return f"rows-{row['n']}-{int(row['s']) % (1 << 64):016x}-{hashlib.sha256(schema.encode()).hexdigest()[:16]}"


def _write_data(df: DataFrame, root: str, partition_by=None) -> str:
    name = f"data-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{name}")
    return name


def read_dataset(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The dataset's newest committed state (empty frame if ``schema`` is given and none exists)."""
    commits = storage.commits_since(spark, root, lambda c: c.get("mode") != "batch")
    state = commits and {**commits[-1], "data": [d for c in commits for d in c["data"]]}
    if not state:
        if schema is None:
            raise FileNotFoundError(f"no committed dataset at {root}")
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{d}" for d in state["data"]]
    if not paths:
        return spark.createDataFrame([], schema or state_schema(state))
    reader = spark.read
    if state.get("schema"):
        reader = reader.schema(state_schema(state))
    return reader.parquet(*paths)


def state_schema(state: dict):
    from pyspark.sql.types import StructType
    import json

    return StructType.fromJson(json.loads(state["schema"]))


def overwrite_dataset(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace the named dataset with ``df``, atomically; return what was stored."""
    spark = df.sparkSession
    root = f"{folder.rstrip('/')}/{name}"
    data = _write_data(df, root)
    storage.commit(spark, root, {"data": [data], "schema": df.schema.json(), "mode": "overwrite"})
    return read_dataset(spark, root)


def append_dataset(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Append ``df`` as a new batch; earlier batches are never rewritten.

    The commit names this batch alone, and readers add up all batches since the
    dataset was last replaced. Appends that run at the same time all survive.
    """
    spark = df.sparkSession
    root = f"{folder.rstrip('/')}/{name}"
    data = _write_data(df, root)
    storage.commit(spark, root, {"data": [data], "schema": df.schema.json(), "mode": "batch"})
    return read_dataset(spark, root)


def snapshot_or_compute(spark: SparkSession, folder: str, key: dict, compute) -> tuple[DataFrame, bool]:
    """Return the complete snapshot stored under ``key``, or compute, store and return it.

    ``key`` names the input version and parameters; the snapshot's folder is
    derived from it, so a snapshot of another input or strategy is never
    reused. The commit file is the completion marker: published only after
    the data write finished, so a stopped write is recomputed next time.
    Returns (frame, reused).
    """
    root = f"{folder.rstrip('/')}/" + "/".join(f"{k}={key[k]}" for k in sorted(key))
    state = storage.latest_commit(spark, root)
    if state is not None:
        return read_dataset(spark, root), True
    df = compute()
    data = _write_data(df, root)
    storage.commit(spark, root, {"data": [data], "schema": df.schema.json(), "mode": "snapshot",
                                 "key": {k: str(v) for k, v in key.items()}})
    return read_dataset(spark, root), False
