"""Small file-system helpers over Hadoop's FileSystem API (HDFS, object stores, local).

Only metadata work happens here (existence checks, commit files, listings);
data is always written and read by Spark.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession

COMMITS = "_commits"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def file_states(spark: SparkSession, paths: list[str]) -> list[tuple[int, int]]:
    """Size and modification time of each file; one listing for each folder."""
    found: dict[str, tuple[int, int]] = {}
    for folder in sorted({p.rsplit("/", 1)[0] for p in paths}):
        fs, p = _path_of_uri(spark, folder)
        for s in fs.listStatus(p):
            found[f"{folder}/{s.getPath().toUri().getRawPath().rsplit('/', 1)[1]}"] = (s.getLen(), s.getModificationTime())
    return [found[p] for p in paths]


def _path_of_uri(spark: SparkSession, uri: str):
    """As ``_path``, for locations in which special characters are escaped."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    jio = spark.sparkContext._jvm.java.io
    stream = fs.open(p)
    try:
        reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small file in one step: write a temporary name, rename to the new name.

    ``path`` must not exist yet; renaming onto a fresh name is atomic on HDFS
    and local file systems, so readers never see half a file.
    """
    fs, p = _path(spark, path)
    _, tmp = _path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def list_names(spark: SparkSession, path: str, dirs: bool | None = None) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        if dirs is None or bool(s.isDirectory()) == dirs:
            out.append(str(s.getPath().getName()))
    return sorted(out)


def commit(spark: SparkSession, root: str, payload: dict) -> str:
    """Record a new committed state of the dataset at ``root``; the newest commit wins."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}.json"
    create_text(spark, f"{root}/{COMMITS}/{name}", json.dumps(payload, sort_keys=True))
    return name


def latest_commit(spark: SparkSession, root: str) -> dict | None:
    names = [n for n in list_names(spark, f"{root}/{COMMITS}", dirs=False) if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text(spark, f"{root}/{COMMITS}/{names[-1]}"))


def commits_since(spark: SparkSession, root: str, whole) -> list[dict]:
    """The newest commits, oldest first, from the last one for which ``whole`` is true."""
    names = [n for n in list_names(spark, f"{root}/{COMMITS}", dirs=False) if n.endswith(".json")]
    found = []
    for name in reversed(names):
        found.insert(0, json.loads(read_text(spark, f"{root}/{COMMITS}/{name}")))
        if whole(found[0]):
            break
    return found
