"""Removal of lines that many documents share, over levelled sorted runs.

A run is a stored table of line hashes with the number of documents that hold
the line, sorted by hash. Each new batch of documents drops what is known to be
common by merge-anti-joins and adds its own run. When a level holds enough runs
they are merged into one run of the next level, so a line is rewritten only a
logarithmic number of times; lines that reach the limit move to the runs of
common lines.

Lines are told apart by 64-bit hashes of their trimmed, case-folded bytes.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm import text as texts
from wardline.session import cut_lineage, scratch_path, ship_by_value


def line_hash(line: bytes, min_chars: int) -> int | None:
    """Hash of a line's key; None if the key is shorter than ``min_chars`` code points."""
    key = line.strip(texts.WHITE_SPACE).lower()
    if len(key) < min_chars or min_chars > 1 and len(key.decode("utf-8")) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(key)


class LineRuns:
    """The document counts of all lines seen so far.

    ``state`` names the stored runs and can be kept to go on with later batches.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fan_in: int = 3, state: dict | None = None) -> None:
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.state = state or {"levels": [[]], "common": []}

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row of ``line`` for each document and different line."""
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
        for path in self.state["common"]:
            counts = counts.join(self.spark.read.parquet(path).hint("merge"), "line", "left_anti")
        self.state["levels"][0].append(self._write(counts))
        level = 0
        while len(self.state["levels"][level]) >= self.fan_in:
            self._compact(level)
            level += 1

    def common(self) -> DataFrame:
        """All lines held by at least ``min_docs`` documents, as one column ``line``."""
        while sum(map(len, self.state["levels"])):
            self._compact(next(i for i, runs in enumerate(self.state["levels"]) if runs), last=True)
        found = [self.spark.read.parquet(p) for p in self.state["common"]]
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], "line long")

    def _compact(self, level: int, last: bool = False) -> None:
        """Merge a level's runs (with ``last``, all runs) and set apart what has become common."""
        levels = self.state["levels"]
        runs = sum(levels, []) if last else levels[level]
        merged = cut_lineage(reduce(DataFrame.unionByName, map(self.spark.read.parquet, runs))
                             .groupBy("line").agg(F.sum("docs").alias("docs")))
        self.state["common"].append(self._write(merged.where(F.col("docs") >= self.min_docs).select("line")))
        if last:
            self.state["levels"] = [[]]
            return
        levels[level] = []
        if len(levels) == level + 1:
            levels.append([])
        levels[level + 1].append(self._write(merged.where(F.col("docs") < self.min_docs)))

    def _write(self, run: DataFrame) -> str:
        path = scratch_path(self.spark, "line-run")
        run.repartition("line").sortWithinPartitions("line").write.parquet(path)
        return path


def document_lines(docs: DataFrame, text: str, key, min_chars: int) -> DataFrame:
    """One row for each document: its ``key`` and the hashes of its different ``lines``."""
    def run(batches):
        for batch in batches:
            found = [{h for line in (t or b"").split(b"\n") if (h := line_hash(line, min_chars)) is not None}
                     for t in batch.column(1).cast(pa.binary()).to_pylist()]
            values = np.fromiter((h for s in found for h in s), np.uint64).view(np.int64)
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], names=["key", "lines"])

    return docs.select(key.alias("key"), F.col(f"`{text}`").alias("text")).mapInArrow(run, "key long, lines array<long>")


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4,
                      text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Remove every line that at least ``min_docs`` documents hold, in all of them.

    Lines are compared without white space at both ends and with A-Z folded;
    lines with fewer than ``min_chars`` characters stay. The others are joined
    by a newline again. Adds ``n_lines`` (before) and ``n_dropped``, replacing
    input columns of these names. A null text stays null and counts as one
    empty line. Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text}`"))
    lines = cut_lineage(document_lines(docs, text, key, min_chars))
    runs = LineRuns(spark, min_docs)
    for k in range(batches):
        runs.add(lines.where(F.pmod("key", F.lit(batches)) == k).select(F.explode("lines").alias("line")))
    dropped = lines.select("key", F.explode("lines").alias("line")).join(runs.common(), "line", "left_semi") \
        .groupBy("key").agg(F.collect_set("line").alias("__drop"))

    keep = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    place = keep.index(text)
    joined = docs.select(*[F.col(f"`{c}`") for c in keep], key.alias("__key")) \
        .join(dropped.withColumnRenamed("key", "__key"), "__key", "left").select(*[f"`{c}`" for c in keep], "__drop")
    schema = T.StructType([*joined.schema.fields[:-1], T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])

    def strip(text_bytes: bytes | None, drop: list[int] | None) -> tuple[bytes | None, int, int]:
        n = (text_bytes or b"").count(b"\n") + 1
        if not drop:
            return text_bytes, n, 0
        gone = {h % (1 << 64) for h in drop}
        kept = [line for line in text_bytes.split(b"\n") if line_hash(line, min_chars) not in gone]
        return b"\n".join(kept), n, n - len(kept)

    def run(batches):
        for batch in batches:
            for part in texts.slices(batch, text):
                rows = [strip(t, d) for t, d in zip(part.column(place).cast(pa.binary()).to_pylist(),
                                                    part.column(len(keep)).to_pylist())]
                columns = part.columns[:-1]
                columns[place] = pa.array([r[0] for r in rows], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*columns, *[pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2)]], names=schema.names)

    return joined.mapInArrow(run, schema)


ship_by_value(texts)
ship_by_value(sys.modules[__name__])
