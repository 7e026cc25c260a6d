"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are packed in the order of their ids into segments, each a few blocks of
vectors (the block's forward index) with the largest and smallest value of every
dimension. From those, a query gets an upper bound for each block. It visits the
blocks in the order of their bounds and stops as soon as the next bound is below
its k-th best score so far, so no vector that could enter the result is left out.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm import blocks
from wardline.session import cut_lineage, ship_by_value

BLOCK = 256
SEGMENT_BLOCKS = 16
QUERY_ROWS = 512
_NO_ID = np.iinfo(np.int64).max
_NO_SCORE = -(1 << 62)


def quantised(vectors: DataFrame, id_column: str, vector: str, is_query: Column, scale: int = 256) -> DataFrame:
    """Rows (``id``, ``asks``, ``values``) with each component x as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out.
    Scores are whole numbers of 64 bits, so components must leave room for their sums.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("values"))


def build_index(rows: DataFrame) -> DataFrame:
    """Pack the rows of ``quantised`` into stored segments of equal dimension."""
    def run(batches):
        for batch in batches:
            ids = batch.column("id").fill_null(_NO_ID).to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            lists = batch.column("values")
            flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            starts = np.cumsum(sizes) - sizes
            for dims in np.unique(sizes):
                of = np.flatnonzero(sizes == dims)
                for at in range(0, len(of), BLOCK * SEGMENT_BLOCKS):
                    part = of[at:at + BLOCK * SEGMENT_BLOCKS]
                    values = flat[starts[part][:, None] + np.arange(dims)].reshape(len(part), dims)
                    edges = np.arange(0, len(part), BLOCK)
                    yield pa.RecordBatch.from_pydict({
                        "dims": pa.array([dims], pa.int32()), "ids": [ids[part].tobytes()], "asks": [asks[part].tobytes()],
                        "vectors": [values.tobytes()], "highest": [np.maximum.reduceat(values, edges).tobytes()],
                        "lowest": [np.minimum.reduceat(values, edges).tobytes()]})

    packed = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        run, "dims int, ids binary, asks binary, vectors binary, highest binary, lowest binary")
    return cut_lineage(packed.withColumn("segment", F.monotonically_increasing_id()))


def query_groups(index: DataFrame) -> DataFrame:
    """The index's query vectors in stored groups of up to ``QUERY_ROWS``."""
    def run(batches):
        waiting: dict[int, list] = {}

        def group(dims, rows):
            return pa.RecordBatch.from_pydict({"dims": pa.array([dims], pa.int32())} | {
                name: [np.concatenate([r[i] for r in rows]).tobytes()]
                for i, name in enumerate(("q_ids", "q_segments", "q_rows", "q_vectors"))})

        for batch in batches:
            for r in batch.to_pylist():
                asks = np.flatnonzero(np.frombuffer(r["asks"], bool))
                vectors = np.frombuffer(r["vectors"], np.int64).reshape(-1, r["dims"]) if r["dims"] else np.zeros((len(r["asks"]), 0), np.int64)
                for at in range(0, len(asks), QUERY_ROWS):
                    part = asks[at:at + QUERY_ROWS]
                    rows = waiting.setdefault(r["dims"], [])
                    if rows and sum(len(x[0]) for x in rows) + len(part) > QUERY_ROWS:
                        yield group(r["dims"], waiting.pop(r["dims"]))
                        rows = waiting.setdefault(r["dims"], [])
                    rows.append((np.frombuffer(r["ids"], np.int64)[part], np.full(len(part), r["segment"]), part, vectors[part]))
        for dims, rows in waiting.items():
            yield group(dims, rows)

    # A segment holds few queries; reading several in one task fills the groups.
    rows = index.select("segment", "dims", "ids", "asks", "vectors")
    packed = rows.coalesce(max(1, index.count() // 16)).mapInArrow(run, "dims int, q_ids binary, q_segments binary, q_rows binary, q_vectors binary")
    return cut_lineage(packed.withColumn("q_group", F.monotonically_increasing_id()))


class Best:
    """The k best (score, id) of each query of a group so far; ties go to smaller ids."""

    def __init__(self, queries: dict, k: int) -> None:
        self.ids = np.frombuffer(queries["q_ids"], np.int64)
        self.segments = np.frombuffer(queries["q_segments"], np.int64)
        self.rows = np.frombuffer(queries["q_rows"], np.int64)
        whole = np.frombuffer(queries["q_vectors"], np.int64).reshape(len(self.ids), queries["dims"])
        self.reach = np.abs(whole.astype(float)).max(initial=0)
        self.exact, self.vectors = whole, whole.astype(float)
        self.k = k
        self.scores = np.full((len(self.ids), k), _NO_SCORE)
        self.found = np.full((len(self.ids), k), _NO_ID)

    def visit(self, segment: dict) -> None:
        ids = np.frombuffer(segment["ids"], np.int64)
        shape = (-1, segment["dims"]) if segment["dims"] else (len(ids), 0)
        vectors = np.frombuffer(segment["vectors"], np.int64).reshape(shape)
        highest, lowest = (np.frombuffer(segment[n], np.int64).reshape(-(-len(ids) // BLOCK), segment["dims"]).astype(float)
                           for n in ("highest", "lowest"))
        # Doubles hold every sum exactly below 2^53; beyond it, whole numbers are summed.
        small = self.reach * max(np.abs(highest).max(initial=0), np.abs(lowest).max(initial=0)) * max(segment["dims"], 1) < 2 ** 53
        bounds = np.maximum(self.vectors, 0) @ highest.T + np.minimum(self.vectors, 0) @ lowest.T
        if not small:
            bounds += np.abs(bounds) * 1e-9 + 1
        order = np.argsort(-bounds, axis=1, kind="stable")
        for turn in range(order.shape[1]):
            block = order[:, turn]
            open_queries = np.flatnonzero(bounds[np.arange(len(block)), block] >= self.scores[:, -1])
            if not len(open_queries):
                break
            for b in np.unique(block[open_queries]):
                q = open_queries[block[open_queries] == b]
                rows = slice(b * BLOCK, (b + 1) * BLOCK)
                if small:
                    scores = (self.vectors[q] @ vectors[rows].astype(float).T).astype(np.int64)
                else:
                    scores = self.exact[q] @ vectors[rows].T
                own = np.flatnonzero((self.segments[q] == segment["segment"]) & (self.rows[q] // BLOCK == b))
                self._take(q, scores, ids[rows], own, self.rows[q[own]] - b * BLOCK)

    def _take(self, q, scores, ids, own, own_row) -> None:
        hit = scores >= self.scores[q, -1:]
        hit[own, own_row] = False
        at, column = np.nonzero(hit)
        if not len(at):
            return
        # New hits join the old ones of their query; the k first in order stay.
        changed = np.unique(at)
        owner = np.concatenate([at, np.repeat(changed, self.k)])
        score = np.concatenate([scores[at, column], self.scores[q[changed]].ravel()])
        found = np.concatenate([ids[column], self.found[q[changed]].ravel()])
        order = np.lexsort((found, -score, owner))
        owner = owner[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        keep = place < self.k
        self.scores[q[owner[keep]], place[keep]] = score[order][keep]
        self.found[q[owner[keep]], place[keep]] = found[order][keep]


def search(index: DataFrame, k: int) -> DataFrame:
    """The k best other vectors of each query: ``query_id``, ``rank`` from 1, ``id``, ``score``.

    A repeated row is a vector of its own, and so another row's neighbour. Rows
    without an id come last among ties. Vectors of different lengths don't meet.
    """
    def run(segments: pa.Table, groups: pa.Table) -> pa.Table:
        best = [(g["q_group"], Best(g, k)) for g in groups.to_pylist()]
        for i in range(len(segments) if best else 0):
            segment = segments.slice(i, 1).to_pylist()[0]
            for _, b in best:
                b.visit(segment)
        parts = [[np.zeros(0, np.int64)] * 5]
        for group, b in best:
            at, column = np.nonzero(b.scores > _NO_SCORE)
            parts.append([np.full(len(at), group), at, b.ids[at], b.found[at, column], b.scores[at, column]])
        columns = [np.concatenate(c) for c in zip(*parts)]
        columns[3] = pa.array(columns[3], mask=columns[3] == _NO_ID)
        return pa.table(columns, names=["q_group", "q_row", "query_id", "id", "score"])

    partial = blocks.meet(index.drop("asks"), query_groups(index), "dims", run,
                          "q_group long, q_row long, query_id long, id long, score long")
    order = Window.partitionBy("q_group", "q_row").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")


ship_by_value(sys.modules[__name__])
