"""Approximate nearest neighbours by inner product from randomly rotated one-bit codes.

Every vector is rotated at random into ``code_bits`` dimensions and keeps the sign
of each. The signs, with two correction scalars, give an unbiased estimate of its
inner product with any query and the width of the error around it. A search scans
the codes and scores only those vectors exactly whose estimate, widened by its
error, reaches the k-th best exact score found so far.

The rotation depends on the dimension alone: nothing is fitted, and every vector
is in the index.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm import blocks
from wardline.session import cut_lineage, ship_by_value

SEGMENT = 4096
QUERY_ROWS = 512
#: Errors are at most so many standard deviations wide; beyond them lies 1 estimate in 700.
DEVIATIONS = 3.0
_PAIRS = 1 << 16
_NO_ID = np.iinfo(np.int64).max


def code_bits(dims: int) -> int:
    """Bits of a code: whole 64-bit words, and enough of them to tell short vectors apart."""
    return max(256, -(-dims // 64) * 64)


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """A random matrix with orthonormal columns, from ``dims`` to ``code_bits(dims)`` dimensions."""
    random = np.random.default_rng(dims).standard_normal((code_bits(dims), dims))
    return np.linalg.qr(random)[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of each rotated row, its correction factor and the width of its error.

    For a query q of length 1, ``factor * (signs @ rotated q)`` estimates the inner
    product; ``width`` is one bound for the error of that estimate. Both scale with
    the vector's own length.
    """
    bits = code_bits(vectors.shape[1])
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    length = largest[:, 0] * np.linalg.norm(vectors / largest, axis=1)
    rotated = (vectors / length[:, None]) @ rotation(vectors.shape[1]).T
    # Cosine of the angle between the rotated vector and its signs.
    cosine = np.minimum(np.abs(rotated).sum(axis=1) / np.sqrt(bits), 1)
    width = DEVIATIONS * np.sqrt(1 - cosine ** 2) / cosine / np.sqrt(bits - 1) + 1e-5
    return np.packbits(rotated > 0, axis=1), length / cosine / np.sqrt(bits), length * width


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null or zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def build_index(vectors: DataFrame, id_column: str, vector: str, is_query: Column) -> DataFrame:
    """Encode all usable vectors and store them in segments of up to ``SEGMENT`` of one dimension."""
    def run(batches):
        for batch in batches:
            ids = batch.column("id").fill_null(_NO_ID).to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            lists = batch.column("values")
            flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            starts = np.cumsum(sizes) - sizes
            for dims in np.unique(sizes):
                of = np.flatnonzero(sizes == dims)
                for at in range(0, len(of), SEGMENT):
                    part = of[at:at + SEGMENT]
                    values = flat[starts[part][:, None] + np.arange(dims)]
                    codes, factors, widths = encode(values)
                    yield pa.RecordBatch.from_pydict({
                        "dims": pa.array([dims], pa.int32()), "ids": [ids[part].tobytes()], "asks": [asks[part].tobytes()],
                        "codes": [codes.tobytes()], "factors": [factors.tobytes()], "widths": [widths.tobytes()],
                        "vectors": [values.tobytes()]})

    rows = vectors.where(usable(vector)).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.col(vector).cast("array<double>").alias("values"))
    packed = rows.repartitionByRange("id").mapInArrow(
        run, "dims int, ids binary, asks binary, codes binary, factors binary, widths binary, vectors binary")
    return cut_lineage(packed.withColumn("segment", F.monotonically_increasing_id()))


def query_groups(index: DataFrame) -> DataFrame:
    """The index's queries in stored groups of up to ``QUERY_ROWS``, each with its place in the index."""
    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                asks = np.flatnonzero(np.frombuffer(r["asks"], bool))
                vectors = np.frombuffer(r["vectors"]).reshape(-1, r["dims"])
                for at in range(0, len(asks), QUERY_ROWS):
                    part = asks[at:at + QUERY_ROWS]
                    yield pa.RecordBatch.from_pydict({
                        "dims": pa.array([r["dims"]], pa.int32()), "q_ids": [np.frombuffer(r["ids"], np.int64)[part].tobytes()],
                        "q_places": [(r["segment"] * SEGMENT + part).tobytes()], "q_vectors": [vectors[part].tobytes()]})

    packed = index.select("segment", "dims", "ids", "asks", "vectors").mapInArrow(
        run, "dims int, q_ids binary, q_places binary, q_vectors binary")
    return cut_lineage(packed.withColumn("q_group", F.monotonically_increasing_id()))


class Found:
    """The k best vectors of each query of a group so far; ties go to smaller ids."""

    def __init__(self, group: dict, k: int) -> None:
        self.ids, self.places = (np.frombuffer(group[c], np.int64) for c in ("q_ids", "q_places"))
        self.vectors = np.frombuffer(group["q_vectors"]).reshape(len(self.ids), -1)
        largest = np.abs(self.vectors).max(axis=1)
        self.lengths = largest * np.linalg.norm(self.vectors / largest[:, None], axis=1)
        self.rotated = ((self.vectors / self.lengths[:, None]) @ rotation(self.vectors.shape[1]).T).astype(np.float32)
        self.k = k
        self.scores = np.full((len(self.ids), k), -np.inf)
        self.found = np.full((len(self.ids), k), _NO_ID)

    def visit(self, segment: "Segment") -> None:
        estimates = (self.rotated @ segment.signs.T) * segment.factors
        own = np.flatnonzero(self.places // SEGMENT == segment.number)
        estimates[own, self.places[own] % SEGMENT] = -np.inf
        first = np.flatnonzero(np.isneginf(self.scores[:, -1]))
        if len(first):
            # Nothing is known of these queries yet: the best estimates give a first bound.
            most = min(self.k, estimates.shape[1])
            best = np.argpartition(-estimates[first], most - 1, axis=1)[:, :most]
            at, row = np.repeat(first, most), best.ravel()
            real = ~np.isneginf(estimates[at, row])
            self._score(at[real], row[real], segment)
            estimates[at, row] = -np.inf
        bounds = self.scores[:, -1] / self.lengths
        at, row = np.nonzero((estimates + segment.widths >= bounds[:, None]) & ~np.isneginf(estimates))
        self._score(at, row, segment)

    def _score(self, at: np.ndarray, row: np.ndarray, segment: "Segment") -> None:
        for i in range(0, len(at), _PAIRS):
            q, r = at[i:i + _PAIRS], row[i:i + _PAIRS]
            self._take(q, segment.ids[r], (self.vectors[q] * segment.vectors[r]).sum(axis=1))

    def _take(self, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        near = scores >= self.scores[at, -1]
        at, ids, scores = at[near], ids[near], scores[near]
        changed = np.unique(at)
        owner = np.concatenate([at, np.repeat(changed, self.k)])
        score = np.concatenate([scores, self.scores[changed].ravel()])
        found = np.concatenate([ids, self.found[changed].ravel()])
        order = np.lexsort((found, -score, owner))
        owner = owner[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        keep = place < self.k
        self.scores[owner[keep], place[keep]] = score[order][keep]
        self.found[owner[keep], place[keep]] = found[order][keep]


class Segment:
    """A stored segment, its codes unpacked to signs."""

    def __init__(self, row: dict) -> None:
        self.number = row["segment"]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        self.factors, self.widths = np.frombuffer(row["factors"]), np.frombuffer(row["widths"])
        bits = np.unpackbits(np.frombuffer(row["codes"], np.uint8).reshape(len(self.ids), -1), axis=1)
        self.signs = bits.astype(np.float32) * 2 - 1


def search(index: DataFrame, k: int) -> DataFrame:
    """The k nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``id``, ``score``.

    Scores are exact inner products in double precision. A repeated row is a vector
    of its own, and so another row's neighbour. Rows without an id come last among
    ties. Vectors of different lengths don't meet.
    """
    def run(segments: pa.Table, groups: pa.Table) -> pa.Table:
        best = [Found(g, k) for g in groups.to_pylist()]
        for i in range(len(segments) if best else 0):
            segment = Segment(segments.slice(i, 1).to_pylist()[0])
            for b in best:
                b.visit(segment)
        parts = [(b, *np.nonzero(b.scores > -np.inf)) for b in best]
        join = lambda of: np.concatenate([of(*p) for p in parts] or [np.zeros(0, np.int64)])
        found = join(lambda b, at, column: b.found[at, column])
        return pa.table({"place": join(lambda b, at, _: b.places[at]), "query_id": join(lambda b, at, _: b.ids[at]),
                         "id": pa.array(found, mask=found == _NO_ID),
                         "score": join(lambda b, at, column: b.scores[at, column]).astype(float)})

    partial = blocks.meet(index.drop("asks"), query_groups(index), "dims", run,
                          "place long, query_id long, id long, score double")
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")


ship_by_value(sys.modules[__name__])
