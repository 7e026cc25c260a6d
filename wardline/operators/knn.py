"""Nearest-row imputation within each patient.

For a gap in column c at row r, donors are the patient's other rows that
observe c. Their distance to r is ``sqrt(m / s * sum of squared differences)``
over the s usable columns both rows observe, where the usable columns are
the block's columns the patient observes at least once (m of them). Donors
with s = 0 are skipped. The k nearest (ties to the smaller order value) give
either their plain mean or an inverse-distance mean; zero-distance donors,
if any, take all the weight. Without a scored donor the patient's mean is
used. Donor values are always original observations.

Distributed shape: a window over each patient's hours deals and sorts the rows,
the only exchange, and marks where a stay begins. Tasks then take the rows in
batches of whole stays. The kernel measures stays of like length together in one
NumPy array, so short stays cost no call of their own, and takes the rows of long
ones in parts, so its memory is bounded.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.ingest import patient_order
from wardline.schema import CLINICAL, Roles
from wardline.session import ship_by_value

#: Distances held at once, unless one row of a long stay has more.
_DISTANCES = 1 << 16


@dataclass(frozen=True)
class KnnBlock:
    """One group of columns imputed together: their neighbours and weighting."""

    columns: tuple[str, ...]
    k: int
    weights: str  # "uniform" or "distance"


def _fill_block(values: np.ndarray, k: int, weights: str, starts=(0,)) -> np.ndarray:
    """Fill NaNs of one block (rows x columns); a stay begins at each of ``starts``, its rows in hour order."""
    if not len(values):
        return values.copy()
    starts = np.asarray(starts)
    observed = ~np.isnan(values)
    stay = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(values)))
    counts = np.add.reduceat(observed, starts, axis=0, dtype=np.int64)
    with np.errstate(invalid="ignore"):
        means = np.add.reduceat(np.where(observed, values, 0.0), starts, axis=0) / counts
    out = np.where(observed, values, means[stay])
    # Rows that observe nothing have no distance to any other: the mean stays.
    active = np.flatnonzero(observed.any(axis=1))
    n_active = np.bincount(stay[active], minlength=len(starts))
    first = np.cumsum(n_active) - n_active
    open_stays = np.flatnonzero((n_active > 1) & ((counts > 0) & (counts < n_active[:, None])).any(axis=1))
    by_length = open_stays[np.argsort(n_active[open_stays], kind="stable")]
    at = 0
    while at < len(by_length):
        # Stays up to an eighth longer than the shortest are padded to one length.
        longest = n_active[by_length[at]] * 9 // 8
        some = by_length[at:at + max(1, _DISTANCES // longest ** 2)]
        some = some[n_active[some] <= longest]
        at += len(some)
        place = np.arange(n_active[some[-1]])
        real = place < n_active[some, None]
        rows = active[np.where(real, first[some, None] + place, 0)]
        _fill_stays(out, values, observed[rows] & real[..., None], rows, (counts[some] > 0).sum(axis=1), k, weights)
    return out


def _fill_stays(out: np.ndarray, values: np.ndarray, seen: np.ndarray, rows: np.ndarray, m: np.ndarray, k: int, weights: str) -> None:
    """Fill the gaps of some stays in ``out``: ``rows`` and ``seen`` are (stay x place) and (stay x place x column)."""
    real, columns = seen.any(axis=2), np.flatnonzero(seen.any(axis=(0, 1)))
    # Column by column, so that NumPy runs along neighbouring numbers.
    seen = {j: np.ascontiguousarray(seen[..., j]) for j in columns}
    mask = {j: seen[j].astype(float) for j in columns}
    known = {j: np.where(seen[j], values[rows, j], 0.0) for j in columns}
    every = np.stack(list(mask.values()), axis=2)
    step = max(1, _DISTANCES // rows.size)
    for a in range(0, rows.shape[1], step):
        part = slice(a, a + step)
        shared = every[:, part] @ every.transpose(0, 2, 1)
        squares, diff = np.zeros_like(shared), np.empty_like(shared)
        for j in columns:
            np.subtract(known[j][:, part, None], known[j][:, None], out=diff)
            diff *= diff
            diff *= mask[j][:, part, None]
            diff *= mask[j][:, None]
            squares += diff
        with np.errstate(divide="ignore", invalid="ignore"):
            dist = np.sqrt(m[:, None, None] / shared * squares)
        dist[shared == 0] = np.inf
        for j in columns:
            # Padded places observe nothing at all, so they are no gaps.
            stay, place = np.nonzero(~seen[j][:, part] & real[:, part] & seen[j].any(axis=1)[:, None])
            if len(stay):
                donors = np.argsort(~seen[j], axis=1, kind="stable")[:, :seen[j].sum(axis=1).max()]
                near = dist[stay[:, None], place[:, None], donors[stay]]
                near[~np.take_along_axis(seen[j], donors, axis=1)[stay]] = np.inf
                found = _from_nearest(near, np.take_along_axis(known[j], donors, axis=1)[stay], k, weights)
                scored = ~np.isnan(found)
                out[rows[stay, a + place][scored], j] = found[scored]


def _from_nearest(dist: np.ndarray, values: np.ndarray, k: int, weights: str) -> np.ndarray:
    """Mean of the k nearest donors' values for each row of ``dist`` (row x donor), which is used up; NaN without any."""
    at = np.arange(len(dist))
    total, weighted, exact = np.zeros(len(dist)), np.zeros(len(dist)), np.zeros(len(dist), bool)
    for _ in range(min(k, dist.shape[1])):
        # Donors are in hour order, so the first of equal distances is the earlier hour.
        nearest = dist.argmin(axis=1)
        d = dist[at, nearest]
        dist[at, nearest] = np.inf
        if weights == "distance":
            exact |= d == 0
            with np.errstate(divide="ignore"):
                w = np.where(exact, d == 0, 1.0 / d)
        else:
            w = np.isfinite(d).astype(float)
        total += w
        weighted += w * values[at, nearest]
    with np.errstate(invalid="ignore"):
        return weighted / total


def _whole_stays(batches):
    """Tables of whole stays; ``_place`` is 1 in the first row of each."""
    held = []
    for batch in batches:
        begins = np.flatnonzero(batch.column("_place").to_numpy() == 1)
        if len(begins):
            cut = int(begins[-1])
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def knn_impute(df: DataFrame, blocks: tuple[KnnBlock, ...], roles: Roles = CLINICAL) -> DataFrame:
    """Apply the per-patient nearest-row fills of ``blocks``; all other columns pass through."""
    def run(batches):
        for stays in _whole_stays(batches):
            starts = np.flatnonzero(stays.column("_place").to_numpy() == 1)
            stays = stays.drop_columns("_place")
            for block in blocks:
                values = np.column_stack([stays.column(c).to_numpy().astype(float) for c in block.columns])
                for name, new in zip(block.columns, _fill_block(values, block.k, block.weights, starts).T):
                    stays = stays.set_column(stays.schema.get_field_index(name), name, pa.array(new, from_pandas=True))
            yield from stays.combine_chunks().to_batches()

    order = patient_order(roles) if roles.day in df.columns else [F.col(roles.order)]
    place = F.row_number().over(Window.partitionBy(roles.entity).orderBy(*order))
    return df.withColumn("_place", place).mapInArrow(run, df.schema)


VITAL_BLOCK = KnnBlock(CLINICAL.vitals, 3, "uniform")
LAB_BLOCK = KnnBlock(CLINICAL.labs, 5, "distance")


def knn_fill_uniform(df: DataFrame, roles: Roles = CLINICAL, k: int = 3) -> DataFrame:
    return knn_impute(df, (KnnBlock(tuple(roles.vitals), k, "uniform"),), roles)


def knn_fill_distance(df: DataFrame, roles: Roles = CLINICAL, k: int = 5) -> DataFrame:
    return knn_impute(df, (KnnBlock(tuple(roles.labs), k, "distance"),), roles)


def impute_knn(df: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """The 'knn' strategy: both blocks in one grouped pass, no table-wide fallback."""
    return knn_impute(df, (KnnBlock(tuple(roles.vitals), 3, "uniform"),
                           KnnBlock(tuple(roles.labs), 5, "distance")), roles)


ship_by_value(sys.modules[__name__])
