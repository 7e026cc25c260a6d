"""Global ranks, running sums and next-row values without a single-task window.

A window ordered over a whole group (all patients of a stratum, all scores of
a model) sends the group to one task. These helpers split the order into
buckets that are contiguous in it: each bucket is ranked by its own window,
while a small table of per-bucket totals, running-summed per group, supplies
the offsets. That table has (groups x buckets) rows, a bound fixed by the
caller, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BITS = 10


def hash_bucket(hash_col: Column, bits: int = DEFAULT_BITS) -> Column:
    """Bucket of a signed 64-bit hash, non-decreasing in its signed order."""
    return (F.shiftright(hash_col, 64 - bits) + F.lit(1 << (bits - 1))).cast("int")


def edge_bucket(value: Column, edges: list, descending: bool = False) -> Column:
    """Bucket of a value against sorted cut points (a bounded literal list)."""
    if not edges:
        return F.lit(0)
    arr = F.array(*[F.lit(e) for e in edges])
    b = F.size(F.filter(arr, lambda e: e < value))
    return (F.lit(len(edges)) - b) if descending else b


def quantile_edges(df: DataFrame, col: str, buckets: int = 64, accuracy: int = 10000) -> list:
    """Approximate cut points of a column: one small aggregate, ``buckets - 1`` values."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(col, probs, accuracy).alias("q")).first()
    return sorted(set(row["q"] or []))


def ordered_scan(df: DataFrame, group_cols: list[str], bucket: Column, order: list[Column],
                 sums: list[str] = (), leads: list[str] = ()) -> DataFrame:
    """Add ``_rank`` (1-based), inclusive running sums ``_cum_<c>`` and ``_next_<c>``.

    The global order is (bucket, order) within each group; ``bucket`` must be
    non-decreasing along ``order``. ``_next_<c>`` is the value of ``c`` on the
    following row of the group in that order (NULL on the last row).
    """
    group_cols = list(group_cols)
    b = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    run = local.rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.row_number().over(local).alias("_rn")]
    cols += [F.sum(c).over(run).alias(f"_lcum_{c}") for c in sums]
    cols += [F.lead(c).over(local).alias(f"_lnext_{c}") for c in leads]
    staged = b.select("*", *cols)

    totals = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                                   *[F.sum(c).alias(f"_tot_{c}") for c in sums])
    bw = Window.partitionBy(*group_cols).orderBy("_bucket")
    before = bw.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket", "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums])
    if leads:
        firsts = staged.where(F.col("_rn") == 1).select(*group_cols, "_bucket", *leads)
        following = firsts.select(*group_cols, "_bucket",
                                  *[F.lead(c).over(bw).alias(f"_bnext_{c}") for c in leads])
        offsets = offsets.join(following, group_cols + ["_bucket"], "left")
    joined = staged.join(F.broadcast(offsets), group_cols + ["_bucket"], "inner")
    out = {"_rank": F.col("_off_n") + F.col("_rn")}
    for c in sums:
        out[f"_cum_{c}"] = F.col(f"_off_{c}") + F.col(f"_lcum_{c}")
    for c in leads:
        out[f"_next_{c}"] = F.when(F.col("_rn") == F.col("_n"), F.col(f"_bnext_{c}")).otherwise(F.col(f"_lnext_{c}"))
    keep = [c for c in df.columns]
    return joined.select(*keep, *[v.alias(k) for k, v in out.items()])
