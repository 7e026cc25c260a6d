"""Exact-quota stratified splits, grouped folds, repeated folds and class weights.

Quotas are computed on the per-stratum count table (one row per stratum), and
members are chosen by rank of a seeded hash within their stratum, ranked with
the bucketed scan so no stratum is funnelled into one task. Membership thus
depends only on the seed and the data, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.ordering import edge_bucket, hash_bucket, ordered_scan, quantile_edges
from wardline.schema import CLINICAL, Roles


def _seeded_hash(seed: int, *cols) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def split_quotas(counts: DataFrame, stratum: str, test_size: float = 0.3,
                 tie_desc: bool = False) -> DataFrame:
    """Training and test seats per stratum with exact, largest-remainder quotas.

    ``n_test = ceil(test_size * n)``; stratum g gets ``floor(n_train * n_g / n)``
    training seats and the seats left go one each to the largest remainders,
    ties to the smaller stratum value. ``counts`` has one row per stratum
    (``stratum``, ``n_g``), so this runs on a frame of a handful of rows.
    """
    total = Window.partitionBy(F.lit(0))
    n = F.sum("n_g").over(total)
    staged = counts.withColumn("_n", n).withColumn(
        "_n_train", F.col("_n") - F.ceil(F.lit(test_size) * F.col("_n")).cast("long"))
    # Products of two row counts pass 64 bits from some billions of rows on.
    seats = F.col("_n_train").cast("decimal(19,0)") * F.col("n_g").cast("decimal(19,0)")
    staged = staged.withColumn("_seats", seats).withColumn("_base", F.expr("_seats div _n")) \
                   .withColumn("_rem", F.col("_seats") % F.col("_n"))
    order = [F.col("_rem").desc(), F.col(stratum).desc() if tie_desc else F.col(stratum)]
    staged = staged.withColumn("_left", F.col("_n_train") - F.sum("_base").over(total)) \
                   .withColumn("_seat", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    train = F.col("_base") + F.when(F.col("_seat") <= F.col("_left"), F.lit(1)).otherwise(F.lit(0))
    return staged.select(stratum, "n_g", train.alias("train_seats"), (F.col("n_g") - train).alias("test_seats"))


def stratified_split(units: DataFrame, key_cols: list[str], stratum: str, seed: int = 42,
                     test_size: float = 0.3, tie_desc: bool = False) -> DataFrame:
    """Add ``split`` ('train'/'test') to one row per unit, with exact stratum quotas.

    Units with the smallest seeded hashes in their stratum fill its training
    seats; the rank comes from the bucketed scan, and the quota table (one row
    per stratum) is broadcast.
    """
    counts = units.groupBy(stratum).agg(F.count(F.lit(1)).alias("n_g"))
    quotas = split_quotas(counts, stratum, test_size, tie_desc)
    h = _seeded_hash(seed, *key_cols)
    ranked = ordered_scan(units.withColumn("_h", h), [stratum], hash_bucket(F.col("_h")),
                          [F.col("_h")] + [F.col(c) for c in key_cols])
    joined = ranked.join(F.broadcast(quotas.select(stratum, "train_seats")), stratum)
    split = F.when(F.col("_rank") <= F.col("train_seats"), F.lit("train")).otherwise(F.lit("test"))
    return joined.select(*units.columns, split.alias("split"))


def stratified_group_split(strata: DataFrame, seed: int = 42, test_size: float = 0.3,
                           roles: Roles = CLINICAL) -> DataFrame:
    """70/30 split of patients stratified by ``Grupo``; one row per patient."""
    return stratified_split(strata.select(roles.entity, "Grupo"), [roles.entity], "Grupo", seed, test_size)


def stratified_row_split(rows: DataFrame, seed: int = 42, test_size: float = 0.3,
                         roles: Roles = CLINICAL) -> DataFrame:
    """70/30 split of rows stratified by label (remainder ties to label 0)."""
    units = rows.select(roles.entity, roles.order, roles.label)
    return stratified_split(units, [roles.entity, roles.order], roles.label, seed, test_size)


def rows_for_split(hours: DataFrame, manifest: DataFrame, side: str, roles: Roles = CLINICAL) -> DataFrame:
    """The hourly rows of patients on one side of a stored split, with ``split``.

    A join against the manifest, never a collected id list; Spark broadcasts
    the manifest only when its measured size is under the join threshold.
    """
    chosen = manifest.where(F.col("split") == side).select(roles.entity, "split")
    return hours.join(chosen, roles.entity, "inner").select(*hours.columns, "split")


def class_weights(rows: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """Add ``weight``: negatives/positives for positive rows, 1 for negative rows.

    Counted over all input rows by one global aggregate; with no positive row
    the job fails with an explicit error rather than dividing by zero.
    """
    label = F.col(roles.label)
    counts = rows.agg(F.count_if(label == 1).alias("_pos"), F.count_if(label == 0).alias("_neg"))
    # The count check comes first so every row, not only positive ones, raises.
    weight = (F.when(F.col("_pos") == 0,
                     F.raise_error(F.lit("class_weights: no positive row, weights are undefined")))
               .when(label == 1, F.col("_neg") / F.col("_pos")).otherwise(F.lit(1.0)).cast("double"))
    return rows.crossJoin(F.broadcast(counts)).withColumn("weight", weight).drop("_pos", "_neg")


def _greedy_segments(runs: list[tuple[int, int]], n_folds: int) -> list[tuple[int, int, int, list[int]]]:
    """Fold pattern of the lightest-fold-first deal, run by run.

    ``runs`` lists (size, number of groups) by size descending. Groups of one
    run are equal, so inside a run the deal is a few closed-form segments: the
    folds lighter than the lightest one plus one group rotate in a fixed order
    until they pass the next fold. Returns (size, start, length, pattern) rows,
    at most ``n_folds`` per distinct size.
    """
    loads = [0] * n_folds

    def key(f):
        return (loads[f], f)

    def while_below(f, other, size):
        d = loads[other] - loads[f]
        return -(-d // size) + (1 if d % size == 0 and f < other else 0)

    out = []
    for size, count in runs:
        start = 0
        while start < count:
            left = count - start
            order = sorted(range(n_folds), key=key)
            lo = order[0]
            raised = (loads[lo] + size, lo)
            active = [f for f in order if key(f) < raised]
            if len(active) == n_folds:
                take = left
            else:
                nxt = order[len(active)]
                rounds = min(while_below(f, nxt, size) for f in active)
                take = min(left, rounds * len(active))
            out.append((size, start, take, active))
            full, extra = divmod(take, len(active))
            for i, f in enumerate(active):
                loads[f] += size * (full + (1 if i < extra else 0))
            start += take
    return out


def group_kfold(rows: DataFrame, n_folds: int = 3, roles: Roles = CLINICAL) -> DataFrame:
    """Add ``fold`` to every row: patients dealt to folds of nearly equal row counts."""
    return rows.join(patient_folds(rows, n_folds, roles), roles.entity, "inner")


def patient_folds(rows: DataFrame, n_folds: int = 3, roles: Roles = CLINICAL) -> DataFrame:
    """One row per patient with its fold: folds of nearly equal row counts.

    Patients are taken by row count descending (equal counts by id
    descending), each to the fold with the fewest rows so far, ties to the
    lowest fold. The deal is computed per distinct row count (at most
    sqrt(2 x rows) of them) on the driver; each patient's place inside its
    count is a distributed rank, and the segment table is broadcast.
    """
    spark = rows.sparkSession
    sizes = rows.groupBy(roles.entity).agg(F.count(F.lit(1)).alias("_size"))
    runs = sizes.groupBy("_size").agg(F.count(F.lit(1)).alias("_groups")).orderBy(F.col("_size").desc()).collect()
    segments = _greedy_segments([(r["_size"], r["_groups"]) for r in runs], n_folds)
    seg = spark.createDataFrame(
        [(s, a, n, p) for s, a, n, p in segments],
        "_size long, _start long, _len long, _pattern array<int>")
    edges = quantile_edges(sizes, roles.entity, 64)
    ranked = ordered_scan(sizes, ["_size"], edge_bucket(F.col(roles.entity), edges, descending=True),
                          [F.col(roles.entity).desc()])
    idx = F.col("_rank") - 1
    placed = ranked.join(F.broadcast(seg), "_size").where((idx >= F.col("_start")) & (idx < F.col("_start") + F.col("_len")))
    fold = F.element_at(F.col("_pattern"), ((idx - F.col("_start")) % F.size("_pattern") + 1).cast("int"))
    return placed.select(roles.entity, fold.cast("int").alias("fold"))


def repeated_stratified_kfold(rows: DataFrame, n_folds: int = 3, repeats: int = 2, seed: int = 42,
                              roles: Roles = CLINICAL) -> DataFrame:
    """Label-balanced folds for each repeat, reshuffled per repeat.

    Per repeat, rows are ranked by a seeded hash of (repeat, key) inside each
    label and dealt round-robin, continuing across labels from the previous
    label's count: both per-label and overall fold sizes differ by at most 1.
    """
    units = rows.select(roles.entity, roles.order, roles.label) \
                .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    h = _seeded_hash(seed, "repeat", roles.entity, roles.order)
    ranked = ordered_scan(units.withColumn("_h", h), ["repeat", roles.label], hash_bucket(F.col("_h")),
                          [F.col("_h"), F.col(roles.entity), F.col(roles.order)])
    counts = units.groupBy("repeat", roles.label).agg(F.count(F.lit(1)).alias("_n"))
    offs = counts.select("repeat", roles.label, F.coalesce(F.sum("_n").over(
        Window.partitionBy("repeat").orderBy(roles.label).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    joined = ranked.join(F.broadcast(offs), ["repeat", roles.label])
    fold = ((F.col("_off") + F.col("_rank") - 1) % n_folds).cast("int")
    return joined.select(F.col("repeat").cast("int"), roles.entity, roles.order, fold.alias("fold"))
