"""Imputation diagnostics: how each method changes a column's values and the
correlation structure. Every chart of a notebook becomes the table behind it.

Variants are frames with the same key and measurement columns, one per
imputation method, stacked with a ``method`` label. Aggregates work on the
stacked frame, grouped by method, so one pass covers all methods.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.ordering import edge_bucket, ordered_scan, quantile_edges
from wardline.schema import CLINICAL, Roles
from wardline.session import cut_lineage, ship_by_value


def stack_variants(variants: dict[str, DataFrame], column: str, roles: Roles = CLINICAL) -> DataFrame:
    """One row per method and input row: method, key and the column's value."""
    parts = [df.select(F.lit(name).alias("method"), roles.entity, roles.order, F.col(column).alias("value"))
             for name, df in variants.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kde_comparison(stacked: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per method on a grid of ``points`` from min - 3h to max + 3h.

    Bandwidth ``h = stddev_samp * n^(-1/5)``. Values are first collapsed to
    (method, value, count); each task adds up its values' densities on the grid,
    so the last shuffle carries methods x points partial sums of each task.
    """
    vals = stacked.where(F.col("value").isNotNull())
    params = vals.groupBy("method").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    h = F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    params = params.withColumn("h", h).where((F.col("n") >= 2) & (F.col("h") > 0)).select(
        "method", "n", "h", (F.col("lo") - 3 * F.col("h")).alias("x0"),
        ((F.col("hi") + 3 * F.col("h")) - (F.col("lo") - 3 * F.col("h"))).alias("span"))
    distinct = vals.groupBy("method", "value").agg(F.count(F.lit(1)).alias("cnt"))

    def run(frames):
        # One row for each method and grid point, added up over the task's values.
        sums: dict[tuple, np.ndarray] = {}
        for frame in frames:
            for key, f in frame.groupby(["method", "n", "h", "x0", "span"]):
                _, _, h, x0, span = key
                x = x0 + np.arange(points) * span / (points - 1)
                value, count = f["value"].to_numpy(), f["cnt"].to_numpy()
                total = sums.setdefault(key, np.zeros(points))
                for at in range(0, len(value), 4096):
                    z = (x[:, None] - value[at:at + 4096]) / h
                    total += np.exp(-(z * z) / 2) @ count[at:at + 4096]
        for (method, n, h, x0, span), total in sums.items():
            yield pd.DataFrame({"method": method, "point_index": range(points), "x": x0 + np.arange(points) * span / (points - 1),
                                "density": total / (n * h * math.sqrt(2 * math.pi))})

    # At most one row per method: broadcast.
    spread = distinct.join(F.broadcast(params), "method").mapInPandas(run, "method string, point_index int, x double, density double")
    return spread.groupBy("method", "point_index").agg(F.first("x").alias("x"), F.sum("density").alias("density"))


def exact_quantiles(stacked: DataFrame, probs: list[float], buckets: int = 64) -> DataFrame:
    """Linear-interpolated quantiles per method (rank p(n-1)), found by rank, not by sorting in one task.

    Distinct values with counts are running-summed per method with the
    bucketed scan; the two order statistics around each wanted rank are
    picked by a range match against a small broadcast table of wanted ranks.
    """
    vals = stacked.where(F.col("value").isNotNull())
    distinct = vals.groupBy("method", "value").agg(F.count(F.lit(1)).alias("cnt"))
    edges = quantile_edges(distinct, "value", buckets)
    scan = ordered_scan(distinct, ["method"], edge_bucket(F.col("value"), edges), [F.col("value")], sums=["cnt"])
    scan = scan.select("method", "value", (F.col("_cum_cnt") - F.col("cnt")).alias("_before"),
                       F.col("_cum_cnt").alias("_upto"))
    n = vals.groupBy("method").agg(F.count(F.lit(1)).alias("n"))
    wanted = n.select("method", "n", F.explode(F.array(*[F.lit(p) for p in probs])).alias("p")) \
              .withColumn("pos", F.col("p") * (F.col("n") - 1)) \
              .withColumn("r_lo", F.floor("pos").cast("long")).withColumn("r_hi", F.ceil("pos").cast("long"))
    ranks = wanted.select("method", "p", "r_lo", "r_hi", "pos",
                          F.explode(F.array(F.struct(F.lit("lo").alias("side"), F.col("r_lo").alias("r")),
                                            F.struct(F.lit("hi").alias("side"), F.col("r_hi").alias("r")))).alias("_w"))
    ranks = ranks.select("method", "p", "pos", "r_lo", "_w.side", "_w.r")
    # methods x probs x 2 rows: broadcast.
    hit = scan.join(F.broadcast(ranks), "method").where((F.col("_before") <= F.col("r")) & (F.col("r") < F.col("_upto")))
    both = hit.groupBy("method", "p").agg(
        F.first("pos").alias("pos"), F.first("r_lo").alias("r_lo"),
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("v_hi"))
    q = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.col("r_lo"))
    return both.select("method", "p", q.alias("q"))


def _whiskers(stacked: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier counts from quartiles (one row per method, broadcast)."""
    vals = stacked.where(F.col("value").isNotNull())
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.withColumn("_low", F.col("q1") - 1.5 * iqr).withColumn("_high", F.col("q3") + 1.5 * iqr)
    v = F.col("value")
    inside = (v >= F.col("_low")) & (v <= F.col("_high"))
    agg = vals.join(F.broadcast(fences), "method").groupBy("method").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(v >= F.col("_low"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_high"), v)).alias("whisker_high"), F.count_if(~inside).alias("outliers"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"))
    return agg.select("method", F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("outliers").cast("long"))


def _wide(q: DataFrame) -> DataFrame:
    return q.groupBy("method").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"))


def boxplot_stats(stacked: DataFrame) -> DataFrame:
    """Exact quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per method."""
    return _whiskers(stacked, _wide(exact_quantiles(stacked, [0.25, 0.5, 0.75])))


def approx_boxplot_stats(stacked: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles from a quantile sketch (rank error about n / accuracy); whiskers exact from them."""
    vals = stacked.where(F.col("value").isNotNull())
    q = vals.groupBy("method").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    quartiles = q.select("method", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    return _whiskers(stacked, quartiles)


_SUMS = ("n", "mean_a", "mean_b", "saa", "sbb", "sab", "low", "high")


def _pair_sums(values: np.ndarray) -> dict[str, np.ndarray]:
    """For all pairs of columns (a, b), over the rows that hold both: count, means, centred sums and the range of a."""
    seen = ~np.isnan(values)
    centre = np.where(seen.any(axis=0), np.nan_to_num(values).sum(axis=0) / np.maximum(seen.sum(axis=0), 1), 0.0)
    x, mask = np.where(seen, values - centre, 0.0), seen.astype(float)
    n, total = mask.T @ mask, x.T @ mask
    some = np.maximum(n, 1)
    saa = (x * x).T @ mask - total ** 2 / some
    sab = x.T @ x - total * total.T / some
    low, high = (np.stack([edge(np.where(seen[:, b, None] & seen, values, none), axis=0) for b in range(values.shape[1])], axis=1)
                 for edge, none in ((np.min, np.inf), (np.max, -np.inf)))
    mean = centre[:, None] + total / some
    return dict(zip(_SUMS, (n, mean, mean.T, saa, saa.T, sab, low, high)))


def _add_sums(one: dict[str, np.ndarray], two: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The pair sums of two sets of rows together."""
    n = one["n"] + two["n"]
    share = two["n"] / np.maximum(n, 1)
    away = {s: two[f"mean_{s}"] - one[f"mean_{s}"] for s in "ab"}
    return {"n": n, "low": np.minimum(one["low"], two["low"]), "high": np.maximum(one["high"], two["high"])} | {
        f"mean_{s}": np.where(one["n"] > 0, one[f"mean_{s}"] + share * away[s], two[f"mean_{s}"]) for s in "ab"} | {
        f"s{a}{b}": one[f"s{a}{b}"] + two[f"s{a}{b}"] + one["n"] * share * away[a] * away[b] for a, b in ("aa", "bb", "ab")}


def correlation_matrix(df: DataFrame, columns, group_cols=()) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered column pair.

    Each task gives a few small matrices (counts, means, centred sums over the
    rows where both columns are present). They are stored, so that ``df`` is
    computed once, and Spark then merges them. NULL when n < 2 or a column is
    constant over the pair's rows.
    """
    columns, group_cols = list(columns), list(group_cols)
    k = len(columns)
    names = ["_group", "_pair", *_SUMS]

    def run(frames):
        found: dict[str, dict[str, np.ndarray]] = {}
        for frame in frames:
            for group, f in frame.groupby("_group"):
                sums = _pair_sums(f[columns].to_numpy(float, na_value=np.nan))
                found[group] = _add_sums(found[group], sums) if group in found else sums
        for group, sums in found.items():
            yield pd.DataFrame({"_group": group, "_pair": range(k * k)} | {s: sums[s].ravel() for s in _SUMS})[names]

    # Groups are few (such as imputation methods); their values travel as one string.
    group = F.to_json(F.struct(*group_cols)) if group_cols else F.lit("{}")
    stored = cut_lineage(df.select(group.alias("_group"), *[F.col(c).cast("double").alias(c) for c in columns])
                         .mapInPandas(run, "_group string, _pair int, " + ", ".join(f"{s} double" for s in _SUMS)))
    parts = stored.where("n > 0")
    pair = Window.partitionBy("_group", "_pair")
    away = {s: F.col(f"mean_{s}") - F.sum(F.col("n") * F.col(f"mean_{s}")).over(pair) / F.sum("n").over(pair) for s in "ab"}
    merged = parts.select("*", *[c.alias(f"away_{s}") for s, c in away.items()]).groupBy("_group", "_pair").agg(
        F.sum("n").cast("long").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
        *[F.sum(F.col(f"s{a}{b}") + F.col("n") * F.col(f"away_{a}") * F.col(f"away_{b}")).alias(f"s{a}{b}") for a, b in ("aa", "bb", "ab")])

    spark = df.sparkSession
    if group_cols:
        values = F.from_json("_group", df.select(*group_cols).schema)
        groups = stored.select("_group").distinct().select("_group", *[values[c].alias(c) for c in group_cols])
    else:
        groups = spark.createDataFrame([("{}",)], "_group string")
    wanted = groups.crossJoin(F.broadcast(spark.createDataFrame(
        [(i * k + j, j * k + i, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns)],
        "_pair int, _mirror int, col_a string, col_b string")))
    other = merged.select("_group", F.col("_pair").alias("_mirror"), (F.col("low") == F.col("high")).alias("_constant"))
    found = wanted.join(merged, ["_group", "_pair"], "left").join(other, ["_group", "_mirror"], "left")
    undefined = F.col("n").isNull() | (F.col("n") < 2) | (F.col("low") == F.col("high")) | F.col("_constant")
    ratio = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col("sab"), F.sqrt(F.col("saa") * F.col("sbb")))))
    corr = F.when(undefined, F.lit(None).cast("double")).when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(ratio)
    return found.select(*group_cols, "col_a", "col_b", F.coalesce("n", F.lit(0)).alias("n"), corr.alias("corr"))


def correlation_difference(stacked_wide: DataFrame, columns, base: str) -> DataFrame:
    """Each method's correlation minus the base method's, per ordered pair."""
    corr = correlation_matrix(stacked_wide, columns, ["method"])
    base_c = corr.where(F.col("method") == base).select("col_a", "col_b", F.col("corr").alias("_base"))
    others = corr.where(F.col("method") != base)
    return others.join(base_c, ["col_a", "col_b"]).select(
        "method", "col_a", "col_b", (F.col("corr") - F.col("_base")).alias("diff"))


def with_gaps(df: DataFrame, columns) -> DataFrame:
    """Add ``gaps``, a number whose i-th bit says that the i-th of ``columns`` is NULL; imputations pass it through."""
    bits = [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(columns)]
    return df.withColumn("gaps", reduce(Column.bitwiseOR, bits))


def variant_summary(original: DataFrame, variants: dict[str, DataFrame], columns,
                    roles: Roles = CLINICAL) -> DataFrame:
    """Per (method, column): n, mean, sample stddev, min, max and cells filled by the method.

    ``original`` comes from ``with_gaps`` and each variant was imputed from it, so every
    row knows its own former gaps and none is looked up. Rows of variants need a key.
    """
    columns = list(columns)
    frames = {"original": original} | {name: df.dropna(subset=[roles.entity, roles.order]) for name, df in variants.items()}
    stacked = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("method"), "gaps", *columns) for name, df in frames.items()])
    # One row for each cell: grouping these is faster than six aggregates for each of many columns.
    cells = stacked.select("method", "gaps", F.posexplode(F.array(*columns)).alias("place", "value"))
    was_null = F.expr("shiftright(gaps, place)").bitwiseAND(F.lit(1)) == 1
    found = cells.groupBy("method", "place").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.count_if(was_null & F.col("value").isNotNull()).alias("filled"))
    name = F.get(F.array(*[F.lit(c) for c in columns]), F.col("place"))
    return found.select("method", name.alias("column_name"), "n", "mean", "stddev", "min", "max", "filled")


ship_by_value(sys.modules[__name__])
