"""Evaluation of scored hours: counts, F1, ROC and precision-recall curves, AUC, AP.

All metrics are unweighted, per row, with positive class 1, grouped by any
columns (a model, a model and a site). Curves work on one row per distinct
score: hours are first aggregated by (group, score), so a heavily tied score
costs one row, and the descending running counts come from the bucketed scan
instead of one window over a whole model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.ordering import edge_bucket, ordered_scan, quantile_edges
from wardline.schema import CLINICAL, Roles
from wardline.session import cut_lineage

SCORE_BUCKETS = 256


def scored_hours(scores: DataFrame, hours: DataFrame, threshold: float = 0.5,
                 roles: Roles = CLINICAL) -> DataFrame:
    """One row per (model, patient, hour): label, latest valid score, thresholded prediction.

    Scores that are NULL, NaN or outside [0, 1] (engine error codes) are
    dropped; re-sent copies collapse; the latest emission wins, ties to the
    largest id. The pick is a partial aggregate (``max_by``), so copies merge
    before the shuffle. Hours absent from the clean table drop out in the join.
    """
    s = F.col("score")
    valid = scores.where(s.isNotNull() & ~F.isnan(s) & (s >= 0) & (s <= 1))
    latest = valid.groupBy("model_name", roles.entity, roles.order).agg(
        F.max_by("score", F.struct("emitted_at", "score_id")).alias("score"))
    labels = hours.select(roles.entity, roles.order, F.col(roles.label).alias("label"))
    joined = latest.join(labels, [roles.entity, roles.order], "inner")
    return joined.select("model_name", roles.entity, roles.order, "label", "score",
                         F.when(s >= threshold, F.lit(1)).otherwise(F.lit(0)).alias("prediction"))


def confusion_counts(scored: DataFrame, group_cols=("model_name",)) -> DataFrame:
    """tn, fp, fn, tp per group; empty cells are 0."""
    y, p = F.col("label"), F.col("prediction")
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("positives"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def f1_expr(tp="tp", fp="fp", fn="fn"):
    den = 2 * F.col(tp) + F.col(fp) + F.col(fn)
    return F.when(den == 0, F.lit(0.0)).otherwise(2 * F.col(tp) / den)


def accuracy_expr():
    return (F.col("tn") + F.col("tp")) / F.col("rows")


def score_points(scored: DataFrame, group_cols=("model_name",)) -> DataFrame:
    """One row per (group, distinct score), descending: own and cumulative counts.

    Adds ``tp``/``fp`` (hours at exactly this score), ``tps``/``fps`` (hours
    scoring at least this), ``next_tp``/``next_fp`` (the next lower score's
    own counts), ``desc_rank`` and the group totals ``pos``/``neg``/``n_points``.
    """
    group_cols = list(group_cols)
    y = F.col("label")
    pts = cut_lineage(scored.groupBy(*group_cols, "score").agg(F.count_if(y == 1).alias("tp"), F.count_if(y == 0).alias("fp")))
    # Quantiles spread the scores over the tasks even if all of them lie near 0.
    bucket = edge_bucket(F.col("score"), quantile_edges(pts, "score", SCORE_BUCKETS), descending=True)
    scan = ordered_scan(pts, group_cols, bucket, [F.col("score").desc()], sums=["tp", "fp"], leads=["tp", "fp"])
    totals = pts.groupBy(*group_cols).agg(F.sum("tp").alias("pos"), F.sum("fp").alias("neg"),
                                         F.count(F.lit(1)).alias("n_points"))
    return scan.join(totals, group_cols).select(
        *group_cols, "score", "tp", "fp", F.col("_cum_tp").alias("tps"), F.col("_cum_fp").alias("fps"),
        F.col("_next_tp").alias("next_tp"), F.col("_next_fp").alias("next_fp"),
        F.col("_rank").alias("desc_rank"), "pos", "neg", "n_points")


def _rate(num, den):
    return F.when(F.col(den) == 0, F.lit(None).cast("double")).otherwise(F.col(num) / F.col(den))


def roc_curve(scored: DataFrame, group_cols=("model_name",)) -> DataFrame:
    """ROC points per group: an infinite-threshold origin, then each kept distinct score.

    A point other than the first and last is dropped when it is collinear with
    its neighbours (zero second difference of both cumulative counts, i.e. the
    next score has the same own counts).
    """
    group_cols = list(group_cols)
    pts = score_points(scored, group_cols)
    same_as_next = (F.col("next_tp") == F.col("tp")) & (F.col("next_fp") == F.col("fp"))
    keep = (F.col("desc_rank") == 1) | F.col("next_tp").isNull() | ~same_as_next
    kept = cut_lineage(pts.where(keep))
    bucket = edge_bucket(F.col("score"), quantile_edges(kept, "score", SCORE_BUCKETS), descending=True)
    numbered = ordered_scan(kept, group_cols, bucket, [F.col("score").desc()])
    points = numbered.select(*group_cols, F.col("_rank").cast("int").alias("point"),
                             F.col("score").alias("threshold"), _rate("fps", "neg").alias("fpr"),
                             _rate("tps", "pos").alias("tpr"))
    origin = pts.where(F.col("desc_rank") == 1).select(
        *group_cols, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
        F.when(F.col("neg") == 0, F.lit(None).cast("double")).otherwise(F.lit(0.0)).alias("fpr"),
        F.when(F.col("pos") == 0, F.lit(None).cast("double")).otherwise(F.lit(0.0)).alias("tpr"))
    return origin.unionByName(points)


def roc_auc(scored: DataFrame, group_cols=("model_name",), points: DataFrame | None = None) -> DataFrame:
    """Trapezoid area under the ROC curve; NULL when a group has one label only.

    Summed as the exact integer sum of fp_i (2 tps_before_i + tp_i) over
    distinct scores, divided once by 2 x negatives x positives.
    """
    group_cols = list(group_cols)
    pts = score_points(scored, group_cols) if points is None else points
    term = (F.col("fp").cast("decimal(38,0)") *
            (2 * (F.col("tps") - F.col("tp")) + F.col("tp")).cast("decimal(38,0)"))
    agg = pts.groupBy(*group_cols).agg(F.sum(term).alias("_num"), F.first("pos").alias("pos"),
                                       F.first("neg").alias("neg"))
    auc = F.when((F.col("pos") == 0) | (F.col("neg") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_num").cast("double") / (F.lit(2.0) * F.col("neg").cast("double") * F.col("pos").cast("double")))
    return agg.select(*group_cols, auc.alias("auc"))


def pr_curve(scored: DataFrame, group_cols=("model_name",), points: DataFrame | None = None) -> DataFrame:
    """Precision and recall at each distinct threshold, ascending, plus the (1, 0) end."""
    group_cols = list(group_cols)
    pts = score_points(scored, group_cols) if points is None else points
    recall = F.when(F.col("pos") == 0, F.lit(1.0)).otherwise(F.col("tps") / F.col("pos"))
    rows = pts.select(*group_cols, (F.col("n_points") - F.col("desc_rank")).cast("int").alias("point"),
                      F.col("score").alias("threshold"),
                      (F.col("tps") / (F.col("tps") + F.col("fps"))).alias("precision"), recall.alias("recall"))
    end = pts.where(F.col("desc_rank") == 1).select(
        *group_cols, F.col("n_points").cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return rows.unionByName(end)


def average_precision(scored: DataFrame, group_cols=("model_name",), points: DataFrame | None = None) -> DataFrame:
    """Step-wise area under the PR curve: sum of recall increments times precision."""
    group_cols = list(group_cols)
    pts = score_points(scored, group_cols) if points is None else points
    term = (F.col("tp") / F.col("pos")) * (F.col("tps") / (F.col("tps") + F.col("fps")))
    agg = pts.groupBy(*group_cols).agg(F.sum(F.when(F.col("pos") > 0, term)).alias("ap"),
                                       F.first("pos").alias("pos"))
    return agg.select(*group_cols, F.when(F.col("pos") == 0, F.lit(None).cast("double"))
                      .otherwise(F.col("ap")).alias("ap"))


def best_f1_threshold(scored: DataFrame, group_cols=("model_name",), eps: float = 1e-12,
                      points: DataFrame | None = None) -> DataFrame:
    """Threshold maximising 2PR/(P+R+eps) along the PR curve; ties to the lowest threshold."""
    group_cols = list(group_cols)
    pr = pr_curve(scored, group_cols, points)
    f1 = 2 * (F.col("precision") * F.col("recall")) / (F.col("precision") + F.col("recall") + F.lit(eps))
    ranked = pr.withColumn("f1", f1)
    # Among equal F1 the earliest point (lowest threshold; the end row comes last) wins.
    best = ranked.groupBy(*group_cols).agg(
        F.max_by(F.struct("threshold", "f1"), F.struct(F.col("f1"), -F.col("point"))).alias("_b"))
    return best.select(*group_cols, F.coalesce(F.col("_b.threshold"), F.lit(0.5)).alias("best_threshold"),
                       F.col("_b.f1").alias("best_f1"))


def metrics_report(scored: DataFrame, group_cols=("model_name",)) -> DataFrame:
    """Counts, accuracy, F1, AUC, AP and best-F1 threshold in one row per group."""
    group_cols = list(group_cols)
    counts = confusion_counts(scored, group_cols)
    out = counts.select(*group_cols, "rows", "positives", "tn", "fp", "fn", "tp",
                        accuracy_expr().alias("accuracy"), f1_expr().alias("f1"))
    points = cut_lineage(score_points(scored, group_cols))
    return (out.join(roc_auc(scored, group_cols, points), group_cols, "left")
               .join(average_precision(scored, group_cols, points), group_cols, "left")
               .join(best_f1_threshold(scored, group_cols, points=points), group_cols, "left"))


def approx_roc_auc(scored: DataFrame, group_cols=("model_name",), bins: int = 500) -> DataFrame:
    """ROC AUC from label counts between quantiles of each group's own scores.

    A score that equals a quantile has a bin of its own, so frequent scores are
    exact; within other bins positives and negatives count as tied. Such a bin
    holds about 1 / ``bins`` of a group's rows, which bounds the error by
    about 1 / ``bins`` however the scores are spread.
    """
    group_cols = list(group_cols)
    y = F.col("label")
    steps = [i / bins for i in range(bins + 1)]
    edges = scored.groupBy(*group_cols).agg(F.percentile_approx("score", steps, 20 * bins).alias("_edges"))
    points = scored.groupBy(*group_cols, "score").agg(F.count_if(y == 1).alias("tp"), F.count_if(y == 0).alias("fp"))
    below = F.size(F.filter("_edges", lambda e: e < F.col("score")))
    own = F.array_contains("_edges", F.col("score")).cast("int")
    hist = points.join(edges, group_cols).groupBy(*group_cols, (2 * below + own).alias("_bin")) \
        .agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"))
    w = Window.partitionBy(*group_cols).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    staged = hist.withColumn("_above", F.coalesce(F.sum("tp").over(w), F.lit(0)))
    term = (F.col("fp").cast("decimal(38,0)") * (2 * F.col("_above") + F.col("tp")).cast("decimal(38,0)"))
    agg = staged.groupBy(*group_cols).agg(F.sum(term).alias("_num"), F.sum("tp").alias("pos"),
                                          F.sum("fp").alias("neg"))
    auc = F.when((F.col("pos") == 0) | (F.col("neg") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_num").cast("double") / (F.lit(2.0) * F.col("neg").cast("double") * F.col("pos").cast("double")))
    return agg.select(*group_cols, (F.col("pos") + F.col("neg")).alias("rows"), auc.alias("auc"))
