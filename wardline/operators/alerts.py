"""What an alert model means at the bedside: alarms per limit, true risks, fair comparisons.

All functions take scored hours as ``evaluation.scored_hours`` gives them: one row
per model, patient and hour with the score and the label.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators import evaluation
from wardline.operators.ordering import hash_bucket, ordered_scan
from wardline.session import cut_lineage, ship_by_value

#: Groups of patients that are resampled; up to so many patients, each is a group of its own.
GROUPS = 2000
#: Ranges of equally many scores in which resampled hours are counted.
SCORE_RANGES = 200
PAIR = ["model_a", "model_b"]


def threshold_sweep(scored: DataFrame, septic: DataFrame, limits: list[int], silence: int = 8) -> DataFrame:
    """Alerts, detected patients and false alerts of each model at each limit (in percent).

    After an alert, the patient's next ``silence`` hours raise none. ``septic``
    lists the patients ever labelled septic. A stay's hours are gone through in one
    array, whose size is the length of the stay.
    """
    stays = scored.groupBy("model_name", "Paciente").agg(
        F.sort_array(F.collect_list(F.struct("ICULOS", "label", "score"))).alias("hours"))
    none = F.struct(F.lit(None).cast("int").alias("last"), *[F.lit(0).cast("long").alias(c) for c in ("alerts", "hits", "misses")])

    def at(limit: Column) -> Column:
        def step(state: Column, hour: Column) -> Column:
            quiet = F.coalesce(hour["ICULOS"] - state["last"] < silence, F.lit(False))
            return F.when((hour["score"] >= limit / 100) & ~quiet, F.struct(
                hour["ICULOS"].cast("int").alias("last"), (state["alerts"] + 1).alias("alerts"),
                (state["hits"] + (hour["label"] == 1).cast("long")).alias("hits"),
                (state["misses"] + (hour["label"] == 0).cast("long")).alias("misses"))).otherwise(state)

        return F.struct(limit.alias("limit_pct"), F.aggregate("hours", none, step).alias("found"))

    swept = stays.join(septic.select("Paciente", F.lit(1).alias("septic")).distinct(), "Paciente", "left").select(
        "model_name", "septic", F.size("hours").alias("rows"),
        F.explode(F.transform(F.array(*[F.lit(x) for x in limits]), at)).alias("at"))
    return swept.groupBy("model_name", F.col("at.limit_pct").alias("limit_pct")).agg(
        F.sum("at.found.alerts").alias("alerts"), F.count("septic").alias("septic_patients"),
        F.count_if(F.col("septic").isNotNull() & (F.col("at.found.hits") > 0)).alias("detected"),
        F.sum("at.found.misses").alias("false_alerts"),
        (24 * F.sum("at.found.misses") / F.sum("rows")).alias("false_alerts_per_day"))


def calibrated_risks(scored: DataFrame) -> DataFrame:
    """Each model's distinct scores with the risk that they carried: isotonic regression of the labels.

    Hours of one score are counted first, so a frequent score is one row. Models are few
    and fitted one after the other.
    """
    points = cut_lineage(scored.groupBy("model_name", "score").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("label") == 1).alias("positives")))
    ready = VectorAssembler(inputCols=["score"], outputCol="__features").transform(
        points.withColumn("__share", F.col("positives") / F.col("hours")))
    steps = IsotonicRegression(featuresCol="__features", labelCol="__share", weightCol="hours", predictionCol="risk")
    columns = ["model_name", "score", "hours", "positives"]
    fitted = []
    for name in [r[0] for r in points.select("model_name").distinct().collect()]:
        own = ready.where(F.col("model_name").eqNullSafe(F.lit(name)))
        fitted.append(steps.fit(own).transform(own).select(*columns, "risk"))
    return reduce(DataFrame.unionByName, fitted) if fitted else points.select(*columns, F.lit(0.0).alias("risk"))


def _resampled_difference(counts: pd.DataFrame, patients: int, resamples: int, seed: int) -> np.ndarray:
    """AUC of b minus that of a in each resample with both labels, from hours by group, side and score range."""
    groups = min(patients, GROUPS)
    drawn = np.random.default_rng(seed).multinomial(groups, np.full(groups, 1 / groups), resamples)
    drawn = np.vstack([np.ones(groups), drawn])  # the first row holds every patient once
    aucs = []
    for side in (0, 1):
        own = counts[counts["side"] == side]
        found = []
        for column in ("positives", "negatives"):
            table = np.zeros((groups, SCORE_RANGES))
            np.add.at(table, (own["member"], own["range"]), own[column])
            found.append(drawn @ table)
        positives, negatives = found
        below = np.cumsum(negatives, axis=1) - negatives / 2
        pairs = positives.sum(axis=1) * negatives.sum(axis=1)
        aucs.append(np.divide((positives * below).sum(axis=1), pairs, out=np.full(len(pairs), np.nan), where=pairs > 0))
    return aucs[1] - aucs[0]


def compare_models(scored: DataFrame, resamples: int = 1000, seed: int = 42) -> DataFrame:
    """AUC of each pair of models on the hours that both scored, with a 95 % interval of the difference.

    Whole patients are resampled, as the hours of one patient are alike. Beyond
    ``GROUPS`` patients, random groups of equal size are drawn instead, and hours
    are counted by group and score range; so a pair's resampling has a fixed size
    whatever the table's.
    """
    a, b = scored.alias("a"), scored.alias("b")
    same = (F.col("a.Paciente") == F.col("b.Paciente")) & (F.col("a.ICULOS") == F.col("b.ICULOS"))
    common = cut_lineage(a.join(b, same & (F.col("a.model_name") < F.col("b.model_name"))).select(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b"), "a.Paciente", "a.label",
        F.col("a.score").alias("score_a"), F.col("b.score").alias("score_b")))
    sides = common.select(*PAIR, "Paciente", "label", F.posexplode(F.array("score_a", "score_b")).alias("side", "score"))
    points = cut_lineage(evaluation.score_points(sides, [*PAIR, "side"]))
    aucs = evaluation.roc_auc(sides, [*PAIR, "side"], points).groupBy(*PAIR).agg(
        *[F.max(F.when(F.col("side") == k, F.col("auc"))).alias(n) for k, n in enumerate(("auc_a", "auc_b"))])
    sizes = common.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("hours"), F.countDistinct("Paciente").alias("patients"))

    people = cut_lineage(common.select(*PAIR, "Paciente").distinct().withColumn("place", F.xxhash64("Paciente")))
    members = ordered_scan(people, PAIR, hash_bucket(F.col("place")), [F.col("place"), F.col("Paciente")]) \
        .select(*PAIR, "Paciente", ((F.col("_rank") - 1) % GROUPS).cast("int").alias("member"))
    # The range of a score follows from how many hours score less, so it is the same in every run.
    total = F.col("pos") + F.col("neg")
    ranges = points.select(*PAIR, "side", "score", F.floor((total - F.col("tps") - F.col("fps")) * SCORE_RANGES / total)
                           .cast("int").alias("range"))
    counts = sides.join(members, [*PAIR, "Paciente"]).groupBy(*PAIR, "side", "score", "member").agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives")) \
        .join(ranges, [*PAIR, "side", "score"]).groupBy(*PAIR, "side", "range", "member").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"))

    def bounds(key, frame):
        found = _resampled_difference(frame, int(frame["patients"].iloc[0]), resamples, seed)
        usual, drawn = found[0], found[1:][~np.isnan(found[1:])]
        low, high = np.quantile(drawn - usual, [0.025, 0.975]) if len(drawn) and not np.isnan(usual) else (None, None)
        return pd.DataFrame({"model_a": [key[0]], "model_b": [key[1]], "low": [low], "high": [high]})

    away = counts.join(sizes.select(*PAIR, "patients"), PAIR).groupBy(*PAIR).applyInPandas(
        bounds, "model_a string, model_b string, low double, high double")
    difference = F.col("auc_b") - F.col("auc_a")
    return sizes.join(aucs, PAIR).join(away, PAIR).select(
        *PAIR, "hours", "patients", "auc_a", "auc_b", difference.alias("auc_diff"),
        (difference + F.col("low")).alias("ci_low"), (difference + F.col("high")).alias("ci_high"))


ship_by_value(sys.modules[__name__])
