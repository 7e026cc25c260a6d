"""Config-driven experiments: prepare, search, evaluate held-out patients, record.

Each accepted configuration runs the stored search of its (algorithm,
strategy) pair, so configurations that agree on both share one search. The
run records (config, normalised fields, metrics, model location, revision
tag) are appended to a Parquet results table partitioned by experiment.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators import evaluation
from wardline.plans import training
from wardline.plans.configs import resolve_run_configs
from wardline.session import stored_dir
from wardline.sources.tables import read_table

RESULT_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()), T.StructField("experiment", T.StringType()),
    T.StructField("algorithm", T.StringType()), T.StructField("strategy", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("cv_f1", T.DoubleType()),
    T.StructField("test_f1", T.DoubleType()), T.StructField("tn", T.LongType()), T.StructField("fp", T.LongType()),
    T.StructField("fn", T.LongType()), T.StructField("tp", T.LongType()),
])


def evaluate_search(found: training.StoredSearch) -> dict:
    """Held-out counts, F1 and AUC of a stored search's refitted model."""
    scored = found.model.score(found.test_rows()).join(
        found.test_rows().select("Paciente", "ICULOS", F.col("SepsisLabel").alias("label")), ["Paciente", "ICULOS"])
    scored = scored.select(F.lit("model").alias("model_name"), "label", F.col("probability").alias("score"),
                           "prediction")
    counts = evaluation.confusion_counts(scored).first()
    auc = evaluation.roc_auc(scored).first()["auc"]
    tp, fp, fn = counts["tp"], counts["fp"], counts["fn"]
    den = 2 * tp + fp + fn
    best_cv = found.table.agg(F.max("mean_cv_f1")).first()[0]
    return {"cv_f1": float(best_cv), "test_f1": 0.0 if den == 0 else 2 * tp / den, "test_auc": auc,
            "tn": counts["tn"], "fp": fp, "fn": fn, "tp": tp}


def evaluate_pairs(spark: SparkSession, tables_dir: str, pairs: set[tuple[str, str]]) -> dict:
    """Search and evaluate each (algorithm, strategy); strategies run side by side.

    The algorithms of one strategy follow each other, as they share its prepared rows.
    """
    def run(strategy: str) -> dict:
        out = {}
        for pair in sorted(p for p in pairs if p[1] == strategy):
            found = training.search(spark, tables_dir, *pair)
            out[pair] = (evaluate_search(found), found)
        return out

    strategies = sorted({s for _, s in pairs})
    with ThreadPoolExecutor(max(1, len(strategies))) as pool:
        return {pair: found for part in pool.map(run, strategies) for pair, found in part.items()}


def record_runs(spark: SparkSession, records: DataFrame, revision: str, folder: str | None = None) -> None:
    """Append run records (with revision tag and time) to the results table, partitioned by experiment."""
    folder = folder or stored_dir(spark, "experiment-runs")
    stamped = records.withColumn("revision", F.lit(revision)).withColumn(
        "recorded_at", F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz"))
    stamped.write.mode("append").partitionBy("experiment").parquet(folder)


def run_experiment(spark: SparkSession, tables_dir: str, revision: str = "unversioned") -> DataFrame:
    """One result row per configuration; rejected ones carry NULL metrics."""
    configs = resolve_run_configs(read_table(spark, tables_dir, "run_configs"))
    # The configuration table is small by nature (one row per planned run).
    rows = configs.orderBy("config_id").collect()
    done = evaluate_pairs(spark, tables_dir, {(r["algorithm"], r["strategy"]) for r in rows if r["status"] == "ok"})
    results = []
    for r in rows:
        base = (r["config_id"], r["experiment"], r["algorithm"], r["strategy"], r["status"])
        if r["status"] != "ok":
            results.append(base + (None,) * 6)
            continue
        m, _ = done[r["algorithm"], r["strategy"]]
        results.append(base + (m["cv_f1"], m["test_f1"], m["tn"], m["fp"], m["fn"], m["tp"]))
    out = spark.createDataFrame(results, RESULT_SCHEMA)
    models = spark.createDataFrame([(a, s, found.model_path) for (a, s), (_, found) in done.items()],
                                   "algorithm string, strategy string, model_path string")
    record_runs(spark, out.join(models, ["algorithm", "strategy"], "left"), revision)
    return out


def imputation_strategy_sweep(spark: SparkSession, tables_dir: str, strategies=("mean", "custom-mean", "knn", "miceforest"),
                              revision: str = "unversioned") -> DataFrame:
    """Train the boosted-tree preset on each imputation strategy; compare held-out results."""
    out = []
    done = evaluate_pairs(spark, tables_dir, {("gbdt", s) for s in strategies})
    for s in strategies:
        m, found = done["gbdt", s]
        test = found.test_rows().agg(F.countDistinct("Paciente").alias("p"), F.count(F.lit(1)).alias("n")).first()
        out.append((s, test["p"], test["n"], m["cv_f1"], m["test_f1"], m["test_auc"], found.model_path,
                    m["tn"], m["fp"], m["fn"], m["tp"]))
    full = spark.createDataFrame(out, "strategy string, test_patients long, test_rows long, cv_f1 double, "
                                      "test_f1 double, test_auc double, model_path string, tn long, fp long, "
                                      "fn long, tp long")
    record_runs(spark, full.select(F.lit(None).cast("long").alias("config_id"),
                                   F.lit("imputation-strategy-sweep").alias("experiment"),
                                   F.lit("gbdt").alias("algorithm"), "strategy", F.lit("ok").alias("status"),
                                   "cv_f1", "test_f1", "tn", "fp", "fn", "tp", "model_path"), revision)
    return full.select("strategy", "test_patients", "test_rows", "cv_f1", "test_f1", "test_auc")
