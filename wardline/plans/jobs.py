"""One job per question asked of the feed, each a function of (session, tables folder).

Jobs read the Parquet tables with their declared schemas, clean the hourly
feed (``hours``), and compose the operators. They return lazy DataFrames;
only jobs whose purpose is to store something write before returning.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.scores import add_qsofa, add_scores, add_sirs
from wardline.operators import asof, cohorts, diagnostics, evaluation, fills, ingest, knn, profiling, splits
from wardline.plans import configs, prepare
from wardline.schema import FEATURES, LABS, MEASUREMENTS, VITALS
from wardline.operators import merge
from wardline.session import cut_lineage, scratch_path, stored_dir
from wardline.sources import snapshots
from wardline.sources.tables import read_table
from wardline.streaming import feed, stays

KEY = ["Paciente", "ICULOS"]


def raw_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "icu_hours")


def hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean hourly table: valid rows, one per patient-hour, missing as NULL."""
    return ingest.clean_hours(raw_hours(spark, tables_dir))


def scored_mean_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean hours imputed by the shipped 'mean' strategy, with clinical scores."""
    return add_scores(fills.impute_mean(hours(spark, tables_dir)))


# ---- cleaning ----------------------------------------------------------------

def ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and clean the feed, store clean and quarantined rows, return the clean table."""
    clean, _ = ingest.ingest_observations(raw_hours(spark, tables_dir),
                                          out_path=scratch_path(spark, "clean-hours"),
                                          quarantine_path=scratch_path(spark, "quarantine"))
    return clean


def sentinel_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows with missing codes and NaN turned into NULL (no other cleaning)."""
    return ingest.sentinel_to_null(raw_hours(spark, tables_dir))


# ---- clinical scores and features ---------------------------------------------

def sirs_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SIRS flags and their sum on each clean, unimputed patient-hour."""
    return add_sirs(hours(spark, tables_dir)).select(
        *KEY, "sirs_temp", "sirs_hr", "sirs_rr", "sirs_wbc", "sirs_score")


def qsofa_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two bedside quick-SOFA flags and their sum on each clean patient-hour."""
    return add_qsofa(hours(spark, tables_dir)).select(*KEY, "qsofa_rr", "qsofa_pas", "qsofa_score_partial")


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 27 model features (NULL kept) and the label of each clean patient-hour."""
    df = add_scores(hours(spark, tables_dir))
    return df.select(*KEY, F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
                     F.col("SepsisLabel").alias("label"))


def point_in_time_features(spark: SparkSession, tables_dir: str, delay_minutes: int = 60) -> DataFrame:
    """Model features of each patient-hour as the feed had delivered them when a prediction was due."""
    known = add_scores(asof.point_in_time(raw_hours(spark, tables_dir), delay_minutes))
    return known.select(*KEY, *MEASUREMENTS, "Age", "Gender", "qsofa_score_partial", "sirs_score", "SepsisLabel")


def drop_missing(spark: SparkSession, tables_dir: str, column: str = "Lactate") -> DataFrame:
    """The observed values of one measurement column."""
    return hours(spark, tables_dir).where(F.col(column).isNotNull()).select(*KEY, F.col(column).alias("value"))


# ---- imputation ----------------------------------------------------------------

def interpolate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vitals interpolated linearly over row position per patient."""
    return fills.interpolate_linear(hours(spark, tables_dir)).select(*KEY, *VITALS)


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labs carried forward at most 12 rows per patient."""
    return fills.forward_fill(hours(spark, tables_dir)).select(*KEY, *LABS)


def bounded_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labs filled forward then backward, each at most 12 rows."""
    return fills.bounded_fill(hours(spark, tables_dir)).select(*KEY, *LABS)


def global_mean_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gap in the 22 measurements filled with the table-wide column mean."""
    return fills.global_mean_fill(hours(spark, tables_dir)).select(*KEY, *MEASUREMENTS)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'mean' strategy over the clean table."""
    return fills.impute_mean(hours(spark, tables_dir)).select(*KEY, *MEASUREMENTS)


def impute_from_stored_fit(spark: SparkSession, tables_dir: str, known_before: datetime = datetime(2024, 7, 1)) -> DataFrame:
    """The 'mean' strategy with means from what was received before a cut date.

    The means are stored once for each input and date; later patients never
    change them, and each stay is filled from its own rows and them alone.
    """
    raw = raw_hours(spark, tables_dir)
    earlier = raw.where(F.col("received_at") < F.lit(known_before).cast("timestamp_ntz"))
    key = {"input": snapshots.input_version(raw), "before": known_before.strftime("%Y%m%dT%H%M%S%f")}
    fit, _ = snapshots.snapshot_or_compute(spark, stored_dir(spark, "mean-fits"), key,
                                           lambda: fills.fit_mean(ingest.clean_hours(earlier)).coalesce(1))
    return fills.impute_from_fit(ingest.clean_hours(raw), fit).select(*KEY, *MEASUREMENTS)


def neighbor_mean_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vital gaps filled from the neighbouring rows of the same patient-day."""
    return fills.neighbor_mean_fill(hours(spark, tables_dir)).select(*KEY, *VITALS)


def day_mean_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab gaps filled with the patient-day mean, else 0."""
    return fills.day_mean_fill(hours(spark, tables_dir)).select(*KEY, *LABS)


def impute_custom_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'custom-mean' strategy over the clean table."""
    return fills.impute_custom_mean(hours(spark, tables_dir)).select(*KEY, *MEASUREMENTS)


def empty_columns_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, the measurements never observed during the stay."""
    return fills.empty_columns_by_entity(hours(spark, tables_dir))


def knn_fill_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vital gaps filled with the plain mean of the 3 nearest rows of the patient."""
    return knn.knn_fill_uniform(hours(spark, tables_dir)).select(*KEY, *VITALS)


def knn_fill_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab gaps filled with the inverse-distance mean of the 5 nearest rows of the patient."""
    return knn.knn_fill_distance(hours(spark, tables_dir)).select(*KEY, *LABS)


def impute_knn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'knn' strategy over the clean table."""
    return knn.impute_knn(hours(spark, tables_dir)).select(*KEY, *MEASUREMENTS)


# ---- imputation diagnostics ---------------------------------------------------------

def imputation_variants(h: DataFrame, also=()) -> dict[str, DataFrame]:
    """The 'mean', 'custom-mean' and 'knn' imputations of one clean table, keyed by name, with the columns ``also``."""
    return {
        "mean": fills.impute_mean(h, store=True).select(*KEY, *MEASUREMENTS, *also),
        "custom-mean": fills.impute_custom_mean(h).select(*KEY, *MEASUREMENTS, *also),
        "knn": knn.impute_knn(h).select(*KEY, *MEASUREMENTS, *also),
    }


def column_variants(h: DataFrame, column: str) -> dict[str, DataFrame]:
    """As ``imputation_variants``, for one measurement: only its own block of columns is imputed."""
    block = list(VITALS if column in VITALS else LABS)
    nearest = knn.knn_fill_uniform if column in VITALS else knn.knn_fill_distance
    return {
        "mean": fills.impute_mean(h).select(*KEY, column),
        "custom-mean": fills.impute_custom_mean(h).select(*KEY, column),
        "knn": nearest(h.select(*KEY, *block)).select(*KEY, column),
    }


def stack_variants(spark: SparkSession, tables_dir: str, column: str = "HR") -> DataFrame:
    """One measurement from each imputation method, stacked and labelled by method."""
    return diagnostics.stack_variants(column_variants(hours(spark, tables_dir), column), column)


def kde_comparison(spark: SparkSession, tables_dir: str, column: str = "HR") -> DataFrame:
    """Kernel density of one measurement as observed and after each imputation method."""
    h = hours(spark, tables_dir)
    variants = {"original": h.select(*KEY, column), **column_variants(h, column)}
    return diagnostics.kde_comparison(cut_lineage(diagnostics.stack_variants(variants, column)))


def boxplot_stats(spark: SparkSession, tables_dir: str, column: str = "HR") -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of one measurement per method.

    The stacked column is stored once: the quantile search and the whisker
    pass both read it, and each would otherwise recompute every imputation.
    """
    return diagnostics.boxplot_stats(cut_lineage(stack_variants(spark, tables_dir, column)))


def approx_boxplot_stats(spark: SparkSession, tables_dir: str, column: str = "HR") -> DataFrame:
    """Sketch-based quartiles with exact whiskers and outlier counts per method."""
    return diagnostics.approx_boxplot_stats(cut_lineage(stack_variants(spark, tables_dir, column)))


def correlation_matrix(spark: SparkSession, tables_dir: str, method: str = "original") -> DataFrame:
    """Pairwise-complete Pearson correlations of the 22 measurements."""
    h = hours(spark, tables_dir)
    frame = h if method == "original" else imputation_variants(h)[method]
    return diagnostics.correlation_matrix(frame, MEASUREMENTS)


def correlation_difference(spark: SparkSession, tables_dir: str, base: str = "mean") -> DataFrame:
    """Each method's correlations minus the base method's."""
    variants = imputation_variants(hours(spark, tables_dir))
    stacked = None
    for name, df in variants.items():
        part = df.select(F.lit(name).alias("method"), *MEASUREMENTS)
        stacked = part if stacked is None else stacked.unionByName(part)
    return diagnostics.correlation_difference(stacked, MEASUREMENTS, base)


def imputation_variant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per method and measurement: count, mean, spread, range and cells filled."""
    h = diagnostics.with_gaps(hours(spark, tables_dir), MEASUREMENTS)
    return diagnostics.variant_summary(h, imputation_variants(h, also=["gaps"]), MEASUREMENTS)


# ---- cohorts, splits, folds, weights --------------------------------------------

def patient_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: ever septic, ever qSOFA >= 2, ever SIRS >= 2 (after 'mean' imputation)."""
    return cohorts.patient_flags(scored_mean_imputed(spark, tables_dir))


def patient_strata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, the three-digit stratum code."""
    return cohorts.patient_strata(scored_mean_imputed(spark, tables_dir))


def attach_stratum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean hourly row with its patient's stratum code."""
    return cohorts.attach_stratum(scored_mean_imputed(spark, tables_dir)).select(*KEY, "Grupo")


def stratified_group_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients split 70/30 by stratum with exact quotas, seed 42."""
    return splits.stratified_group_split(patient_strata(spark, tables_dir), seed=42)


def stratum_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per stratum for all, train and test patients."""
    return cohorts.stratum_counts(stratified_group_split(spark, tables_dir))


def hospital_stratum_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per site and stratum, with each stratum's share of the site."""
    return cohorts.hospital_stratum_counts(hours(spark, tables_dir), patient_strata(spark, tables_dir),
                                           read_table(spark, tables_dir, "hospitals"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row weights balancing positives against negatives over all clean rows."""
    return splits.class_weights(hours(spark, tables_dir).select(*KEY, "SepsisLabel"))


def group_kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients dealt into 3 folds of nearly equal row counts."""
    return splits.group_kfold(hours(spark, tables_dir).select(*KEY), 3).select(*KEY, "fold")


def repeated_stratified_kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-balanced 3-fold assignment for 2 independent repeats, seed 42."""
    return splits.repeated_stratified_kfold(hours(spark, tables_dir), 3, 2, 42)


# ---- early-warning score evaluation ----------------------------------------------

def scored_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's latest valid score per clean hour, with the hour's label."""
    return evaluation.scored_hours(read_table(spark, tables_dir, "alert_scores"), hours(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tn, fp, fn, tp per model at threshold 0.5."""
    return evaluation.confusion_counts(scored_hours(spark, tables_dir)).select(
        "model_name", "tn", "fp", "fn", "tp")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored hours and the share predicted right, per model."""
    c = evaluation.confusion_counts(scored_hours(spark, tables_dir))
    return c.select("model_name", "rows", evaluation.accuracy_expr().alias("accuracy"))


def f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-class F1 per model."""
    return evaluation.confusion_counts(scored_hours(spark, tables_dir)).select(
        "model_name", evaluation.f1_expr().alias("f1"))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per model."""
    return evaluation.roc_curve(scored_hours(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve per model."""
    return evaluation.roc_auc(scored_hours(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points per model."""
    return evaluation.pr_curve(scored_hours(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision per model."""
    return evaluation.average_precision(scored_hours(spark, tables_dir))


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The F1-maximising threshold per model."""
    return evaluation.best_f1_threshold(scored_hours(spark, tables_dir))


def alert_metrics_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One evaluation report per early-warning model."""
    return evaluation.metrics_report(scored_hours(spark, tables_dir)).select(
        "model_name", "rows", "positives", "tn", "fp", "fn", "tp", "accuracy", "f1", "auc", "ap",
        "best_threshold", "best_f1")


def alert_metrics_by_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's rows, positives, F1 and AUC per site."""
    h = hours(spark, tables_dir)
    scored = evaluation.scored_hours(read_table(spark, tables_dir, "alert_scores"), h)
    sited = scored.join(h.select(*KEY, "hospital_id"), KEY)
    groups = ["hospital_id", "model_name"]
    counts = evaluation.confusion_counts(sited, groups)
    out = counts.join(evaluation.roc_auc(sited, groups), groups, "left") \
                .join(read_table(spark, tables_dir, "hospitals").select("hospital_id", "hospital_code"),
                      "hospital_id", "left")
    return out.select("hospital_id", "model_name", "hospital_code", "rows", "positives",
                      evaluation.f1_expr().alias("f1"), "auc")


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC per model from a fine score histogram."""
    return evaluation.approx_roc_auc(scored_hours(spark, tables_dir))


# ---- configurations and feed profiles --------------------------------------------

def resolve_run_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment configurations normalised and checked."""
    return configs.resolve_run_configs(read_table(spark, tables_dir, "run_configs"))


def missingness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing shares and never-observing stays per site and column."""
    return profiling.missingness_profile(hours(spark, tables_dir), list(MEASUREMENTS) + ["Age", "Gender"])


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, re-deliveries, corrections and late messages per site and charted day."""
    return profiling.late_arrival_report(raw_hours(spark, tables_dir), late_hours=2)


def approx_daily_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximately counted patients per site and charted day."""
    return profiling.approx_daily_census(hours(spark, tables_dir), read_table(spark, tables_dir, "hospitals"))


def feature_bin_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram bin edges (at most 255 bins) of the 22 measurements and Age."""
    return profiling.feature_bin_edges(hours(spark, tables_dir), list(MEASUREMENTS) + ["Age"])


def latest_patient_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's latest hour with its scores, stay maxima and each model's latest risk."""
    h = add_scores(hours(spark, tables_dir))
    last = h.groupBy("Paciente").agg(
        F.max_by(F.struct("ICULOS", "charted_at", "sirs_score", "qsofa_score_partial"), "ICULOS").alias("_l"),
        F.max("sirs_score").alias("max_sirs"), F.max("qsofa_score_partial").alias("max_qsofa"))
    scored = evaluation.scored_hours(read_table(spark, tables_dir, "alert_scores"), hours(spark, tables_dir))
    per_model = scored.groupBy("Paciente", "model_name").agg(F.max_by("score", "ICULOS").alias("score"))
    # One entry per model: the map is bounded by the number of scoring models.
    maps = per_model.groupBy("Paciente").agg(
        F.map_from_entries(F.collect_list(F.struct("model_name", "score"))).alias("latest_scores"))
    empty = F.create_map().cast("map<string,double>")
    return last.join(maps, "Paciente", "left").select(
        "Paciente", F.col("_l.ICULOS").alias("last_iculos"), F.col("_l.charted_at").alias("charted_at"),
        F.col("_l.sirs_score").alias("sirs_score"), F.col("_l.qsofa_score_partial").alias("qsofa_score_partial"),
        "max_sirs", "max_qsofa", F.coalesce("latest_scores", empty).alias("latest_scores"))



# ---- stored datasets, snapshots and manifests ----------------------------------------

def snapshot_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean table under a name, replacing earlier content atomically; read it back."""
    return snapshots.overwrite_dataset(hours(spark, tables_dir), scratch_path(spark, "datasets"), "clean_hours")


def snapshot_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the busiest site's clean rows, then all other rows, to a new dataset; read it back."""
    h = hours(spark, tables_dir)
    busiest = h.groupBy("hospital_id").count().orderBy(F.desc("count"), "hospital_id").first()["hospital_id"]
    folder = scratch_path(spark, "datasets")
    snapshots.append_dataset(h.where(F.col("hospital_id") == busiest), folder, "clean_hours")
    return snapshots.append_dataset(h.where(F.col("hospital_id") != busiest), folder, "clean_hours")


def imputed_snapshot(spark: SparkSession, tables_dir: str, strategy: str = "mean",
                     folder: str | None = None) -> tuple[DataFrame, bool]:
    """The stored imputation of this input and strategy, computed and stored if missing."""
    name = configs.check_strategy(strategy)
    raw = raw_hours(spark, tables_dir)
    key = {"input": snapshots.input_version(raw), "strategy": name}
    folder = folder or stored_dir(spark, "imputations")
    return snapshots.snapshot_or_compute(
        spark, folder, key, lambda: prepare.impute(ingest.clean_hours(raw), name).select(*KEY, *MEASUREMENTS))


def impute_or_reuse_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'mean' imputation, reused from a complete stored snapshot when one exists."""
    return imputed_snapshot(spark, tables_dir, "mean")[0]


def stored_patient_split(spark: SparkSession, tables_dir: str, seed: int = 42,
                         folder: str | None = None) -> tuple[DataFrame, bool]:
    """Each patient's stored train/test side for this input, drawn once and then reused."""
    raw = raw_hours(spark, tables_dir)
    key = {"input": snapshots.input_version(raw)}
    folder = folder or stored_dir(spark, "patient-splits")
    return snapshots.snapshot_or_compute(
        spark, folder, key,
        lambda: splits.stratified_group_split(patient_strata(spark, tables_dir), seed=seed).select("Paciente", "split"))


def split_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patient split manifest (Paciente, split), reused unchanged on later runs."""
    return stored_patient_split(spark, tables_dir)[0]


def stratified_row_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Rows split 70/30 by label with exact quotas; the membership is stored and reused."""
    raw = raw_hours(spark, tables_dir)
    key = {"input": snapshots.input_version(raw)}
    df, _ = snapshots.snapshot_or_compute(
        spark, stored_dir(spark, "row-splits"), key,
        lambda: splits.stratified_row_split(ingest.clean_hours(raw), seed=seed))
    return df


def rows_for_split(spark: SparkSession, tables_dir: str, side: str = "train") -> DataFrame:
    """The clean rows of the patients on one side of the stored split manifest."""
    return splits.rows_for_split(hours(spark, tables_dir), split_manifest(spark, tables_dir), side)


def merge_corrections(spark: SparkSession, tables_dir: str, received_from: datetime | None = None) -> DataFrame:
    """Store the clean table of rows received before a moment, then merge the later rows into it.

    Without ``received_from``, about the last fifth of the rows is merged.
    """
    raw = raw_hours(spark, tables_dir)
    micros = F.unix_micros(F.to_timestamp("received_at"))
    if received_from is None:
        cut = raw.agg(F.percentile_approx(micros, 0.8, 10000).alias("t")).first()["t"]
    else:
        cut = round(received_from.replace(tzinfo=received_from.tzinfo or timezone.utc).timestamp() * 1_000_000)
    before = raw.where(micros < F.lit(cut))
    after = raw.where(micros >= F.lit(cut))
    root = scratch_path(spark, "clean-table")
    merge.write_clean_table(ingest.clean_hours(before), root)
    return merge.merge_into_clean_table(after, root, quarantine_folder=f"{root}-rejected")


# ---- model-ready rows, training and scoring ----------------------------------------

def prepare_dataset(spark: SparkSession, tables_dir: str, strategy: str = "mean") -> DataFrame:
    """Model-ready rows, written once and read back; ``prepared_stratum_counts`` reads the counts beside them."""
    from wardline.plans import training

    rows = training.prepared_rows(spark, tables_dir, strategy)
    prepared_stratum_counts(spark, tables_dir, strategy)
    return rows


def prepared_stratum_counts(spark: SparkSession, tables_dir: str, strategy: str = "mean") -> DataFrame:
    """Patients of the prepared rows by subset and stratum, stored with them."""
    from wardline.plans import training

    key = {"input": training.input_key(spark, tables_dir), "strategy": configs.check_strategy(strategy)}
    patients = lambda: training.prepared_rows(spark, tables_dir, strategy).select("Paciente", "Grupo", "split").distinct()
    return snapshots.snapshot_or_compute(spark, stored_dir(spark, "stratum-counts"), key,
                                         lambda: cohorts.stratum_counts(patients()))[0]


def _search_table(spark, tables_dir, preset):
    from wardline.plans import training

    found = training.search(spark, tables_dir, preset, "mean")
    best = F.col("rank") == 1
    return found.table.withColumn("is_best", best)


def train_gbdt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped 3-fold search of the boosted-tree grid; the best is refitted and stored."""
    t = _search_table(spark, tables_dir, "gbdt")
    return t.select(F.col("params")["max_depth"].cast("int").alias("max_depth"),
                    F.col("params")["min_rows"].cast("int").alias("min_instances_per_node"),
                    F.col("params")["row_share"].cast("double").alias("subsampling_rate"),
                    "mean_cv_f1", "rank", "is_best")


def train_hist_gbdt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped 3-fold search of the histogram-style preset (missing values allowed)."""
    t = _search_table(spark, tables_dir, "lgbm")
    p = F.col("params")
    return t.select(p["num_trees"].cast("int").alias("num_trees"), p["learning_rate"].cast("double").alias("learning_rate"),
                    p["max_depth"].cast("int").alias("max_depth"),
                    p["min_rows"].cast("int").alias("min_instances_per_node"),
                    p["max_leaves"].cast("int").alias("num_leaves"), "mean_cv_f1", "rank", "is_best")


def grid_search_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate of the boosted-tree grid with its fold F1s, mean and rank."""
    from wardline.plans import training

    return training.search(spark, tables_dir, "gbdt", "mean").table


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard sepsis predictions of the refitted best model for the held-out rows."""
    from wardline.plans import training

    found = training.search(spark, tables_dir, "gbdt", "mean")
    return found.model.predict(found.test_rows())


def decision_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw positive-class margin and probability of the best model for each held-out row."""
    from wardline.plans import training

    found = training.search(spark, tables_dir, "gbdt", "mean")
    return found.model.score(found.test_rows()).select("Paciente", "ICULOS", "margin", "probability")


def score_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the best model, load it back and batch-score the held-out rows."""
    from wardline.operators.models import SepsisModel
    from wardline.plans import training

    found = training.search(spark, tables_dir, "gbdt", "mean")
    path = scratch_path(spark, "saved-model")
    found.model.save(path)
    scored = SepsisModel.load(path).score(found.test_rows())
    return scored.select("Paciente", "ICULOS", "probability",
                         F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"))


def impute_mice_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'miceforest' strategy over the clean table (2 iterations, seed 1991)."""
    from wardline.operators import mice

    return mice.impute_mice_forest(hours(spark, tables_dir)).select(*KEY, *MEASUREMENTS)


def run_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every experiment configuration run (or rejected), evaluated and recorded."""
    from wardline.plans import experiment

    return experiment.run_experiment(spark, tables_dir)


def imputation_strategy_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boosted-tree preset trained on each imputation strategy and compared on held-out patients."""
    from wardline.plans import experiment

    return experiment.imputation_strategy_sweep(spark, tables_dir)


# ---- streaming upkeep ---------------------------------------------------------------------

def _streamed_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table of this feed; a later call goes on where the last one stopped."""
    return feed.maintain_clean_hours(spark, tables_dir, *_stream_folders(spark, tables_dir, "hours"))


def _stream_folders(spark: SparkSession, tables_dir: str, purpose: str, table: str = "icu_hours") -> tuple[str, str]:
    """Table and progress folders of a feed, the same in every run until a file of it is replaced."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    root = feed.table_folder(spark, tables_dir, table, stored_dir(spark, f"streams-by-range/{name}/{purpose}"))
    return f"{root}/table", f"{root}/progress"


def stream_ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean hourly table maintained from the feed read as a stream."""
    return _streamed_hours(spark, tables_dir).select(*[c for c in ingest.HOUR_COLUMNS])


def stream_clinical_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SIRS and partial qSOFA of every streamed clean hour (corrected hours show the winner)."""
    return add_scores(_streamed_hours(spark, tables_dir)).select(
        *KEY, "sirs_temp", "sirs_hr", "sirs_rr", "sirs_wbc", "sirs_score", "qsofa_rr", "qsofa_pas",
        "qsofa_score_partial")


def stream_patient_strata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's flags and stratum code, kept current in per-patient streaming state."""
    flags = stays.maintain_patient_flags(spark, tables_dir, *_stream_folders(spark, tables_dir, "flags"))
    return flags.select("Paciente", "label_flag", "qsofa_flag", "sirs_flag", cohorts.stratum_code().alias("Grupo"))


def stream_lab_carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labs carried forward at most 12 rows; late rows and corrections revise the hours they reach."""
    return stays.maintain_carried_labs(spark, tables_dir, *_stream_folders(spark, tables_dir, "labs")).select(*KEY, *LABS)


def stream_scored_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid scores joined to the labels of their hours, both sides streamed."""
    h = _streamed_hours(spark, tables_dir)
    scores = feed.maintain_latest_scores(spark, tables_dir, *_stream_folders(spark, tables_dir, "scores", "alert_scores"))
    return evaluation.scored_hours(scores, h)


def stream_site_hourly_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, patients and septic patients per site and charted hour of the streamed table."""
    h = _streamed_hours(spark, tables_dir)
    hour = F.window("charted_at", "1 hour").start.cast("timestamp_ntz")
    # Patients are made distinct once for both counts, not in a copy of the rows for each.
    patients = h.groupBy("hospital_id", hour.alias("hour_start"), "Paciente").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("SepsisLabel") == 1).alias("_septic"))
    return patients.groupBy("hospital_id", "hour_start").agg(
        F.sum("_rows").alias("rows"), F.count("Paciente").alias("patients"),
        F.count(F.when(F.col("_septic"), F.col("Paciente"))).alias("septic_patients"))


def hospital_wbc_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: declared WBC unit, observed WBC values, their approximate median and the
    share that raises the SIRS WBC flag; a share near 1 marks a site reporting in 10^3/uL."""
    h = add_sirs(hours(spark, tables_dir)).where(F.col("WBC").isNotNull())
    per = h.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("observed"), F.percentile_approx("WBC", 0.5, 10000).alias("median_wbc"),
        F.avg(F.col("sirs_wbc").cast("double")).alias("flagged_share"))
    sites = read_table(spark, tables_dir, "hospitals").select("hospital_id", "hospital_code", "wbc_unit")
    return per.join(sites, "hospital_id", "left").select(
        "hospital_id", "hospital_code", "wbc_unit", "observed", "median_wbc", "flagged_share")
