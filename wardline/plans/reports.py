"""Reports that join the clean hours with site data, deliveries and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.scores import add_sirs
from wardline.operators import alerts, evaluation, ingest, matching, profiling
from wardline.plans import jobs
from wardline.schema import MEASUREMENTS
from wardline.sources.tables import read_table


def hours_in_common_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean hours with the white cell count of all sites in cells/uL."""
    sites = read_table(spark, tables_dir, "hospitals").select("hospital_id", "wbc_unit")
    h = jobs.hours(spark, tables_dir).join(sites, "hospital_id", "left")
    wbc = F.when(F.col("wbc_unit") == "10^3/uL", F.col("WBC") * 1000).otherwise(F.col("WBC"))
    return h.withColumn("WBC", wbc).drop("wbc_unit")


def wbc_unit_normalised_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SIRS of every clean hour with the white cell count of all sites in cells/uL.

    Without this, the WBC flag fires on every value of a site that reports
    thousands.
    """
    return add_sirs(hours_in_common_units(spark, tables_dir)).select(
        "Paciente", "ICULOS", "hospital_id", "WBC", "sirs_temp", "sirs_hr", "sirs_rr", "sirs_wbc", "sirs_score")


def patient_strata_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients of each region and stratum; a patient counts once in every region that treated them."""
    sites = read_table(spark, tables_dir, "hospitals").select("hospital_id", "region")
    stays = jobs.hours(spark, tables_dir).select("Paciente", "hospital_id").distinct()
    seen = stays.join(sites, "hospital_id", "left").select("region", "Paciente").distinct()
    strata = jobs.patient_strata(spark, tables_dir).select("Paciente", "Grupo")
    counts = seen.join(strata, "Paciente").groupBy("region", "Grupo").agg(F.count(F.lit(1)).alias("patients"))
    totals = seen.groupBy(F.col("region").alias("_region")).agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(totals, F.col("region").eqNullSafe(F.col("_region"))) \
        .select("region", "Grupo", "patients", (F.col("patients") / F.col("_all")).alias("share"))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every delivered row of each export file.

    One copy of a message stands for all; it is rejected if invalid, kept if the
    clean table holds it, and superseded otherwise.
    """
    raw = jobs.raw_hours(spark, tables_dir)
    checked = ingest.with_validity(raw)
    files = checked.groupBy("source_file", "record_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("received_at").alias("last"), F.max("reason").alias("reason"))
    kept = jobs.hours(spark, tables_dir).select("record_id", F.lit(True).alias("kept"))
    fate = files.join(kept, "record_id", "left")
    invalid, stays = F.col("reason").isNotNull(), F.coalesce(F.col("kept"), F.lit(False))
    return fate.groupBy("source_file").agg(
        F.sum("copies").alias("delivered"), F.sum(F.col("copies") - 1).alias("redelivered"),
        F.count_if(invalid).alias("rejected"), F.count_if(~invalid & ~stays).alias("superseded"),
        F.count_if(~invalid & stays).alias("kept"), F.max("last").alias("last_received"))


def alert_lead_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many septic patients each model flags, how early, and whom it flags falsely.

    Hours are labelled from six hours before onset, so an alert on the first
    labelled hour comes six hours early.
    """
    h = jobs.hours(spark, tables_dir)
    onset = h.where("SepsisLabel = 1").groupBy("Paciente").agg((F.min("ICULOS") + 6).alias("onset"))
    scored = evaluation.scored_hours(read_table(spark, tables_dir, "alert_scores"), h)
    alert, septic_hour = F.col("prediction") == 1, F.col("label") == 1
    patients = scored.groupBy("model_name", "Paciente").agg(
        F.min(F.when(alert & septic_hour, F.col("ICULOS"))).alias("first"),
        F.count_if(alert).alias("alerts"), F.count_if(alert & ~septic_hour).alias("false_alerts")) \
        .join(onset, "Paciente", "left").withColumn("lead", F.col("onset") - F.col("first"))
    septic = F.col("onset").isNotNull()
    return patients.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(septic).alias("septic_patients"),
        F.count("lead").alias("detected"), F.count_if(F.col("lead") > 0).alias("detected_early"),
        F.median("lead").alias("median_lead_hours"),
        F.count_if(~septic & (F.col("alerts") > 0)).alias("false_alarm_patients"),
        F.sum("false_alerts").alias("false_alerts"))


def stay_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours missing inside stays and the longest gap, per site, to find feeds that drop hours."""
    return profiling.stay_gaps(jobs.hours(spark, tables_dir))


def monthly_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's measurements have moved from those of the first month."""
    return profiling.monthly_drift(jobs.hours(spark, tables_dir), [*MEASUREMENTS, "Age"])


def alert_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients caught and false alerts of each model at limits of 5 to 95 percent, to choose the limit."""
    h = jobs.hours(spark, tables_dir)
    scored = evaluation.scored_hours(read_table(spark, tables_dir, "alert_scores"), h)
    return alerts.threshold_sweep(scored, h.where("SepsisLabel = 1"), list(range(5, 100, 5)))


def calibrate_alert_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sepsis risk that each model's scores really carried, so that one limit means the same for all."""
    return alerts.calibrated_risks(jobs.scored_hours(spark, tables_dir))


def compare_alert_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one model beats another on the hours both scored, with an interval that respects patients."""
    return alerts.compare_models(jobs.scored_hours(spark, tables_dir))


def pre_onset_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each measurement moves before sepsis, in septic patients and in comparable ones."""
    return matching.trajectories(hours_in_common_units(spark, tables_dir))
