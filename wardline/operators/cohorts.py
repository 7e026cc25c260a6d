"""Patient-level flags, stratum codes and stratum counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.schema import CLINICAL, Roles


def patient_flags(scored: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """One row per patient: ever labelled, ever qSOFA >= 2, ever SIRS >= 2 (0/1 ints).

    Rows arrive clustered by patient from the per-patient windows, so the
    aggregate reuses that partitioning instead of shuffling again.
    """
    def ever(cond):
        return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))

    return scored.groupBy(roles.entity).agg(
        ever(F.col(roles.label) >= 1).alias("label_flag"),
        ever(F.col("qsofa_score_partial") >= 2).alias("qsofa_flag"),
        ever(F.col("sirs_score") >= 2).alias("sirs_flag"),
    )


def stratum_code(label_flag="label_flag", qsofa_flag="qsofa_flag", sirs_flag="sirs_flag"):
    """The three flags as a three-digit code in the order label, qSOFA, SIRS."""
    return F.concat(*[F.col(c).cast("string") for c in (label_flag, qsofa_flag, sirs_flag)])


def patient_strata(scored: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """One row per patient with its stratum code ``Grupo`` ('000' to '111')."""
    return patient_flags(scored, roles).select(roles.entity, stratum_code().alias("Grupo"))


def attach_stratum(scored: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """Every hourly row with its patient's stratum code.

    A whole-patient window instead of aggregate-then-join: rows are already
    clustered by patient, so no extra shuffle and no join.
    """
    w = Window.partitionBy(roles.entity)

    def ever(cond):
        return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).over(w).cast("string")

    code = F.concat(ever(F.col(roles.label) >= 1), ever(F.col("qsofa_score_partial") >= 2),
                    ever(F.col("sirs_score") >= 2))
    return scored.withColumn("Grupo", code)


def stratum_counts(split: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """Patients per stratum for all, train and test, ranked within each subset.

    Input has one row per patient with ``Grupo`` and ``split``; the counted
    table has at most 3 x 8 rows, so the ranking window is over a tiny frame.
    """
    per = split.groupBy("Grupo", "split").agg(F.countDistinct(roles.entity).alias("patients"))
    all_ = per.groupBy("Grupo").agg(F.sum("patients").alias("patients")).withColumn("subset", F.lit("all"))
    parts = all_.unionByName(per.withColumnRenamed("split", "subset"))
    w = Window.partitionBy("subset").orderBy(F.col("patients").desc(), F.col("Grupo"))
    return parts.select("subset", "Grupo", F.col("patients").cast("long").alias("patients"),
                        F.row_number().over(w).cast("int").alias("rank"))


def hospital_stratum_counts(hours: DataFrame, strata: DataFrame, hospitals: DataFrame,
                            roles: Roles = CLINICAL) -> DataFrame:
    """Patients per site and stratum; a patient counts at every site that sent its rows."""
    site_patients = hours.select(roles.site, roles.entity).distinct()
    with_code = site_patients.join(strata, roles.entity, "inner")
    per = with_code.groupBy(roles.site, "Grupo").agg(F.count(F.lit(1)).alias("patients"))
    site_total = site_patients.groupBy(roles.site).agg(F.count(F.lit(1)).alias("_site_patients"))
    return (per.join(site_total, roles.site)
               .join(hospitals.select(roles.site, "hospital_code"), roles.site, "left")
               .select(roles.site, "Grupo", "hospital_code", F.col("patients").cast("long"),
                       (F.col("patients") / F.col("_site_patients")).alias("share")))
