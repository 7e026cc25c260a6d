"""Cleaning of the raw hourly feed into one row per patient-hour.

The feed re-delivers messages (same ``record_id``), re-charts hours under a
new id (corrections), codes missing values as ``-9999`` or NaN and may carry
invalid rows. ``clean_hours`` turns it into the clean table every later job
reads: one valid row per ``(Paciente, ICULOS)``, the latest correction winning.

Plan shape: the winner is picked with a window partitioned by patient and
ordered by ``(Day, ICULOS, received_at desc, record_id desc)``. Day is a
non-decreasing function of ICULOS on valid rows, so the result already has
the partitioning and sort order every per-patient and per-patient-day window
downstream needs: cleaning plus imputation cost one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.missing import as_missing
from wardline.schema import CLINICAL, HOUR_COLUMNS, Roles


def sentinel_to_null(raw: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """Turn the missing code and NaN into NULL in every measurement and Age.

    One output row per input row; all other columns pass unchanged.
    """
    targets = set(roles.measurements) | set(roles.extra_nullable)
    return raw.select(*[as_missing(c).alias(c) if c in targets else F.col(c) for c in raw.columns])


def invalid_reason(roles: Roles = CLINICAL) -> Column:
    """Why a row is unusable, or NULL for a valid row (checked in this order)."""
    order, label, day = F.col(roles.order), F.col(roles.label), F.col(roles.day)
    expected_day = F.floor((order - F.lit(1)) / F.lit(24)).cast("int") + F.lit(1)
    return (F.when(order.isNull() | (order < 1), F.lit("ICULOS below 1"))
            .when(label.isNull() | ~label.isin(0, 1), F.lit("SepsisLabel not 0 or 1"))
            .when(day.isNull() | (day != expected_day), F.lit("Day does not match ICULOS")))


def with_validity(raw: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    return sentinel_to_null(raw, roles).withColumn("reason", invalid_reason(roles))


def patient_order(roles: Roles = CLINICAL) -> list[Column]:
    """Row order inside a patient: by day, then hour (equal to hour order on clean rows)."""
    return [F.col(roles.day), F.col(roles.order)]


def latest_per_key(df: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """Keep, per ``(entity, order)``, the row with the latest receipt, ties to the largest id.

    Re-delivered copies are identical, so they collapse with the key.
    """
    w = Window.partitionBy(roles.entity).orderBy(
        *patient_order(roles), F.col(roles.received_at).desc(), F.col(roles.record_id).desc())
    prev = F.lag(roles.order).over(w)
    return (df.withColumn("_first_of_key", prev.isNull() | (prev != F.col(roles.order)))
              .where("_first_of_key").drop("_first_of_key"))


def clean_hours(raw: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """The clean hourly table: valid rows only, one per patient-hour, missing as NULL."""
    valid = with_validity(raw, roles).where(F.col("reason").isNull()).drop("reason")
    cols = [c for c in HOUR_COLUMNS if c in raw.columns] if roles is CLINICAL else raw.columns
    return latest_per_key(valid, roles).select(*cols)


def quarantine(raw: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """Invalid rows with the reason they were held back (copies counted once)."""
    return with_validity(raw, roles).where(F.col("reason").isNotNull()).dropDuplicates([roles.record_id])


def ingest_observations(raw: DataFrame, out_path: str | None = None,
                        quarantine_path: str | None = None,
                        roles: Roles = CLINICAL) -> tuple[DataFrame, DataFrame]:
    """Validate and clean the feed; optionally write the clean and quarantined rows.

    When paths are given the outputs are written as Parquet and read back, so
    later jobs start from the stored table instead of the feed's lineage.
    """
    clean = clean_hours(raw, roles)
    bad = quarantine(raw, roles)
    if out_path:
        clean.write.mode("overwrite").parquet(out_path)
        clean = raw.sparkSession.read.parquet(out_path)
    if quarantine_path:
        bad.write.mode("overwrite").parquet(quarantine_path)
        bad = raw.sparkSession.read.parquet(quarantine_path)
    return clean, bad
