"""Measurements around an event, in those who had it and in matched others.

Each septic patient is compared with patients of the same gender and the nearest
age who were in care at the same hour of their stay and never became septic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.schema import MEASUREMENTS
from wardline.session import cut_lineage

PROFILE = ["Gender", "hour", "Age"]


def nearest_controls(cases: DataFrame, others: DataFrame, controls: int = 4) -> DataFrame:
    """For each distinct ``PROFILE`` of ``cases``, the patients in ``others`` who are nearest in age.

    Ties go to the smaller patient id. Of one profile only the first few patients can
    be chosen, so the rest leave before the search, and a case needs to look only
    at the next few profiles on either side of its age.
    """
    first = Window.partitionBy(*PROFILE).orderBy("Paciente")
    able = others.join(cases.select("Gender", "hour").distinct(), ["Gender", "hour"], "left_semi") \
        .withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= controls)
    ages = able.groupBy(*PROFILE).agg(F.collect_list(F.struct(F.col("Age").alias("age"), "Paciente")).alias("own"))
    by_age = Window.partitionBy("Gender", "hour").orderBy("Age")
    around = ages.select(*PROFILE, F.collect_list("own").over(by_age.rowsBetween(1 - controls, 0)).alias("younger"),
                         F.collect_list("own").over(by_age.rowsBetween(0, controls - 1)).alias("older"))
    # A case finds the last profile up to its age and the first one from its age on.
    asked = cases.select(*PROFILE).distinct().withColumn("asked", F.lit(True))
    both = around.unionByName(asked, allowMissingColumns=True)
    up_to = by_age.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_on = by_age.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    near = both.select(*PROFILE, "asked", F.last("younger", True).over(up_to).alias("younger"),
                       F.first("older", True).over(from_on).alias("older")).where("asked")
    found = F.array_distinct(F.flatten(F.concat(F.coalesce("younger", F.array()), F.coalesce("older", F.array()))))
    ranked = F.array_sort(F.transform(found, lambda p: F.struct(F.abs(p["age"] - F.col("Age")).alias("away"), p["Paciente"].alias("Paciente"))))
    return near.select(*PROFILE, F.explode(F.slice(ranked, 1, controls)["Paciente"]).alias("Paciente"))


def trajectories(hours: DataFrame, before: int = 24, after: int = 6, controls: int = 4) -> DataFrame:
    """Values and means of each measurement by hour from the first septic hour, of cases and their controls.

    Patients without age or gender take no part. A control of several cases counts
    once for each. Every measurement and hour has a row, also without values.
    """
    known = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("ICULOS"))).alias(c)
    people = cut_lineage(hours.groupBy("Paciente").agg(
        known("Age"), known("Gender"), F.min(F.when(F.col("SepsisLabel") == 1, F.col("ICULOS"))).alias("hour"))
        .where("Age IS NOT NULL AND Gender IS NOT NULL"))
    cases = people.where("hour IS NOT NULL")
    others = hours.select("Paciente", F.col("ICULOS").alias("hour")).join(people.where("hour IS NULL").drop("hour"), "Paciente")
    times = cases.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("times"))
    chosen = nearest_controls(cases, others, controls).join(times, PROFILE).groupBy("Paciente", "hour").agg(F.sum("times").alias("times"))
    taking_part = cases.select("Paciente", "hour", F.lit(1).cast("long").alias("times"), F.lit("case").alias("side")).unionByName(
        chosen.withColumn("side", F.lit("control")))

    offset = (F.col("ICULOS") - F.col("hour")).cast("int")
    seen = hours.select("Paciente", "ICULOS", *MEASUREMENTS).join(taking_part, "Paciente") \
        .withColumn("hour_offset", offset).where(F.col("hour_offset").between(-before, after))
    values = seen.unpivot(["hour_offset", "side", "times"], list(MEASUREMENTS), "column_name", "value").where("value IS NOT NULL")
    sums = values.groupBy("column_name", "hour_offset").agg(*[
        F.sum(F.when(F.col("side") == side, x)).alias(f"{side}_{name}")
        for side in ("case", "control") for name, x in (("values", F.col("times")), ("sum", F.col("times") * F.col("value")))])
    grid = hours.sparkSession.range(-before, after + 1).select(
        F.explode(F.array(*map(F.lit, MEASUREMENTS))).alias("column_name"), F.col("id").cast("int").alias("hour_offset"))
    return grid.join(sums, ["column_name", "hour_offset"], "left").select(
        "column_name", "hour_offset", *[x for side in ("case", "control") for x in (
            F.coalesce(f"{side}_values", F.lit(0)).alias(f"{side}_values"),
            (F.col(f"{side}_sum") / F.col(f"{side}_values")).alias(f"{side}_mean"))])
