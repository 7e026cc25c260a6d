"""Per-patient streaming state that emits revisions.

Each patient's state holds the winning version of every hour of the stay. A batch
with new rows, late rows or corrections changes some hours; what is derived from the
stay is computed before and after, and only rows that differ are emitted. A stay
is bounded by its length, and so is its state.

Revisions are upserted into a stored table by the number of their batch, so a batch
that is replayed after a stop changes nothing.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from wardline.functions.scores import add_scores
from wardline.operators import ingest, merge
from wardline.schema import ICU_HOURS_SCHEMA, LABS
from wardline.session import cut_lineage, ship_by_value
from wardline.sources import storage
from wardline.sources.snapshots import read_dataset
from wardline.streaming import feed

LAB_ROWS = 12


def carried_labs(stay: dict[int, list]) -> dict[int, list]:
    """Each hour's labs, carried forward over at most ``LAB_ROWS`` rows."""
    out, seen = {}, [(None, 0)] * len(LABS)
    for row, hour in enumerate(sorted(stay)):
        seen = [(v, row) if v is not None else old for v, old in zip(stay[hour], seen)]
        out[hour] = [v if row - at <= LAB_ROWS else None for v, at in seen]
    return out


def ever_flagged(stay: dict[int, list]) -> dict[int, list]:
    """The stay's highest label, qSOFA and SIRS flags, as one row."""
    return {0: [max(flags) for flags in zip(*stay.values())]} if stay else {}


def revisions(stream: DataFrame, columns: list[str], derive, schema: str) -> DataFrame:
    """Rows ``(Paciente, item, *derived)`` that new rows of ``stream`` changed.

    ``derive`` maps a stay, ``{hour: values of columns}``, to its derived rows.
    """
    names, kinds = zip(*[part.split() for part in schema.split(", ")])

    def run(key, frames, state):
        stay = {int(h): v for h, v in json.loads(state.get[0]).items()} if state.exists else {}
        before = derive({h: v[1] for h, v in stay.items()})
        for frame in frames:
            for hour, received, record, own in zip(*[frame[c].tolist() for c in ("ICULOS", "received", "record_id", "own")]):
                version = [received, record]
                if hour not in stay or version > stay[hour][0]:
                    stay[hour] = [version, [None if v != v else v for v in own.tolist()]]
        after = derive({h: v[1] for h, v in stay.items()})
        state.update((json.dumps(stay),))
        changed = {item: row for item, row in after.items() if before.get(item) != row}
        if changed:
            yield pd.DataFrame({"Paciente": key[0], "item": list(changed), "derived": list(changed.values())})

    received = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)")
    # One array in place of many columns: most stays are short, and each column of each costs time.
    own = F.array(*[F.col(c).cast("double") for c in columns])
    rows = stream.select("Paciente", "ICULOS", received.alias("received"), "record_id", own.alias("own"))
    return rows.groupBy("Paciente").applyInPandasWithState(
        run, "Paciente long, item int, derived array<double>", "stay string", "update", GroupStateTimeout.NoTimeout) \
        .select("Paciente", "item", *[F.get("derived", F.lit(i)).cast(kind).alias(n) for i, (n, kind) in enumerate(zip(names, kinds))])


def _maintain(spark: SparkSession, changes: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Upsert revisions into the table at ``root``; return its present rows."""
    schema = changes.withColumn("revision", F.lit(0).cast("long")).schema
    if storage.latest_commit(spark, root) is None:
        merge.write_ranges(spark.createDataFrame([], schema), root, "Paciente")
    newest = Window.partitionBy("Paciente", "item").orderBy(F.desc("revision"))
    winners = lambda rows: rows.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The merge reads its rows several times; each time, an unstored batch would go through all stays again.
        merge.upsert_ranges(cut_lineage(batch.withColumn("revision", F.lit(batch_id).cast("long"))), root, winners)

    query = changes.writeStream.foreachBatch(upsert).outputMode("update").option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return read_dataset(spark, root, schema)


def _valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream = feed.feed_stream(spark, tables_dir, "icu_hours", ICU_HOURS_SCHEMA)
    return ingest.with_validity(stream).where(F.col("reason").isNull())


def maintain_carried_labs(spark: SparkSession, tables_dir: str, root: str, checkpoint: str) -> DataFrame:
    """Labs of every hour, carried forward; a late row revises only the rows that it reaches."""
    changes = revisions(_valid_rows(spark, tables_dir), list(LABS), carried_labs, ", ".join(f"{c} double" for c in LABS))
    return _maintain(spark, changes, root, checkpoint).select("Paciente", F.col("item").alias("ICULOS"), *LABS, "revision")


def maintain_patient_flags(spark: SparkSession, tables_dir: str, root: str, checkpoint: str) -> DataFrame:
    """Whether each patient was ever septic or had qSOFA or SIRS of 2 or more; corrections can lower a flag."""
    scored = add_scores(_valid_rows(spark, tables_dir)).withColumns({
        "qsofa": (F.col("qsofa_score_partial") >= 2).cast("int"), "sirs": (F.col("sirs_score") >= 2).cast("int")})
    changes = revisions(scored, ["SepsisLabel", "qsofa", "sirs"], ever_flagged, "label_flag int, qsofa_flag int, sirs_flag int")
    return _maintain(spark, changes, root, checkpoint).drop("item")


ship_by_value(sys.modules[__name__])
