"""Continuous upkeep of the clean hourly table and of the latest alert scores.

The feed is read with Structured Streaming's file source (declared schema). All
files that wait form one micro-batch, as each merge rewrites the stored ranges that
it touches: in small batches, a long backlog would rewrite the table again and
again. Each micro-batch is upserted with ``foreachBatch``:
hourly rows go through the merge by ranges (validation, quarantine, winner per
patient-hour), scores through a latest-emission upsert. Both upserts are
idempotent, so when a restarted query replays a batch from its checkpoint
nothing is lost or doubled. No watermark is used: late rows and corrections
of any age still land, because the state lives in the stored tables rather
than in bounded streaming state.

Derived views (scores, flags, fills, census, joins) are computed from the
maintained tables, so a correction is reflected wherever it matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators import merge
from wardline.schema import ALERT_SCORES_SCHEMA, ICU_HOURS_SCHEMA
from wardline.sources import storage
from wardline.sources.snapshots import read_dataset
from wardline.sources.tables import read_table, table_path


def feed_stream(spark: SparkSession, tables_dir: str, table: str, schema) -> DataFrame:
    """A streaming read of one table in ``tables_dir``, stored as a file or as a folder of files."""
    reader = spark.readStream.schema(schema)
    path = table_path(tables_dir, table)
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(tables_dir)


def table_folder(spark: SparkSession, tables_dir: str, table: str, root: str) -> str:
    """Where under ``root`` the streamed state of this table lives.

    A stream never reads a file twice, so its state is only good while the files that it
    read are as they were. Their sizes and times are kept; once one was replaced or
    removed, the state starts afresh in a folder of its own.
    """
    files = read_table(spark, tables_dir, table).inputFiles()
    now = {f: list(state) for f, state in zip(files, storage.file_states(spark, files))}
    last = storage.latest_commit(spark, f"{root}/inputs")
    version = last["version"] if last else 0
    if last and any(now.get(f) != state for f, state in last["files"].items()):
        version += 1
    if not last or last["files"] != now:
        storage.commit(spark, f"{root}/inputs", {"files": now, "version": version})
    return f"{root}/version-{version}"


def _run(stream: DataFrame, upsert, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def maintain_clean_hours(spark: SparkSession, tables_dir: str, table_root: str, checkpoint: str) -> DataFrame:
    """Stream the hourly feed into the clean table at ``table_root``; return its state.

    Resumes from ``checkpoint``: files already merged are not read again,
    and a batch replayed after a stop merges to the same content.
    """
    if storage.latest_commit(spark, table_root) is None:
        merge.write_clean_table(spark.createDataFrame([], ICU_HOURS_SCHEMA), table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge.merge_into_clean_table(batch, table_root, quarantine_folder=f"{table_root}-rejected")

    _run(feed_stream(spark, tables_dir, "icu_hours", ICU_HOURS_SCHEMA), upsert, checkpoint)
    return read_dataset(spark, table_root, ICU_HOURS_SCHEMA)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Valid scores only, one per (model, patient, hour): the latest emission, ties to the largest id."""
    s = F.col("score")
    valid = scores.where(s.isNotNull() & ~F.isnan(s) & (s >= 0) & (s <= 1))
    w = Window.partitionBy("model_name", "Paciente", "ICULOS").orderBy(F.desc("emitted_at"), F.desc("score_id"))
    return valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def maintain_latest_scores(spark: SparkSession, tables_dir: str, folder: str, checkpoint: str) -> DataFrame:
    """Stream alert scores into a table of each model's latest valid score per hour.

    Each micro-batch rewrites only the ranges of the patients it scores.
    """
    root = f"{folder}/latest_scores"
    if storage.latest_commit(spark, root) is None:
        merge.write_ranges(spark.createDataFrame([], ALERT_SCORES_SCHEMA), root, "Paciente")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge.upsert_ranges(batch, root, latest_scores)

    _run(feed_stream(spark, tables_dir, "alert_scores", ALERT_SCORES_SCHEMA), upsert, checkpoint)
    return read_dataset(spark, root, ALERT_SCORES_SCHEMA)
