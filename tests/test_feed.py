"""Streams over tables stored as folders, stopped and resumed; and small rules of the jobs around them."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from wardline.operators import evaluation, ingest, splits
from wardline.plans import jobs
from wardline.sources import snapshots
from wardline.sources.csv import scan_csv
from wardline.sources.snapshots import read_dataset
from wardline.sources.tables import read_table
from wardline.streaming import feed


def test_folder_table_streams_in_batches_and_resumes(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="wardline-feed-")
    raw = read_table(spark, small_dir, "icu_hours").where("Paciente % 4 = 0")
    # Made up for the test: one row per patient turned invalid.
    raw = raw.withColumn("SepsisLabel", F.when(F.col("ICULOS") == 3, 7).otherwise(F.col("SepsisLabel")))
    raw.repartition(3).write.parquet(f"{folder}/all")
    parts = sorted(f for f in os.listdir(f"{folder}/all") if f.endswith(".parquet"))
    os.mkdir(f"{folder}/icu_hours.parquet")
    root, progress = f"{folder}/table", f"{folder}/progress"
    for part in parts:  # each run finds one file more and goes on from its saved progress
        shutil.copy(f"{folder}/all/{part}", f"{folder}/icu_hours.parquet/{part}")
        table = feed.maintain_clean_hours(spark, folder, root, progress)
    want = ingest.clean_hours(raw)
    assert table.count() == want.count() > 0
    assert table.select(want.columns).exceptAll(want).count() == 0
    rejected = read_dataset(spark, f"{root}-rejected/quarantine")
    assert rejected.count() == rejected.select("record_id").distinct().count() == ingest.quarantine(raw).count() > 0


def test_backlog_of_many_files_is_merged_at_once(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="wardline-feed-")
    raw = read_table(spark, small_dir, "icu_hours").where("Paciente % 4 = 0")
    raw.repartition(20).write.parquet(f"{folder}/icu_hours.parquet")
    table = feed.maintain_clean_hours(spark, folder, f"{folder}/table", f"{folder}/progress")
    want = ingest.clean_hours(raw)
    assert table.count() == want.count() > 0
    assert table.select(want.columns).exceptAll(want).count() == 0
    assert len([name for name in os.listdir(f"{folder}/table") if name.startswith("data-")]) == 1


def test_input_version_sees_moved_values_and_new_files(spark):
    a = spark.createDataFrame([(5, None)], "x int, y int")
    b = spark.createDataFrame([(None, 5)], "x int, y int")
    assert snapshots.input_version(a) != snapshots.input_version(b)
    path = tempfile.mkdtemp(prefix="wardline version-") + "/t=1"
    a.write.parquet(path)
    first = snapshots.input_version(spark.read.parquet(path))
    assert first == snapshots.input_version(spark.read.parquet(path))
    b.write.mode("append").parquet(path)
    assert first != snapshots.input_version(spark.read.parquet(path))


def test_input_version_tells_frames_of_one_table_apart(spark):
    path = tempfile.mkdtemp(prefix="wardline-version-") + "/t"
    spark.range(10).selectExpr("id AS x", "id AS y").write.parquet(path)
    table = spark.read.parquet(path)
    frames = [table, table.where("x < 5"), table.where("x >= 5"), table.select("x"), table.select("y")]
    assert len({snapshots.input_version(f) for f in frames}) == len(frames)
    assert snapshots.input_version(table).startswith("files-")


def test_malformed_csv_lines_are_reported(spark):
    path = tempfile.mkdtemp(prefix="wardline-csv-") + "/f.csv"
    with open(path, "w") as f:
        f.write("a,b\n1,2.5\nx,3.5\n4,\n")  # made up: one field that is no number
    scan = scan_csv(spark, path, spark.createDataFrame([], "a int, b double").schema)
    assert [r.line for r in scan.malformed().collect()] == ["x,3.5"] and scan.bad_records() == 1
    assert scan.rows.count() == 3


def test_approximate_auc_of_tiny_scores(spark):
    rows = [("m", 1e-6 * (i % 997 + 1) / 997, int(i % 997 > 900 or i % 50 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "model_name string, score double, label int")
    exact, close = (f(df).first()["auc"] for f in (evaluation.roc_auc, evaluation.approx_roc_auc))
    assert close == pytest.approx(exact, abs=0.005) and exact > 0.7
    good, bad = ([r.score for r in df.where(f"label = {y}").collect()] for y in (1, 0))
    wins = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    assert exact == pytest.approx(wins / len(good) / len(bad), abs=1e-12)
    two = spark.createDataFrame([("m", 1e-6, 0), ("m", 2e-6, 1)], df.schema)
    assert evaluation.approx_roc_auc(two).first()["auc"] == 1.0


def test_quotas_of_billions_of_rows(spark):
    counts = spark.createDataFrame([(0, 9_400_000_001), (1, 600_000_002)], "label int, n_g long")
    got = {r.label: r.train_seats for r in splits.split_quotas(counts, "label").collect()}
    total = 10_000_000_003
    train = total - -(-3 * total // 10)
    assert sum(got.values()) == train and got[1] in (600_000_002 * train // total, 600_000_002 * train // total + 1)


def test_prepared_rows_keep_patients_together(spark, small_dir):
    rows = jobs.prepare_dataset(spark, small_dir)
    per = rows.groupBy("Paciente").agg(F.countDistinct("split").alias("s"), F.countDistinct("fold").alias("f"))
    assert per.where("s != 1 or f > 1").count() == 0
    assert rows.where("split = 'test' and (fold is not null or weight is not null)").count() == 0
    train = rows.where("split = 'train'")
    positive = train.where("SepsisLabel = 1")
    expected = (train.count() - positive.count()) / positive.count()
    assert positive.where(F.abs(F.col("weight") - expected) > 1e-9).count() == 0
    counts = jobs.prepared_stratum_counts(spark, small_dir)
    assert counts.where("subset = 'all'").agg(F.sum("patients")).first()[0] == rows.select("Paciente").distinct().count()


def test_site_census_makes_patients_distinct_once(spark, small_dir):
    """Both counts of patients come from one pass, without a copy of the rows for each."""
    census = jobs.stream_site_hourly_census(spark, small_dir)
    assert "Expand" not in census._jdf.queryExecution().optimizedPlan().toString()
    septic = F.when(F.col("SepsisLabel") == 1, F.col("Paciente"))
    want = jobs.hours(spark, small_dir).groupBy("hospital_id", F.date_trunc("hour", "charted_at").cast("timestamp_ntz").alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("Paciente").alias("patients"), F.countDistinct(septic).alias("septic_patients"))
    assert census.count() == want.count() > 0
    assert census.exceptAll(want).count() == 0
