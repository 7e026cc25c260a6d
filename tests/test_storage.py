"""Stored datasets: atomic replace, append, reuse of complete snapshots, idempotent merge."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wardline import session
from wardline.operators import ingest, merge
from wardline.sources import snapshots, storage
from wardline.sources.tables import read_table


def test_overwrite_replaces_a_larger_differently_shaped_dataset(spark):
    folder = tempfile.mkdtemp(prefix="wardline-store-")
    snapshots.overwrite_dataset(spark.range(100).withColumn("extra", F.lit("x")), folder, "d")
    out = snapshots.overwrite_dataset(spark.range(3), folder, "d")
    assert out.columns == ["id"] and sorted(r.id for r in out.collect()) == [0, 1, 2]


def test_append_keeps_earlier_batches(spark):
    folder = tempfile.mkdtemp(prefix="wardline-store-")
    snapshots.append_dataset(spark.range(2), folder, "d")
    out = snapshots.append_dataset(spark.range(2, 5), folder, "d")
    assert sorted(r.id for r in out.collect()) == [0, 1, 2, 3, 4]


def test_complete_snapshot_is_reused_and_incomplete_recomputed(spark):
    folder = tempfile.mkdtemp(prefix="wardline-store-")
    calls = []

    def compute():
        calls.append(1)
        return spark.range(4)

    first, reused = snapshots.snapshot_or_compute(spark, folder, {"input": "v1", "strategy": "mean"}, compute)
    assert not reused and first.count() == 4
    _, reused = snapshots.snapshot_or_compute(spark, folder, {"input": "v1", "strategy": "mean"}, compute)
    assert reused and len(calls) == 1
    # A write that never published its commit (a stopped run) does not count.
    spark.range(1).write.parquet(f"{folder}/input=v2/strategy=mean/data-stopped")
    _, reused = snapshots.snapshot_or_compute(spark, folder, {"input": "v2", "strategy": "mean"}, compute)
    assert not reused and len(calls) == 2
    _, reused = snapshots.snapshot_or_compute(spark, folder, {"input": "v1", "strategy": "knn"}, compute)
    assert not reused


def test_merge_matches_a_rebuild_and_is_idempotent(spark, small_dir):
    raw = read_table(spark, small_dir, "icu_hours")
    micros = F.unix_micros(F.to_timestamp("received_at"))
    cut = raw.agg(F.percentile_approx(micros, 0.6)).first()[0]
    root = tempfile.mkdtemp(prefix="wardline-merge-") + "/clean"
    merge.write_clean_table(ingest.clean_hours(raw.where(micros < cut)), root, patients_per_range=5)
    once = merge.merge_into_clean_table(raw.where(micros >= cut), root)
    twice = merge.merge_into_clean_table(raw.where(micros >= cut), root)
    rebuild = ingest.clean_hours(raw)
    cols = rebuild.columns
    assert once.select(cols).exceptAll(rebuild).count() == 0 and rebuild.exceptAll(once.select(cols)).count() == 0
    assert twice.select(cols).exceptAll(once.select(cols)).count() == 0 and twice.count() == once.count()
    assert storage.latest_commit(spark, root)["mode"] == "ranges"


def test_a_small_merge_rewrites_only_the_ranges_it_touches(spark):
    root = tempfile.mkdtemp(prefix="wardline-ranges-") + "/t"
    newest = lambda rows: rows.groupBy("id").agg(F.max("v").alias("v"))
    merge.write_ranges(spark.range(1000).selectExpr("id", "0 AS v"), root, "id", keys_per_range=50)
    before = set(storage.latest_commit(spark, root)["data"])
    assert 15 <= len(before) <= 25
    batch = spark.createDataFrame([(990, 1), (995, 1), (5000, 1), (None, 1)], "id long, v int")
    got = {r.id: r.v for r in merge.upsert_ranges(batch, root, newest).collect()}
    assert got == {**{i: 0 for i in range(1000)}, 990: 1, 995: 1, 5000: 1, None: 1}
    # The last range and, for the row without a key, the first one.
    assert len(before - set(storage.latest_commit(spark, root)["data"])) == 2


def test_ranges_of_an_empty_table_follow_its_first_merge(spark):
    root = tempfile.mkdtemp(prefix="wardline-ranges-") + "/t"
    merge.write_ranges(spark.createDataFrame([], "id long"), root, "id", keys_per_range=100)
    same = lambda rows: rows.distinct()
    assert merge.upsert_ranges(spark.createDataFrame([], "id long"), root, same).count() == 0
    # Keys far apart, as hashes are, still share ranges.
    far = spark.range(400).selectExpr("xxhash64(id) AS id")
    assert merge.upsert_ranges(far, root, same).count() == 400
    assert len(storage.latest_commit(spark, root)["data"]) <= 8


def test_stage_copies_go_once_a_result_is_stored(spark, monkeypatch):
    monkeypatch.setattr(session, "_stage_copies", [])  # other tests' copies stay
    copy = session.cut_lineage(spark.range(5))
    folder = copy.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file://")
    assert os.path.isdir(folder)
    session.remove_stage_copies(spark)
    assert not os.path.exists(folder)
