"""Streams with per-patient state: late rows, corrections, replays and replaced files."""

from __future__ import annotations

import os
import shutil
import tempfile

from tests.compare import assert_same, duck
from tests.test_asof import delivered, frame
from wardline.plans import jobs, oracles
from wardline.streaming import stays


class Feed:
    """A made-up feed folder to which files are added one by one."""

    def __init__(self, spark):
        self.spark, self.dir, self.files = spark, tempfile.mkdtemp(prefix="wardline-feed-"), 0
        os.mkdir(f"{self.dir}/icu_hours.parquet")

    def add(self, rows):
        self.files += 1
        part = f"{self.dir}/part{self.files}"
        frame(self.spark, rows).coalesce(1).write.parquet(part)
        name = next(n for n in os.listdir(part) if n.endswith(".parquet"))
        shutil.copy(f"{part}/{name}", f"{self.dir}/icu_hours.parquet/{self.files}.parquet")


def test_late_lab_revises_only_the_rows_it_reaches(spark):
    feed = Feed(spark)
    run = lambda: stays.maintain_carried_labs(spark, feed.dir, f"{feed.dir}/labs", f"{feed.dir}/progress")
    rows = [delivered(h, 1, h, 60 * h, pH=7.1 if h == 1 else None) for h in range(1, 31) if h != 5]
    feed.add(rows + [delivered(100, 2, 1, 0, pH=7.0)])
    first = run()
    assert first.where("Paciente = 1 and pH = 7.1").count() == 13  # hours 1 to 14 without the missing one
    feed.add([delivered(200, 1, 5, 9000, pH=7.4)])
    got = run()
    emitted = got.where("revision = 1").orderBy("ICULOS").collect()
    assert [(r["Paciente"], r["ICULOS"], r["pH"]) for r in emitted] == [(1, h, 7.4) for h in range(5, 18)]
    assert got.count() == 31


def test_a_batch_goes_through_its_stays_once(spark, monkeypatch):
    feed, calls, derive = Feed(spark), spark.sparkContext.accumulator(0), stays.carried_labs

    def counted(stay):
        calls.add(1)
        return derive(stay)

    monkeypatch.setattr(stays, "carried_labs", counted)
    feed.add([delivered(1, 1, 1, 0, pH=7.1), delivered(2, 2, 1, 0, pH=7.2)])
    assert stays.maintain_carried_labs(spark, feed.dir, f"{feed.dir}/labs", f"{feed.dir}/progress").count() == 2
    assert calls.value == 4  # two stays, each before and after the batch


def test_correction_lowers_each_flag(spark):
    feed = Feed(spark)
    run = lambda: {r["Paciente"]: (r["label_flag"], r["qsofa_flag"], r["sirs_flag"], r["revision"]) for r in
                   stays.maintain_patient_flags(spark, feed.dir, f"{feed.dir}/flags", f"{feed.dir}/progress").collect()}
    ill = dict(HR=120.0, Resp=30.0, SBP=80.0)
    feed.add([delivered(1, 1, 1, 0, SepsisLabel=1), delivered(2, 1, 2, 0, **ill), delivered(3, 2, 1, 0, **ill)])
    assert run() == {1: (1, 1, 1, 0), 2: (0, 1, 1, 0)}
    feed.add([delivered(4, 1, 1, 99)])
    assert run() == {1: (0, 1, 1, 1), 2: (0, 1, 1, 0)}
    feed.add([delivered(5, 1, 2, 99, HR=80.0), delivered(3, 2, 1, 0, **ill)])
    assert run() == {1: (0, 0, 0, 2), 2: (0, 1, 1, 0)}


def test_replaced_file_gives_the_new_table(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="wardline-feed-")
    source = f"{small_dir}/icu_hours.parquet"
    table = spark.read.parquet(source)
    for part in ("Paciente % 3 = 0", "Paciente % 3 = 1"):
        out = tempfile.mkdtemp(prefix="wardline-part-") + "/rows"
        table.where(part).coalesce(1).write.parquet(out)
        name = next(n for n in os.listdir(out) if n.endswith(".parquet"))
        shutil.copy(f"{out}/{name}", f"{folder}/icu_hours.parquet")
        spark.catalog.clearCache()
        con = duck(small_dir)
        con.execute(f"CREATE OR REPLACE VIEW icu_hours AS SELECT * FROM read_parquet('{folder}/icu_hours.parquet')")
        for name in ("stream_ingest_observations", "stream_patient_strata", "stream_lab_carry_forward"):
            for _ in range(2):  # a second run goes on from the first and finds nothing new
                assert_same(getattr(jobs, name)(spark, folder), con, oracles.ORACLES[name])
