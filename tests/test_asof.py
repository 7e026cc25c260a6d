"""Features known at prediction time, replayed row by row, and imputation that keeps later patients out."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

from wardline.operators import fills, ingest
from wardline.schema import ICU_HOURS_SCHEMA, LABS, MEASUREMENTS
from wardline.sources import snapshots

START = datetime(2024, 3, 1)


def delivered(record, patient, hour, received, site=1, charted=None, **values):
    """One made-up feed row; ``received`` is in minutes after the first charted hour."""
    row = dict.fromkeys(f.name for f in ICU_HOURS_SCHEMA.fields) | {
        "record_id": record, "Paciente": patient, "ICULOS": hour, "Day": (hour - 1) // 24 + 1, "SepsisLabel": 0,
        "hospital_id": site, "charted_at": charted or START + timedelta(hours=hour - 1),
        "received_at": START + timedelta(minutes=received), "source_file": "f"}
    return tuple((row | values).values())


def frame(spark, rows):
    return spark.createDataFrame(rows, ICU_HOURS_SCHEMA)


def test_means_come_from_the_fit_alone(spark):
    rows = [delivered(1, 1, 1, 0, HR=80.0), delivered(2, 2, 1, 0, HR=90.0), delivered(3, 3, 1, 9000), delivered(4, 4, 1, 9000, HR=500.0)]
    h = ingest.clean_hours(frame(spark, rows))
    fit = fills.fit_mean(h.where("Paciente <= 2"))
    got = {r["Paciente"]: r for r in fills.impute_from_fit(h, fit).collect()}
    assert {p: r["HR"] for p, r in got.items()} == {1: 80.0, 2: 90.0, 3: 85.0, 4: 500.0}
    assert all(r[c] is None for r in got.values() for c in LABS)
    everything = fills.impute_from_fit(h, fills.fit_mean(h)).select(*MEASUREMENTS)
    assert everything.exceptAll(fills.impute_mean(h).select(*MEASUREMENTS)).count() == 0


def test_appends_at_the_same_time_all_survive(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="wardline-store-")
    snapshots.append_dataset(spark.range(3), folder, "d")
    write, waiting = snapshots._write_data, []

    def write_and_let_another_in(df, root, partition_by=None):
        name = write(df, root, partition_by)
        if not waiting:  # before this batch is committed, another append runs from start to end
            waiting.append(1)
            snapshots.append_dataset(spark.range(10, 13), folder, "d")
        return name

    monkeypatch.setattr(snapshots, "_write_data", write_and_let_another_in)
    out = snapshots.append_dataset(spark.range(20, 23), folder, "d")
    assert sorted(r.id for r in out.collect()) == [0, 1, 2, 10, 11, 12, 20, 21, 22]
    assert snapshots.overwrite_dataset(spark.range(1), folder, "d").count() == 1
