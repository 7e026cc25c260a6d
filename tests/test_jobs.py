"""Jobs whose results have no SQL statement: splits, sketches, bins, unit profiles and experiments."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.compare import duck
from wardline.plans import jobs, oracles
from wardline.schema import MEASUREMENTS


def clean(folder, columns="*", where="true"):
    return duck(folder).sql(f"SELECT {columns} FROM ({oracles.CLEAN_HOURS_SQL}) WHERE {where}").fetchall()


def test_split_is_stored_and_gives_the_rows_of_a_side(spark, small_dir):
    split = {r["Paciente"]: r["split"] for r in jobs.split_manifest(spark, small_dir).collect()}
    assert split == {r["Paciente"]: r["split"] for r in jobs.split_manifest(spark, small_dir).collect()}
    hours = clean(small_dir, "Paciente, ICULOS")
    assert set(split) == {p for p, _ in hours} and Counter(split.values())["test"] == -(-3 * len(split) // 10)
    for side in ("train", "test"):
        rows = jobs.rows_for_split(spark, small_dir, side).collect()
        assert {r["split"] for r in rows} == {side}
        assert sorted((r["Paciente"], r["ICULOS"]) for r in rows) == sorted(h for h in hours if split[h[0]] == side)


def test_row_split_keeps_label_shares(spark, small_dir):
    rows = jobs.stratified_row_split(spark, small_dir).collect()
    hours = clean(small_dir, "Paciente, ICULOS, SepsisLabel")
    assert sorted((r["Paciente"], r["ICULOS"], r["SepsisLabel"]) for r in rows) == sorted(hours)
    sides = Counter((r["split"], r["SepsisLabel"]) for r in rows)
    assert sides["test", 0] + sides["test", 1] == -(-3 * len(rows) // 10)
    for label in (0, 1):
        assert abs(sides["train", label] - 0.7 * (sides["train", label] + sides["test", label])) <= 1
    assert sorted(rows) == sorted(jobs.stratified_row_split(spark, small_dir).collect())


def test_approximate_box_plot_is_close_in_rank(spark, small_dir):
    values = defaultdict(list)
    for r in jobs.stack_variants(spark, small_dir).where("value is not null").collect():
        values[r["method"]].append(r["value"])
    for r in jobs.approx_boxplot_stats(spark, small_dir).collect():
        ranked = sorted(values[r["method"]])
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            place = bisect_left(ranked, r[name]) / len(ranked)
            ties = ranked.count(r[name]) / len(ranked)
            assert place - 0.01 <= share <= place + ties + 0.01
        low, high = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        inside = [v for v in ranked if low <= v <= high]
        assert (r["n"], r["outliers"]) == (len(ranked), len(ranked) - len(inside))
        assert (r["whisker_low"], r["whisker_high"]) == (min(v for v in ranked if v >= low), max(v for v in ranked if v <= high))


def test_census_counts_rows_and_nearly_all_patients(spark, small_dir):
    rows, patients = Counter(), defaultdict(set)
    for site, day, patient in clean(small_dir, "hospital_id, charted_at::DATE, Paciente"):
        rows[site, day] += 1
        patients[site, day].add(patient)
    got = jobs.approx_daily_census(spark, small_dir).collect()
    assert {(r["hospital_id"], r["charted_date"]): r["rows"] for r in got} == rows
    assert all(abs(r["patients"] - len(patients[r["hospital_id"], r["charted_date"]])) <= 1 for r in got)


def test_bin_edges_cut_values_evenly(spark, small_dir):
    edges = defaultdict(dict)
    for r in jobs.feature_bin_edges(spark, small_dir).collect():
        edges[r["column_name"]][r["bin_index"]] = r["edge"]
    for column in (*MEASUREMENTS, "Age"):
        values = sorted(v for v, in clean(small_dir, column, f"{column} IS NOT NULL"))
        found = [edges[column][i] for i in sorted(edges[column])]
        assert sorted(edges[column]) == list(range(1, len(found) + 1)) and found == sorted(found)
        if len(set(values)) <= 255:
            assert found == sorted(set(values))
        else:
            assert len(found) == 254
            for i in (63, 127, 191):
                at = bisect_left(values, found[i]) / len(values), values.count(found[i]) / len(values)
                assert at[0] - 0.01 <= (i + 1) / 255 <= sum(at) + 0.01


def test_sites_that_report_thousands_stand_out(spark, small_dir):
    values = defaultdict(list)
    for site, wbc in clean(small_dir, "hospital_id, WBC", "WBC IS NOT NULL"):
        values[site].append(wbc)
    got = jobs.hospital_wbc_units(spark, small_dir).collect()
    assert {r["hospital_id"]: r["observed"] for r in got} == {s: len(v) for s, v in values.items()}
    for r in got:
        own = values[r["hospital_id"]]
        assert r["flagged_share"] == pytest.approx(sum(v > 12000 or v < 4000 for v in own) / len(own))
        assert (r["median_wbc"] < 1000) == (r["wbc_unit"] == "10^3/uL")
