"""Alarm limits, calibrated risks and model comparisons on small made-up scores."""

from __future__ import annotations

import numpy as np
import pytest

from wardline.operators import alerts, ingest, matching
from wardline.sources.tables import read_table

SCORED = "model_name string, Paciente long, ICULOS int, label int, score double"


def test_an_alert_silences_the_next_hours(spark):
    scored = spark.createDataFrame([("m", 1, h, int(h > 4), 0.6) for h in (1, 4, 9, 12)] + [("m", 2, 1, 0, 0.1)], SCORED)
    septic = scored.where("label = 1")
    got = {r.limit_pct: r for r in alerts.threshold_sweep(scored, septic, [50, 70]).collect()}
    assert (got[50].alerts, got[50].detected, got[50].false_alerts) == (2, 1, 1)
    assert (got[70].alerts, got[70].septic_patients, got[70].detected, got[70].false_alerts_per_day) == (0, 1, 0, 0.0)
    all_of_them = alerts.threshold_sweep(scored, septic, [50], silence=0).first()
    assert all_of_them.alerts == 4 and all_of_them.false_alerts_per_day == 24 * 2 / 5


def test_risks_never_fall(spark):
    rows = [("m", 1, i, y, s) for i, (y, s) in enumerate([(0, 0.1), (1, 0.2), (0, 0.3), (1, 0.4)])]
    rows += [("one label", 1, i, 1, i / 10) for i in range(3)]
    got = {(r.model_name, r.score): r.risk for r in alerts.calibrated_risks(spark.createDataFrame(rows, SCORED)).collect()}
    assert [got["m", s] for s in (0.1, 0.2, 0.3, 0.4)] == [0, 0.5, 0.5, 1]
    assert {v for (m, _), v in got.items() if m != "m"} == {1}
    assert alerts.calibrated_risks(spark.createDataFrame([], SCORED)).count() == 0


def _auc(y, s, w):
    order = s[:, None] - s[None, :]
    wins = ((order > 0) + 0.5 * (order == 0))[np.ix_(y == 1, y == 0)]
    return w[y == 1] @ wins @ w[y == 0] / (w[y == 1].sum() * w[y == 0].sum())


@pytest.mark.parametrize("groups", [2000, 60])
def test_the_interval_resamples_whole_patients(spark, monkeypatch, groups):
    monkeypatch.setattr(alerts, "GROUPS", groups)
    rng = np.random.default_rng(3)
    n, stay = 120, 6
    patient = np.repeat(np.arange(n), stay)
    y = np.repeat(rng.random(n) < 0.3, stay).astype(int)  # hours of a patient are alike
    bias = np.repeat(rng.normal(size=(2, n)), stay, axis=1)
    a, b = (1 / (1 + np.exp(-(k * y + own + rng.normal(size=n * stay) / 3))) for k, own in zip((0.5, 1.5), bias))
    rows = [(m, int(p), i, int(v), float(s)) for m, x in (("a", a), ("b", b)) for i, (p, v, s) in enumerate(zip(patient, y, x))]
    rows += [("b", 999, 1, 1, 0.0), ("alone", 998, 1, 1, 0.5)]  # hours that one model scored don't count
    df = spark.createDataFrame(rows, SCORED)
    got = alerts.compare_models(df).collect()
    assert len(got) == 1 and got[0] == alerts.compare_models(df.repartition(5)).first()
    got, ones = got[0], np.ones(n * stay)
    assert (got.model_a, got.model_b, got.hours, got.patients) == ("a", "b", n * stay, n)
    assert got.auc_a == pytest.approx(_auc(y, a, ones)) and got.auc_b == pytest.approx(_auc(y, b, ones))
    drawn = [np.bincount(rng.integers(0, n, n), minlength=n)[patient].astype(float) for _ in range(1000)]
    low, high = np.quantile([_auc(y, b, w) - _auc(y, a, w) for w in drawn], [0.025, 0.975])
    assert abs(got.ci_low - low) < 0.2 * (high - low) and abs(got.ci_high - high) < 0.2 * (high - low)


def test_a_pair_with_one_label_has_no_auc(spark):
    df = spark.createDataFrame([(m, 1, h, 0, h / 10) for m in "ab" for h in range(3)], SCORED)
    got = alerts.compare_models(df).first()
    assert got.hours == 3 and got.auc_a is got.auc_diff is got.ci_low is got.ci_high is None


def test_controls_are_the_nearest_in_age(spark):
    rng = np.random.default_rng(5)
    schema = "Paciente long, Gender int, hour int, Age double"
    person = lambda i: (i, int(rng.integers(2)), int(rng.integers(1, 4)), float(rng.integers(40, 60)) / 2)
    cases, others = [person(i) for i in range(60)], [person(i) for i in range(100, 190)]
    got = {}
    for r in matching.nearest_controls(spark.createDataFrame(cases, schema), spark.createDataFrame(others, schema)).collect():
        got.setdefault((r.Gender, r.hour, r.Age), set()).add(r.Paciente)
    for _, gender, hour, age in cases:
        able = sorted((abs(o[3] - age), o[0]) for o in others if o[1:3] == (gender, hour))
        assert got[gender, hour, age] == {o for _, o in able[:4]}


def test_empty_tables(spark, small_dir):
    none = spark.createDataFrame([], SCORED)
    assert alerts.threshold_sweep(none, none, [50]).count() == alerts.compare_models(none).count() == 0
    hours = ingest.clean_hours(read_table(spark, small_dir, "icu_hours").limit(0))
    rows = matching.trajectories(hours).collect()
    assert len(rows) == 682 and {(r.case_values, r.case_mean, r.control_values, r.control_mean) for r in rows} == {(0, None, 0, None)}
