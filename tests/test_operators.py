"""Hand-built cases for the operators: boundaries, gaps, ties and empty groups."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.functions.scores import add_scores
from wardline.operators import cohorts, diagnostics, evaluation, fills, ingest, splits
from wardline.operators.knn import KnnBlock, _fill_block, knn_impute
from wardline.operators.ordering import hash_bucket, ordered_scan
from wardline.plans import prepare
from wardline.schema import MEASUREMENTS

SERIES = "Paciente long, ICULOS int, Day int, v double"


def series(spark, values, patient=1):
    rows = [(patient, i + 1, i // 24 + 1, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SERIES)


def column(df, name="v"):
    return [r[name] for r in df.orderBy("Paciente", "ICULOS").collect()]


def test_interpolation_over_row_position(spark):
    df = series(spark, [None, 80, None, None, 92, None])
    assert column(fills.interpolate_linear(df, ["v"])) == [80, 80, 84, 88, 92, 92]


def test_interpolation_leaves_an_unobserved_patient_missing(spark):
    df = series(spark, [None, None, None])
    assert column(fills.interpolate_linear(df, ["v"])) == [None, None, None]


def test_bounded_fill_reaches_twelve_rows_each_way(spark):
    values = [None] * 14 + [1] + [None] * 30 + [2] + [None] * 14
    out = column(fills.bounded_fill(series(spark, values), ["v"]))
    missing = [i for i, v in enumerate(out) if v is None]
    assert missing == [0, 1] + list(range(27, 33)) + [58, 59]
    assert all(out[i] == 1 for i in list(range(2, 14)) + list(range(15, 27)))
    assert all(out[i] == 2 for i in range(33, 58))


def test_forward_fill_never_looks_back_more_than_twelve_rows(spark):
    out = column(fills.forward_fill(series(spark, [5] + [None] * 13), ["v"]))
    assert out[:13] == [5] * 13 and out[13] is None


def test_mean_strategy_uses_the_mean_after_interpolation(spark):
    rows = [(1, 1, 1, 10.0), (1, 2, 1, None), (1, 3, 1, None), (1, 4, 1, 40.0), (2, 1, 1, 100.0), (3, 1, 1, None)]
    df = spark.createDataFrame(rows, SERIES)
    staged, fill = fills._interpolation(df, ["v"], ingest.CLINICAL)
    filled = fills._replace(staged, fill).select(*df.columns)
    out = fills.global_mean_fill(filled, ["v"])
    assert column(out)[-1] == 40.0


def test_prepared_rows_are_filled_only_once(spark):
    """The means and the rows read one stored copy of the filled stays, so no window runs again."""
    rows = [(1, 1, 1, 10.0), (1, 2, 1, None), (1, 3, 1, 30.0), (2, 1, 1, None)]
    df = spark.createDataFrame(rows, SERIES)
    df = df.select("*", *[F.col("v").alias(c) for c in MEASUREMENTS])
    found = prepare.impute(df, "mean")
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r["HR"] for r in found.orderBy("Paciente", "ICULOS").collect()] == [10, 20, 30, 20]


def test_neighbour_mean_follows_the_in_place_loop(spark):
    df = series(spark, [None, 80, None, 90, None, None, 100, None])
    assert column(fills.neighbor_mean_fill(df, ["v"])) == [0, 80, 85, 90, 0, 50, 100, 0]


def test_day_mean_fill(spark):
    rows = [(1, 1, 1, 2.0), (1, 2, 1, None), (1, 3, 1, 4.0), (1, 25, 2, None), (1, 26, 2, None)]
    df = spark.createDataFrame(rows, SERIES)
    assert column(fills.day_mean_fill(df, ["v"])) == [2, 3, 4, 0, 0]


def test_nearest_rows_uniform_and_distance():
    block = np.array([[1, 10], [2, 20], [4, 40], [8, 80], [3, np.nan]], float)
    assert _fill_block(block, 3, "uniform")[4, 1] == pytest.approx(23.333333, abs=1e-6)
    assert _fill_block(block, 5, "distance")[4, 1] == pytest.approx(30.0)


def test_nearest_rows_zero_distance_donors_take_all_weight():
    block = np.array([[3, 20], [3, 40], [9, 1000], [3, np.nan]], float)
    assert _fill_block(block, 5, "distance")[3, 1] == pytest.approx(30.0)


def test_nearest_rows_of_many_stays_at_once():
    rng = np.random.default_rng(3)
    stays = [np.where(rng.random((n, 4)) < 0.5, np.nan, rng.integers(0, 9, (n, 4))) for n in (1, 2, 30, 31, 5, 300, 30, 1)]
    stays.append(np.full((3, 4), np.nan))
    starts = np.cumsum([0, *map(len, stays[:-1])])
    for k, weights in ((3, "uniform"), (5, "distance")):
        alone = np.concatenate([_fill_block(stay, k, weights) for stay in stays])
        np.testing.assert_allclose(_fill_block(np.concatenate(stays), k, weights, starts), alone)


def test_nearest_rows_take_a_stay_across_batches(spark):
    # A stay of 25 rows reaches over several batches of 10 rows.
    rows = [(p, i + 1, float(i) if i % 5 else None, float(i)) for p in (1, 2, 3) for i in range(25)]
    df = spark.createDataFrame(rows, "Paciente long, ICULOS int, a double, b double")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "10")
    try:
        got = knn_impute(df, (KnnBlock(("a", "b"), 2, "uniform"),)).orderBy("Paciente", "ICULOS").collect()
    finally:
        spark.conf.set(size, before)
    assert [r.a for r in got] == 3 * [1.5 if i == 0 else float(i) for i in range(25)]


def test_correlation_difference_computes_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    rows = [(m, float(i), float(i * i % 7), None) for m in ("one", "two") for i in range(20)]
    df = spark.createDataFrame(rows, "method string, a double, b double, c double")
    got = diagnostics.correlation_difference(df.mapInPandas(count, df.schema), ["a", "b", "c"], "one").collect()
    assert seen.value == len(rows)
    assert len(got) == 9 and {r["diff"] for r in got} == {0.0, None}


def _scores_frame(spark, rows):
    schema = "Temp double, HR double, Resp double, WBC double, SBP double"
    return add_scores(spark.createDataFrame(rows, schema)).collect()


def test_variant_summary_needs_no_join(spark):
    rows = diagnostics.with_gaps(spark.createDataFrame([(1, 1, 4.0, None), (1, 2, None, None)], "Paciente long, ICULOS int, a double, b double"), "ab")
    found = diagnostics.variant_summary(rows, {"zero": rows.fillna(0.0, ["a"])}, "ab")
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["method"], r["column_name"]): (r["n"], r["mean"], r["max"], r["filled"]) for r in found.collect()} == {
        ("original", "a"): (1, 4.0, 4.0, 0), ("original", "b"): (0, None, None, 0),
        ("zero", "a"): (2, 2.0, 4.0, 1), ("zero", "b"): (0, None, None, 0)}


def test_scores_at_the_limits(spark):
    nan = float("nan")
    edge, high, empty, nans = _scores_frame(spark, [
        (38.0, 90.0, 20.0, 12000.0, 101.0), (38.1, 91.0, 22.0, 3999.0, 100.0),
        (None, None, None, None, None), (nan, nan, nan, nan, nan)])
    assert (edge.sirs_score, edge.qsofa_score_partial) == (0, 0)
    assert (high.sirs_score, high.qsofa_score_partial) == (4, 2)
    assert (empty.sirs_score, empty.qsofa_score_partial) == (0, 0)
    assert (nans.sirs_score, nans.qsofa_score_partial) == (0, 0)


def test_stratum_code_keeps_leading_zeros(spark):
    rows = [(1, 0, 1, 2), (1, 0, 0, 1)]
    df = spark.createDataFrame(rows, "Paciente long, SepsisLabel int, qsofa_score_partial int, sirs_score int")
    assert cohorts.patient_strata(df).collect()[0].Grupo == "001"


def test_class_weights(spark):
    rows = [(i, 1, 0) for i in range(9)] + [(i, 1, 1) for i in range(9, 12)]
    df = spark.createDataFrame(rows, "Paciente long, ICULOS int, SepsisLabel int")
    weights = {(r.SepsisLabel, r.weight) for r in splits.class_weights(df).collect()}
    assert weights == {(0, 1.0), (1, 3.0)}


def test_class_weights_without_positives_fail(spark):
    df = spark.createDataFrame([(1, 1, 0)], "Paciente long, ICULOS int, SepsisLabel int")
    with pytest.raises(Exception, match="no positive row"):
        splits.class_weights(df).collect()


def test_split_quotas_by_largest_remainder(spark):
    rows = [(i, "a") for i in range(10)] + [(i, "b") for i in range(10, 16)] + [(i, "c") for i in range(16, 20)]
    strata = spark.createDataFrame(rows, "Paciente long, Grupo string")
    out = splits.stratified_group_split(strata, seed=42)
    tests = {r.Grupo: r.n for r in out.where("split = 'test'").groupBy("Grupo").agg(F.count("*").alias("n")).collect()}
    assert tests == {"a": 3, "b": 2, "c": 1}
    again = splits.stratified_group_split(strata.repartition(5), seed=42)
    assert sorted(out.collect()) == sorted(again.collect())


def test_group_folds_deal_the_lightest_fold(spark):
    sizes = {1: 5, 2: 4, 3: 3, 4: 3, 5: 2, 6: 1}
    rows = [(p, i) for p, n in sizes.items() for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "Paciente long, ICULOS int")
    out = splits.group_kfold(df, 3)
    per_fold = {r.fold: r.n for r in out.groupBy("fold").agg(F.count("*").alias("n")).collect()}
    assert per_fold == {0: 6, 1: 6, 2: 6}
    assert out.groupBy("Paciente").agg(F.countDistinct("fold").alias("k")).where("k > 1").count() == 0


def test_repeated_folds_are_balanced_per_label(spark):
    rows = [(i, 1, int(i % 7 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "Paciente long, ICULOS int, SepsisLabel int")
    out = splits.repeated_stratified_kfold(df, 3, 2, 42).join(df, ["Paciente", "ICULOS"])
    for rep in (0, 1):
        part = out.where(F.col("repeat") == rep)
        sizes = [r.n for r in part.groupBy("fold").agg(F.count("*").alias("n")).collect()]
        assert max(sizes) - min(sizes) <= 1
        for label in (0, 1):
            counts = [r.n for r in part.where(F.col("SepsisLabel") == label).groupBy("fold").count()
                      .withColumnRenamed("count", "n").collect()]
            assert max(counts) - min(counts) <= 1
    a = {(r.Paciente, r.fold) for r in out.where("repeat = 0").collect()}
    b = {(r.Paciente, r.fold) for r in out.where("repeat = 1").collect()}
    assert a != b


def test_bucketed_scan_matches_a_brute_force_rank(spark):
    rng = np.random.default_rng(7)
    # One group holds most rows, as a skewed key would.
    groups = rng.choice(["hot", "a", "b"], size=3000, p=[0.8, 0.1, 0.1])
    values = rng.integers(0, 50, size=3000)
    df = spark.createDataFrame([(str(g), int(v), i) for i, (g, v) in enumerate(zip(groups, values))],
                               "g string, v long, id long").withColumn("h", F.xxhash64("id"))
    out = ordered_scan(df, ["g"], hash_bucket(F.col("h"), 4), [F.col("h"), F.col("id")], sums=["v"], leads=["id"])
    got = {r.id: (r._rank, r._cum_v, r._next_id) for r in out.collect()}
    pdf = df.toPandas().sort_values(["g", "h", "id"])
    for _, grp in pdf.groupby("g"):
        ids = grp["id"].tolist()
        cum = grp["v"].cumsum().tolist()
        for i, rid in enumerate(ids):
            nxt = ids[i + 1] if i + 1 < len(ids) else None
            assert got[rid] == (i + 1, cum[i], nxt)


def _example_scored(spark):
    rows = [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)]
    df = spark.createDataFrame(rows, "model_name string, label int, score double")
    return df.withColumn("prediction", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def test_metrics_on_the_four_row_example(spark):
    s = _example_scored(spark)
    r = evaluation.metrics_report(s).collect()[0]
    assert (r.tn, r.fp, r.fn, r.tp) == (2, 0, 1, 1)
    assert r.accuracy == pytest.approx(0.75)
    assert r.f1 == pytest.approx(2 / 3)
    assert r.auc == pytest.approx(0.75)
    assert r.ap == pytest.approx(0.833333, abs=1e-6)
    assert (r.best_threshold, r.best_f1) == (pytest.approx(0.35), pytest.approx(0.8))
    pr = [(x.threshold, round(x.precision, 6), x.recall) for x in evaluation.pr_curve(s).orderBy("point").collect()]
    assert pr == [(0.1, 0.5, 1.0), (0.35, 0.666667, 1.0), (0.4, 0.5, 0.5), (0.8, 1.0, 0.5), (None, 1.0, 0.0)]
    roc = evaluation.roc_curve(s).orderBy("point").collect()
    assert math.isinf(roc[0].threshold) and (roc[0].fpr, roc[0].tpr) == (0.0, 0.0)
    approx = evaluation.approx_roc_auc(s).collect()[0]
    assert approx.auc == pytest.approx(0.75, abs=0.005)


def test_auc_is_null_with_one_label(spark):
    rows = [("m", 0, 0.1, 0), ("m", 0, 0.7, 1)]
    df = spark.createDataFrame(rows, "model_name string, label int, score double, prediction int")
    assert evaluation.roc_auc(df).collect()[0].auc is None


def test_boxplot_example(spark):
    df = spark.createDataFrame([("m", 1, i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])],
                               "method string, Paciente long, ICULOS int, value double")
    r = diagnostics.boxplot_stats(df).collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2, 3, 4, 1, 4, 1)


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "a double, b double")
    out = {(r.col_a, r.col_b): r.corr for r in diagnostics.correlation_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")] is None and out[("a", "a")] is None and out[("b", "b")] == 1.0


def test_cleaning_keeps_the_latest_valid_correction(spark, small_dir):
    from wardline.sources.tables import read_table

    raw = read_table(spark, small_dir, "icu_hours")
    first = raw.orderBy("record_id").limit(1)
    # Made up for the test: a re-delivered copy, a later correction and an invalid row.
    copy = first
    later = first.withColumn("record_id", F.col("record_id") + 10**12).withColumn(
        "received_at", F.col("received_at") + F.expr("INTERVAL 5 HOURS")).withColumn("HR", F.lit(123.0))
    bad = first.withColumn("record_id", F.col("record_id") + 2 * 10**12).withColumn(
        "received_at", F.col("received_at") + F.expr("INTERVAL 9 HOURS")).withColumn("SepsisLabel", F.lit(7))
    feed = first.unionByName(copy).unionByName(later).unionByName(bad)
    clean = ingest.clean_hours(feed).collect()
    assert len(clean) == 1 and clean[0].HR == 123.0
    assert ingest.quarantine(feed).collect()[0].reason == "SepsisLabel not 0 or 1"
