"""One-bit code search against a full scan."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import neighbours


def brute(rows, k, every):
    """The k best by exact score, ties by id; ``rows`` are (id, vector)."""
    good = [(i, np.array(v, float)) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {}
    for a, (q, v) in enumerate(good):
        if q is not None and q % every == 0:
            scored = sorted((-float((v * w).sum()), i is None, i or 0) for b, (i, w) in enumerate(good)
                            if b != a and len(w) == len(v))
            out.setdefault(q, []).append([(None if none else i, -s) for s, none, i in scored[:k]])
    return out


def search(spark, rows, k, every):
    df = spark.createDataFrame(rows, "vec_id long, e array<double>").withColumn("score", F.lit("clash"))
    index = neighbours.build_index(df, "vec_id", "e", F.col("vec_id") % every == 0)
    return neighbours.search(index, k).orderBy("query_id", "rank").collect()


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SEGMENT", 256)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 32)
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 48))
    vectors = centres[random.integers(0, 20, 3000)] + random.normal(size=(3000, 48))
    vectors *= random.lognormal(0, 0.5, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got, want = search(spark, rows, 10, 20), brute(rows, 10, 20)
    assert len(got) == 150 * 10
    for r in got:
        assert r["score"] == pytest.approx(float(vectors[r["query_id"]] @ vectors[r["id"]]), rel=1e-12, abs=1e-12)
    hits = sum(r["id"] in {i for i, _ in want[r["query_id"]][0]} for r in got)
    assert hits / len(got) >= 0.97


def test_ties_and_unusable_vectors(spark):
    """Copies rank by id; null, zero, non-finite and shorter vectors stay out."""
    rows = [(i, [1.0, float(i % 3), 0.5]) for i in range(40)]
    rows += [(100, None), (105, [0.0, 0.0, 0.0]), (110, [1.0, None, 2.0]), (115, [math.nan, 1.0, 1.0]),
             (120, [math.inf, 1.0, 1.0]), (125, [1.0]), (130, []), (None, [1.0, 2.0, 0.5]), (5, [1.0, 2.0, 0.5])]
    got, want = search(spark, rows, 6, 5), brute(rows, 6, 5)
    for query, lists in want.items():
        mine = [(r["id"], r["score"]) for r in got if r["query_id"] == query]
        assert sorted(mine, key=str) == sorted((pair for found in lists for pair in found), key=str)


def test_fewer_candidates_than_asked_for(spark):
    got = search(spark, [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [-1.0, 0.0])], 20, 20)
    assert [(r["rank"], r["id"], r["score"]) for r in got] == [(1, 1, 5.0), (2, 2, -1.0)]


def test_empty_table(spark):
    assert search(spark, [], 5, 20) == []


def test_estimates_stay_within_their_error():
    """The share of estimates beyond the stated width is that of three deviations."""
    random = np.random.default_rng(1)
    data, query = random.normal(size=(4000, 64)), random.normal(size=64)
    codes, factors, widths = neighbours.encode(data)
    query /= np.linalg.norm(query)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    error = np.abs(factors * (signs @ (neighbours.rotation(64) @ query)) - data @ query)
    assert np.mean(error > widths) < 0.01
