"""Top-k search against a full scan over small vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from wardline.llm import topk


def brute(rows, k):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (qid, q) in enumerate(good):
        if qid is None or qid % 5:
            continue
        scored = [(-sum(x * y for x, y in zip(q, v)), i is None, i or 0, i) for b, (i, v) in enumerate(good)
                  if b != a and len(v) == len(q)]
        out += [(qid, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("dims,scale", [(6, 1.0), (3, 1e6)])
def test_matches_full_scan(spark, monkeypatch, dims, scale):
    monkeypatch.setattr(topk, "BLOCK", 8)
    monkeypatch.setattr(topk, "SEGMENT_BLOCKS", 3)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    rng = random.Random(dims)
    rows = [(i, [round(rng.gauss(0, 1), 1) * scale for _ in range(dims)]) for i in range(150)]
    rows += [rows[5], rows[5], (None, rows[5][1]), (151, None), (152, [1.0] * (dims - 1) + [None]), (155, [math.nan] * dims),
             (160, [math.inf] * dims), (165, [1.0, 2.0]), (166, [1.0, 1.0]), (170, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, e array<double>").withColumn("score", F.lit("clash"))
    index = topk.build_index(topk.quantised(df, "vec_id", "e", F.col("vec_id") % 5 == 0))
    got = sorted((tuple(r) for r in topk.search(index, 5).collect()), key=str)
    assert got == brute(rows, 5)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, e array<float>")
    assert topk.search(topk.build_index(topk.quantised(df, "vec_id", "e", F.lit(True))), 3).count() == 0
