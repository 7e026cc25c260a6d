"""Mixes: targets by brute force, words near the targets, repeatable draws."""

from collections import Counter

import pytest

from wardline.llm import mixing


def brute_targets(sizes, weights, share, most):
    names = sorted((k for k in sizes if k is not None)) + [None] * (None in sizes)
    weight = {k: weights[i % len(weights)] for i, k in enumerate(names)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [k for k in names if k not in fixed]
        left = total - sum(fixed.values())
        target = {k: left * weight[k] / sum(weight[x] for x in free) for k in free}
        above = [k for k in free if target[k] > most * sizes[k]]
        if not above:
            return fixed | target
        fixed |= {k: most * sizes[k] for k in above}


def test_targets_match_repeated_sharing(spark):
    sizes = {"b": 100, "a": 5000, "é": 70, "Z": 900, None: 400, "zero": 0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows, [5, 2, 1], 1.5, 2.0).collect()}
    assert got == pytest.approx(brute_targets(sizes, [5, 2, 1], 1.5, 2.0))


def test_words_come_near_targets_and_reruns_agree(spark):
    texts = [(s, i * 7 + ord(s or "c") % 7, 1 + i * i % 90) for s, n in (("a", 900), ("b", 50), (None, 300)) for i in range(n)]
    df = spark.createDataFrame(texts, "source string, key long, size long")
    plan = mixing.plan_mix(df, [1, 3, 2], 0.9).collect()
    copies = {r.key: r.copies for r in plan}
    taken, target = Counter(), {}
    target_of = {r.key: r.target for r in plan}
    for source, key, size in texts:
        taken[source] += copies[key] * size
        target[source] = target_of[key]
    for source in target:
        assert abs(taken[source] - target[source]) <= 90
    assert copies == {r.key: r.copies for r in mixing.plan_mix(df, [1, 3, 2], 0.9).collect()}
    assert set(copies.values()) <= {0, 1, 2}


def test_expected_copies_are_kept(spark):
    # One text of 60 words among small ones, drawn under many seeds.
    rows = [("s", 0, 60.0, 0.3)] + [("s", i, 10.0, 0.3) for i in range(1, 12)]
    units = spark.createDataFrame([(f"{s}{k}", key * 1000 + k, size, p) for k in range(400) for s, key, size, p in rows],
                                  "source string, key long, size double, chance double")
    got = [r for r in mixing.round_copies(units).collect() if r.size == 60.0]
    assert len(got) == 400 and abs(sum(r.chance for r in got) / 400 - 0.3) < 0.08


def test_mixed_rows_with_odd_input(spark):
    rows = [(1, "one two", None, 5)] * 3 + [(None, None, "s", 6), (2, "", "s", 7), (3, "w " * 50, "s", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix(docs, [1], share=2.0, most=2.0)
    assert got.columns == docs.columns
    count = Counter(r.doc_id for r in got.collect())
    assert count[1] == 6 and count[3] == 2
    assert mixing.mix(docs.limit(0), [1]).count() == 0
