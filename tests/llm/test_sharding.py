"""Rendezvous placement: shares by weight, little movement, gapless slots."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardline.llm import sharding


def test_shares_follow_weights_and_growth_only_adds(spark):
    rows = spark.range(20_000).withColumn("shard_note", F.lit("kept"))
    got = sharding.assign(rows, ["id"], {0: 1.0, 1: 1.0, 2: 2.0}, added={3: 1.0}).collect()
    share = Counter(r.shard for r in got)
    assert abs(share[2] / 20_000 - 0.5) < 0.02 and abs(share[0] / 20_000 - 0.25) < 0.02
    moved = [r for r in got if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {3} and abs(len(moved) / 20_000 - 0.2) < 0.02
    again = sharding.assign(rows, ["id"], {0: 1.0, 1: 1.0, 2: 2.0, 3: 1.0}).collect()
    assert {r.id: r.shard for r in again} == {r.id: r.grown_shard for r in got}


def test_slots_are_gapless_with_nulls_and_repeats(spark):
    rows = [(None, "a")] * 30 + [(1, "b")] * 20 + [(i, None) for i in range(50)]
    placed = sharding.assign(spark.createDataFrame(rows, "k long, _bucket string"), ["k"], dict.fromkeys(range(3), 1.0))
    got = sharding.number_slots(placed.withColumnRenamed("_bucket", "note"), ["k", "note"]).collect()
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(got) == 100 and len({r.shard for r in got if r.k is None}) == 1
    assert sharding.number_slots(placed.limit(0).drop("_bucket"), ["k"]).count() == 0


def test_weights_must_be_positive(spark):
    with pytest.raises(ValueError):
        sharding.assign(spark.range(1), ["id"], {0: 0.0})
