"""Pairwise quality scores: held-out accuracy and odd rows on made-up documents."""

import random

from pyspark.sql import functions as F

from wardline.llm import ranking


def test_scores_separate_held_out_documents(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    rows = []
    for i in range(500):
        words = [word() for _ in range(rng.randrange(20, 80))]
        # Made-up junk: one word repeated, or symbols after words.
        junk = {0: " ".join(words[:1] * 40), 1: " ".join(w + "&&" for w in words)}
        rows.append((i, junk.get(i % 8, " ".join(words)), int(i % 8 > 1), "clash"))
    rows += [(None, None, 1, None), (None, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, features string")
    measured = ranking.with_features(docs)
    ranker = ranking.fit(measured.where("doc_id % 5 > 0"))
    got = measured.select("*", ranker.score(F.col("features")).alias("score")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.7) == bool(r.quality) for r in held) >= 0.97 * len(held)
    one_kind = ranking.fit(measured.where("quality = 1"))
    assert {r.s for r in measured.select(one_kind.score(F.col("features")).alias("s")).collect()} == {0.7}
    assert ranking.with_features(docs.limit(0)).count() == 0


def test_every_labelled_document_counts(spark):
    # Rows with one feature that tells good from bad; 30,000 differ from each other.
    n = ranking.N_FEATURES
    bad = F.col("id") % 4 == 0
    feature = F.when(bad, F.col("id") / 1e6).otherwise(1 + F.col("id") / 1e6)
    rows = spark.range(30_000).select((~bad).cast("int").alias("quality"), F.array(feature, *[F.lit(0.0)] * (n - 1)).alias("features"))
    ranker = ranking.fit(rows)
    # The threshold lies between the highest bad and the lowest good row of all.
    edge = (29_996 / 1e6 + 1 + 1 / 1e6) / 2
    assert abs(ranker.threshold - ranker.weights[0] * edge) < 1e-9
    assert ranker.weights[0] > 0
