"""The manifest tree against a plain recomputation."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wardline.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def fold_up(nodes):
    """Root of a list of digests and each one's siblings, level by level."""
    siblings = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for i, leaves in enumerate(below[at:at + 16]):
                for leaf in leaves:
                    siblings[leaf] += run[:i] + run[i + 1:]
            parents.append(h(*run))
            above.append([leaf for leaves in below[at:at + 16] for leaf in leaves])
        nodes, below = parents, above
    return nodes[0], siblings


def expected(rows):
    """rows: (id, branch, leaf)."""
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((i, leaf) for i, b, leaf in rows if b == s) for s in names}
    folded = {s: fold_up([leaf for _, leaf in g]) for s, g in groups.items()}
    root, upper = fold_up([folded[s][0] for s in names])
    return {i: (leaf, folded[s][0], root, h(*own, *upper[k]))
            for k, s in enumerate(names) for (i, leaf), own in zip(groups[s], folded[s][1])}


@pytest.mark.parametrize("sizes,levels", [({"a": 700, None: 17, "é": 1, "": 16, "Z": 257}, 1), ({"a": 300, "b": 40}, 3),
                                          ({f"s{i}": 1 + i % 3 for i in range(40)}, 1), ({"only": 1}, 3)])
def test_matches_plain_tree(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(manifest, "SUBTREE_LEVELS", levels)
    monkeypatch.setattr(manifest, "SUBTREE", 16 ** levels)
    rows = [(i * 7 % 1009 + 10_000 * k, source) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, branch string").withColumn("root", F.lit("clash"))
    df = df.withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("branch")))
    df = df.withColumn("present", F.when(F.col("doc_id") % 3 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want = expected([(i, s, h(field(i), field(s))) for i, s in rows])
    built = manifest.build(df.drop("root"), "branch", ["doc_id"], "leaf")
    got = manifest.fold(built, "present").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["leaf"], r["subroot"], r["root"], r["proof"]) == want[r["doc_id"]]
        assert r["verified"] == (r["doc_id"] % 3 != 0) == (r["folded_root"] == r["root"])


def test_folding_gives_the_root_of_the_altered_table(spark):
    """Replacing one record gives the root that a new tree over the altered table has."""
    leaves = [(i, f"s{i % 3}", h(str(i))) for i in range(120)]
    altered = [(i, s, h("new") if i == 57 else leaf) for i, s, leaf in leaves]
    df = spark.createDataFrame([(i, s, a, b) for (i, s, a), (_, _, b) in zip(leaves, altered)],
                               "id long, source string, leaf string, present string")
    row = manifest.fold(manifest.build(df, "source", ["id"], "leaf"), "present").where("id = 57").first()
    assert row["folded_root"] == expected(altered)[57][2] != row["root"]


def test_nulls_repeated_rows_and_empty_table(spark):
    digest = manifest.record_digest(F.col("a"), F.col("b"))
    df = spark.createDataFrame([(None, None), (None, None), (1, "é"), (1, "é")], "a long, b string")
    df = df.withColumn("leaf", digest)
    assert {r["leaf"] for r in df.collect()} == {h("--"), h("1:1", "2:é")}
    got = manifest.fold(manifest.build(df, "b", ["a"], "leaf"), "leaf").collect()
    assert len(got) == 4 and all(r["verified"] for r in got)
    assert manifest.fold(manifest.build(df.limit(0), "b", ["a"], "leaf"), "leaf").collect() == []
