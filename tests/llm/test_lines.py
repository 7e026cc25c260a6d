"""Shared-line removal against a plain count over small made-up documents."""

import random
from collections import Counter

from wardline.llm import lines

WS = " \t\n\x0b\x0c\r"


def brute(texts, min_docs, min_chars):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WS))
    held = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if len(k) >= min_chars)
    out = []
    for t in texts:
        rows = (t or "").split("\n")
        kept = [x for x in rows if held[key(x)] < min_docs]
        out.append((t if len(kept) == len(rows) else "\n".join(kept), len(rows), len(rows) - len(kept)))
    return out


def test_matches_plain_count(spark):
    rng = random.Random(5)
    pool = ["Terms apply", " terms APPLY\t", "É", "é", "", "  ", "x", "one more line", "日本", "a\rb"]
    texts = ["\n".join(rng.choice(pool + [f"own {i} {k}"]) for k in range(rng.randrange(1, 7))) for i in range(60)]
    texts += [None, "", "\n\n", "x\nx\nx", "Terms apply"] + ["same row"] * 8
    rows = [(i if i % 9 else None, t, "note", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, __other string, n_lines string")
    for min_docs, min_chars in ((5, 1), (3, 2)):
        got = lines.drop_shared_lines(docs, min_docs, min_chars, batches=7)
        assert got.columns == ["doc_id", "text", "__other", "n_lines", "n_dropped"]
        want = [(r[0], *w) for r, w in zip(rows, brute(texts, min_docs, min_chars))]
        assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == Counter(want)
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_runs_go_on_from_their_state(spark):
    batch = lambda *values: spark.createDataFrame([(v,) for v in values], "line long")
    runs = lines.LineRuns(spark, min_docs=3, fan_in=2)
    runs.add(batch(1, 2, 2))
    runs.add(batch(1, 2, 3))
    later = lines.LineRuns(spark, min_docs=3, fan_in=2, state=runs.state)
    later.add(batch(1, 3, 4))
    assert sorted(r.line for r in later.common().collect()) == [1, 2]
