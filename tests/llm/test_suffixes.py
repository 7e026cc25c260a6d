"""Suffix order and repeated passages against plain versions on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from wardline.llm import suffixes


def test_suffix_array_matches_sorting():
    rng = random.Random(0)
    cases = [[rng.randrange(k) for _ in range(n)] for k in (1, 2, 3, 9) for n in (0, 1, 2, 5, 30, 120) for _ in range(6)]
    for s in [*cases, [1, 2] * 20, [2, 1, 1] * 9, list(b"mississippi")]:
        assert suffixes.suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:]), s


def brute(texts, length):
    raw = [(t or "").encode() for t in texts]
    often = Counter(x[i:i + length] for x in raw for i in range(len(x) - length + 1))
    out = []
    for x in raw:
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if often[x[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = [r for r in bytes(gone).split(b"\0") if r]
        out.append((bytes(c for c, g in zip(x, gone) if not g), len(x), sum(gone), len(runs)))
    return out


@pytest.mark.parametrize("most", [50_000, 3])
def test_matches_plain_windows(spark, monkeypatch, most):
    monkeypatch.setattr(suffixes, "MOST_CONTEXTS", most)
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abc é日") for _ in range(n))
    passages = [letters(n) for n in (30, 45, 60, 90, 200)]
    texts = []
    for _ in range(70):
        parts = [letters(rng.randrange(0, 60))]
        for _ in range(rng.randrange(0, 4)):
            p = rng.choice(passages)
            cut = rng.randrange(0, len(p) // 3)
            parts += [p[cut:len(p) - rng.randrange(0, 9)], letters(rng.randrange(0, 50))]
        texts.append("".join(parts))
    texts += [None, "", "x" * 39, "x" * 40, "ab" * 60, "same text " * 5, "same text " * 5, texts[3]]
    rows = [(i if i % 7 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = suffixes.remove_repeats(docs, length=40).collect()
    want = Counter((r[0], *w) for r, w in zip(rows, brute(texts, 40)))
    assert Counter((r.doc_id, bytes(r.text), r.n_bytes, r.n_removed, len(r.spans)) for r in got) == want
    assert suffixes.remove_repeats(docs.limit(0)).count() == 0


def test_equal_strings_have_equal_anchors_in_batches_of_any_size(monkeypatch):
    # Hashes that differ only in bits 20 to 31, so that ties are common.
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 256, 9000).astype(np.uint8)
    monkeypatch.setattr(suffixes.texts, "span_hash", lambda sums, a, b, real=suffixes.texts.span_hash: real(sums, a, b) & np.uint64(0xFFF00000))
    found = []
    for before in (0, 3_000_000):
        data = np.concatenate([rng.integers(0, 256, before).astype(np.uint8), passage])
        text, *_, begin, size, place = suffixes.find_anchors(data, np.array([0, before, before + len(passage)]), 200)
        found.append([(b, s, p) for t, b, s, p in zip(text, begin, size, place) if t == 1])
    assert found[0] == found[1] and found[0]
