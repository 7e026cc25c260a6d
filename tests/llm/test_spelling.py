"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from wardline.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts, ratio=5):
    forms, out = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        out[word] = [forms[word], word, n, len(others), counts.get(forms[word])]
    for word in counts:
        while forms[out[word][1]]:
            out[word][1] = forms[out[word][1]]
    return {w: tuple(v) for w, v in out.items()}


def grouped(spark, counts):
    rows = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {r["word"]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("letters,sizes", [("ab", (1, 7)), ("aéÿz", (1, 5))])
def test_matches_all_pairs(spark, letters, sizes):
    rng = random.Random(3)
    words = {"".join(rng.choices(letters, k=rng.randint(*sizes))) for _ in range(300)}
    counts = {w: int(5 ** rng.uniform(0, 6)) for w in words}
    assert grouped(spark, counts) == brute(counts)


def test_long_words_and_chains(spark):
    counts = {"x" * 3000: 100, "x" * 2999: 20, "x" * 2998: 4, "letter": 700, "leter": 100, "lettre": 3}
    assert grouped(spark, counts) == brute(counts)


def test_counts_words_of_whole_texts(spark, monkeypatch):
    """Runs of letters are counted across the steps in which long texts are read."""
    monkeypatch.setattr(spelling, "_STEP", 50)
    rng = random.Random(8)
    texts = ["".join(rng.choices("abAÉé .1", weights=[9, 9, 3, 3, 3, 4, 1, 1], k=rng.choice([0, 5, 3000]))) for _ in range(30)]
    df = spark.createDataFrame([(t, 1) for t in [*texts, None, "", "İstanbul İstanbul"]], "text string, n int")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = Counter(w for t in [*texts, "İstanbul İstanbul"] for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    got = {r["word"]: r["n"] for r in spelling.count_words(df, "text", min_length=3, min_count=2).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 3 and n >= 2}


def test_empty_table(spark):
    words = spelling.count_words(spark.createDataFrame([], "text string"), "text")
    assert spelling.group_variants(words).collect() == []
