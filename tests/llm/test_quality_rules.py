"""Text counts against plain Python and rules learned from made-up documents."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from wardline.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    # Made-up texts, junk included.
    texts = [" ".join(rng.choice(["a", "b", "É#", "dd\n", "日本", "x*"]) for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    texts += [None, "", " \n ", "one", "one two", "a a a a", "x\n\nx\n", "very long " * 5000]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, n_words string")
    got = quality_rules.with_counts(docs).select("text", *COUNTS).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r[1:]) == brute(r.text)
    assert quality_rules.with_counts(docs.limit(0)).count() == 0


def test_learned_rules_reject_junk_and_keep_the_rest(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rng.randrange(20, 80))]
        # Made-up junk: symbols after words, or shouting.
        kind = i % 12
        text = " ".join(w + "##" for w in words) if kind == 0 else " ".join(words).upper() if kind == 1 else " ".join(words)
        rows.append((i, text, int(kind > 1)))
    rows += [(None, None, 1), (None, "", None)]
    counted = quality_rules.with_counts(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    rules = quality_rules.learn(counted)
    wrong = counted.where(F.col("quality").isNotNull() & (quality_rules.keeps(rules) != (F.col("quality") == 1))).count()
    assert 2 <= len(rules) <= 4 and wrong <= 2
    assert quality_rules.learn(counted.where("quality = 1")) == []
    assert quality_rules.learn(counted.limit(0)) == []
    assert counted.where(quality_rules.keeps([])).count() == len(rows)
