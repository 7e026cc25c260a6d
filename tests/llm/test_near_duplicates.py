"""Near-duplicate groups against all pairs of small made-up documents."""

import random
import re

from wardline.llm import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, size, percent):
    """Smallest id that each row reaches; rows stand for themselves, ids may repeat."""
    sets = []
    for _, t in rows:
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    out = []
    for i, (doc, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if find(j) == find(i) and rows[j][0] is not None]
        out.append((doc, len(sets[i]), min(ids) if ids else None))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    rows, key = [], 500
    for _ in range(30):
        base = [word() for _ in range(rng.choice([3, 8, 40, 200, 400]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((key, " ".join(copy).title() if key % 3 else "\n".join(copy)))
            key -= 1 if key % 5 else -900
    return rows + [(1, None), (2, ""), (3, " \n"), (None, rows[0][1]), (None, "alone here"), (7, "two words"), (8, "TWO  words"),
                   rows[3], rows[3]]


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, row string, component_id int")
    got = near_duplicates.group(docs, shingle_words=3, percent=85).collect()
    assert sorted(((r.id, r.n_shingles, r.component_id) for r in got), key=str) == brute(rows, 3, 85)
    kept = near_duplicates.deduplicate(docs, shingle_words=3, percent=85)
    assert kept.columns == docs.columns
    groups = {(r.component_id if r.component_id is not None else ("none", r.row)) for r in got}
    assert len(kept.collect()) == len(groups)


def test_empty_table_and_components(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.group(docs).count() == 0
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r.node: r.root for r in near_duplicates.components(chain).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}
