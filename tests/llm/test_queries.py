"""Whole-corpus jobs over a small made-up table, against their rules written out in plain Python."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from wardline.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark):
    """400 made-up documents: two word lists as languages, junk, copies, a shared line, nulls and empty texts."""
    rng = random.Random(11)
    lists = {"en": "the house water with shall which there thing would and", "de": "das haus wasser und schon welche nicht sich würde straße"}
    docs, labels = [], []
    for i in range(400):
        lang = "en" if i % 3 else "de"
        words = [rng.choice(lists[lang].split()) + rng.choice(["", "", "s", "e", str(rng.randrange(99))]) for _ in range(rng.randint(60, 140))]
        text = " ".join(words[:30]) + "\n" + " ".join(words[30:])
        if i % 5 == 0:  # made-up junk
            text = " ".join(f"{w}#$|" for w in words[:40]) + "\n" + " ".join(words[:3] * 20)
        if i % 8 == 1:
            text += "\n  All Rights Reserved "
        docs.append([i, text, lang, f"s{i % 4}" if i % 11 else None, len(text)])
        labels.append((i, int(i % 5 > 0), 0))
    docs[397][1], docs[398][1] = None, ""
    docs[391][1] = docs[392][1] = docs[396][1]
    docs[393][1] = docs[396][1] + " more"
    folder = tempfile.mkdtemp(prefix="wardline-corpus-")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = np.random.default_rng(3).normal(size=(300, 16))
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>") \
        .write.parquet(f"{folder}/embeddings.parquet")
    return folder, {d[0]: d for d in docs}, vectors.astype(np.float32).astype(float)


def by_id(frame):
    rows = frame.collect()
    assert len(rows) == len({r["doc_id"] for r in rows}) == 400
    return {r["doc_id"]: r for r in rows}


def words_of(text):
    return WORD.findall(text or "")


def held(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


def test_shards(spark, corpus):
    got, slots = by_id(queries.shard_documents(spark, corpus[0])), defaultdict(list)
    for i, r in got.items():
        raw = (corpus[1][i][1] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(raw) + 16, crc32(raw), "key")
        assert r["grown_shard"] in (r["shard"], 40) and 0 <= r["shard"] < 40
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert any(r["grown_shard"] == 40 for r in got.values())


def test_mix(spark, corpus):
    got, sizes, taken = by_id(queries.mix_documents(spark, corpus[0])), Counter(), Counter()
    for i, r in got.items():
        assert r["size"] == len(words_of(corpus[1][i][1])) and r["taken"] <= 2 * r["size"]
        sizes[corpus[1][i][3]] += r["size"]
        taken[corpus[1][i][3]] += r["taken"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, left, targets = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}, 1.5 * sum(sizes.values()), {}
    while full := [s for s in names if s not in targets and
                   left * weights[s] / sum(w for n, w in weights.items() if n not in targets) > 2 * sizes[s]]:
        targets.update({s: 2 * sizes[s] for s in full})
        left -= sum(2 * sizes[s] for s in full)
    rest = sum(w for s, w in weights.items() if s not in targets)
    targets.update({s: left * weights[s] / rest for s in names if s not in targets})
    for i, r in got.items():
        source = corpus[1][i][3]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
        assert taken[source] == pytest.approx(targets[source], abs=150)


def test_shared_lines(spark, corpus):
    lines = {i: (d[1] or "").split("\n") for i, d in corpus[1].items()}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    found = Counter(k for ls in lines.values() for k in {key(line) for line in ls} if k)
    for i, r in by_id(queries.drop_shared_lines(spark, corpus[0])).items():
        kept = [line for line in lines[i] if found[key(line)] < 10]
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (len(lines[i]), len(lines[i]) - len(kept), sha("\n".join(kept)))


def test_quality_counts_and_verdicts(spark, corpus):
    right = 0
    for i, r in by_id(queries.judge_quality(spark, corpus[0])).items():
        text, words = corpus[1][i][1] or "", words_of(corpus[1][i][1])
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        seen, copies = set(), 0
        for line in text.split("\n"):
            copies += bool(words_of(line)) and line in seen
            seen.add(line)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert r["base_failed"] == failed and not (failed and r["kept"])
        right += r["kept"] == (i % 5 > 0)
    assert right >= 380


def test_near_duplicates(spark, corpus):
    sets = {}
    for i, d in corpus[1].items():
        words = [w.lower() for w in words_of(d[1])]
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    for i, r in by_id(queries.group_near_duplicates(spark, corpus[0])).items():
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), root[i], root[i] == i)


def test_learned_jobs_hold_documents_out(spark, corpus):
    """Labels of held-out documents can't matter: the results are the same with all of them turned round."""
    folder, docs, _ = corpus
    languages, quality = (by_id(f(spark, folder)) for f in (queries.detect_languages, queries.rank_quality))
    assert all(languages[i]["held_out"] == quality[i]["held_out"] == held(i) for i in docs)
    assert languages[397]["lang_pred"] == languages[398]["lang_pred"] == "und"
    known = [i for i in docs if held(i) and docs[i][1]]
    assert sum(languages[i]["lang_pred"] == docs[i][2] for i in known) >= 0.95 * len(known)
    assert sum(quality[i]["predicted"] == (i % 5 > 0) for i in known) >= 0.9 * len(known)
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in quality.values())
    turned = tempfile.mkdtemp(prefix="wardline-corpus-")
    rows = [(i, text, lang if not held(i) else "xx", source, n) for i, text, lang, source, n in docs.values()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{turned}/documents.parquet")
    spark.createDataFrame([(i, int((i % 5 > 0) != held(i)), 0) for i in docs], "doc_id long, quality int, toxic int").write.parquet(f"{turned}/labels.parquet")
    assert by_id(queries.detect_languages(spark, turned)) == languages
    again = by_id(queries.rank_quality(spark, turned))
    assert all(again[i]["score"] == pytest.approx(quality[i]["score"]) for i in docs)


def test_repeated_passages(spark, corpus):
    raw = {i: (d[1] or "").encode() for i, d in corpus[1].items()}
    often = Counter(x[k:k + 200] for x in raw.values() for k in range(len(x) - 199))
    for i, r in by_id(queries.remove_repeated_passages(spark, corpus[0])).items():
        x, gone = raw[i], bytearray(len(raw[i]))
        for k in range(len(x) - 199):
            if often[x[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(x, gone) if not g)
        runs = len([run for run in bytes(gone).split(b"\0") if run])
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (len(x), sum(gone), runs, sha256(kept).hexdigest())


def test_token_digests(spark, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, r in by_id(queries.bpe_round_trip(spark, corpus[0])).items():
        ids = tokenizer.encode(corpus[1][i][1] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), sha(",".join(map(str, ids))))
        assert r["decoded_sha256"] == sha(tokenizer.decode(ids, skip_special_tokens=False))


def test_vector_searches(spark, corpus):
    vectors = corpus[2]
    whole = np.floor(256 * vectors)
    for job, every, k, table in ((queries.nearest_vectors, 50, 5, whole), (queries.similar_vectors, 20, 20, vectors)):
        got = defaultdict(list)
        for r in job(spark, corpus[0]).orderBy("query_id", "rank").collect():
            got[r["query_id"]].append((r["vec_id"], pytest.approx(r["score"])))
        assert sorted(got) == list(range(0, 300, every))
        for q, found in got.items():
            scores = sorted((-float(table[q] @ v), i) for i, v in enumerate(table) if i != q)
            assert [(i, -s) for s, i in scores[:k]] == found


def test_pipeline_stages_keep_the_right_documents(spark, corpus):
    """Each stage is judged on its own input."""
    folder, docs, _ = corpus
    table = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda frame: sorted(r["doc_id"] for r in frame.select("doc_id").collect())
    judged = ids(stages["quality rules"](spark, table, folder))
    clean = {i for i in docs if i % 5 and docs[i][1]}
    assert len(clean & set(judged)) >= 0.97 * len(clean) and len(set(judged) - clean) <= 10
    lines = {r["doc_id"]: r["text"] for r in stages["line dedup"](spark, table, folder).collect()}
    assert sorted(lines) == sorted(docs) and not any("Rights Reserved" in (t or "") for t in lines.values())
    assert lines[2] == docs[2][1]
    unique = set(ids(stages["near-duplicate removal"](spark, table, folder)))
    assert len(unique & {391, 392, 393, 396}) == 1 and set(range(390)) <= unique
    mixed = stages["source mix"](spark, table, folder)
    assert set(ids(mixed)) <= set(docs) and mixed.columns == table.columns
    tokens = stages["token encoding"](spark, table, folder).collect()
    assert len(tokens) == 400 and all(r["decoded"] == (docs[r["doc_id"]][1] or "") for r in tokens)
