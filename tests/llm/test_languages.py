"""Language labels: held-out accuracy, spans of mixed texts, scripts, odd rows."""

import itertools
import random

import numpy as np

from wardline.llm import languages, text

# Made-up sentences from small word lists, for the test only.
WORDS = {"en": "the and with house water would thing shall which there",
         "de": "und das nicht haus wasser würde sich schon welche straße",
         "ru": "и это вода который дом может быть здесь она", "el": "και το νερό σπίτι είναι αυτός εδώ"}


def sentence(rng, lang, n=20):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(list(WORDS) * 25)]
    rows += [(900, None, "en"), (901, "", None), (902, "123 !?", "de"), (None, "the water", None), (903, "€ …", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = languages.train(docs.withColumnRenamed("score", "lang").where("doc_id < 60"))
    got = {r.doc_id: r for r in languages.detect(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:100])
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und"] * 4 and got[900].score == 0
    assert got[None].lang_pred == "en" and 0 < got[None].score <= 1
    empty = languages.train(docs.withColumnRenamed("score", "lang").limit(0))
    assert {r.lang_pred for r in languages.detect(docs, empty).collect()} == {"und"}


def test_rare_language_is_learned_beside_a_common_one(spark):
    rng = random.Random(3)
    rows = [(sentence(rng, "en"), "en") for _ in range(3000)] + [(sentence(rng, "de"), "de") for _ in range(5)]
    model = languages.train(spark.createDataFrame(rows, "text string, lang string"), most_rows=50)
    assert model.languages == ["de", "en"]
    texts = spark.createDataFrame([(sentence(rng, "de"),)], "text string")
    assert languages.detect(texts, model).first().lang_pred == "de"


def test_spans_of_mixed_text(spark):
    rng = random.Random(2)
    train = spark.createDataFrame([(sentence(rng, x), x) for x in list(WORDS) * 20], "text string, lang string")
    mixed = spark.createDataFrame([(sentence(rng, "en", 30) + "\n" + sentence(rng, "de", 25) + " " + sentence(rng, "el", 9),)], "text string")
    row = languages.detect(mixed, languages.train(train)).first()
    assert [(s.lang, s.n_words) for s in row.spans] == [("en", 30), ("de", 25), ("el", 9)]
    assert row.lang_pred in ("en", "de") and 0.3 < row.score < 0.7


def test_best_path_matches_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 6, 1])
    scores = rng.normal(size=(10, 3)).astype(np.float32)
    path = languages.best_path(scores, np.cumsum(lengths) - lengths, lengths, 0.8)
    at = 0
    for n in lengths:
        value = lambda p: sum(scores[at + i][x] for i, x in enumerate(p)) - 0.8 * sum(a != b for a, b in zip(p, p[1:]))
        assert tuple(path[at:at + n]) == max(itertools.product(range(3), repeat=int(n)), key=value)
        at += n


def test_scripts_of_words():
    import pyarrow as pa

    data, offsets = text.text_bytes(pa.array(["abc é вода", None, "σπίτι 日本 x"]))
    starts, _, _ = text.word_spans(data, offsets)
    assert [languages.NAMES[s] for s in languages.word_scripts(languages.find_letters(data), starts)] == ["latin", "latin", "cyrillic", "greek", "han", "latin"]


def test_letters_count_and_symbols_do_not(spark):
    """Two bytes of a Cyrillic letter are one letter; emoji, selectors and byte-order marks have no script."""
    rng = random.Random(4)
    train = spark.createDataFrame([(sentence(rng, x), x) for x in ("en", "ru") for _ in range(30)] +
                                  [("\u6c34\u662f\u4f60\u597d " * 9, "zh")] * 30, "text string, lang string")
    mixed = "the house would there which water and thing shall the with" + " это вода который дом может"
    letters = [sum(c.isalpha() for c in part) for part in (mixed[:58], mixed[58:])]
    assert letters[0] > letters[1] and len(mixed[58:].encode()) > 0.7 * letters[0]
    rows = [mixed, "water\U0001F600", "the \u2764\uFE0F", "\uFEFFhouse", "\u6c34\u662f\u4f60"]
    docs = spark.createDataFrame(list(enumerate(rows)), "id int, text string")
    got = {r.id: r for r in languages.detect(docs, languages.train(train)).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "en", "en", "en", "zh"]
    assert got[0].score == letters[0] / sum(letters)


def test_long_texts_get_the_same_path(monkeypatch):
    monkeypatch.setattr(languages, "BLOCK", 7)
    rng = np.random.default_rng(6)
    for words in (15, 21, 40, 300):
        scores = rng.normal(size=(words, 4)).astype(np.float32)
        whole = languages.best_path(scores, np.array([0]), np.array([words]), 1.5)
        assert np.array_equal(languages.best_long_path(scores, 1.5), whole)
