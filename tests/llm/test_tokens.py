"""Tokens of every text equal those of the tokenizers library."""

import pytest
from tokenizers import Tokenizer

from wardline.llm import tokens

# Made-up texts for the test, with stretches that have no split point.
TEXTS = [None, "", " ", "Hello, world's  end \n\n x", "ab" * 700, "é" * 501 + "日本" * 300, " " * 900 + "x",
         "x" * 300 + "<|endoftext|>" + "1234567890" * 90, "it's" + "s" * 999, "=-" * 400 + "a b", "　" * 400,
         "'" * 500 + "se" * 300, "a\tb\x0bc\r\n" * 50, "😀" * 300, "the quick brown fox " * 30]


def expected():
    lib = Tokenizer.from_file(tokens.default_tokenizer())
    coded = [lib.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return coded, [lib.decode(x, skip_special_tokens=False) for x in coded]


@pytest.mark.parametrize("leaf", [8, 64, 4096])
def test_codec_matches_library(leaf):
    codec = tokens.Codec(tokens.load_vocabulary(tokens.default_tokenizer()), leaf_chars=leaf)
    ids, back = expected()
    for text, want, decoded in zip(TEXTS, ids, back):
        got = codec.encode(text or "")
        assert got.tolist() == want, repr(text)[:60]
        assert codec.decode(got) == decoded == (text or "")


def test_encode_table(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "twice", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = tokens.encode(docs, tokens.default_tokenizer(), decoded="back", leaf_chars=64).collect()
    ids, back = expected()
    assert {r.doc_id: r.token_ids for r in got if r.doc_id is not None} == dict(enumerate(ids))
    assert [r.back for r in got if r.doc_id is None] == ["twice", "twice"]
    assert tokens.encode(docs.limit(0), tokens.default_tokenizer()).count() == 0
    replaced = tokens.encode(docs, tokens.default_tokenizer(), ids="Tokens")
    assert replaced.columns == ["doc_id", "text", "Tokens"]
