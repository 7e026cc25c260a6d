"""Byte-level BPE encoding and decoding of whole texts.

Ordinary texts are encoded directly. A text holding a very long stretch without
a split point (one giant word, a base64 blob, a wall of white space) is encoded
by tree concatenation: the stretch is halved down to leaves, the leaves are
encoded in parallel, and neighbours are joined by encoding a window around each
join again until its first and last token agree with the tokens on both sides.

Agreement on one token is enough for an exact result: a token sequence is the
BPE encoding of its text if and only if every two neighbouring tokens are the
encoding of their joined text, and after such a join every neighbouring pair
lies wholly within one correct encoding.
"""

from __future__ import annotations

import json
import os
import sys

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm import text as texts
from wardline.session import ship_by_value

#: The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters without a split point beyond which a stretch is halved.
LEAF_CHARS = 4096


def load_vocabulary(path: str) -> dict:
    """Read a tokenizers JSON file of a byte-level BPE: token ranks and special tokens.

    Raises ``ValueError`` if the file describes another kind of tokenizer or if
    its merges are not in the order of the token ids.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    pre = spec["pre_tokenizer"] or {}
    if (spec["model"]["type"], pre.get("type"), pre.get("add_prefix_space"), spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return {"ranks": ranks, "special": special}


class Codec:
    """Encodes and decodes single texts with a vocabulary from ``load_vocabulary``."""

    def __init__(self, vocabulary: dict, leaf_chars: int = LEAF_CHARS, threads: int = 2) -> None:
        self.bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=vocabulary["ranks"],
                                     special_tokens=vocabulary["special"])
        self.special = sorted(vocabulary["special"], key=len, reverse=True)
        self.ids = vocabulary["special"]
        self.leaf_chars, self.threads = leaf_chars, threads

    def encode(self, text: str) -> np.ndarray:
        if not self._has_long_stretch(text):
            return self.bpe.encode_to_numpy(text, allowed_special="all")
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        out: list[int] = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.ids[part])
                continue
            for piece in regex.findall(SPLIT, part):
                out += self.encode_piece(piece) if len(piece) > self.leaf_chars else self.bpe.encode_ordinary(piece)
        return np.array(out, np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.bpe.decode(ids)

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one unsplit piece from its halves, quarters and so on."""
        leaves = [piece]
        while max(map(len, leaves)) > self.leaf_chars:
            leaves = [half for x in leaves for half in (x[:len(x) // 2], x[len(x) // 2:])]
        level = self.bpe.encode_ordinary_batch(leaves, num_threads=self.threads)
        while len(level) > 1:
            level = [self.join(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        return level[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of the joined text of two encodings of parts of one unsplit piece."""
        reach = 4
        while True:
            a, b = self._whole_characters(left, right, reach)
            window = self.bpe.encode_ordinary(self.bpe.decode_bytes(left[a:] + right[:b]).decode("utf-8"))
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            reach *= 2

    def _whole_characters(self, left: list[int], right: list[int], reach: int) -> tuple[int, int]:
        """Window bounds about ``reach`` tokens from the join that cut no character."""
        inside = lambda token: self.bpe.decode_single_token_bytes(token)[0] & 0xC0 == 0x80
        a, b = max(len(left) - reach, 0), min(reach, len(right))
        while a > 0 and inside(left[a]):
            a -= 1
        while b < len(right) and inside(right[b]):
            b += 1
        return a, b

    def _has_long_stretch(self, text: str) -> bool:
        if len(text) <= self.leaf_chars:
            return False
        lengths = [len(w) for w in text.split()]
        gaps = len(text) - sum(lengths)
        return max(lengths, default=0) >= self.leaf_chars or gaps - len(lengths) >= self.leaf_chars - 2


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids",
           keep: list[str] | None = None, decoded: str | None = None, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Encode every whole text; with ``decoded``, also decode the ids into that column.

    Returns the columns ``keep`` (all by default) plus ``ids`` (array of int).
    Strings of special tokens in a text become those tokens. Null and empty
    texts give an empty array and an empty decoded text. Input columns named like
    a new column are replaced. The vocabulary file is read where this is called
    and travels with the job.
    """
    made = {name.lower() for name in (ids, decoded) if name}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in made]
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_path))
    carried = docs.select(F.col(f"`{text}`").alias("__text"), *[F.col(f"`{c}`") for c in keep])
    fields = [carried.schema[i + 1] for i in range(len(keep))] + [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    if decoded:
        fields.append(T.StructField(decoded, T.StringType()))

    def run(batches):
        codec = Codec(vocabulary.value, leaf_chars)
        for batch in batches:
            for part in texts.slices(batch, "__text"):
                found = [codec.encode(t or "") for t in part.column(0).to_pylist()]
                offsets = np.cumsum([0, *map(len, found)])
                values = np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)
                out = [*part.columns[1:], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))]
                if decoded:
                    out.append(pa.array([codec.decode(x) for x in found], pa.string()))
                yield pa.RecordBatch.from_arrays(out, names=[f.name for f in fields])

    return carried.mapInArrow(run, T.StructType(fields))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ship_by_value(texts)
ship_by_value(sys.modules[__name__])
