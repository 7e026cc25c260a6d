"""Language labels for whole texts and for the spans of mixed texts.

The script of a word leaves only the languages that are written in it. Each
word is then scored against every language by the frequencies of its letter
trigrams, and the best path through the words, at a price for each change of
language (Viterbi), gives the spans. A text is labelled with the language that
covers most of its letters.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm import text as texts
from wardline.session import ship_by_value

UNKNOWN = "und"
#: Last code point of each range and the script of its letters; None for symbols, marks and emoji.
SCRIPTS = [(0x40, None), (0x5A, "latin"), (0x60, None), (0x7A, "latin"), (0xBF, None), (0x2AF, "latin"), (0x36F, None),
           (0x3FF, "greek"), (0x52F, "cyrillic"), (0x58F, "armenian"), (0x5FF, "hebrew"), (0x8FF, "arabic"), (0xDFF, "indic"),
           (0xEFF, "thai"), (0x109F, "indic"), (0x10FF, "georgian"), (0x11FF, "hangul"), (0x1EFF, "latin"), (0x1FFF, "greek"),
           (0x2BFF, None), (0x2DFF, "latin"), (0x303F, None), (0x30FF, "kana"), (0x312F, "han"), (0x318F, "hangul"),
           (0x33FF, None), (0x4DBF, "han"), (0x4DFF, None), (0x9FFF, "han"), (0xABFF, "latin"), (0xD7FF, "hangul"),
           (0xF8FF, None), (0xFAFF, "han"), (0xFB1C, "latin"), (0xFB4F, "hebrew"), (0xFDFF, "arabic"), (0xFE6F, None),
           (0xFEFC, "arabic"), (0xFF20, None), (0xFF5A, "latin"), (0xFF65, None), (0xFF9F, "kana"), (0xFFDC, "hangul"),
           (0x1FFFF, None), (0x3FFFF, "han"), (0x10FFFF, None)]
NAMES = list(dict.fromkeys(name for _, name in SCRIPTS if name))
GRAMS = 1 << 16
#: Words of a block; a text of more than ``LONG_BLOCKS`` blocks is labelled block by block.
BLOCK, LONG_BLOCKS = 2048, 16


_LAST = np.array([last for last, _ in SCRIPTS])
_SCRIPT = np.array([NAMES.index(name) if name else -1 for _, name in SCRIPTS], np.int8)
#: Scripts of the characters of one or two bytes; the signs for multiplication and division lie among letters.
_SHORT = _SCRIPT[np.searchsorted(_LAST, np.arange(0x800))]
_SHORT[[0xD7, 0xF7]] = -1


@dataclass
class Letters:
    """The letters of some bytes."""

    begins: np.ndarray  # whether a letter begins at each byte
    folded: np.ndarray  # the bytes of letters, A-Z as a-z; 0 for other characters
    lead: np.ndarray    # where letters beyond ASCII begin
    script: np.ndarray  # and their scripts


def find_letters(data: np.ndarray) -> Letters:
    letter, fold = np.zeros(256, bool), np.zeros(256, np.uint32)
    fold[97:123] = fold[65:91] = np.arange(97, 123)
    letter[65:91] = letter[97:123] = True
    fold[128:] = np.arange(128, 256)
    begins, folded = letter[data], fold[data]
    lead = np.flatnonzero(data >= 0xC2)
    if not len(lead):
        return Letters(begins, folded, lead, lead)
    first = data[lead]
    follow = lambda some, k: data[some + k].astype(np.int32) & 63
    script = np.empty(len(lead), np.int8)
    two, three, four = first < 0xE0, (first >= 0xE0) & (first < 0xF0), first >= 0xF0
    script[two] = _SHORT[(first[two].astype(np.int32) & 31) << 6 | follow(lead[two], 1)]
    for some, point in ((three, lambda at: (data[at].astype(np.int32) & 15) << 12 | follow(at, 1) << 6 | follow(at, 2)),
                        (four, lambda at: (data[at].astype(np.int32) & 7) << 18 | follow(at, 1) << 12 | follow(at, 2) << 6 | follow(at, 3))):
        if some.any():
            script[some] = _SCRIPT[np.searchsorted(_LAST, point(lead[some]))]
    known = script >= 0
    begins[lead[known]] = True
    for k, longer in enumerate((~known, ~known, ~known & (first >= 0xE0), ~known & four)):
        folded[lead[longer] + k] = 0
    return Letters(begins, folded, lead[known], script[known])


def letter_grams(here: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram around each byte of a letter; ``GRAMS`` for bytes outside letters."""
    before, after = np.zeros_like(here), np.zeros_like(here)
    before[1:], after[:-1] = here[:-1], here[1:]
    before[offsets[offsets < len(here)]] = 0
    after[offsets[offsets > 0] - 1] = 0
    bucket = ((before << 16 | here << 8 | after) * np.uint32(2654435761)) >> np.uint32(16)
    return np.where(here > 0, bucket, GRAMS).astype(np.int32)


def word_scripts(letters: Letters, starts: np.ndarray) -> np.ndarray:
    """Script of each word: that of its last letter in another script than Latin, else Latin."""
    out = np.zeros(len(starts), np.int64)
    other = letters.script > 0
    out[np.searchsorted(starts, letters.lead[other], side="right") - 1] = letters.script[other]
    return out


@dataclass
class Model:
    languages: list[str]
    grams: np.ndarray    # languages x (GRAMS + 1) log frequencies, 0 for bytes outside letters
    written: np.ndarray  # scripts x languages: 0 where the language uses the script, else a large penalty


def train(docs: DataFrame, text: str = "text", lang: str = "lang", most_rows: int = 20_000, seed: int = 0) -> Model:
    """Learn trigram frequencies and scripts from whole texts with a non-null language.

    Each language keeps all its rows up to about ``most_rows``; of a larger one,
    so many are drawn by a hash of the text.
    """
    rows = docs.where(F.col(f"`{lang}`").isNotNull() & F.col(f"`{text}`").isNotNull()) \
        .select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"))
    large = rows.groupBy("lang").count().where(F.col("count") > most_rows).collect()
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(most_rows / r["count"])) for r in large], F.lit(1.0))
    unit = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 11) * F.lit(2.0 ** -53)

    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in texts.slices(batch, "text"):
                labels = part.column("lang").to_pylist()
                for name in set(labels):
                    chosen = part.filter(pa.array([x == name for x in labels]))
                    data, offsets = texts.text_bytes(chosen.column("text"))
                    total = found.setdefault(name, np.zeros(GRAMS + 1 + len(NAMES), np.int64))
                    letters = find_letters(data)
                    total[:GRAMS + 1] += np.bincount(letter_grams(letters.folded, offsets), minlength=GRAMS + 1)
                    scripts = word_scripts(letters, texts.word_spans(data, offsets)[0])
                    total[GRAMS + 1:] += np.bincount(scripts, minlength=len(NAMES))
        for name, total in found.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(total[at])],
                                             names=["lang", "place", "n"])

    counts = rows.where(unit < share).mapInArrow(count, "lang string, place long, n long") \
        .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), GRAMS + 1 + len(NAMES)))
    table[np.searchsorted(languages, counts["lang"]), counts["place"].astype(int)] = counts["n"]
    grams = table[:, :GRAMS + 1] + 0.5
    grams = np.log(grams / grams[:, :GRAMS].sum(axis=1, keepdims=True))
    grams[:, GRAMS] = 0
    scripts = table[:, GRAMS + 1:].T
    used = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    used |= ~used.any(axis=1, keepdims=True)  # a script that no language uses rules out none
    return Model(languages, grams.astype(np.float32), np.where(used, 0, -1e4).astype(np.float32))


def best_path(scores: np.ndarray, first: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word; ``first`` and ``lengths`` give the words of each text.

    All texts advance together, one word at a time, the longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    most, n = int(lengths.max(initial=0)), scores.shape[1]
    alive = np.searchsorted(-lengths, -np.arange(most), side="left")
    origin = np.zeros(scores.shape, np.uint16)
    total = np.zeros((len(first), n), np.float32)
    same = np.arange(n, dtype=np.uint16)
    for t in range(most):
        k = alive[t]
        at, now = first[:k] + t, total[:k]
        best = now.argmax(axis=1)
        switch = now[np.arange(k), best][:, None] - penalty
        origin[at] = np.where(switch > now, best[:, None].astype(np.uint16), same)
        now = np.maximum(now, switch) + scores[at]
        total[:k] = now - now.max(axis=1, keepdims=True)
    path = np.zeros(len(scores), np.int64)
    state = total.argmax(axis=1)
    for t in range(most - 1, -1, -1):
        k = alive[t]
        at = first[:k] + t
        path[at] = state[:k]
        state[:k] = origin[at, state[:k]]
    return path


def _advance(total: np.ndarray, scores: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """One word further: new totals (..., language) and the language each came from."""
    best = total.argmax(axis=-1)[..., None]
    switch = np.take_along_axis(total, best, axis=-1) - penalty
    origin = np.where(switch > total, best, np.arange(total.shape[-1]))
    return np.maximum(total, switch) + scores, origin.astype(np.int16)


def best_long_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """As ``best_path`` for one long text, in blocks of ``BLOCK`` words that advance together.

    A first pass finds the best score of each block for every pair of languages
    before and after it. Chained, they give the totals with which each block begins;
    a second pass finds the ways through the blocks.
    """
    words, n = scores.shape
    count = -(-words // BLOCK)
    steps = np.zeros((count * BLOCK, n))
    steps[:words] = scores
    steps = steps.reshape(count, BLOCK, n)
    # Words after the end change nothing: no score, and no reason to switch.
    pairs = np.where(np.eye(n, dtype=bool), 0.0, -1e15)[None].repeat(count, axis=0)
    for t in range(BLOCK):
        pairs, _ = _advance(pairs, steps[:, t, None], penalty)
    begin = np.zeros((count, n))
    for k in range(1, count):
        begin[k] = (begin[k - 1][:, None] + pairs[k - 1]).max(axis=0)
        begin[k] -= begin[k].max()
    total, origins = begin, np.empty((BLOCK, count, n), np.int16)
    for t in range(BLOCK):
        total, origins[t] = _advance(total, steps[:, t], penalty)
    # The way back through each block from every language after it, then the one that fits.
    ways, state = np.empty((BLOCK, count, n), np.int16), np.arange(n, dtype=np.int64)[None].repeat(count, axis=0)
    for t in range(BLOCK - 1, -1, -1):
        ways[t] = state
        state = np.take_along_axis(origins[t], state, axis=1).astype(np.int64)
    path, last = np.empty((count, BLOCK), np.int64), int(total[-1].argmax())
    for k in range(count - 1, -1, -1):
        path[k] = ways[:, k, last]
        last = state[k, last]
    return path.ravel()[:words]


def label_texts(model: Model, data: np.ndarray, offsets: np.ndarray, penalty: float):
    """Language index and share of letters of each text, and each word's text and language."""
    starts, _, text = texts.word_spans(data, offsets)
    n = len(offsets) - 1
    if not len(starts):
        return np.zeros(n, int), np.zeros(n), text, text
    found = find_letters(data)
    grams = letter_grams(found.folded, offsets)
    letters = np.add.reduceat(found.begins.astype(np.int64), starts)
    scores = np.column_stack([np.add.reduceat(table[grams], starts) for table in model.grams])
    scores += model.written[word_scripts(found, starts)] * (letters > 0)[:, None]
    lengths = np.bincount(text, minlength=n)
    first = np.cumsum(lengths) - lengths
    long = lengths > LONG_BLOCKS * BLOCK
    path = best_path(scores, first[~long], lengths[~long], penalty)
    for k in np.flatnonzero(long):
        words = slice(first[k], first[k] + lengths[k])
        path[words] = best_long_path(scores[words], penalty)
    covered = np.bincount(text * len(model.languages) + path, letters, n * len(model.languages)).reshape(n, -1)
    return covered.argmax(axis=1), covered.max(axis=1) / np.maximum(covered.sum(axis=1), 1), text, path


def detect(docs: DataFrame, model: Model, text: str = "text", penalty: float = 12.0, spans: bool = True) -> DataFrame:
    """Replace the column ``text`` by ``lang_pred``, ``score`` and, if asked for, ``spans``.

    ``score`` is the share of the letters that the predicted language covers.
    ``spans`` lists (language, first word, number of words). A text that is null
    or has no letter gets ``und`` and 0. Input columns named like a new one are
    replaced.
    """
    made = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    if spans:
        made.append(T.StructField("spans", T.ArrayType(T.StructType([
            T.StructField("lang", T.StringType()), T.StructField("first_word", T.LongType()),
            T.StructField("n_words", T.LongType())]))))
    keep = [c for c in docs.columns if c != text and c.lower() not in {f.name for f in made}]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *made])

    def run(batches):
        has_letter = regex.compile(r"\p{L}").search
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in texts.slices(batch, "__text"):
                if not model.languages:
                    best, share, owner, path = (np.zeros(len(part), int) - 1, np.zeros(len(part)), *np.zeros((2, 0), int))
                else:
                    best, share, owner, path = label_texts(model, *texts.text_bytes(part.columns[-1]), penalty)
                known = np.array([bool(t) and has_letter(t) is not None for t in part.columns[-1].to_pylist()], bool)
                best, share = np.where(known, best, -1), np.where(known, share, 0.0)
                columns = [*part.columns[:-1], pa.array(names[best], pa.string()), pa.array(share)]
                if spans:
                    columns.append(pa.array(_spans(owner, path, names, known), schema_type))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema_type = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
    return source.mapInArrow(run, schema)


def _spans(owner: np.ndarray, path: np.ndarray, names: np.ndarray, known: np.ndarray) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in known]
    begin = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (path[1:] != path[:-1]))[:len(owner)])
    first = np.searchsorted(owner, owner[begin])
    for at, length, base in zip(begin, np.diff(np.append(begin, len(owner))), first):
        if known[owner[at]]:
            out[owner[at]].append({"lang": names[path[at]], "first_word": int(at - base), "n_words": int(length)})
    return out


ship_by_value(texts)
ship_by_value(sys.modules[__name__])
