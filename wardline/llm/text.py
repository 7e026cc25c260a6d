"""Words of text columns: helpers shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters
(U+0020 and U+0009 to U+000D). Texts are handled as their UTF-8 bytes, whole
batches at a time, so a batch of short texts costs as little as one long text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: The same set as a Java pattern, for JVM-side expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STEP = 0x9E3779B97F4A7C15
_SLICE_BYTES = 4 << 20


def let(value: Column, body) -> Column:
    """The column ``body(value)``, with ``value`` evaluated once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if fold_case:
        values[65:91] = values[97:123]
    return values


class Powers:
    """Powers of an odd multiplier and of its inverse modulo 2^64, grown on demand."""

    base = 0xD6E8FEB86659FD93

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def need(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up = self._table(self.base, size)
            self.down = self._table(pow(self.base, -1, 1 << 64), size)

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_powers = Powers()


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial hash of ``data``; ``span_hash`` reads any span from it."""
    _powers.need(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * _powers.up[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``starts`` to ``ends``, equal wherever the bytes are equal."""
    return mix((sums[ends] - sums[starts]) * _powers.down[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offsets; nulls count as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = _SLICE_BYTES):
    """Cut a batch where its texts pass ``most`` bytes; one longer text stays whole."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the text it stands in."""
    space = np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    gap = space[data]
    before = np.append(True, gap[:-1])[:len(data)]
    before[offsets[offsets < len(data)]] = True
    after = np.append(gap[1:], True)[:len(data)]
    after[offsets[offsets > 0] - 1] = True
    starts = np.flatnonzero(~gap & before)
    return starts, np.flatnonzero(~gap & after) + 1, np.searchsorted(offsets, starts, side="right") - 1


def shingles(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the index of their text.

    A text with fewer words gives one shingle, its whole word sequence; a text
    without words gives none.
    """
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
    n = max(len(words) - size + 1, 0)
    full = np.flatnonzero(owner[:n] == owner[size - 1:]) if n else np.zeros(0, np.int64)
    total = np.zeros(len(full), np.uint64)
    for k in range(size):
        total += words[full + k] * factors[k]
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    lengths = np.diff(np.append(first, len(owner)))
    short = first[lengths < size]
    rest = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        inside = lengths[lengths < size] > k
        rest[inside] += words[short[inside] + k] * factors[k]
    return mix(np.append(total, rest)), np.append(owner[full], owner[short])
