"""Removal of long passages that occur more than once, found by suffix grouping.

A repeated string of ``length`` bytes holds, wherever it stands, the same 16-byte
anchor at the same place: the one with the smallest hash. So only the contexts
of equal anchors have to be compared. Contexts that are equal as a whole are
repeated throughout. The others, at the edges of passages, are cut where any two
of them part, and a suffix array over the pieces tells how far each piece goes
on in some other context.

The suffix array is built by linear grouping (Baier, 2016): groups of suffixes
are processed from the largest down, each splitting the groups of the previous
smaller suffixes that it follows, until every group shares its Lyndon prefix;
one pass then emits the order inside all groups.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm import text as texts
from wardline.session import cut_lineage, ship_by_value

ANCHOR = 16
#: Contexts of one anchor that a task compares; anchors with more are resolved by their windows.
MOST_CONTEXTS = 50_000


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of the suffixes of ``symbols`` in lexicographic order."""
    n = len(symbols)
    members: dict[int, set[int]] = {0: {n}}  # an end mark, smaller than all symbols
    ids = {symbol: k for k, symbol in enumerate(sorted(set(symbols)), 1)}
    group = [ids[s] for s in symbols] + [0]
    for i, g in enumerate(group[:-1]):
        members.setdefault(g, set()).add(i)
    below, above = ({k: k + step for k in members} for step in (-1, 1))  # neighbours in the order of groups
    previous: list[int | None] = [None] * (n + 1)

    order, current = [], len(ids)
    while current >= 0:
        order.append(current)
        follows: Counter[int] = Counter()
        for i in sorted(members[current]):
            j = i - 1
            while j >= 0 and previous[j] is not None:
                j = previous[j]
            previous[i] = j
            follows[j] += 1
        del follows[-1]
        # A suffix followed by more repeats is larger, so those split off first and end up highest.
        split: dict[tuple[int, int], set[int]] = defaultdict(set)
        for j, times in follows.items():
            split[-times, group[j]].add(j)
        for (_, old), part in sorted(split.items()):
            if len(part) == len(members[old]):
                continue
            new = len(members)
            members[old] -= part
            members[new] = part
            for j in part:
                group[j] = new
            upper = above[old]
            below[upper], below[new], above[old], above[new] = new, old, new, upper
        current = below[current]

    slot, free = {}, 0
    for g in reversed(order):
        slot[g] = free
        free += len(members[g])
    out, placed = [n] * (n + 1), [False] * n
    for at in range(n + 1):
        i = out[at] - 1
        while i >= 0 and not placed[i]:
            placed[i] = True
            out[slot[group[i]]] = i
            slot[group[i]] += 1
            i = previous[i]
    return out[1:]


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while n - low > 1:
        middle = (low + n) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            n = middle
    return low


def repeated_parts(contexts: list[tuple[bytes, int]], length: int) -> list[list[tuple[int, int]]]:
    """Parts of each context that repeat in another one, at least ``length`` bytes long.

    A context is its bytes and the place of the anchor; only parts at the same
    distance from the anchor are compared.
    """
    right = [x[at:] for x, at in contexts]
    left = [x[:at][::-1] for x, at in contexts]
    # What a context shares with any other on one side, it shares with a neighbour in sorted order.
    most = [0] * len(contexts)
    for side in (right, left):
        ranked = sorted(range(len(side)), key=side.__getitem__)
        shared = [0, *(_common(side[a], side[b]) for a, b in zip(ranked, ranked[1:])), 0]
        for k, before, after in zip(ranked, shared, shared[1:]):
            most[k] += max(before, after)
    able = [k for k, n in enumerate(most) if n >= length]
    cuts = {0}
    for side, sign in ((right, 1), (left, -1)):
        ranked = sorted(side[k] for k in able)
        cuts.update(sign * _common(a, b) for a, b in zip(ranked, ranked[1:]))
    cuts = sorted(cuts)

    names: dict[tuple[int, bytes], int] = {}
    symbols, owner, begins = [], [], []
    for k in able:
        x, at = contexts[k]
        edges = sorted({0, len(x), *(c + at for c in cuts if 0 < c + at < len(x))})
        for a, b in zip(edges, edges[1:]):
            symbols.append(names.setdefault((a - at, x[a:b]), len(names)))
            owner.append(k)
            begins.append(a)
        symbols.append(-1 - k)  # each context ends with a mark of its own
        owner.append(k)
        begins.append(len(x))
    order = suffix_array(symbols)
    reach = [0] * len(symbols)
    for i, j in zip(order, order[1:]):
        n = 0
        while symbols[i + n] == symbols[j + n]:
            n += 1
        if n:
            reach[i] = max(reach[i], begins[i + n] - begins[i])
            reach[j] = max(reach[j], begins[j + n] - begins[j])
    out: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for k, begin, n in zip(owner, begins, reach):
        if n >= length:
            out[k].append((begin, begin + n))
    return out


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """Anchors of all windows of ``length`` bytes: text, hash, context hash, context start, size, place."""
    none = [np.zeros(0, np.int64)] * 6
    if len(data) < length:
        return none
    sums = texts.prefix_sums(data)
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes = texts.span_hash(sums, starts, starts + ANCHOR)
    # The place breaks ties and names the winner. Its share of the bits is fixed, so equal strings in any two batches agree.
    bits = np.uint64(32)
    low = hashes >> bits << bits | starts.astype(np.uint64)
    span, width = 1, length - ANCHOR + 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(low) - width + span], low[width - span:])
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(anchor)), side="right") - 1
    window = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[text + 1])
    if not len(window):
        return none
    anchor, text = anchor[window], text[window]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    first, last = window[new], window[np.append(new[1:], len(window)) - 1]
    place = anchor[new] - first
    whole = texts.mix(texts.span_hash(sums, first, last + length) + place.astype(np.uint64))
    return (text[new], hashes[anchor[new]].view(np.int64), whole.view(np.int64), first - offsets[text[new]],
            last + length - first, place)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in texts.slices(batch, "text"):
                text, *found = find_anchors(*texts.text_bytes(part.column("text")), length)
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(text)), *[pa.array(x).cast(k) for x, k in zip(found, kinds)]],
                    names=["row", "anchor", "context", "begin", "size", "place"])

    return docs.mapInArrow(run, "row long, anchor long, context long, begin int, size int, place int")


def _cut_contexts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Bytes of the wanted contexts."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("anchor", "begin", "size", "place")).alias("at"))

    def run(batches):
        for batch in batches:
            for part in texts.slices(batch, "text"):
                data, offsets = texts.text_bytes(part.column("text"))
                raw, at = data.tobytes(), part.column("at")
                fields = at.flatten()
                owner = np.repeat(np.arange(len(part)), np.diff(at.offsets.to_numpy()))
                begin = fields.field("begin").to_numpy()
                start = offsets[owner] + begin
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(owner)), fields.field("anchor"), fields.field("begin"), fields.field("place"),
                     pa.array([raw[a:b] for a, b in zip(start, start + fields.field("size").to_numpy())], pa.binary())],
                    names=["row", "anchor", "begin", "place", "bytes"])

    return docs.join(lists, "row").select("row", "text", "at").mapInArrow(
        run, "row long, anchor long, begin int, place int, bytes binary")


_PARTS = "row long, begin int, end int"


def _compare_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated parts of contexts that share an anchor, one anchor at a time."""
    def solve(rows):
        different: dict[tuple[bytes, int], list[tuple[int, int]]] = defaultdict(list)
        for row, begin, place, context in rows:
            different[context, place].append((row, begin))
        found = repeated_parts(list(different), length) if len(different) > 1 else [[]]
        for parts, standing in zip(found, different.values()):
            for row, begin in standing:
                yield from ((row, begin + a, begin + b) for a, b in parts)

    def run(batches):
        rows, now = [], None
        for batch in batches:
            out = []
            for anchor, *rest in zip(*[batch.column(c).to_pylist() for c in ("anchor", "row", "begin", "place", "bytes")]):
                if anchor != now:
                    out += solve(rows)
                    rows, now = [], anchor
                rows.append(rest)
            yield _parts(out)
        yield _parts(list(solve(rows)))

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, _PARTS)


def _parts(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                      names=["row", "begin", "end"])


def _compare_windows(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of contexts whose anchor is very frequent, dealt by their own hash."""
    def run(batches):
        for batch in batches:
            raw = batch.column("bytes")
            data, offsets = np.frombuffer(b"".join(raw.to_pylist()), np.uint8), np.cumsum([0, *map(len, raw.to_pylist())])
            n = np.diff(offsets) - length + 1
            owner = np.repeat(np.arange(len(n)), n)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            start = offsets[owner] + inside
            hashes = texts.span_hash(texts.prefix_sums(data), start, start + length)
            begin = batch.column("begin").to_numpy()[owner] + inside
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(owner)), pa.array(begin, pa.int32()),
                                              pa.array(hashes.view(np.int64))], names=["row", "begin", "window"])

    # A frequent context may have been named twice.
    windows = cut_lineage(contexts.mapInArrow(run, "row long, begin int, window long").distinct())
    often = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return windows.join(often, "window").select("row", "begin", (F.col("begin") + length).alias("end"))


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """All parts (``row``, ``begin``, ``end``) of ``docs`` (``row``, ``text``) that repeated strings cover."""
    by_anchor = Window.partitionBy("anchor").orderBy("context")
    before, after = F.lag("context").over(by_anchor), F.lead("context").over(by_anchor)
    around = _anchors(docs, length).withColumn("before", before).withColumn("after", after)
    same = lambda c: F.coalesce(F.col(c) == F.col("context"), F.lit(False))
    # Of equal contexts, the one next to a different context stands for all.
    state = cut_lineage(around.where("before is not null or after is not null").select(
        "row", "anchor", "begin", "size", "place", (same("before") | same("after")).alias("repeated"),
        ((F.col("before") != F.col("context")) | (F.col("after") != F.col("context"))).alias("edge")))
    whole = state.where("repeated").select("row", "begin", (F.col("begin") + F.col("size")).alias("end"))
    size = F.count(F.lit(1)).over(Window.partitionBy("anchor"))
    edges = state.where("edge").withColumn("many", size > MOST_CONTEXTS)
    parts = _compare_contexts(_cut_contexts(docs, edges.where("not many")), length)
    frequent = edges.where("many")
    if not frequent.isEmpty():
        parts = parts.unionByName(_compare_windows(_cut_contexts(docs, frequent), length))
    return cut_lineage(whole.unionByName(parts))


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Cut every byte out of every text that a repeated string of ``length`` bytes covers.

    A string is repeated if it starts at another place too, in the same text or
    another one; overlaps count. All copies go. The column ``text`` becomes
    binary, as a cut may fall inside a character. Adds ``n_bytes`` (before),
    ``n_removed`` and ``spans``, the removed runs as (begin, end); input columns
    of these names are replaced. Null texts count as empty.
    """
    row = F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text}`"))
    slim = docs.select(row.alias("row"), F.col(f"`{text}`").alias("text"))
    parts = find_repeats(slim, length).groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("__parts"))
    keep = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_removed", "spans")]
    joined = docs.select(*[F.col(f"`{c}`") for c in keep], row.alias("__row")) \
        .join(parts.withColumnRenamed("row", "__row"), "__row", "left").select(*[f"`{c}`" for c in keep], "__parts")
    span = T.ArrayType(T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    schema = T.StructType([*[T.StructField(f.name, T.BinaryType()) if f.name == text else f for f in joined.schema.fields[:-1]],
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("spans", span)])
    place = keep.index(text)

    def merged(parts):
        out = []
        for p in sorted((p["begin"], p["end"]) for p in parts or ()):
            if out and p[0] <= out[-1][1]:
                out[-1] = (out[-1][0], max(out[-1][1], p[1]))
            else:
                out.append(p)
        return out

    def run(batches):
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in texts.slices(batch, text):
                raw = [t or b"" for t in part.column(place).cast(pa.binary()).to_pylist()]
                gone = [merged(p) for p in part.column(len(keep)).to_pylist()]
                kept = [b"".join(t[a:b] for a, b in zip([0, *[e for _, e in g]], [*[s for s, _ in g], len(t)])) if g else t
                        for t, g in zip(raw, gone)]
                columns = part.columns[:-1]
                columns[place] = pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([len(t) for t in raw], pa.int64()),
                     pa.array([sum(e - s for s, e in g) for g in gone], pa.int64()),
                     pa.array([[{"begin": s, "end": e} for s, e in g] for g in gone], kind)], names=schema.names)

    return joined.mapInArrow(run, schema)


ship_by_value(texts)
ship_by_value(sys.modules[__name__])
