"""Groups of near-duplicate documents by MinHash and exact confirmation.

A document's set is its distinct word shingles. One-permutation hashing takes
the smallest hash of each of 128 ranges as its signature; ranges without a
shingle borrow the value of another range, in an order fixed for each range
(optimal densification). Runs of the signature, the bands, put documents into
buckets. A bucket of any size gives a star of candidate pairs, each member with
one centre, so the pairs stay in proportion to the documents. Every candidate
is confirmed on the full sets, and the links join documents into groups.

Documents with equal sets are one node from the start. Wide bands find all
pairs near the threshold, with the most widely shared member as the centre;
narrow buckets of longer bands add pairs between the closest relatives of large
groups, whose centre may be just too far from some members.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm import text as texts
from wardline.session import cut_lineage, ship_by_value

BINS = 128
#: (signature values in a band, number of bands). The first kind finds pairs, the others link relatives.
BANDS = [(5, 25), (12, 10)]


def _probes() -> np.ndarray:
    """For each bin, the order in which it looks for another bin's value."""
    keys = texts.mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(0xB175)).reshape(BINS, BINS)
    return np.argsort(keys, axis=1)


def signature(shingles: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Smallest hash of each of the ``BINS`` ranges of a sorted, non-empty set."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = probes[empty]
        values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return values


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Bucket keys of each signature; the last bit tells the first kind of band from the others."""
    factors = texts.mix(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)
    out = []
    for kind, (rows, count) in enumerate(BANDS):
        for band in range(count):
            part = signatures[:, band * rows:(band + 1) * rows]
            key = texts.mix((part * factors[:rows]).sum(axis=1, dtype=np.uint64) + np.uint64(1000 * kind + band))
            out.append(key & ~np.uint64(1) | np.uint64(min(kind, 1)))
    return np.column_stack(out)


def text_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z folded."""
    data, offsets = texts.text_bytes(column)
    starts, ends, owner = texts.word_spans(data, offsets)
    hashes, owner = texts.shingles(texts.span_hash(texts.prefix_sums(data, True), starts, ends), owner, size)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(1, len(column)))
    out = []
    for part in np.split(hashes[order], cuts):
        part.sort()
        out.append(part[np.append(True, part[1:] != part[:-1])[:len(part)]])
    return out


def _set_key(s: np.ndarray) -> int:
    return int(texts.mix(np.array([texts.mix(s).sum(dtype=np.uint64) + np.uint64(len(s))])).view(np.int64)[0])


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """(``id``, ``row``, ``n_shingles``, ``set``, ``bands``) of (``id``, ``row``, ``text``); empty sets are null."""
    schema = T.StructType([docs.schema["id"], *T._parse_datatype_string(
        "row long, n_shingles long, set long, bands array<long>").fields])

    def run(batches):
        probes = _probes()
        width = sum(count for _, count in BANDS)
        for batch in batches:
            for part in texts.slices(batch, "text"):
                sets = text_sets(part.column("text"), size)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = band_keys(np.array([signature(sets[i], probes) for i in full], np.uint64).reshape(-1, BINS))
                filled = np.zeros(len(sets), np.int64)
                filled[full] = width
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("row"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, filled.cumsum()), pa.int32()), pa.array(keys.ravel().view(np.int64)))],
                    names=schema.names)

    return docs.mapInArrow(run, schema)


def candidate_stars(nodes: DataFrame) -> DataFrame:
    """Pairs (``centre``, ``set``) from the buckets of (``set``, ``bands``)."""
    members = nodes.select("set", F.explode("bands").alias("bucket"))
    shared = cut_lineage(members.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket"))
    spread = shared.groupBy("set").agg(F.sum("n").alias("spread"))
    # Wide buckets take their most widely shared member, narrow ones any member.
    worth = F.when(F.col("bucket") % 2 == 0, F.col("spread")).otherwise(F.xxhash64("set", "bucket"))
    centres = shared.join(spread, "set").groupBy("bucket").agg(F.max(F.struct(worth.alias("w"), "set"))["set"].alias("centre"))
    return shared.join(centres, "bucket").where("centre != set") \
        .select(F.least("centre", "set").alias("set"), F.greatest("centre", "set").alias("centre")).distinct()


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Stored (``set``, ``shingles``) of one document of each wanted set."""
    def run(batches):
        for batch in batches:
            for part in texts.slices(batch, "text"):
                sets = text_sets(part.column("text"), size)
                offsets = np.append(0, np.cumsum([len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("set"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))],
                    names=["set", "shingles"])

    rows = docs.select("row", "text").join(wanted, "row").select("set", "text")
    return cut_lineage(rows.mapInArrow(run, "set long, shingles array<long>").dropDuplicates(["set"]))


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node of (``a``, ``b``) reaches: ``node``, ``root``.

    Alternates between linking a node's larger and its smaller neighbours to the
    smallest one until nothing changes; each pass works on edges, not on groups.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = cut_lineage(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = now


def group(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The group of every document: ``id``, ``row``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if their sets of word shingles overlap by at least
    ``percent`` of their union; ``component_id`` is the smallest id in the group
    that links join. One id of a group is kept. A text with fewer words is one
    shingle; one without words, or a null one, is a group of its own. ``row`` is
    a hash of id and text. A null id is larger than all others.
    """
    slim = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"),
                       F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text}`")).alias("row"))
    sketches = cut_lineage(_sketches(slim, shingle_words))
    filled = sketches.where("set is not null")
    pairs = cut_lineage(candidate_stars(filled.select("set", "bands").dropDuplicates(["set"])))

    wanted = pairs.select("set").union(pairs.select("centre")).distinct() \
        .join(filled.groupBy("set").agg(F.min("row").alias("row")), "set")
    sets = _full_sets(slim, wanted, shingle_words)
    other = sets.select(F.col("set").alias("centre"), F.col("shingles").alias("others"))
    common = F.size(F.array_intersect("shingles", "others"))
    links = pairs.join(sets, "set").join(other, "centre") \
        .select("set", "centre", common.alias("both"), (F.size("shingles") + F.size("others")).alias("all")) \
        .where(100 * F.col("both") >= percent * (F.col("all") - F.col("both")))

    roots = components(links.select(F.col("set").alias("a"), F.col("centre").alias("b")))
    smallest = filled.groupBy("set").agg(F.min("id").alias("id")) \
        .join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    named = cut_lineage(smallest.select("set", "root").join(
        smallest.groupBy("root").agg(F.min("id").alias("component_id")), "root"))
    found = sketches.drop("bands").join(named, "set", "left")
    component = F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select("id", "row", "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"), F.col("root"))


def deduplicate(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Keep one document of each near-duplicate group, all columns unchanged.

    Documents without words all stay. Of a repeated row in a group, one stays.
    """
    groups = group(docs, shingle_words, percent, text, id_column)
    chosen = groups.where("kept and root is not null").groupBy("root").agg(F.min("row").alias("__row")).select("__row")
    row = F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text}`"))
    has_word = F.coalesce(F.col(f"`{text}`").rlike(texts.WORD_PATTERN), F.lit(False))
    one_each = docs.where(has_word).withColumn("__row", row).join(chosen, "__row").dropDuplicates(["__row"]).drop("__row")
    return one_each.unionByName(docs.where(~has_word))


ship_by_value(texts)
ship_by_value(sys.modules[__name__])
