"""A Merkle manifest of a table: a tree of digests that proves single records.

Every record is a leaf. The leaves of a branch (such as a source) stand in a given
order; 16 consecutive nodes at a time become one by hashing their digests, until one
is left, the branch's subroot. The subroots become the root in the same way.

A parent's hash has a state before each of its children. The tree keeps copies of
these states. To fold a record that may have changed, the state before its leaf takes
the new digest and the digests to its right, and so on upwards; the digests to its
left are never hashed again.

Tasks work on subtrees of up to 4,096 nodes. A record meets the rest of the tree as
the path above its subtree, a few digests for each level.
"""

from __future__ import annotations

import hashlib
import sys
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import cut_lineage, ship_by_value

FAN = 16
SUBTREE_LEVELS = 3
SUBTREE = FAN ** SUBTREE_LEVELS
_PATH = "array<struct<left:string,right:string>>"


def record_digest(*columns: Column) -> Column:
    """Digest of a record's values: ``-`` for null, else UTF-8 byte count, ``:`` and value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


class Subtree:
    """Consecutive nodes and the parents above them, with the parents' states before each child."""

    def __init__(self, digests: list[str], levels: int) -> None:
        nodes = [d.encode() for d in digests]
        self.levels = []
        for _ in range(levels):
            states, left, right, parents = [], [], [], []
            for at in range(0, len(nodes), FAN):
                run = nodes[at:at + FAN]
                state = hashlib.sha256()
                for i, node in enumerate(run):
                    states.append(state.copy())
                    left.append(b"".join(run[:i]))
                    right.append(b"".join(run[i + 1:]))
                    state.update(node)
                parents.append(state.hexdigest().encode())
            self.levels.append((states, left, right))
            nodes = parents
        self.top = nodes[0].decode()

    def path(self, i: int) -> list[dict]:
        """The siblings left and right of node ``i`` and of the parents above it."""
        out = []
        for _, left, right in self.levels:
            out.append({"left": left[i].decode(), "right": right[i].decode()})
            i //= FAN
        return out

    def states_above(self, path: list[dict]) -> None:
        """Go on above the subtree: one state for each level of ``path``."""
        for step in path:
            left, right = step["left"].encode(), step["right"].encode()
            self.levels.append(([hashlib.sha256(left)], [left], [right]))

    def fold(self, i: int, digest: str) -> tuple[str, str]:
        """The root if node ``i`` had this digest, and a digest of all siblings on the way."""
        node, proof = digest.encode(), hashlib.sha256()
        for states, left, right in self.levels:
            at = i if i < len(states) else 0
            state = states[at].copy()
            state.update(node)
            state.update(right[at])
            node = state.hexdigest().encode()
            proof.update(left[at])
            proof.update(right[at])
            i //= FAN
        return node.decode(), proof.hexdigest()


def _subtree(nodes: pa.Table) -> tuple[pa.Table, Subtree]:
    nodes = nodes.sort_by("place")
    total, levels = nodes.column("total")[0].as_py(), 0
    while total > 1 and levels < SUBTREE_LEVELS:
        total, levels = ceil(total / FAN), levels + 1
    return nodes, Subtree(nodes.column("digest").to_pylist(), levels)


def _place(rows: DataFrame, order: list[str]) -> DataFrame:
    """Store ``rows`` with their ``place`` in their branch, from 0, and the branch's ``total``.

    A range sort over all branches deals the rows evenly; the counts of each
    branch in each part of the sort give the places, without a window over a branch.
    """
    # Sorting by ranges reads its input twice, so the digests are stored first.
    ranged = cut_lineage(rows).repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
    stored = cut_lineage(ranged.withColumn("row_number", F.monotonically_increasing_id()))
    stored = stored.withColumn("part", F.shiftright("row_number", 33))
    branch = Window.partitionBy("branch")
    before = branch.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy("branch", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row_number").alias("first")).select(
        "branch", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("offset"),
        F.sum("n").over(branch).alias("total"))
    return stored.join(counts, ["branch", "part"]).withColumn("place", F.col("row_number") + F.col("offset")) \
        .drop("row_number", "part", "offset")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and, above them, the tops of their subtrees, up to one node in each branch."""
    def top(group: pa.Table) -> pa.Table:
        nodes, tree = _subtree(group)
        return pa.table({"branch": nodes.column("branch")[:1], "place": [nodes.column("place")[0].as_py() // SUBTREE],
                         "digest": [tree.top], "total": [ceil(nodes.column("total")[0].as_py() / SUBTREE)]})

    stages = [nodes]
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1:
        below = stages[-1].select("branch", "place", "digest", "total")
        stages.append(cut_lineage(below.groupBy("branch", F.floor(F.col("place") / SUBTREE))
                                  .applyInArrow(top, "branch string, place long, digest string, total long")))
        most = ceil(most / SUBTREE)
    return stages


def _with_paths(nodes: DataFrame, paths: DataFrame, run, schema: str) -> DataFrame:
    """Call ``run`` on each subtree of ``nodes`` and the one row of ``paths`` above it."""
    below = nodes.groupBy("branch", F.floor(F.col("place") / SUBTREE).alias("subtree"))
    return below.cogroup(paths.groupBy("branch", F.col("place").alias("subtree"))).applyInArrow(run, schema)


def _descend(stages: list[DataFrame], paths: DataFrame) -> DataFrame:
    """From the paths above the last stage's nodes to those above the nodes of the first."""
    def run(group: pa.Table, above: pa.Table) -> pa.Table:
        nodes, tree = _subtree(group)
        rest = above.column("path")[0].as_py()
        return pa.table({"branch": nodes.column("branch"), "place": nodes.column("place"),
                         "path": pa.array([tree.path(i) + rest for i in range(len(nodes))],
                                          pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))),
                         "subroot": pa.array(above.column("subroot").to_pylist() * len(nodes), pa.string())})

    for nodes in reversed(stages):
        nodes = nodes.select("branch", "place", "digest", "total")
        paths = cut_lineage(_with_paths(nodes, paths, run, f"branch string, place long, path {_PATH}, subroot string"))
    return paths


class Manifest(NamedTuple):
    """``stages``: leaves and tops of subtrees; ``above``: the way from each subroot to ``root``."""

    stages: list[DataFrame]
    above: DataFrame
    root: str | None


def build(records: DataFrame, branch: str, order: list[str], digest: str) -> Manifest:
    """Build the tree over ``records``, whose column ``digest`` holds their digests.

    Branches stand in the order of their names, null first. Records of one
    branch that are equal in ``order`` follow their digests. An empty table has
    the root None. All columns stay with the leaves.
    """
    name = F.when(F.col(f"`{branch}`").isNull(), "0").otherwise(F.concat(F.lit("1"), F.col(f"`{branch}`").cast("string")))
    keys = [F.col(f"`{c}`").alias(f"key{i}") for i, c in enumerate(order)]
    record = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    leaves = records.select(name.alias("branch"), F.col(f"`{digest}`").alias("digest"), *keys, record.alias("record"))
    stages = _climb(_place(leaves, [f"key{i}" for i in range(len(order))] + ["digest"]))
    subroots = stages[-1].select(F.lit("").alias("branch"), F.col("branch").alias("name"), "digest")
    branches = cut_lineage(_place(subroots, ["name"]))
    top = _climb(branches)
    root = top[-1].first()
    start = top[-1].select("branch", "place", F.array().cast(_PATH).alias("path"), F.lit(None).cast("string").alias("subroot"))
    ways = _descend(top[:max(1, len(top) - 1)], start)
    above = branches.join(ways.select("place", "path"), "place").select(
        F.col("name").alias("branch"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    return Manifest(stages, above, root and root["digest"])


def fold(manifest: Manifest, present: str) -> DataFrame:
    """Fold every record's ``present`` digest, a column of the records, into the root.

    Returns the records with ``subroot``, ``root``, ``proof`` (a digest of the
    siblings on the way from leaf to root), ``folded_root`` and ``verified``,
    which is true if the record still belongs to the manifest.
    """
    def run(group: pa.Table, above: pa.Table) -> pa.Table:
        leaves, tree = _subtree(group)
        tree.states_above(above.column("path")[0].as_py())
        folded = [tree.fold(i, d) for i, d in enumerate(leaves.column("present").to_pylist())]
        return pa.table({"record": leaves.column("record"), "proof": pa.array([p for _, p in folded], pa.string()),
                         "folded_root": pa.array([r for r, _ in folded], pa.string()),
                         "subroot": pa.array(above.column("subroot").to_pylist() * len(leaves), pa.string())})

    stages = manifest.stages
    paths = _descend(stages[1:-1], manifest.above)
    leaves = stages[0].select("branch", "place", "digest", "total", F.col(f"record.`{present}`").alias("present"), "record")
    schema = f"record {leaves.schema['record'].dataType.simpleString()}, proof string, folded_root string, subroot string"
    return _with_paths(leaves, paths, run, schema).select(
        "record.*", "subroot", F.lit(manifest.root).cast("string").alias("root"), "proof", "folded_root",
        (F.col("folded_root") == F.lit(manifest.root)).alias("verified"))


ship_by_value(sys.modules[__name__])
