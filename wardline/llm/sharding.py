"""Placement of records on weighted shards by rendezvous hashing.

Every record scores every shard from a hash of its own key and the shard's
number, and goes to the best score. A new shard therefore only attracts the
records it wins; no record moves between the old shards. A shard's share of the
records is in proportion to its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.ordering import hash_bucket, ordered_scan
from wardline.session import cut_lineage


def best_shard(keys: list[Column], weights: dict[int, float]) -> Column:
    """The winning shard as ``struct(cost, shard)``; the lowest cost wins.

    A cost is exponentially distributed with the shard's weight as its rate,
    so a shard wins with a probability in proportion to its weight.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(s).cast("int").alias("id"), F.lit(float(w)).alias("weight"))
                       for s, w in sorted(weights.items())])

    def cost(shard: Column) -> Column:
        # 53 random bits, moved off zero so that the logarithm is finite.
        unit = (F.shiftrightunsigned(F.xxhash64(*keys, shard["id"]), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        return F.struct((-F.ln(unit) / shard["weight"]).alias("cost"), shard["id"].alias("shard"))

    return F.array_min(F.transform(shards, cost))


def assign(records: DataFrame, keys: list[str], weights: dict[int, float],
           added: dict[int, float] | None = None) -> DataFrame:
    """Add ``shard`` and, if ``added`` names further shards, ``grown_shard``.

    ``grown_shard`` is where the record goes once the added shards exist: its
    old shard or an added one. Only the key columns decide, so repeated rows
    and rows whose keys are all null stand together.
    """
    key = [F.col(f"`{k}`") for k in keys]
    out = records.withColumn("__best", best_shard(key, weights)).withColumn("shard", F.col("__best.shard"))
    if added:
        out = out.withColumn("grown_shard", F.least("__best", best_shard(key, added))["shard"])
    return out.drop("__best")


def number_slots(placed: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``, numbering the rows of each shard from 0 without gaps.

    Rows stand in the order of a hash of the ``order`` columns and then by
    those columns. The hash cuts each shard into ranges that are numbered by
    separate tasks. Fully equal rows take their slots in any order.
    """
    columns = [F.col(f"`{c}`") for c in order]
    row = F.struct(*[F.col(f"`{c}`") for c in placed.columns if c != "slot"])
    stored = cut_lineage(placed.select("shard", F.xxhash64(*columns).alias("place"), row.alias("row")))
    ranked = ordered_scan(stored, ["shard"], hash_bucket(F.col("place")),
                          [F.col("place"), *[F.col(f"row.`{c}`") for c in order]])
    return ranked.select("row.*", (F.col("_rank") - 1).alias("slot"))
