"""Pairing blocks of queries with blocks of vectors, a bounded number to a task."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS_TO_A_CELL = 16
GROUPS_TO_A_CELL = 64


def meet(segments: DataFrame, groups: DataFrame, by: str, run, schema: str) -> DataFrame:
    """Call ``run`` on cells in which every query group meets every segment once.

    Both are stored tables of packed blocks, numbered by ``segment`` and
    ``q_group``; only blocks with equal ``by`` meet. Rows of a grid hold about
    ``SEGMENTS_TO_A_CELL`` segments and its columns ``GROUPS_TO_A_CELL`` groups.
    Each segment is copied to the columns and each group to the rows, so a cell
    holds few blocks however large the tables are, and no key holds them all.
    ``run`` takes the cell's segments and its groups as Arrow tables.
    """
    n_segments, n_groups = segments.count(), groups.count()
    workers = segments.sparkSession.sparkContext.defaultParallelism
    rows = max(ceil(n_segments / SEGMENTS_TO_A_CELL), min(n_segments, workers), 1)
    columns = max(ceil(n_groups / GROUPS_TO_A_CELL), 1)

    def spread(blocks: DataFrame, number: str, own: str, parts: int, copied: str, copies: int) -> DataFrame:
        return blocks.withColumn(own, F.pmod(F.xxhash64(number), F.lit(parts))) \
            .withColumn(copied, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    cell = [by, "cell_row", "cell_column"]
    left = spread(segments, "segment", "cell_row", rows, "cell_column", columns)
    right = spread(groups, "q_group", "cell_column", columns, "cell_row", rows)
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(run, schema)
