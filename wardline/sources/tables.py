"""Declared-schema reads of the feed's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the feed with its declared schema (never inferred).

    Parquet keeps column pruning and predicate pushdown, so later projections
    and filters reach the scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
