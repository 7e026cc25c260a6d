"""Upsert of newly received hourly rows into a stored clean table.

The clean table is stored by ranges of patient ids, one Parquet folder per range,
and described by the dataset's newest commit (see ``wardline.sources.snapshots``).
Hospitals hand out ids in order, so the patients that a batch reports on, mostly
those now in care, share few ranges. A merge rewrites only these: their stored rows
and the valid incoming rows are combined and the usual winner rule (latest receipt,
ties to the largest id) keeps one row per patient-hour. All other folders stay. The
same merge run twice yields the same content, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import ingest
from wardline.schema import CLINICAL, ICU_HOURS_SCHEMA, Roles
from wardline.sources import storage
from wardline.sources.snapshots import _write_data, append_dataset, read_dataset, state_schema

RANGE = "_range"
#: Patients in one stored folder: some hundred thousand hours.
KEYS_PER_RANGE = 10_000


def _range_paths(spark: SparkSession, root: str, data: str) -> dict[int, str]:
    names = storage.list_names(spark, f"{root}/{data}", dirs=True)
    return {int(n.split("=", 1)[1]): f"{data}/{n}" for n in names if n.startswith(f"{RANGE}=")}


def _range_width(df: DataFrame, key_col: str, keys: int) -> int:
    """How far a range must reach to hold about ``keys`` of the keys in ``df``; 0 without any."""
    key = F.col(key_col)
    low, high, n = df.agg(F.min(key), F.max(key), F.approx_count_distinct(key)).first()
    return min(max((high - low + 1) * keys // n, 1), 1 << 62) if n else 0


def _range(key_col: str, width: int) -> Column:
    """The range of a row; rows without a key go to range 0."""
    return F.coalesce(F.expr(f"`{key_col}` div {width}L"), F.lit(0))


def _write_ranges(df: DataFrame, root: str, key_col: str, width: int) -> dict[int, str]:
    """Store rows that lie in the order of ``key_col`` over tasks, so that a range becomes few files."""
    ranged = df.withColumn(RANGE, _range(key_col, width))
    return _range_paths(df.sparkSession, root, _write_data(ranged, root, [RANGE]))


def _commit(spark: SparkSession, root: str, paths: dict[int, str], state: dict) -> DataFrame:
    storage.commit(spark, root, {**state, "data": [paths[k] for k in sorted(paths)], "mode": "ranges",
                                 "range_of": {p: k for k, p in paths.items()}})
    return read_dataset(spark, root)


def write_ranges(df: DataFrame, root: str, key_col: str, keys_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """Store a table by ranges of the whole number ``key_col`` and commit it.

    Ranges are as wide as the keys are dense. Of an empty table, the first merge
    decides. To fit them to a table that became much denser, store it anew.
    """
    width = _range_width(df, key_col, keys_per_range)
    return _commit(df.sparkSession, root, _write_ranges(df.repartitionByRange(key_col), root, key_col, width) if width else {},
                   {"key": key_col, "keys_per_range": keys_per_range, "width": width, "schema": df.schema.json()})


def upsert_ranges(incoming: DataFrame, root: str, winners) -> DataFrame:
    """Rewrite only the ranges ``incoming`` touches: stored rows plus incoming rows, reduced by
    ``winners`` (a function of the combined frame returning one row per key); commit the result.

    Rows are dealt by ranges of the key once, which serves both ``winners``, if it works
    within single values of the key, and the stored ranges."""
    spark = incoming.sparkSession
    state = storage.latest_commit(spark, root)
    if state is None or state.get("mode") != "ranges":
        raise FileNotFoundError(f"no table stored by ranges at {root}")
    schema, key_col = state_schema(state), state["key"]
    incoming = incoming.select(*[f.name for f in schema.fields])
    width = state["width"] or _range_width(incoming, key_col, state["keys_per_range"])
    if not width:
        return read_dataset(spark, root)
    # One small number per stored folder at most.
    touched = {r[0] for r in incoming.select(_range(key_col, width)).distinct().collect()}
    paths = {int(k): p for p, k in state["range_of"].items()}
    replaced = [f"{root}/{p}" for k, p in paths.items() if k in touched]
    combined = incoming
    if replaced:
        combined = spark.read.schema(schema).parquet(*replaced).unionByName(incoming)
    if touched:
        paths |= _write_ranges(winners(combined.repartitionByRange(key_col)), root, key_col, width)
    return _commit(spark, root, paths, {**state, "width": width})


def write_clean_table(clean: DataFrame, root: str, patients_per_range: int = KEYS_PER_RANGE, roles: Roles = CLINICAL) -> DataFrame:
    """Store a clean hourly table by ranges of patients and commit it."""
    return write_ranges(clean, root, roles.entity, patients_per_range)


def merge_into_clean_table(incoming_raw: DataFrame, root: str, quarantine_folder: str | None = None,
                           roles: Roles = CLINICAL) -> DataFrame:
    """Merge raw incoming rows into the stored clean table at ``root``; return the new state."""
    checked = ingest.with_validity(incoming_raw, roles)
    if quarantine_folder:
        bad = checked.where(F.col("reason").isNotNull()).dropDuplicates([roles.record_id])
        # A replayed batch finds its rejected rows stored already.
        held = read_dataset(incoming_raw.sparkSession, f"{quarantine_folder}/quarantine", bad.schema).select(roles.record_id)
        append_dataset(bad.join(held, roles.record_id, "left_anti").select(bad.columns), quarantine_folder, "quarantine")
    valid = checked.where(F.col("reason").isNull()).drop("reason").select(*[f.name for f in ICU_HOURS_SCHEMA.fields])
    return upsert_ranges(valid, root, lambda combined: ingest.latest_per_key(combined, roles))
