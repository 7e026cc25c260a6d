"""Window-based gap filling per patient: interpolation, bounded carries, means.

All fills work on the clean hourly table, where one patient's rows are
ordered by ``(Day, ICULOS)``. Position means row rank, so skipped hours are
ignored. Every column of one kind is built in a single ``select`` per window
specification, so Spark plans one Window operator per specification instead
of one per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.ingest import patient_order
from wardline.schema import CLINICAL, Roles
from wardline.session import cut_lineage

_PRE = Window.unboundedPreceding


def _asc(roles: Roles):
    return Window.partitionBy(roles.entity).orderBy(*patient_order(roles))


def _replace(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns])


def _with_neighbours(df: DataFrame, columns, roles: Roles, backward: bool = True) -> DataFrame:
    """Add each row's place ``_pos``, and for each column the last and next observations and their places.

    The last observation (``_a_``, at ``_i0_``) comes from an ascending running
    frame, the next one (``_b_``, at ``_i1_``) from a descending one. A running frame
    takes one step a row, however far away the observation may be.
    """
    asc = _asc(roles).rowsBetween(_PRE, 0)
    desc = Window.partitionBy(roles.entity).orderBy(F.col("_pos").desc()).rowsBetween(_PRE, 0)
    parts = []
    for c in columns:
        seen = F.when(F.col(c).isNotNull(), F.col("_pos"))
        parts += [F.last(c, True).over(asc).alias(f"_a_{c}"), F.last(seen, True).over(asc).alias(f"_i0_{c}")]
        if backward:
            parts += [F.last(c, True).over(desc).alias(f"_b_{c}"), F.last(seen, True).over(desc).alias(f"_i1_{c}")]
    return df.withColumn("_pos", F.row_number().over(_asc(roles))).select("*", *parts)


def _interpolated(columns) -> dict[str, Column]:
    """Linear between the neighbours of ``_with_neighbours``; ends take the nearest observation."""
    fills = {}
    for c in columns:
        a, b, i0, i1 = (F.col(f"_{k}_{c}") for k in ("a", "b", "i0", "i1"))
        between = a + (b - a) * (F.col("_pos") - i0) / (i1 - i0)
        fills[c] = F.coalesce(F.col(c), between, a, b)
    return fills


def _bounded(columns, limit: int, backward=True) -> dict[str, Column]:
    """The last, else the next observation, if it is at most ``limit`` rows away."""
    fills = {}
    for c in columns:
        options = [F.col(c), F.when(F.col("_pos") - F.col(f"_i0_{c}") <= limit, F.col(f"_a_{c}"))]
        if backward:
            options.append(F.when(F.col(f"_i1_{c}") - F.col("_pos") <= limit, F.col(f"_b_{c}")))
        fills[c] = F.coalesce(*options)
    return fills


def _interpolation(df: DataFrame, columns, roles: Roles) -> tuple[DataFrame, dict[str, Column]]:
    return _with_neighbours(df, columns, roles), _interpolated(columns)


def interpolate_linear(df: DataFrame, columns=None, roles: Roles = CLINICAL) -> DataFrame:
    """Linear interpolation over row position; ends take the nearest observation."""
    columns = list(columns or roles.vitals)
    return _replace(*_interpolation(df, columns, roles)).select(*df.columns)


def forward_fill(df: DataFrame, columns=None, limit: int = 12, roles: Roles = CLINICAL) -> DataFrame:
    """Carry the last observation forward at most ``limit`` rows."""
    columns = list(columns or roles.labs)
    staged = _with_neighbours(df, columns, roles, backward=False)
    return _replace(staged, _bounded(columns, limit, backward=False)).select(*df.columns)


def bounded_fill(df: DataFrame, columns=None, limit: int = 12, roles: Roles = CLINICAL) -> DataFrame:
    """Forward fill, then backward fill, each at most ``limit`` rows.

    Coalescing both neighbours in the original column equals running the two
    passes one after the other.
    """
    columns = list(columns or roles.labs)
    return _replace(_with_neighbours(df, columns, roles), _bounded(columns, limit)).select(*df.columns)


def column_means(df: DataFrame, columns) -> DataFrame:
    """One row with each column's mean over all rows (NULL if never observed)."""
    return df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns])


def global_mean_fill(df: DataFrame, columns=None, roles: Roles = CLINICAL) -> DataFrame:
    """Fill each remaining NULL with the column's table-wide mean.

    The means are one global aggregate (partial sums per task, one tiny final
    row); that single row is broadcast, so the fill adds no shuffle.
    """
    columns = list(columns or roles.measurements)
    return fill_from_means(df, column_means(df, columns), columns)


def fill_from_means(df: DataFrame, means: DataFrame, columns) -> DataFrame:
    """Fill each NULL with its column's mean from ``means``, the one row of ``column_means``."""
    joined = df.crossJoin(F.broadcast(means))
    return _replace(joined, {c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in columns}).select(*df.columns)


def fill_within_stays(df: DataFrame, limit: int = 12, roles: Roles = CLINICAL) -> DataFrame:
    """Interpolate vitals and bound-fill labs, each stay from its own rows alone."""
    fills = _interpolated(roles.vitals) | _bounded(roles.labs, limit)
    return _replace(_with_neighbours(df, list(fills), roles), fills).select(*df.columns)


def impute_mean(df: DataFrame, limit: int = 12, roles: Roles = CLINICAL, store: bool = False) -> DataFrame:
    """The 'mean' strategy: interpolate vitals, bound-fill labs, then table-wide means.

    The means are taken over the filled intermediate, as the strategy defines. With
    ``store`` it is written once; otherwise the means and the rows each compute it,
    which is cheaper only if few columns are used.
    """
    filled = fill_within_stays(df, limit, roles)
    return global_mean_fill(cut_lineage(filled) if store else filled, list(roles.measurements), roles)


def fit_mean(df: DataFrame, limit: int = 12, roles: Roles = CLINICAL) -> DataFrame:
    """What ``impute_mean`` learns from ``df``: one row of column means, to be stored and used again."""
    return column_means(fill_within_stays(df, limit, roles), roles.measurements)


def impute_from_fit(df: DataFrame, fit: DataFrame, limit: int = 12, roles: Roles = CLINICAL) -> DataFrame:
    """The 'mean' strategy with means fitted elsewhere, such as on training patients.

    A row depends on its own stay and the fit alone; a column without a mean keeps its NULLs.
    """
    return fill_from_means(fill_within_stays(df, limit, roles), fit, list(roles.measurements))


def neighbor_mean_fill(df: DataFrame, columns=None, roles: Roles = CLINICAL) -> DataFrame:
    """Vital gaps become the mean of the neighbouring rows of the same patient-day.

    Closed form of an in-place row loop: a NULL becomes
    ``(coalesce(previous, 0) + next) / 2`` when a previous row exists in the
    patient-day and the next row there observes the column, and 0 otherwise.
    Rows of one day are contiguous in patient order, so lag/lead over the
    patient window with a same-day check stays on the shared sort.
    """
    columns = list(columns or roles.vitals)
    w = _asc(roles)
    day = F.col(roles.day)
    prev_same = F.coalesce(F.lag(day).over(w) == day, F.lit(False))
    next_same = F.coalesce(F.lead(day).over(w) == day, F.lit(False))
    fills = {}
    for c in columns:
        prev = F.lag(c).over(w)
        nxt = F.when(next_same, F.lead(c).over(w))
        fills[c] = F.coalesce(F.col(c), F.when(prev_same & nxt.isNotNull(),
                                               (F.coalesce(prev, F.lit(0.0)) + nxt) / 2).otherwise(F.lit(0.0)))
    return _replace(df, fills)


def day_mean_fill(df: DataFrame, columns=None, roles: Roles = CLINICAL) -> DataFrame:
    """Lab gaps become the mean of the patient-day's observed values, else 0."""
    columns = list(columns or roles.labs)
    w = Window.partitionBy(roles.entity, roles.day)
    return _replace(df, {c: F.coalesce(F.col(c), F.avg(c).over(w), F.lit(0.0)) for c in columns})


def impute_custom_mean(df: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """The 'custom-mean' strategy: neighbour means for vitals, day means for labs."""
    return day_mean_fill(neighbor_mean_fill(df, roles=roles), roles=roles)


def empty_columns_by_entity(df: DataFrame, roles: Roles = CLINICAL) -> DataFrame:
    """Per entity, the measurement columns never observed (``column_name``, ``block``)."""
    kinds = {c: "lab" for c in roles.labs} | {c: "vital" for c in roles.vitals}
    counts = df.groupBy(roles.entity).agg(*[F.count(c).alias(c) for c in kinds])
    long = counts.unpivot([roles.entity], list(kinds), "column_name", "observed")
    block = F.when(F.col("column_name").isin(*roles.vitals), F.lit("vital")).otherwise(F.lit("lab"))
    return long.where(F.col("observed") == 0).select(roles.entity, "column_name", block.alias("block"))
