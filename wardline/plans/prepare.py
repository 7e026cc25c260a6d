"""From clean hourly rows to model-ready rows: impute, score, stratify, split, fold, weight."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.scores import add_scores
from wardline.operators import cohorts, fills, knn, splits
from wardline.plans.configs import check_strategy
from wardline.schema import CLINICAL, MEASUREMENTS, Roles
from wardline.session import cut_lineage

# Columns of a prepared row, in order.
PREPARED_COLUMNS = (["Paciente", "ICULOS"] + list(MEASUREMENTS)
                    + ["Age", "Gender", "qsofa_score_partial", "sirs_score", "SepsisLabel", "Grupo",
                       "split", "fold", "weight"])


def impute(hours: DataFrame, strategy: str, roles: Roles = CLINICAL) -> DataFrame:
    """The clean table imputed by a named strategy; other columns pass through.

    Names match case-insensitively; an unknown name raises ValueError.
    """
    name = check_strategy(strategy)
    if name == "mean":
        return fills.impute_mean(hours, roles=roles, store=True)
    if name == "custom-mean":
        return fills.impute_custom_mean(hours, roles=roles)
    if name == "knn":
        return knn.impute_knn(hours, roles=roles)
    from wardline.operators import mice
    return mice.impute_mice_forest(hours, roles=roles)


@dataclass
class Prepared:
    rows: DataFrame
    stratum_counts: DataFrame


def prepare_dataset(hours: DataFrame, strategy: str = "mean", seed: int = 42, n_folds: int = 3,
                    test_size: float = 0.3, roles: Roles = CLINICAL) -> Prepared:
    """Model-ready rows: imputed, scored, stratified, split 70/30 by patient, folded, weighted.

    Scores come from the imputed values; the stratum is attached with a
    whole-patient window; the split and folds are patient tables joined back;
    weights count training rows only. ``fold`` and ``weight`` are NULL on
    test rows.
    """
    scored = add_scores(impute(hours, strategy, roles))
    # The split, folds and weights each read the scored rows; materialise them once.
    with_grupo = cut_lineage(cohorts.attach_stratum(scored, roles))
    strata = with_grupo.groupBy(roles.entity).agg(F.max("Grupo").alias("Grupo"))
    split = splits.stratified_group_split(strata, seed=seed, test_size=test_size, roles=roles)
    rows = with_grupo.join(split.select(roles.entity, "split"), roles.entity, "inner")
    out = with_folds_and_weights(rows, n_folds, roles).select(*PREPARED_COLUMNS)
    return Prepared(out, cohorts.stratum_counts(split, roles))


def with_folds_and_weights(rows: DataFrame, n_folds: int = 3, roles: Roles = CLINICAL) -> DataFrame:
    """Add ``fold`` and ``weight``, made from the rows whose ``split`` is 'train' and NULL on all others."""
    train = rows.where(F.col("split") == "train")
    folds = splits.patient_folds(train.select(roles.entity, roles.order), n_folds, roles)
    rows = rows.join(folds, roles.entity, "left")
    label = F.col(roles.label)
    counts = train.agg(F.count_if(label == 1).alias("_pos"), F.count_if(label == 0).alias("_neg"))
    weight = (F.when(F.col("_pos") == 0, F.raise_error(F.lit("prepare_dataset: no positive training row")))
               .when(F.col("split") != "train", F.lit(None).cast("double"))
               .when(label == 1, F.col("_neg") / F.col("_pos")).otherwise(F.lit(1.0)).cast("double"))
    return rows.crossJoin(F.broadcast(counts)).withColumn("weight", weight) \
        .withColumn("fold", F.col("fold").cast("int")).drop("_pos", "_neg")
