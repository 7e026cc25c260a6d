"""Column roles and declared schemas of the hourly feed and its companion tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 15 laboratory results, in model-feature order.
LABS = (
    "pH", "PaCO2", "AST", "BUN", "Alkalinephos", "Chloride", "Creatinine",
    "Lactate", "Magnesium", "Potassium", "Bilirubin_total", "PTT", "WBC",
    "Fibrinogen", "Platelets",
)
# The 7 vital signs, in model-feature order.
VITALS = ("HR", "O2Sat", "Temp", "SBP", "MAP", "DBP", "Resp")
# Labs then vitals: the 22 measurement columns.
MEASUREMENTS = LABS + VITALS
# Demographic features, never imputed.
DEMOGRAPHICS = ("Age", "ICULOS", "Gender")
# Derived clinical scores that enter the model.
SCORE_FEATURES = ("qsofa_score_partial", "sirs_score")
# The 27 model features in order.
FEATURES = LABS + VITALS + DEMOGRAPHICS + SCORE_FEATURES

# The feed's code for a missing measurement.
MISSING_CODE = -9999.0


@dataclass(frozen=True)
class Roles:
    """Which column plays which part in an ordered per-entity measurement table."""

    entity: str = "Paciente"
    order: str = "ICULOS"
    day: str = "Day"
    label: str = "SepsisLabel"
    vitals: tuple[str, ...] = VITALS
    labs: tuple[str, ...] = LABS
    demographics: tuple[str, ...] = DEMOGRAPHICS
    site: str = "hospital_id"
    record_id: str = "record_id"
    received_at: str = "received_at"
    charted_at: str = "charted_at"
    extra_nullable: tuple[str, ...] = field(default=("Age",))

    @property
    def measurements(self) -> tuple[str, ...]:
        return tuple(self.labs) + tuple(self.vitals)

    @property
    def key(self) -> list[str]:
        return [self.entity, self.order]


CLINICAL = Roles()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


# Declared schema of the hourly feed in the column order the clean table keeps.
ICU_HOURS_SCHEMA = T.StructType(
    [_f("record_id", T.LongType()), _f("Paciente", T.LongType()),
     _f("ICULOS", T.IntegerType()), _f("Day", T.IntegerType())]
    + [_f(c, T.DoubleType()) for c in MEASUREMENTS]
    + [_f("Age", T.DoubleType()), _f("Gender", T.IntegerType()),
       _f("SepsisLabel", T.IntegerType()), _f("hospital_id", T.LongType()),
       _f("charted_at", T.TimestampNTZType()), _f("received_at", T.TimestampNTZType()),
       _f("source_file", T.StringType())]
)
HOUR_COLUMNS = tuple(f.name for f in ICU_HOURS_SCHEMA.fields)

ALERT_SCORES_SCHEMA = T.StructType([
    _f("score_id", T.LongType()), _f("Paciente", T.LongType()), _f("ICULOS", T.IntegerType()),
    _f("model_name", T.StringType()), _f("score", T.DoubleType()),
    _f("emitted_at", T.TimestampNTZType()),
])

HOSPITALS_SCHEMA = T.StructType([
    _f("hospital_id", T.LongType()), _f("hospital_code", T.StringType()), _f("name", T.StringType()),
    _f("region", T.StringType()), _f("icu_beds", T.IntegerType()), _f("wbc_unit", T.StringType()),
])

RUN_CONFIGS_SCHEMA = T.StructType([
    _f("config_id", T.LongType()), _f("experiment_name", T.StringType()), _f("run_name", T.StringType()),
    _f("training_algorithm", T.StringType()), _f("imputation_strategy", T.StringType()),
    _f("fill_value", T.DoubleType()), _f("created_at", T.TimestampNTZType()),
])

TABLE_SCHEMAS = {
    "icu_hours": ICU_HOURS_SCHEMA,
    "alert_scores": ALERT_SCORES_SCHEMA,
    "hospitals": HOSPITALS_SCHEMA,
    "run_configs": RUN_CONFIGS_SCHEMA,
}
