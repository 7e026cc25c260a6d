"""DuckDB SQL stating what the exactly defined jobs return (used as test oracles).

Views named after the tables (icu_hours, alert_scores, hospitals,
run_configs) are expected. The statements are written independently of the
Spark plans: plain SQL over the whole tables, with the same definitions.
"""

from wardline.schema import LABS, MEASUREMENTS, VITALS


def _nullify(c: str) -> str:
    return f"CASE WHEN {c} = -9999 OR isnan({c}) THEN NULL ELSE {c} END AS {c}"


_RAW_CLEANED = ", ".join(
    ["record_id", "Paciente", "ICULOS", "Day"] + [_nullify(c) for c in MEASUREMENTS]
    + [_nullify("Age"), "Gender", "SepsisLabel", "hospital_id", "charted_at", "received_at", "source_file"])

# Raw rows with missing codes and NaN turned into NULL.
SENTINEL_TO_NULL_SQL = f"SELECT {_RAW_CLEANED} FROM icu_hours"

# Shared CTE prefix: H is the clean hourly table.
CLEAN_HOURS_CTE = f"""
WITH nulled AS ({SENTINEL_TO_NULL_SQL}),
valid AS (
  SELECT * FROM nulled
  WHERE ICULOS >= 1 AND SepsisLabel IN (0, 1) AND Day = (ICULOS - 1) // 24 + 1
),
H AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Paciente, ICULOS
                                 ORDER BY received_at DESC, record_id DESC) AS rn
    FROM valid) WHERE rn = 1
)
"""

CLEAN_HOURS_SQL = CLEAN_HOURS_CTE + "SELECT * FROM H"

SIRS_SQL = CLEAN_HOURS_CTE + """
, s AS (
  SELECT Paciente, ICULOS,
    CASE WHEN Temp > 38 OR Temp < 36 THEN 1 ELSE 0 END AS sirs_temp,
    CASE WHEN HR > 90 THEN 1 ELSE 0 END AS sirs_hr,
    CASE WHEN Resp > 20 THEN 1 ELSE 0 END AS sirs_rr,
    CASE WHEN WBC > 12000 OR WBC < 4000 THEN 1 ELSE 0 END AS sirs_wbc
  FROM H)
SELECT *, sirs_temp + sirs_hr + sirs_rr + sirs_wbc AS sirs_score FROM s
"""

QSOFA_SQL = CLEAN_HOURS_CTE + """
, q AS (
  SELECT Paciente, ICULOS,
    CASE WHEN Resp >= 22 THEN 1 ELSE 0 END AS qsofa_rr,
    CASE WHEN SBP <= 100 THEN 1 ELSE 0 END AS qsofa_pas
  FROM H)
SELECT *, qsofa_rr + qsofa_pas AS qsofa_score_partial FROM q
"""

DROP_MISSING_LACTATE_SQL = CLEAN_HOURS_CTE + "SELECT Paciente, ICULOS, Lactate AS value FROM H WHERE Lactate IS NOT NULL"

_ORDER = "PARTITION BY Paciente ORDER BY ICULOS"
_ORDER_DESC = "PARTITION BY Paciente ORDER BY ICULOS DESC"
_RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _interp(c: str) -> str:
    a = f"last_value({c} IGNORE NULLS) OVER (w_asc {_RUN})"
    i0 = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (w_asc {_RUN})"
    b = f"last_value({c} IGNORE NULLS) OVER (w_desc {_RUN})"
    i1 = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (w_desc {_RUN})"
    return f"{a} AS a_{c}, {i0} AS i0_{c}, {b} AS b_{c}, {i1} AS i1_{c}"


def _interp_final(c: str) -> str:
    return (f"coalesce({c}, a_{c} + (b_{c} - a_{c}) * (pos - i0_{c}) / (i1_{c} - i0_{c}), a_{c}, b_{c}) AS {c}")


def _bounded(c: str, limit: int = 12, backward: bool = True) -> str:
    f = f"last_value({c} IGNORE NULLS) OVER (w_asc ROWS BETWEEN {limit} PRECEDING AND CURRENT ROW)"
    b = f"first_value({c} IGNORE NULLS) OVER (w_asc ROWS BETWEEN CURRENT ROW AND {limit} FOLLOWING)"
    return f"coalesce({c}, {f}, {b}) AS {c}" if backward else f"coalesce({c}, {f}) AS {c}"


_POSITIONED = CLEAN_HOURS_CTE + f"""
, POS AS (SELECT *, row_number() OVER ({_ORDER}) AS pos FROM H)
"""
_WINDOWS = f"WINDOW w_asc AS ({_ORDER}), w_desc AS ({_ORDER_DESC})"

_INTERP_STAGE = f"""
, I AS (SELECT *, {", ".join(_interp(c) for c in VITALS)} FROM POS {_WINDOWS})
"""

INTERPOLATE_LINEAR_SQL = _POSITIONED + _INTERP_STAGE + f"""
SELECT Paciente, ICULOS, {", ".join(_interp_final(c) for c in VITALS)} FROM I
"""

FORWARD_FILL_SQL = _POSITIONED + f"""
SELECT Paciente, ICULOS, {", ".join(_bounded(c, backward=False) for c in LABS)} FROM POS {_WINDOWS}
"""

BOUNDED_FILL_SQL = _POSITIONED + f"""
SELECT Paciente, ICULOS, {", ".join(_bounded(c) for c in LABS)} FROM POS {_WINDOWS}
"""

GLOBAL_MEAN_FILL_SQL = CLEAN_HOURS_CTE + f"""
, M AS (SELECT {", ".join(f"avg({c}) AS m_{c}" for c in MEASUREMENTS)} FROM H)
SELECT Paciente, ICULOS, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in MEASUREMENTS)} FROM H, M
"""

_MEAN_STAGES = _POSITIONED + _INTERP_STAGE + f"""
, F AS (
  SELECT Paciente, ICULOS, {", ".join(_interp_final(c) for c in VITALS)},
         {", ".join(_bounded(c) for c in LABS)}
  FROM I {_WINDOWS}),
M AS (SELECT {", ".join(f"avg({c}) AS m_{c}" for c in MEASUREMENTS)} FROM F),
MEAN_IMPUTED AS (
  SELECT F.Paciente, F.ICULOS, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in MEASUREMENTS)} FROM F, M)
"""

IMPUTE_MEAN_SQL = _MEAN_STAGES + "SELECT * FROM MEAN_IMPUTED"


def _neighbor(c: str) -> str:
    same_prev = "coalesce(lag(Day) OVER w_asc = Day, false)"
    nxt = f"CASE WHEN lead(Day) OVER w_asc = Day THEN lead({c}) OVER w_asc END"
    return (f"coalesce({c}, CASE WHEN {same_prev} AND ({nxt}) IS NOT NULL "
            f"THEN (coalesce(lag({c}) OVER w_asc, 0) + ({nxt})) / 2 ELSE 0 END) AS {c}")


NEIGHBOR_MEAN_FILL_SQL = CLEAN_HOURS_CTE + f"""
SELECT Paciente, ICULOS, {", ".join(_neighbor(c) for c in VITALS)} FROM H WINDOW w_asc AS ({_ORDER})
"""


def _day_mean(c: str) -> str:
    return f"coalesce({c}, avg({c}) OVER (PARTITION BY Paciente, Day), 0) AS {c}"


DAY_MEAN_FILL_SQL = CLEAN_HOURS_CTE + f"""
SELECT Paciente, ICULOS, {", ".join(_day_mean(c) for c in LABS)} FROM H
"""

IMPUTE_CUSTOM_MEAN_SQL = CLEAN_HOURS_CTE + f"""
SELECT Paciente, ICULOS, {", ".join(_day_mean(c) for c in LABS)}, {", ".join(_neighbor(c) for c in VITALS)}
FROM H WINDOW w_asc AS ({_ORDER})
"""

EMPTY_COLUMNS_SQL = CLEAN_HOURS_CTE + f"""
, C AS (SELECT Paciente, {", ".join(f"count({c}) AS {c}" for c in MEASUREMENTS)} FROM H GROUP BY Paciente),
L AS (UNPIVOT C ON {", ".join(MEASUREMENTS)} INTO NAME column_name VALUE observed)
SELECT Paciente, column_name,
       CASE WHEN column_name IN ({", ".join(f"'{c}'" for c in VITALS)}) THEN 'vital' ELSE 'lab' END AS block
FROM L WHERE observed = 0
"""

_FLAGS_STAGES = _MEAN_STAGES + """
, SC AS (
  SELECT MI.Paciente, MI.ICULOS, H.SepsisLabel,
    (CASE WHEN MI.Resp >= 22 THEN 1 ELSE 0 END) + (CASE WHEN MI.SBP <= 100 THEN 1 ELSE 0 END) AS qsofa_score_partial,
    (CASE WHEN MI.Temp > 38 OR MI.Temp < 36 THEN 1 ELSE 0 END) + (CASE WHEN MI.HR > 90 THEN 1 ELSE 0 END)
      + (CASE WHEN MI.Resp > 20 THEN 1 ELSE 0 END) + (CASE WHEN MI.WBC > 12000 OR MI.WBC < 4000 THEN 1 ELSE 0 END)
      AS sirs_score
  FROM MEAN_IMPUTED MI JOIN H USING (Paciente, ICULOS)),
FLAGS AS (
  SELECT Paciente,
    max(CASE WHEN SepsisLabel >= 1 THEN 1 ELSE 0 END)::INT AS label_flag,
    max(CASE WHEN qsofa_score_partial >= 2 THEN 1 ELSE 0 END)::INT AS qsofa_flag,
    max(CASE WHEN sirs_score >= 2 THEN 1 ELSE 0 END)::INT AS sirs_flag
  FROM SC GROUP BY Paciente),
STRATA AS (SELECT Paciente, label_flag::VARCHAR || qsofa_flag::VARCHAR || sirs_flag::VARCHAR AS Grupo FROM FLAGS)
"""

PATIENT_FLAGS_SQL = _FLAGS_STAGES + "SELECT * FROM FLAGS"
PATIENT_STRATA_SQL = _FLAGS_STAGES + "SELECT * FROM STRATA"
ATTACH_STRATUM_SQL = _FLAGS_STAGES + "SELECT Paciente, ICULOS, Grupo FROM H JOIN STRATA USING (Paciente)"

# Stratum counts are fixed by the quotas even though membership is open.
STRATUM_COUNTS_SQL = _FLAGS_STAGES + """
, G AS (SELECT Grupo, count(*) AS n_g FROM STRATA GROUP BY Grupo),
Q0 AS (SELECT *, sum(n_g) OVER () AS n FROM G),
Q1 AS (SELECT *, n - CAST(ceil(0.3 * n) AS BIGINT) AS n_train FROM Q0),
Q2 AS (SELECT *, (n_train * n_g) // n AS base, (n_train * n_g) % n AS rem FROM Q1),
Q3 AS (SELECT *, n_train - sum(base) OVER () AS leftover,
              row_number() OVER (ORDER BY rem DESC, Grupo) AS seat FROM Q2),
Q AS (SELECT Grupo, n_g, base + CASE WHEN seat <= leftover THEN 1 ELSE 0 END AS train FROM Q3),
PARTS AS (
  SELECT 'all' AS subset, Grupo, n_g AS patients FROM Q
  UNION ALL SELECT 'train', Grupo, train FROM Q WHERE train > 0
  UNION ALL SELECT 'test', Grupo, n_g - train FROM Q WHERE n_g - train > 0)
SELECT subset, Grupo, patients::BIGINT AS patients,
       row_number() OVER (PARTITION BY subset ORDER BY patients DESC, Grupo)::INT AS rank
FROM PARTS
"""

HOSPITAL_STRATUM_COUNTS_SQL = _FLAGS_STAGES + """
, SP AS (SELECT DISTINCT hospital_id, Paciente FROM H),
PER AS (SELECT hospital_id, Grupo, count(*) AS patients FROM SP JOIN STRATA USING (Paciente)
        GROUP BY hospital_id, Grupo),
TOT AS (SELECT hospital_id, count(*) AS site_patients FROM SP GROUP BY hospital_id)
SELECT hospital_id, Grupo, hospital_code, patients::BIGINT AS patients, patients / site_patients AS share
FROM PER JOIN TOT USING (hospital_id) LEFT JOIN hospitals USING (hospital_id)
"""

CLASS_WEIGHTS_SQL = CLEAN_HOURS_CTE + """
, C AS (SELECT count(*) FILTER (WHERE SepsisLabel = 1) AS pos, count(*) FILTER (WHERE SepsisLabel = 0) AS neg FROM H)
SELECT Paciente, ICULOS, SepsisLabel,
       CASE WHEN SepsisLabel = 1 THEN neg / pos ELSE 1.0 END::DOUBLE AS weight
FROM H, C
"""

SCORED_HOURS_CTE = CLEAN_HOURS_CTE + """
, VS AS (SELECT * FROM alert_scores WHERE score IS NOT NULL AND NOT isnan(score) AND score >= 0 AND score <= 1),
LS AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, Paciente, ICULOS
                                 ORDER BY emitted_at DESC, score_id DESC) AS rn FROM VS) WHERE rn = 1),
S AS (
  SELECT LS.model_name, LS.Paciente, LS.ICULOS, H.SepsisLabel AS label, LS.score,
         CASE WHEN LS.score >= 0.5 THEN 1 ELSE 0 END AS prediction, H.hospital_id
  FROM LS JOIN H USING (Paciente, ICULOS))
"""

SCORED_HOURS_SQL = SCORED_HOURS_CTE + "SELECT model_name, Paciente, ICULOS, label, score, prediction FROM S"

_COUNTS = """
  count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
"""

CONFUSION_MATRIX_SQL = SCORED_HOURS_CTE + f"""
, CM AS (SELECT model_name, {_COUNTS} FROM S GROUP BY model_name)
SELECT model_name, tn, fp, fn, tp FROM CM
"""

ACCURACY_SQL = SCORED_HOURS_CTE + f"""
, CM AS (SELECT model_name, {_COUNTS} FROM S GROUP BY model_name)
SELECT model_name, rows, (tn + tp) / rows AS accuracy FROM CM
"""

_F1 = "CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END"

F1_SCORE_SQL = SCORED_HOURS_CTE + f"""
, CM AS (SELECT model_name, {_COUNTS} FROM S GROUP BY model_name)
SELECT model_name, {_F1} AS f1 FROM CM
"""

# Per model and distinct score, descending: own counts, cumulative counts, next score's counts.
_POINTS = """
, PT AS (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS tp,
                count(*) FILTER (WHERE label = 0) AS fp FROM S GROUP BY model_name, score),
PTS AS (
  SELECT *, sum(tp) OVER wd AS tps, sum(fp) OVER wd AS fps,
         lead(tp) OVER (PARTITION BY model_name ORDER BY score DESC) AS next_tp,
         lead(fp) OVER (PARTITION BY model_name ORDER BY score DESC) AS next_fp,
         row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS desc_rank,
         sum(tp) OVER (PARTITION BY model_name) AS pos, sum(fp) OVER (PARTITION BY model_name) AS neg,
         count(*) OVER (PARTITION BY model_name) AS n_points
  FROM PT WINDOW wd AS (PARTITION BY model_name ORDER BY score DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

ROC_CURVE_SQL = SCORED_HOURS_CTE + _POINTS + """
, KEPT AS (
  SELECT * FROM PTS
  WHERE desc_rank = 1 OR next_tp IS NULL OR NOT (next_tp = tp AND next_fp = fp))
SELECT model_name, 0 AS point, 'inf'::DOUBLE AS threshold,
       CASE WHEN neg = 0 THEN NULL ELSE 0.0 END AS fpr, CASE WHEN pos = 0 THEN NULL ELSE 0.0 END AS tpr
FROM PTS WHERE desc_rank = 1
UNION ALL
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC)::INT AS point,
       score AS threshold,
       CASE WHEN neg = 0 THEN NULL ELSE fps / neg END AS fpr,
       CASE WHEN pos = 0 THEN NULL ELSE tps / pos END AS tpr
FROM KEPT
"""

ROC_AUC_SQL = SCORED_HOURS_CTE + _POINTS + """
SELECT model_name,
  CASE WHEN max(pos) = 0 OR max(neg) = 0 THEN NULL
       ELSE sum(fp::HUGEINT * (2 * (tps - tp) + tp)::HUGEINT)::DOUBLE / (2.0 * max(neg)::DOUBLE * max(pos)::DOUBLE)
  END AS auc
FROM PTS GROUP BY model_name
"""

PR_CURVE_SQL = SCORED_HOURS_CTE + _POINTS + """
SELECT model_name, (n_points - desc_rank)::INT AS point, score AS threshold,
       tps / (tps + fps) AS precision, CASE WHEN pos = 0 THEN 1.0 ELSE tps / pos END AS recall
FROM PTS
UNION ALL
SELECT model_name, n_points::INT, NULL::DOUBLE, 1.0, 0.0 FROM PTS WHERE desc_rank = 1
"""

AVERAGE_PRECISION_SQL = SCORED_HOURS_CTE + _POINTS + """
SELECT model_name,
  CASE WHEN max(pos) = 0 THEN NULL ELSE sum((tp / pos) * (tps / (tps + fps))) END AS ap
FROM PTS GROUP BY model_name
"""

_PR_F1 = SCORED_HOURS_CTE + _POINTS + """
, PR AS (
  SELECT model_name, (n_points - desc_rank) AS point, score AS threshold,
         tps / (tps + fps) AS p, CASE WHEN pos = 0 THEN 1.0 ELSE tps / pos END AS r FROM PTS
  UNION ALL SELECT model_name, n_points, NULL, 1.0, 0.0 FROM PTS WHERE desc_rank = 1),
PF AS (SELECT *, 2 * (p * r) / (p + r + 1e-12) AS f1 FROM PR),
BEST AS (
  SELECT model_name, coalesce(threshold, 0.5) AS best_threshold, f1 AS best_f1 FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, point) AS rn FROM PF) WHERE rn = 1)
"""

BEST_F1_THRESHOLD_SQL = _PR_F1 + "SELECT * FROM BEST"

ALERT_METRICS_BY_MODEL_SQL = _PR_F1 + f"""
, CM AS (SELECT model_name, {_COUNTS} FROM S GROUP BY model_name),
AUC AS (
  SELECT model_name,
    CASE WHEN max(pos) = 0 OR max(neg) = 0 THEN NULL
         ELSE sum(fp::HUGEINT * (2 * (tps - tp) + tp)::HUGEINT)::DOUBLE / (2.0 * max(neg)::DOUBLE * max(pos)::DOUBLE)
    END AS auc,
    CASE WHEN max(pos) = 0 THEN NULL ELSE sum((tp / pos) * (tps / (tps + fps))) END AS ap
  FROM PTS GROUP BY model_name)
SELECT model_name, rows, positives, tn, fp, fn, tp, (tn + tp) / rows AS accuracy, {_F1} AS f1,
       auc, ap, best_threshold, best_f1
FROM CM JOIN AUC USING (model_name) JOIN BEST USING (model_name)
"""

ALERT_METRICS_BY_HOSPITAL_SQL = SCORED_HOURS_CTE + f"""
, CM AS (SELECT hospital_id, model_name, {_COUNTS} FROM S GROUP BY hospital_id, model_name),
PT AS (SELECT hospital_id, model_name, score, count(*) FILTER (WHERE label = 1) AS tp,
              count(*) FILTER (WHERE label = 0) AS fp FROM S GROUP BY hospital_id, model_name, score),
PTS AS (SELECT *, sum(tp) OVER (PARTITION BY hospital_id, model_name ORDER BY score DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tps FROM PT),
AUC AS (
  SELECT hospital_id, model_name,
    CASE WHEN sum(tp) = 0 OR sum(fp) = 0 THEN NULL
         ELSE sum(fp::HUGEINT * (2 * (tps - tp) + tp)::HUGEINT)::DOUBLE / (2.0 * sum(fp)::DOUBLE * sum(tp)::DOUBLE)
    END AS auc
  FROM PTS GROUP BY hospital_id, model_name)
SELECT hospital_id, model_name, hospital_code, rows, positives, {_F1} AS f1, auc
FROM CM JOIN AUC USING (hospital_id, model_name) LEFT JOIN hospitals USING (hospital_id)
"""

RESOLVE_RUN_CONFIGS_SQL = """
WITH N AS (
  SELECT config_id, experiment_name AS experiment, run_name,
         lower(trim(training_algorithm)) AS algorithm, lower(trim(imputation_strategy)) AS strategy
  FROM run_configs),
R AS (
  SELECT *, CASE WHEN algorithm IS NULL OR algorithm NOT IN ('gbdt', 'lgbm') THEN 'unsupported algorithm'
                 WHEN strategy IS NULL OR strategy NOT IN ('mean', 'custom-mean', 'knn', 'miceforest')
                   THEN 'unsupported strategy' END AS reason
  FROM N)
SELECT config_id, experiment, run_name, algorithm, strategy,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason
FROM R
"""

_PROFILE_COLS = list(MEASUREMENTS) + ["Age", "Gender"]

MISSINGNESS_PROFILE_SQL = CLEAN_HOURS_CTE + f"""
, L AS (
  SELECT hospital_id, Paciente, column_name, observed FROM (
    SELECT hospital_id, Paciente, {", ".join(f"({c} IS NOT NULL)::INT AS {c}" for c in _PROFILE_COLS)} FROM H)
  UNPIVOT (observed FOR column_name IN ({", ".join(_PROFILE_COLS)}))),
PP AS (SELECT hospital_id, column_name, Paciente, count(*) AS rows, sum(observed) AS observed
       FROM L GROUP BY ALL)
SELECT hospital_id, column_name, sum(rows)::BIGINT AS rows, sum(observed)::BIGINT AS observed,
       1 - sum(observed) / sum(rows) AS missing_share,
       count(*) FILTER (WHERE observed = 0)::BIGINT AS empty_patients
FROM PP GROUP BY hospital_id, column_name
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH messages AS (
  SELECT record_id, any_value(hospital_id) AS hospital_id, any_value(CAST(charted_at AS DATE)) AS charted_date,
         any_value(Paciente) AS Paciente, any_value(ICULOS) AS ICULOS, min(received_at) AS received, count(*) AS copies,
         bool_or(received_at > charted_at + INTERVAL 2 HOUR) AS is_late
  FROM icu_hours GROUP BY record_id),
firsts AS (SELECT arg_min(record_id, (received, record_id)) AS record_id FROM messages GROUP BY Paciente, ICULOS)
SELECT hospital_id, charted_date, sum(copies) AS rows, count(*) AS messages, sum(copies) - count(*) AS redelivered,
       count_if(record_id NOT IN (SELECT record_id FROM firsts)) AS corrections, count_if(is_late) AS late
FROM messages GROUP BY hospital_id, charted_date
"""

LATEST_PATIENT_STATUS_SQL = SCORED_HOURS_CTE + """
, SC AS (
  SELECT Paciente, ICULOS, charted_at,
    (CASE WHEN Temp > 38 OR Temp < 36 THEN 1 ELSE 0 END) + (CASE WHEN HR > 90 THEN 1 ELSE 0 END)
      + (CASE WHEN Resp > 20 THEN 1 ELSE 0 END) + (CASE WHEN WBC > 12000 OR WBC < 4000 THEN 1 ELSE 0 END)
      AS sirs_score,
    (CASE WHEN Resp >= 22 THEN 1 ELSE 0 END) + (CASE WHEN SBP <= 100 THEN 1 ELSE 0 END) AS qsofa_score_partial
  FROM H),
LAST AS (
  SELECT Paciente, max(ICULOS) AS last_iculos, arg_max(charted_at, ICULOS) AS charted_at,
         arg_max(sirs_score, ICULOS) AS sirs_score, arg_max(qsofa_score_partial, ICULOS) AS qsofa_score_partial,
         max(sirs_score) AS max_sirs, max(qsofa_score_partial) AS max_qsofa
  FROM SC GROUP BY Paciente),
PM AS (SELECT Paciente, model_name, arg_max(score, ICULOS) AS score FROM S GROUP BY ALL),
MP AS (SELECT Paciente, map_from_entries(list((model_name, score))) AS latest_scores FROM PM GROUP BY Paciente)
SELECT LAST.*, coalesce(MP.latest_scores, MAP {}::MAP(VARCHAR, DOUBLE)) AS latest_scores
FROM LAST LEFT JOIN MP USING (Paciente)
"""

ORACLES: dict[str, str] = {
    "sentinel_to_null": SENTINEL_TO_NULL_SQL,
    "sirs_score": SIRS_SQL,
    "qsofa_partial": QSOFA_SQL,
    "drop_missing": DROP_MISSING_LACTATE_SQL,
    "interpolate_linear": INTERPOLATE_LINEAR_SQL,
    "forward_fill": FORWARD_FILL_SQL,
    "bounded_fill": BOUNDED_FILL_SQL,
    "global_mean_fill": GLOBAL_MEAN_FILL_SQL,
    "impute_mean": IMPUTE_MEAN_SQL,
    "neighbor_mean_fill": NEIGHBOR_MEAN_FILL_SQL,
    "day_mean_fill": DAY_MEAN_FILL_SQL,
    "impute_custom_mean": IMPUTE_CUSTOM_MEAN_SQL,
    "empty_columns_by_entity": EMPTY_COLUMNS_SQL,
    "patient_flags": PATIENT_FLAGS_SQL,
    "patient_strata": PATIENT_STRATA_SQL,
    "attach_stratum": ATTACH_STRATUM_SQL,
    "stratum_counts": STRATUM_COUNTS_SQL,
    "hospital_stratum_counts": HOSPITAL_STRATUM_COUNTS_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "scored_hours": SCORED_HOURS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "accuracy": ACCURACY_SQL,
    "f1_score": F1_SCORE_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "roc_auc": ROC_AUC_SQL,
    "pr_curve": PR_CURVE_SQL,
    "average_precision": AVERAGE_PRECISION_SQL,
    "best_f1_threshold": BEST_F1_THRESHOLD_SQL,
    "alert_metrics_by_model": ALERT_METRICS_BY_MODEL_SQL,
    "alert_metrics_by_hospital": ALERT_METRICS_BY_HOSPITAL_SQL,
    "resolve_run_configs": RESOLVE_RUN_CONFIGS_SQL,
    "missingness_profile": MISSINGNESS_PROFILE_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "latest_patient_status": LATEST_PATIENT_STATUS_SQL,
    "ingest_observations": CLEAN_HOURS_SQL,
}


def _knn_ctes(columns, k: int, weights: str, name: str) -> str:
    """CTEs ending in ``name``: nearest-row fills as a per-patient self-join ranked by (distance, hour)."""
    cols = list(columns)
    m = " + ".join(f"(count({c}) > 0)::INT" for c in cols)
    s = " + ".join(f"(t.{c} IS NOT NULL AND d.{c} IS NOT NULL)::INT" for c in cols)
    sq = " + ".join(f"coalesce((t.{c} - d.{c}) * (t.{c} - d.{c}), 0)" for c in cols)
    body = f"""
, {name}_U AS (SELECT Paciente, {m} AS m, {", ".join(f"avg({c}) AS mean_{c}" for c in cols)} FROM H GROUP BY Paciente),
{name}_PAIRS AS (
  SELECT t.Paciente, t.ICULOS, d.ICULOS AS d_iculos, {s} AS s, {sq} AS sq,
         {", ".join(f"t.{c} AS t_{c}, d.{c} AS d_{c}" for c in cols)}
  FROM H t JOIN H d ON t.Paciente = d.Paciente AND t.ICULOS <> d.ICULOS),
{name}_DIST AS (SELECT P.*, sqrt(m / s * sq) AS dist FROM {name}_PAIRS P JOIN {name}_U USING (Paciente) WHERE s > 0)
"""
    parts = []
    for c in cols:
        ranked = (f"SELECT *, row_number() OVER (PARTITION BY Paciente, ICULOS ORDER BY dist, d_iculos) AS rn "
                  f"FROM {name}_DIST WHERE t_{c} IS NULL AND d_{c} IS NOT NULL")
        if weights == "distance":
            value = (f"CASE WHEN bool_or(dist = 0) THEN avg(d_{c}) FILTER (WHERE dist = 0) "
                     f"ELSE sum(d_{c} / dist) / sum(1 / dist) END")
        else:
            value = f"avg(d_{c})"
        parts.append(f", {name}_K_{c} AS (SELECT Paciente, ICULOS, {value} AS v FROM ({ranked}) "
                     f"WHERE rn <= {k} GROUP BY ALL)")
    body += "\n".join(parts)
    select = ", ".join(f"coalesce(H.{c}, {name}_K_{c}.v, {name}_U.mean_{c}) AS {c}" for c in cols)
    joins = " ".join(f"LEFT JOIN {name}_K_{c} USING (Paciente, ICULOS)" for c in cols)
    return body + f"\n, {name} AS (SELECT Paciente, ICULOS, {select} FROM H JOIN {name}_U USING (Paciente) {joins})\n"


KNN_FILL_UNIFORM_SQL = CLEAN_HOURS_CTE + _knn_ctes(VITALS, 3, "uniform", "KV") + "SELECT * FROM KV"
KNN_FILL_DISTANCE_SQL = CLEAN_HOURS_CTE + _knn_ctes(LABS, 5, "distance", "KL") + "SELECT * FROM KL"
ORACLES["knn_fill_uniform"] = KNN_FILL_UNIFORM_SQL
ORACLES["knn_fill_distance"] = KNN_FILL_DISTANCE_SQL

_MEAS = ", ".join(MEASUREMENTS)

# The three imputation variants of the clean table, and the table itself, as CTEs.
VARIANTS_CTE = _MEAN_STAGES + f"""
, CUSTOM AS (
  SELECT Paciente, ICULOS, {", ".join(_day_mean(c) for c in LABS)}, {", ".join(_neighbor(c) for c in VITALS)}
  FROM H WINDOW w_asc AS ({_ORDER}))
""" + _knn_ctes(VITALS, 3, "uniform", "KV") + _knn_ctes(LABS, 5, "distance", "KL") + f"""
, KNN AS (SELECT Paciente, ICULOS, {_MEAS} FROM KV JOIN KL USING (Paciente, ICULOS)),
VARIANTS AS (
  SELECT 'mean' AS method, Paciente, ICULOS, {_MEAS} FROM MEAN_IMPUTED
  UNION ALL SELECT 'custom-mean', Paciente, ICULOS, {_MEAS} FROM CUSTOM
  UNION ALL SELECT 'knn', Paciente, ICULOS, {_MEAS} FROM KNN)
"""

IMPUTE_KNN_SQL = VARIANTS_CTE + f"SELECT Paciente, ICULOS, {_MEAS} FROM KNN"

STACK_VARIANTS_HR_SQL = VARIANTS_CTE + "SELECT method, Paciente, ICULOS, HR AS value FROM VARIANTS"

BOXPLOT_STATS_HR_SQL = VARIANTS_CTE + """
, V AS (SELECT method, HR AS v FROM VARIANTS WHERE HR IS NOT NULL),
Q AS (SELECT method, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM V GROUP BY method)
SELECT method, n::BIGINT AS n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM V JOIN Q USING (method) GROUP BY method, n, q1, median, q3
"""

KDE_COMPARISON_HR_SQL = VARIANTS_CTE + """
, V AS (SELECT 'original' AS method, HR AS v FROM H WHERE HR IS NOT NULL
        UNION ALL SELECT method, HR FROM VARIANTS WHERE HR IS NOT NULL),
KP0 AS (SELECT method, count(*) AS n, stddev_samp(v) * pow(count(*)::DOUBLE, -0.2) AS h, min(v) AS lo, max(v) AS hi
       FROM V GROUP BY method),
KP AS (SELECT method, n, h, lo - 3 * h AS x0, (hi + 3 * h) - (lo - 3 * h) AS span FROM KP0 WHERE n >= 2 AND h > 0),
G AS (SELECT method, n, h, i AS point_index, x0 + i * span / 199 AS x FROM KP, range(200) t(i))
SELECT G.method, point_index::INT AS point_index, x,
       sum(exp(-((x - v) / h) * ((x - v) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM G JOIN V USING (method) GROUP BY G.method, point_index, x, n, h
"""


def _corr_pairs(source: str, group: str = "") -> str:
    sel = f"{group}, " if group else ""
    pairs = [(a, b) for i, a in enumerate(MEASUREMENTS) for b in MEASUREMENTS[i:]]
    unions = "\nUNION ALL ".join(
        f"SELECT {sel}'{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n, regr_sxx({b}, {a}) AS sxx, "
        f"regr_syy({b}, {a}) AS syy, regr_sxy({b}, {a}) AS sxy FROM {source}" + (f" GROUP BY {group}" if group else "")
        for a, b in pairs)
    return f"""
, HALF0 AS ({unions}),
HALF AS (SELECT {sel}col_a, col_b, n::BIGINT AS n,
                CASE WHEN n < 2 OR sxx = 0 OR syy = 0 THEN NULL WHEN col_a = col_b THEN 1.0
                     ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS corr FROM HALF0),
CORR AS (SELECT * FROM HALF UNION ALL
         SELECT {sel}col_b AS col_a, col_a AS col_b, n, corr FROM HALF WHERE col_a <> col_b)
"""


CORRELATION_MATRIX_SQL = CLEAN_HOURS_CTE + _corr_pairs("H") + "SELECT * FROM CORR"

CORRELATION_DIFFERENCE_SQL = VARIANTS_CTE + _corr_pairs("VARIANTS", "method") + """
SELECT o.method, o.col_a, o.col_b, o.corr - b.corr AS diff
FROM CORR o JOIN CORR b ON b.method = 'mean' AND o.col_a = b.col_a AND o.col_b = b.col_b
WHERE o.method <> 'mean'
"""

_SUMMARY_UNION = "\nUNION ALL ".join(
    f"SELECT method, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max, count(*) FILTER (WHERE orig_{c} IS NULL AND {c} IS NOT NULL) AS filled "
    f"FROM ALLV GROUP BY method" for c in MEASUREMENTS)

IMPUTATION_VARIANT_SUMMARY_SQL = VARIANTS_CTE + f"""
, ALLV AS (
  SELECT 'original' AS method, H.Paciente, H.ICULOS, {", ".join(f"H.{c}" for c in MEASUREMENTS)},
         {", ".join(f"H.{c} AS orig_{c}" for c in MEASUREMENTS)} FROM H
  UNION ALL
  SELECT V.method, V.Paciente, V.ICULOS, {", ".join(f"V.{c}" for c in MEASUREMENTS)},
         {", ".join(f"H.{c}" for c in MEASUREMENTS)} FROM VARIANTS V JOIN H USING (Paciente, ICULOS)),
S AS ({_SUMMARY_UNION})
SELECT method, column_name, n::BIGINT AS n, mean, stddev, min, max, filled::BIGINT AS filled FROM S
"""

ORACLES.update({
    "impute_knn": IMPUTE_KNN_SQL,
    "stack_variants": STACK_VARIANTS_HR_SQL,
    "boxplot_stats": BOXPLOT_STATS_HR_SQL,
    "kde_comparison": KDE_COMPARISON_HR_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "correlation_difference": CORRELATION_DIFFERENCE_SQL,
    "imputation_variant_summary": IMPUTATION_VARIANT_SUMMARY_SQL,
})

# Stored and read-back datasets equal what was written.
ORACLES.update({
    "snapshot_overwrite": CLEAN_HOURS_SQL,
    "snapshot_append": CLEAN_HOURS_SQL,
    "merge_corrections": CLEAN_HOURS_SQL,
    "impute_or_reuse_snapshot": IMPUTE_MEAN_SQL,
})

STREAM_CLINICAL_SCORES_SQL = CLEAN_HOURS_CTE + """
, s AS (
  SELECT Paciente, ICULOS,
    CASE WHEN Temp > 38 OR Temp < 36 THEN 1 ELSE 0 END AS sirs_temp,
    CASE WHEN HR > 90 THEN 1 ELSE 0 END AS sirs_hr,
    CASE WHEN Resp > 20 THEN 1 ELSE 0 END AS sirs_rr,
    CASE WHEN WBC > 12000 OR WBC < 4000 THEN 1 ELSE 0 END AS sirs_wbc,
    CASE WHEN Resp >= 22 THEN 1 ELSE 0 END AS qsofa_rr,
    CASE WHEN SBP <= 100 THEN 1 ELSE 0 END AS qsofa_pas
  FROM H)
SELECT Paciente, ICULOS, sirs_temp, sirs_hr, sirs_rr, sirs_wbc, sirs_temp + sirs_hr + sirs_rr + sirs_wbc AS sirs_score,
       qsofa_rr, qsofa_pas, qsofa_rr + qsofa_pas AS qsofa_score_partial
FROM s
"""

STREAM_PATIENT_STRATA_SQL = "WITH SC AS (" + STREAM_CLINICAL_SCORES_SQL + """),
F AS (
  SELECT SC.Paciente,
    max(CASE WHEN H2.SepsisLabel >= 1 THEN 1 ELSE 0 END)::INT AS label_flag,
    max(CASE WHEN qsofa_score_partial >= 2 THEN 1 ELSE 0 END)::INT AS qsofa_flag,
    max(CASE WHEN sirs_score >= 2 THEN 1 ELSE 0 END)::INT AS sirs_flag
  FROM SC JOIN (""" + CLEAN_HOURS_SQL + """) H2 USING (Paciente, ICULOS) GROUP BY SC.Paciente)
SELECT Paciente, label_flag, qsofa_flag, sirs_flag,
       label_flag::VARCHAR || qsofa_flag::VARCHAR || sirs_flag::VARCHAR AS Grupo FROM F
"""

STREAM_SITE_HOURLY_CENSUS_SQL = CLEAN_HOURS_CTE + """
SELECT hospital_id, date_trunc('hour', charted_at) AS hour_start, count(*) AS rows,
       count(DISTINCT Paciente) AS patients,
       count(DISTINCT Paciente) FILTER (WHERE SepsisLabel = 1) AS septic_patients
FROM H GROUP BY ALL
"""

FEATURE_MATRIX_SQL = CLEAN_HOURS_CTE + f"""
SELECT Paciente, ICULOS,
  [{", ".join(f"{c}::DOUBLE" for c in MEASUREMENTS)}, Age, ICULOS::DOUBLE, Gender::DOUBLE,
   ((CASE WHEN Resp >= 22 THEN 1 ELSE 0 END) + (CASE WHEN SBP <= 100 THEN 1 ELSE 0 END))::DOUBLE,
   ((CASE WHEN Temp > 38 OR Temp < 36 THEN 1 ELSE 0 END) + (CASE WHEN HR > 90 THEN 1 ELSE 0 END)
    + (CASE WHEN Resp > 20 THEN 1 ELSE 0 END) + (CASE WHEN WBC > 12000 OR WBC < 4000 THEN 1 ELSE 0 END))::DOUBLE
  ] AS features,
  SepsisLabel AS label
FROM H
"""

ORACLES.update({
    "feature_matrix": FEATURE_MATRIX_SQL,
    "stream_ingest_observations": CLEAN_HOURS_SQL,
    "stream_clinical_scores": STREAM_CLINICAL_SCORES_SQL,
    "stream_patient_strata": STREAM_PATIENT_STRATA_SQL,
    "stream_lab_carry_forward": FORWARD_FILL_SQL,
    "stream_scored_hours": SCORED_HOURS_SQL,
    "stream_site_hourly_census": STREAM_SITE_HOURLY_CENSUS_SQL,
})

WBC_UNIT_NORMALISED_SCORES_SQL = CLEAN_HOURS_CTE + """
, u AS (
  SELECT H.* REPLACE (CASE WHEN wbc_unit = '10^3/uL' THEN WBC * 1000 ELSE WBC END AS WBC)
  FROM H LEFT JOIN hospitals USING (hospital_id)),
s AS (
  SELECT Paciente, ICULOS, hospital_id, WBC,
    CASE WHEN Temp > 38 OR Temp < 36 THEN 1 ELSE 0 END AS sirs_temp,
    CASE WHEN HR > 90 THEN 1 ELSE 0 END AS sirs_hr,
    CASE WHEN Resp > 20 THEN 1 ELSE 0 END AS sirs_rr,
    CASE WHEN WBC > 12000 OR WBC < 4000 THEN 1 ELSE 0 END AS sirs_wbc
  FROM u)
SELECT *, sirs_temp + sirs_hr + sirs_rr + sirs_wbc AS sirs_score FROM s
"""

PATIENT_STRATA_BY_REGION_SQL = _FLAGS_STAGES + """
, seen AS (SELECT DISTINCT region, Paciente FROM H LEFT JOIN hospitals USING (hospital_id))
SELECT region, Grupo, count(*) AS patients, count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM seen JOIN STRATA USING (Paciente) GROUP BY region, Grupo
"""

LOAD_RECONCILIATION_SQL = CLEAN_HOURS_CTE + """
, messages AS (
  SELECT source_file, record_id, count(*) AS copies, max(received_at) AS last_one,
         bool_and(record_id IN (SELECT record_id FROM valid)) AS is_valid,
         bool_and(record_id IN (SELECT record_id FROM H)) AS is_kept
  FROM icu_hours GROUP BY ALL)
SELECT source_file, sum(copies) AS delivered, sum(copies - 1) AS redelivered, count_if(NOT is_valid) AS rejected,
       count_if(is_valid AND NOT is_kept) AS superseded, count_if(is_kept) AS kept, max(last_one) AS last_received
FROM messages GROUP BY source_file
"""

ALERT_LEAD_TIME_REPORT_SQL = SCORED_HOURS_CTE + """
, onset AS (SELECT Paciente, min(ICULOS) + 6 AS onset FROM H WHERE SepsisLabel = 1 GROUP BY Paciente),
hits AS (SELECT model_name, Paciente, min(ICULOS) AS hit FROM S WHERE prediction = 1 AND label = 1 GROUP BY ALL),
p AS (SELECT model_name, Paciente, max(prediction) AS alerted, count_if(prediction = 1 AND label = 0) AS wrong
      FROM S GROUP BY ALL)
SELECT model_name, count(*) AS patients, count(onset) AS septic_patients, count(hit) AS detected,
       count_if(onset - hit > 0) AS detected_early, median(onset - hit) AS median_lead_hours,
       count_if(onset IS NULL AND alerted = 1) AS false_alarm_patients, sum(wrong) AS false_alerts
FROM p LEFT JOIN onset USING (Paciente) LEFT JOIN hits USING (model_name, Paciente) GROUP BY model_name
"""

STAY_GAP_REPORT_SQL = CLEAN_HOURS_CTE + """
, steps AS (SELECT hospital_id, Paciente, lead(ICULOS, 1, ICULOS + 1) OVER (PARTITION BY Paciente ORDER BY ICULOS) - ICULOS - 1 AS gap FROM H)
SELECT hospital_id, count(DISTINCT Paciente) AS patients, count(*) AS rows, sum(gap) AS missing_hours, count_if(gap > 0) AS gaps,
       count(DISTINCT CASE WHEN gap > 0 THEN Paciente END) AS patients_with_gaps, max(gap) AS longest_gap,
       sum(gap) / (count(*) + sum(gap)) AS missing_share
FROM steps GROUP BY hospital_id
"""

_DRIFT_COLUMNS = [*MEASUREMENTS, "Age"]

MONTHLY_FEATURE_DRIFT_SQL = CLEAN_HOURS_CTE + f"""
, D AS (SELECT date_trunc('month', charted_at)::DATE AS month, {", ".join(_DRIFT_COLUMNS)} FROM H),
L AS (SELECT * FROM D UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_DRIFT_COLUMNS)}))),
months AS (SELECT column_name, month, count(*) AS rows, count(value) AS observed, avg(value) AS mean FROM L GROUP BY ALL),
grid AS (SELECT * FROM (SELECT DISTINCT column_name, value FROM L WHERE value IS NOT NULL) JOIN months USING (column_name)),
n AS (SELECT column_name, month, value, count(*) AS n FROM L WHERE value IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT column_name, month, value, sum(coalesce(n, 0)) OVER (PARTITION BY column_name, month ORDER BY value) / nullif(observed, 0) AS share
  FROM grid LEFT JOIN n USING (column_name, month, value)),
distances AS (
  SELECT s.column_name, s.month, max(abs(s.share - b.share)) AS ks
  FROM shares s JOIN shares b ON b.column_name = s.column_name AND b.value = s.value AND b.month = (SELECT min(month) FROM D)
  GROUP BY ALL)
SELECT column_name, month, rows, observed, 1 - observed / rows AS missing_share, mean, ks
FROM months LEFT JOIN distances USING (column_name, month)
"""

# Alerts one after the other: the next one is the first hour over the limit after 8 hours of silence.
ALERT_THRESHOLD_SWEEP_SQL = SCORED_HOURS_CTE.replace("WITH", "WITH RECURSIVE", 1) + """
, over_limit AS (SELECT S.*, l.limit_pct FROM S, (SELECT unnest(range(5, 100, 5))::INT AS limit_pct) l WHERE score >= limit_pct / 100),
raised AS (
  SELECT model_name, limit_pct, Paciente, min(ICULOS) AS ICULOS FROM over_limit GROUP BY ALL
  UNION ALL
  SELECT r.model_name, r.limit_pct, r.Paciente, min(o.ICULOS) FROM raised r JOIN over_limit o USING (model_name, limit_pct, Paciente)
  WHERE o.ICULOS >= r.ICULOS + 8 GROUP BY ALL),
septic AS (SELECT DISTINCT Paciente FROM H WHERE SepsisLabel = 1),
models AS (SELECT model_name, count(*) AS rows, count(DISTINCT septic.Paciente) AS septic_patients
           FROM S LEFT JOIN septic USING (Paciente) GROUP BY model_name)
SELECT model_name, limit_pct, count(label) AS alerts, any_value(septic_patients) AS septic_patients,
       count(DISTINCT CASE WHEN label = 1 THEN Paciente END) AS detected, count(*) FILTER (label = 0) AS false_alerts,
       24 * count(*) FILTER (label = 0) / any_value(rows) AS false_alerts_per_day
FROM models CROSS JOIN (SELECT unnest(range(5, 100, 5))::INT AS limit_pct)
LEFT JOIN (SELECT raised.*, label FROM raised JOIN S USING (model_name, Paciente, ICULOS)) USING (model_name, limit_pct)
GROUP BY model_name, limit_pct
"""

# The risk at a score is the largest, over all starts up to it, of the smallest mean label from there to any end after it.
CALIBRATE_ALERT_SCORES_SQL = SCORED_HOURS_CTE + """
, points AS (SELECT model_name, score, count(*) AS hours, count_if(label = 1) AS positives FROM S GROUP BY ALL),
spans AS (
  SELECT a.model_name, a.score AS first_score, b.score,
         sum(b.positives) OVER w / sum(b.hours) OVER w AS share
  FROM points a JOIN points b ON b.model_name = a.model_name AND b.score >= a.score
  WINDOW w AS (PARTITION BY a.model_name, a.score ORDER BY b.score)),
lowest AS (SELECT *, min(share) OVER (PARTITION BY model_name, first_score ORDER BY score DESC) AS low FROM spans)
SELECT model_name, score, any_value(hours) AS hours, any_value(positives) AS positives, max(low) AS risk
FROM points JOIN lowest USING (model_name, score) GROUP BY model_name, score
"""

PRE_ONSET_TRAJECTORIES_SQL = CLEAN_HOURS_CTE + f"""
, people AS (
  SELECT * FROM (
    SELECT Paciente, arg_min(Age, ICULOS) FILTER (Age IS NOT NULL) AS Age, arg_min(Gender, ICULOS) FILTER (Gender IS NOT NULL) AS Gender,
           min(ICULOS) FILTER (SepsisLabel = 1) AS onset
    FROM H GROUP BY Paciente) WHERE Age IS NOT NULL AND Gender IS NOT NULL),
controls AS (
  SELECT o.Paciente, c.onset, row_number() OVER (PARTITION BY c.Paciente ORDER BY abs(o.Age - c.Age), o.Paciente) AS place
  FROM people c JOIN people o ON o.Gender = c.Gender AND o.onset IS NULL
  JOIN H ON H.Paciente = o.Paciente AND H.ICULOS = c.onset),
chosen AS (SELECT Paciente, onset, 1 AS septic FROM people WHERE onset IS NOT NULL
           UNION ALL SELECT Paciente, onset, 0 FROM controls WHERE place <= 4),
near AS (
  SELECT septic, (ICULOS - onset)::INT AS hour_offset,
         H.* REPLACE (CASE WHEN wbc_unit = '10^3/uL' THEN WBC * 1000 ELSE WBC END AS WBC)
  FROM chosen JOIN H USING (Paciente) LEFT JOIN hospitals USING (hospital_id) WHERE ICULOS - onset BETWEEN -24 AND 6),
L AS (SELECT * FROM (SELECT septic, hour_offset, {", ".join(MEASUREMENTS)} FROM near)
      UNPIVOT (value FOR column_name IN ({", ".join(MEASUREMENTS)})))
SELECT column_name, hour_offset, count(value) FILTER (septic = 1) AS case_values, avg(value) FILTER (septic = 1) AS case_mean,
       count(value) FILTER (septic = 0) AS control_values, avg(value) FILTER (septic = 0) AS control_mean
FROM (SELECT unnest({list(MEASUREMENTS)}) AS column_name) CROSS JOIN (SELECT unnest(range(-24, 7))::INT AS hour_offset)
LEFT JOIN L USING (column_name, hour_offset) GROUP BY ALL
"""

REPORTS: dict[str, str] = {
    "alert_threshold_sweep": ALERT_THRESHOLD_SWEEP_SQL,
    "calibrate_alert_scores": CALIBRATE_ALERT_SCORES_SQL,
    "pre_onset_trajectories": PRE_ONSET_TRAJECTORIES_SQL,
    "stay_gap_report": STAY_GAP_REPORT_SQL,
    "monthly_feature_drift": MONTHLY_FEATURE_DRIFT_SQL,
    "wbc_unit_normalised_scores": WBC_UNIT_NORMALISED_SCORES_SQL,
    "patient_strata_by_region": PATIENT_STRATA_BY_REGION_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "alert_lead_time_report": ALERT_LEAD_TIME_REPORT_SQL,
}

_KNOWN_VITALS = [*VITALS, "Age", "Gender"]

# Every hour against all versions that had arrived an hour after it was charted.
POINT_IN_TIME_FEATURES_SQL = CLEAN_HOURS_CTE + f"""
, known AS (
  SELECT h.ICULOS AS hour, h.SepsisLabel AS label, v.*,
         row_number() OVER (PARTITION BY h.Paciente, h.ICULOS, v.ICULOS ORDER BY v.received_at DESC, v.record_id DESC) AS version
  FROM H h JOIN valid v ON v.Paciente = h.Paciente AND v.ICULOS <= h.ICULOS
                       AND v.received_at <= h.charted_at + INTERVAL 60 MINUTE),
P AS (
  SELECT Paciente, hour AS ICULOS,
         {", ".join(f"arg_max({c}, ICULOS) FILTER ({c} IS NOT NULL AND ICULOS >= hour - 12) AS {c}" for c in LABS)},
         {", ".join(f"arg_max({c}, ICULOS) FILTER ({c} IS NOT NULL) AS {c}" for c in _KNOWN_VITALS)}
  FROM known WHERE version = 1 GROUP BY Paciente, hour)
SELECT H.Paciente, H.ICULOS, {", ".join(f"P.{c}" for c in [*MEASUREMENTS, "Age", "Gender"])},
       coalesce((P.Resp >= 22)::INT, 0) + coalesce((P.SBP <= 100)::INT, 0) AS qsofa_score_partial,
       coalesce((P.Temp > 38 OR P.Temp < 36)::INT, 0) + coalesce((P.HR > 90)::INT, 0) + coalesce((P.Resp > 20)::INT, 0)
         + coalesce((P.WBC > 12000 OR P.WBC < 4000)::INT, 0) AS sirs_score, H.SepsisLabel
FROM H LEFT JOIN P USING (Paciente, ICULOS)
"""

_FITTED = _MEAN_STAGES.replace("FROM icu_hours", "FROM icu_hours WHERE received_at < TIMESTAMP '2024-07-01 00:00:00'")

IMPUTE_FROM_STORED_FIT_SQL = _MEAN_STAGES + f"""
, FIT AS ({_FITTED} SELECT * FROM M)
SELECT F.Paciente, F.ICULOS, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in MEASUREMENTS)} FROM F, FIT
"""

ORACLES.update({"point_in_time_features": POINT_IN_TIME_FEATURES_SQL, "impute_from_stored_fit": IMPUTE_FROM_STORED_FIT_SQL})
