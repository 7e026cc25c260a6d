"""Rule-based clinical scores (SIRS and the two bedside quick-SOFA criteria).

Every flag is 1 when its condition holds and 0 otherwise, a missing value
included, so a flag is never NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoreLimits:
    """Thresholds of the SIRS and partial qSOFA criteria (WBC in cells/uL)."""

    temp_high: float = 38.0
    temp_low: float = 36.0
    hr_high: float = 90.0
    resp_high: float = 20.0
    wbc_high: float = 12000.0
    wbc_low: float = 4000.0
    qsofa_resp: float = 22.0
    qsofa_sbp: float = 100.0


LIMITS = ScoreLimits()


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def sirs_flags(limits: ScoreLimits = LIMITS) -> dict[str, Column]:
    temp, hr, resp, wbc = F.col("Temp"), F.col("HR"), F.col("Resp"), F.col("WBC")
    return {
        "sirs_temp": _flag(((temp > limits.temp_high) | (temp < limits.temp_low)) & ~F.isnan(temp)),
        "sirs_hr": _flag((hr > limits.hr_high) & ~F.isnan(hr)),
        "sirs_rr": _flag((resp > limits.resp_high) & ~F.isnan(resp)),
        "sirs_wbc": _flag(((wbc > limits.wbc_high) | (wbc < limits.wbc_low)) & ~F.isnan(wbc)),
    }


def qsofa_flags(limits: ScoreLimits = LIMITS) -> dict[str, Column]:
    resp, sbp = F.col("Resp"), F.col("SBP")
    return {
        "qsofa_rr": _flag((resp >= limits.qsofa_resp) & ~F.isnan(resp)),
        "qsofa_pas": _flag((sbp <= limits.qsofa_sbp) & ~F.isnan(sbp)),
    }


def add_sirs(df, limits: ScoreLimits = LIMITS):
    """Add sirs_temp, sirs_hr, sirs_rr, sirs_wbc and their sum sirs_score."""
    flags = sirs_flags(limits)
    total = flags["sirs_temp"] + flags["sirs_hr"] + flags["sirs_rr"] + flags["sirs_wbc"]
    return df.withColumns({**flags, "sirs_score": total})


def add_qsofa(df, limits: ScoreLimits = LIMITS):
    """Add qsofa_rr, qsofa_pas and their sum qsofa_score_partial."""
    flags = qsofa_flags(limits)
    return df.withColumns({**flags, "qsofa_score_partial": flags["qsofa_rr"] + flags["qsofa_pas"]})


def add_scores(df, limits: ScoreLimits = LIMITS):
    return add_qsofa(add_sirs(df, limits), limits)
