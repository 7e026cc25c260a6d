"""Missing-value normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.schema import MISSING_CODE


def as_missing(col: str | Column, code: float = MISSING_CODE) -> Column:
    """The value, or NULL when it is the feed's missing code or NaN.

    Normalising NaN matters: in Spark ``NaN > 90`` is true, so a NaN left in a
    vital would raise a clinical flag.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when((c == F.lit(code)) | F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))
