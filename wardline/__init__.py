"""wardline: Spark-native preparation, modelling and evaluation of hourly ICU series.

The library turns a raw hourly bedside feed (one row per patient-hour, with
re-deliveries, corrections and missing-value codes) into clean, imputed,
scored and split model-ready rows, trains class-weighted boosted trees with
patient-grouped cross-validation, and evaluates early-warning scores.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregates; the few kernels that need NumPy
(nearest-neighbour imputation) run per patient inside ``applyInPandas``.
"""

__version__ = "0.1.0"
