"""DataFrame -> DataFrame operators: cleaning, imputation, cohorts, splits, metrics."""
