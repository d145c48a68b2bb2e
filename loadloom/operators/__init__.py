"""General-purpose DataFrame operators for time series, folds, ranking and joins."""
