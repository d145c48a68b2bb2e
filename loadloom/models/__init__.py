"""Estimators, plus backtests and searches that fit many models in shared passes over the data."""
