"""Forecast evaluation metrics and source tables for diagnostic charts."""
