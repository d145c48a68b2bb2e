"""Spark ML stages that fit an encoding on training data and apply it to any data."""
