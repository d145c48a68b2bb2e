"""Column-level profiling for tables with mixed data types."""
