"""Metrics, checks, verification, profiling and suggestion over DataFrames."""
