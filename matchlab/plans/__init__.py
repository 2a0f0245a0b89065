"""Composite jobs: the feature table, profiling reports, models and metrics."""
