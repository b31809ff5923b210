"""Profiling statistics, estimates and fitted models for choosing checks and thresholds."""
