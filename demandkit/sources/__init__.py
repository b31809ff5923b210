"""Warehouse table readers and crash-safe storage for results."""
