"""Structured Streaming jobs for data quality checks and forecast splitting.

Corrections can arrive months late and must still be applied, so jobs minimize their state instead of setting a
watermark. All state is held in built-in aggregates, which partially aggregate hot keys before the shuffle.
"""
