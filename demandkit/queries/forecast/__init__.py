"""Queries for forecast splitting, forecast accuracy and product succession."""
