"""Queries that evaluate the forecast against actual sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from demandkit.functions.periods import MONDAY_WEEKS
from demandkit.model import HISTORY_END, HISTORY_START, PRODUCT
from demandkit.operators import accuracy
from demandkit.sources.warehouse import Warehouse

__all__ = [
    "forecast_vs_actual",
    "unforecast_demand",
    "forecast_accuracy",
    "forecast_blend_weights",
]


def _load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(
        Warehouse(spark, data_dir)
        .tables("forecast", "sell_out", PRODUCT.table)
        .values()
    )


def _load_forecast_with_actuals(
    spark: SparkSession, data_dir: str, first: str, last: str
) -> DataFrame:
    return accuracy.with_actuals(
        *_load_inputs(spark, data_dir),
        dt.date.fromisoformat(first),
        dt.date.fromisoformat(last),
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast with shipments per product group, location and week (starting Monday)."""
    weekly = accuracy.join_forecast_and_actuals(
        *_load_inputs(spark, data_dir), MONDAY_WEEKS
    )
    return weekly.withColumnRenamed("period_start", "week_start")


def unforecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys with sales on dates not covered by any forecast."""
    return accuracy.unforecast_demand(*_load_inputs(spark, data_dir))


def forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    first: str = HISTORY_START,
    last: str = HISTORY_END,
) -> DataFrame:
    """Compute WAPE per model and segment within a date range, evaluating each forecast row over its own interval."""
    return accuracy.compute_wape_by_model(
        _load_forecast_with_actuals(spark, data_dir, first, last)
    )


def forecast_blend_weights(
    spark: SparkSession,
    data_dir: str,
    first: str = HISTORY_START,
    last: str = HISTORY_END,
    min_rows: int = 30,
) -> DataFrame:
    """Fit the optimal blend of the two upstream models per segment and compare it with the delivered hybrid."""
    return accuracy.fit_blend_weights(
        _load_forecast_with_actuals(spark, data_dir, first, last), min_rows=min_rows
    )
