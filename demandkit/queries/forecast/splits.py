"""Temporal disaggregation of the forecast and related validation checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.execution import new_checkpoint_path
from demandkit.functions import periods
from demandkit.functions.periods import MONDAY_WEEKS
from demandkit.model import (
    FORECAST_ATTRIBUTES,
    FORECAST_IDS,
    FORECAST_MEASURES,
    LOCATION,
    PRODUCT_LOCATION,
)
from demandkit.operators import splitting
from demandkit.operators.hierarchies import roll_up
from demandkit.operators.intervals import find_gaps_and_overlaps, select_valid_intervals
from demandkit.operators.life_cycle import LifeCycle
from demandkit.operators.reconciliation import reconcile_volumes
from demandkit.operators.splitting import END, START
from demandkit.plans.forecast_delivery import (
    FORECAST_OUTPUT,
    deliver_checked_forecast,
    deliver_forecast,
)
from demandkit.sources.warehouse import Warehouse

__all__ = [
    "disaccumulate",
    "disaccumulate_daily",
    "disaccumulate_monthly",
    "checked_disaccumulation",
    "order_forecast",
    "allocate_by_days",
    "split_intervals",
    "granularity_check",
    "split_profile",
    "volume_reconciliation",
    "forecast_gaps_and_overlaps",
    "forecast_hierarchy_totals",
    "period_start",
    "period_end",
    "period_bounds",
]

_ALL_LEVELS = ("D", *[f"W.{weekday}" for weekday in range(1, 8)], "M")
_BOUND_LEVELS = {"w": "W", "w2": "W.2", "w7": "W.7", "m": "M"}


def _load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir)["forecast"]


def _load_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir)["stock"].select(
        *PRODUCT_LOCATION, "period_dt", "stock_qty"
    )


def disaccumulate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: str = MONDAY_WEEKS,
    input_table: str = "forecast",
    output_table: str = FORECAST_OUTPUT,
    life_cycles: bool = False,
) -> DataFrame:
    """Split the forecast at the given time level (default: weeks starting Monday), then validate and publish it.

    If ``life_cycles`` is true, apply the product, location and customer life-cycle stages before publishing.
    """
    source = Warehouse(spark, data_dir)
    stages = (
        LifeCycle.from_tables(source, source[input_table])
        if life_cycles
        else LifeCycle()
    )
    target = Warehouse(
        spark, output_dir or new_checkpoint_path(spark, "forecast")
    ).target(output_table)
    return deliver_forecast(source[input_table], level, target, stages).forecast


def disaccumulate_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the forecast day by day, as ``daily_forecast``."""
    return disaccumulate(
        spark, data_dir, output_dir, "D", output_table="daily_forecast"
    )


def disaccumulate_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the forecast by calendar month and publish it as ``monthly_forecast``."""
    return disaccumulate(
        spark, data_dir, output_dir, "M", output_table="monthly_forecast"
    )


def checked_disaccumulation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: str = MONDAY_WEEKS,
) -> DataFrame:
    """Quarantine invalid forecast rows, split and publish the valid ones, and summarize the results per location."""
    source = Warehouse(spark, data_dir)
    destination = Warehouse(spark, output_dir or new_checkpoint_path(spark, "forecast"))
    delivery = deliver_checked_forecast(
        source["forecast"], source.hierarchies(), level, destination
    )
    return delivery.summary(LOCATION.forecast_column)


def order_forecast(
    spark: SparkSession, data_dir: str, level: str = MONDAY_WEEKS
) -> DataFrame:
    """Return the split hybrid forecast with a global row number ordered by business key and date."""
    split_forecast = splitting.disaccumulate(_load_forecast(spark, data_dir), level)
    hybrid_forecast = split_forecast.select(
        *FORECAST_IDS, *FORECAST_ATTRIBUTES, START, END, "hybrid_forecast_value"
    )
    return splitting.with_delivery_order(hybrid_forecast)


def allocate_by_days(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-05-13",
    last: str = "2024-08-11",
) -> DataFrame:
    """Clip the forecast to a planning window, prorating each volume by the number of days inside the window."""
    date_range = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return splitting.allocate_by_days(
        splitting.clip_to_window(_load_forecast(spark, data_dir), *date_range)
    )


def split_intervals(
    spark: SparkSession, data_dir: str, level: str = "W", horizon: str = "2024-12-31"
) -> DataFrame:
    """Split price intervals into calendar periods up to the planning horizon. Prices are copied, not prorated."""
    prices = Warehouse(spark, data_dir)["prices"].drop("modified_dttm", "delete_flg")
    return splitting.split_intervals(
        prices,
        level,
        "period_start_dt",
        "period_end_dt",
        dt.date.fromisoformat(horizon),
    )


def granularity_check(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = _ALL_LEVELS
) -> DataFrame:
    """Report for each time level whether the forecast is already at that grain and how many rows need splitting."""
    return splitting.check_granularity(_load_forecast(spark, data_dir), levels)


def split_profile(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = ("D", "W", "W.2", "M")
) -> DataFrame:
    """Profile the effect of splitting at each time level without performing the split."""
    return splitting.split_profile(_load_forecast(spark, data_dir), levels)


def volume_reconciliation(
    spark: SparkSession, data_dir: str, level: str = MONDAY_WEEKS
) -> DataFrame:
    """Reconcile forecast totals per business key before and after splitting to detect lost volume."""
    forecast = _load_forecast(spark, data_dir)
    return reconcile_volumes(forecast, splitting.disaccumulate(forecast, level))


def forecast_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the forecast intervals of each business key."""
    intervals = select_valid_intervals(
        _load_forecast(spark, data_dir), FORECAST_IDS, START, END, open_end=None
    )
    return find_gaps_and_overlaps(intervals, FORECAST_IDS)


def forecast_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecasts of any time grain by calendar month at every level of the location hierarchy."""
    forecast, locations = (
        Warehouse(spark, data_dir).tables("forecast", LOCATION.table).values()
    )
    location_id = F.col(LOCATION.forecast_column).alias(LOCATION.leaf)
    monthly_totals = (
        splitting.disaccumulate(forecast, "M")
        .groupBy(location_id, periods.period_start(START, "M").alias("month_start"))
        .agg(*[F.sum(measure).alias(measure) for measure in FORECAST_MEASURES])
    )
    return roll_up(
        monthly_totals, LOCATION, locations, ["month_start"], FORECAST_MEASURES
    )


def period_start(
    spark: SparkSession, data_dir: str, level: str = MONDAY_WEEKS
) -> DataFrame:
    """Add the period start date to each stock row."""
    return _load_daily_stock(spark, data_dir).withColumn(
        "period_start", periods.period_start("period_dt", level)
    )


def period_end(
    spark: SparkSession, data_dir: str, level: str = MONDAY_WEEKS
) -> DataFrame:
    """Add the period end date to each stock row."""
    return _load_daily_stock(spark, data_dir).withColumn(
        "period_end", periods.period_end("period_dt", level)
    )


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add month and week boundaries to each stock row, for weeks starting on Sunday, Monday and Saturday."""
    bound_columns = {
        f"{prefix}_{suffix}": bound_fn("period_dt", level)
        for prefix, level in _BOUND_LEVELS.items()
        for suffix, bound_fn in (
            ("start", periods.period_start),
            ("end", periods.period_end),
        )
    }
    return _load_daily_stock(spark, data_dir).withColumns(bound_columns)
