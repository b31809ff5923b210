"""Split forecasts as they stream in from upstream models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.periods import MONDAY_WEEKS, period_start
from demandkit.model import FORECAST_MEASURES, PRODUCT
from demandkit.operators.splitting import START, disaccumulate
from demandkit.streaming.sinks import Destination, LiveTable, append_rows, upsert_rows


def split_forecast_stream(
    forecast_df: DataFrame, destination: Destination, level: str = MONDAY_WEEKS
) -> LiveTable:
    """Split incoming forecast rows by period and append them to ``split_forecast``. The query is stateless."""
    return append_rows(disaccumulate(forecast_df, level), destination, "split_forecast")


def maintain_weekly_totals(
    forecast_df: DataFrame,
    destination: Destination,
    group_column: str = PRODUCT.forecast_column,
) -> LiveTable:
    """Maintain ``weekly_forecast_totals``: split row counts and volumes per ``group_column`` and Monday-based week."""
    grouped = disaccumulate(forecast_df, MONDAY_WEEKS).groupBy(
        group_column, period_start(START, MONDAY_WEEKS).alias("week_start")
    )
    totals_df = grouped.agg(
        F.count("*").alias("piece_rows"),
        *[F.sum(name).alias(name) for name in FORECAST_MEASURES],
    )
    return upsert_rows(
        totals_df, [group_column, "week_start"], destination, "weekly_forecast_totals"
    )
