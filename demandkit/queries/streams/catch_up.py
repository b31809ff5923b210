"""Incremental streaming queries that process all available files, stop, and return their output table.

Rerunning a query with the same ``output_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.execution import new_checkpoint_path
from demandkit.model import LEAF_IDS, SALES_MEASURES
from demandkit.operators.checks import RangeCheck
from demandkit.sources.schemas import DECLARED_TABLES
from demandkit.sources.warehouse import Warehouse
from demandkit.streaming import forecasts, monitors, stock_levels
from demandkit.streaming.sinks import Destination

__all__ = [
    "stream_value_range",
    "stream_weekly_severity",
    "stream_unknown_members",
    "stream_missing_periods",
    "stream_sparse_keys",
    "stream_stock_upsert",
    "stream_disaccumulate",
    "stream_forecast_totals",
]

# Maximum files per micro-batch when processing a backlog. Each batch is committed separately.
_FILES_PER_BATCH = 1000


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Warehouse(spark, data_dir).stream(
        table, DECLARED_TABLES[table], _FILES_PER_BATCH
    )


def _resolve_destination(spark: SparkSession, output_dir: str | None) -> Destination:
    return Destination(output_dir or new_checkpoint_path(spark, "stream"))


def stream_value_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0,
) -> DataFrame:
    """Flag incoming sales measures below ``threshold`` (negative values by default)."""
    checks = [RangeCheck("sell_out", measure, threshold) for measure in SALES_MEASURES]
    passthrough_columns = [*LEAF_IDS, "period_dt", "modified_dttm"]
    return monitors.monitor_ranges(
        _read_stream(spark, data_dir, "sell_out"),
        checks,
        passthrough_columns,
        _resolve_destination(spark, output_dir),
    ).wait()


def stream_weekly_severity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count negative sales and stock quantities per week and assign a severity, including all late-arriving data."""
    checks = [RangeCheck("sell_out", "shipments_qty"), RangeCheck("stock", "stock_qty")]
    streams = {
        check.table: _read_stream(spark, data_dir, check.table) for check in checks
    }
    return monitors.monitor_weekly_severity(
        streams, checks, _resolve_destination(spark, output_dir)
    ).wait()


def stream_unknown_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track IDs in incoming sales that are missing from the dimension tables."""
    sales = _read_stream(spark, data_dir, "sell_out")
    hierarchies = Warehouse(spark, data_dir).hierarchies()
    return monitors.monitor_unknown_members(
        sales, hierarchies, _resolve_destination(spark, output_dir)
    ).wait()


def stream_missing_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each sales day with no stock record, and retract the finding when late stock data arrives."""
    sales = _read_stream(spark, data_dir, "sell_out")
    stock = _read_stream(spark, data_dir, "stock")
    return monitors.monitor_missing_periods(
        sales, stock, _resolve_destination(spark, output_dir)
    ).wait()


def stream_sparse_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track product-location pairs with sales on at most two days."""
    return monitors.monitor_sparse_keys(
        _read_stream(spark, data_dir, "sell_out"),
        _resolve_destination(spark, output_dir),
    ).wait()


def stream_stock_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest stock level for each product and location, applying corrections and deletions."""
    return stock_levels.maintain_stock_levels(
        _read_stream(spark, data_dir, "stock"), _resolve_destination(spark, output_dir)
    ).wait()


def stream_disaccumulate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split incoming forecasts into weeks starting on Monday."""
    return forecasts.split_forecast_stream(
        _read_stream(spark, data_dir, "forecast"),
        _resolve_destination(spark, output_dir),
    ).wait()


def stream_forecast_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update weekly forecast totals per product group."""
    return forecasts.maintain_weekly_totals(
        _read_stream(spark, data_dir, "forecast"),
        _resolve_destination(spark, output_dir),
    ).wait()
