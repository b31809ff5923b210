"""Date coverage checks for sales and stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from demandkit.model import GRAINS, PRODUCT_LOCATION
from demandkit.operators import time_checks
from demandkit.operators.calendars import Calendar, encode_recorded_days
from demandkit.operators.checks import TimeCheck
from demandkit.operators.findings import evaluate_checks
from demandkit.operators.frames import reorder_columns
from demandkit.operators.time_checks import TablePair
from demandkit.sources.warehouse import Warehouse

__all__ = [
    "time_cross_consistency",
    "missing_periods",
    "missing_share_gate",
    "sparse_keys",
    "missing_periods_by_grain",
    "missing_periods_aligned",
    "missing_share_by_key",
    "missing_share_by_week",
    "missing_period_runs",
    "stock_calendar_gaps",
]

BIDIRECTIONAL_PAIRS = (("sell_out", "stock"), ("stock", "sell_out"))


def _load_calendar(
    spark: SparkSession, data_dir: str, pairs: Sequence[TablePair]
) -> Calendar:
    tables = Warehouse(spark, data_dir).tables(
        *[name for pair in pairs for name in pair]
    )
    return Calendar.of_facts(tables, PRODUCT_LOCATION)


def _format_findings(findings: DataFrame) -> DataFrame:
    return reorder_columns(findings.drop("input_column", "check_no"), ["input_table"])


def time_cross_consistency(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[TablePair] = BIDIRECTIONAL_PAIRS,
    threshold: float = 2,
) -> DataFrame:
    """Find sparse keys, and days missing from each pair's second table when their share exceeds the threshold.

    Pairs that share no product or location id, or no date column, are logged and skipped.
    """
    checks = [TimeCheck(table, other, threshold) for table, other in pairs]
    return _format_findings(
        evaluate_checks(spark, Warehouse(spark, data_dir), checks).findings()
    )


def missing_periods(
    spark: SparkSession, data_dir: str, pairs: Sequence[TablePair] = BIDIRECTIONAL_PAIRS
) -> DataFrame:
    """List every product-location day present in one table but missing from the other, with no threshold."""
    return time_checks.missing_periods(_load_calendar(spark, data_dir, pairs), pairs)


def missing_share_gate(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[TablePair] = BIDIRECTIONAL_PAIRS,
    threshold: float = 2,
) -> DataFrame:
    """Report a table pair's missing days only if they exceed ``threshold`` percent of all its days."""
    checks = dict(
        enumerate(TimeCheck(table, other, threshold) for table, other in pairs)
    )
    return _format_findings(
        time_checks.check_missing_share(
            _load_calendar(spark, data_dir, pairs).checkpointed(), checks
        )
    )


def sparse_keys(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("sell_out", "stock"),
    max_periods: int = 2,
) -> DataFrame:
    """Find product-location pairs whose history is too short to forecast from."""
    pairs = [(table, table) for table in tables]
    checks = dict(
        enumerate(TimeCheck(*pair, max_periods, max_periods) for pair in pairs)
    )
    return _format_findings(
        time_checks.check_sparse_keys(_load_calendar(spark, data_dir, pairs), checks)
    )


def missing_periods_by_grain(
    spark: SparkSession, data_dir: str, pairs: Sequence[TablePair] = BIDIRECTIONAL_PAIRS
) -> DataFrame:
    """List missing days at product, location and product-location grain, to distinguish outages from isolated gaps."""
    tables = Warehouse(spark, data_dir).tables(
        *[name for pair in pairs for name in pair]
    )
    days_by_table = {
        name: encode_recorded_days(df, PRODUCT_LOCATION) for name, df in tables.items()
    }
    return time_checks.missing_periods(
        Calendar.of(days_by_table, PRODUCT_LOCATION, GRAINS), pairs
    )


def missing_periods_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices and listings that start on a day with no stock record."""
    date_columns = {
        "prices": "period_start_dt",
        "assort_matrix": "start_dt",
        "stock": "period_dt",
    }
    tables = Warehouse(spark, data_dir).tables(*date_columns)
    days_by_table = {
        name: encode_recorded_days(df, PRODUCT_LOCATION, date_columns[name])
        for name, df in tables.items()
    }
    pairs = [("prices", "stock"), ("assort_matrix", "stock")]
    return time_checks.missing_periods(
        Calendar.of(days_by_table, PRODUCT_LOCATION), pairs
    )


def missing_share_by_key(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[TablePair] = BIDIRECTIONAL_PAIRS,
    threshold: float = 2,
) -> DataFrame:
    """Find product-location pairs whose percentage of missing days exceeds ``threshold``."""
    return time_checks.missing_share_by_key(
        _load_calendar(spark, data_dir, pairs), pairs, threshold
    )


def missing_share_by_week(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[TablePair] = BIDIRECTIONAL_PAIRS,
    threshold: float = 2,
) -> DataFrame:
    """Compute the percentage of missing days per week, to show when two tables diverged."""
    return time_checks.missing_share_by_week(
        _load_calendar(spark, data_dir, pairs), pairs, threshold
    )


def missing_period_runs(
    spark: SparkSession, data_dir: str, pairs: Sequence[TablePair] = BIDIRECTIONAL_PAIRS
) -> DataFrame:
    """Collapse each product-location pair's missing days into contiguous date ranges."""
    return time_checks.find_missing_date_ranges(
        _load_calendar(spark, data_dir, pairs), pairs
    )


def stock_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each product-location pair's stock history."""
    calendar = Calendar.of_facts(
        Warehouse(spark, data_dir).tables("stock"), PRODUCT_LOCATION
    )
    return time_checks.find_history_gaps(calendar, "stock")
