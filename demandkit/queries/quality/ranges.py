"""Range checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from demandkit.model import LEAF_IDS, SALES_MEASURES
from demandkit.operators.checks import RangeCheck
from demandkit.operators.findings import TAG_COLUMNS, evaluate_checks
from demandkit.operators.frames import reorder_columns
from demandkit.sources.warehouse import Warehouse

__all__ = ["value_range", "value_range_upper", "value_range_suite", "tag_findings"]

FACT_COLUMNS = (
    ("prices", "price"),
    ("promos", "promo_price"),
    ("sell_out", "shipments_qty"),
    ("sell_out", "invoice_amount"),
    ("stock", "stock_qty"),
    ("stock", "sales_qty"),
)

# Output column order: keys, dates, measures, codes and text.
_SUITE_ORDER = (
    *LEAF_IDS,
    *(
        "location_to_id",
        "promo_id",
        "period_dt",
        "period_start_dt",
        "period_end_dt",
        "price",
        "promo_price",
    ),
    *SALES_MEASURES,
    *(
        "stock_qty",
        "price_type",
        "promo_type",
        "promo_flg",
        "delete_flg",
        "promo_mechanics",
        "modified_dttm",
    ),
)


def _findings(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[RangeCheck],
    strict: bool = True,
) -> DataFrame:
    return evaluate_checks(spark, Warehouse(spark, data_dir), checks, strict).findings()


def value_range(
    spark: SparkSession,
    data_dir: str,
    table: str = "sell_out",
    column: str = "shipments_qty",
    threshold: float = 0,
) -> DataFrame:
    """Return the full rows where ``column`` is below ``threshold``."""
    return _findings(spark, data_dir, [RangeCheck(table, column, threshold)])


def value_range_upper(
    spark: SparkSession,
    data_dir: str,
    table: str = "stock",
    column: str = "stock_qty",
    threshold: float = 100000,
) -> DataFrame:
    """Return the full rows where ``column`` is above ``threshold``, such as placeholder stock values."""
    return _findings(
        spark, data_dir, [RangeCheck(table, column, threshold, upper=True)]
    )


def value_range_suite(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[tuple[str, str]] = FACT_COLUMNS,
    threshold: float = 0,
) -> DataFrame:
    """Check each (table, column) pair against a lower threshold and union the failing rows.

    An entry whose table or column is missing is logged and skipped.
    """
    checks = [RangeCheck(table, column, threshold) for table, column in columns]
    return reorder_columns(
        _findings(spark, data_dir, checks, strict=False), _SUITE_ORDER
    )


def tag_findings(spark: SparkSession, data_dir: str, threshold: float = 0) -> DataFrame:
    """Return a finding with the row key and tag columns for every sales measure below ``threshold``."""
    checks = [RangeCheck("sell_out", measure, threshold) for measure in SALES_MEASURES]
    return _findings(spark, data_dir, checks).select(
        *LEAF_IDS, "period_dt", *TAG_COLUMNS
    )
