"""Consistency checks on date intervals: prices, listings, promotions, opening periods and life cycles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from demandkit.model import (
    HISTORY_END,
    HISTORY_START,
    INTERVAL_COLUMNS,
    LEAF_IDS,
    MARKET_DIMENSIONS,
    OPEN_END_YEAR,
    PRODUCT_LOCATION,
)
from demandkit.operators import sales_checks, time_checks
from demandkit.operators.calendars import (
    Calendar,
    build_coverage_calendar,
    encode_recorded_days,
    encode_interval_days,
)
from demandkit.operators.frames import union_by_name
from demandkit.operators.intervals import (
    clip,
    find_conflicting_overlaps,
    subtract_intervals,
    select_valid_intervals,
)
from demandkit.sources.warehouse import Warehouse

__all__ = [
    "uncovered_periods",
    "assortment_days_without_stock",
    "unpriced_assortment",
    "price_overlaps",
    "promo_window_check",
    "invoice_price_check",
    "activity_outside_opening",
    "blocked_product_sales",
]

_OPEN_END = dt.date(OPEN_END_YEAR, 1, 1)


def _get_active_listings(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    active_listings = listings.filter("lower(trim(status)) = 'active'")
    return select_valid_intervals(
        active_listings, keys, *INTERVAL_COLUMNS["assort_matrix"], _OPEN_END
    ).dropna()


def _get_price_periods(prices: DataFrame, columns: Sequence[str]) -> DataFrame:
    return select_valid_intervals(
        prices, columns, *INTERVAL_COLUMNS["prices"], _OPEN_END
    ).dropna()


def uncovered_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales and stock dates that lack price coverage or listing coverage."""
    keys_by_table = {"sell_out": LEAF_IDS, "stock": PRODUCT_LOCATION}
    tables = Warehouse(spark, data_dir).tables(*keys_by_table, *INTERVAL_COLUMNS)
    return union_by_name(
        time_checks.missing_periods(
            build_coverage_calendar(tables, [name], keys),
            product([name], INTERVAL_COLUMNS),
        )
        for name, keys in keys_by_table.items()
    )


def assortment_days_without_stock(
    spark: SparkSession,
    data_dir: str,
    first: str = HISTORY_START,
    last: str = HISTORY_END,
) -> DataFrame:
    """Count the listed days with no stock record per product and location, within a date range."""
    listings, stock = (
        Warehouse(spark, data_dir).tables("assort_matrix", "stock").values()
    )
    date_range = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    active_listings = clip(
        _get_active_listings(listings, PRODUCT_LOCATION), *date_range
    )
    encoded_days = {
        "listed": encode_interval_days(active_listings, PRODUCT_LOCATION),
        "stock": encode_recorded_days(stock, PRODUCT_LOCATION),
    }
    coverage = time_checks.compute_coverage_by_key(
        Calendar.of(encoded_days, PRODUCT_LOCATION), "listed", "stock"
    )
    return coverage.withColumnRenamed("days", "listed_days")


def unpriced_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past or future intervals in which a product is listed but has no price."""
    listings, prices = (
        Warehouse(spark, data_dir).tables("assort_matrix", "prices").values()
    )
    return subtract_intervals(
        _get_active_listings(listings, LEAF_IDS),
        _get_price_periods(prices, LEAF_IDS),
        LEAF_IDS,
    )


def price_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping intervals with conflicting prices for the same key and price type."""
    keys = [*LEAF_IDS, "price_type"]
    return find_conflicting_overlaps(
        _get_price_periods(Warehouse(spark, data_dir)["prices"], [*keys, "price"]),
        keys,
        "price",
    )


def promo_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose promotion does not exist for their key or was not active on the sale date."""
    return sales_checks.find_promotion_mismatches(
        *Warehouse(spark, data_dir).tables("sell_out", "promos").values()
    )


def invoice_price_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Find invoices that deviate by more than ``tolerance`` from the price in effect on the sale date."""
    sales, prices = Warehouse(spark, data_dir).tables("sell_out", "prices").values()
    return sales_checks.find_mispriced_invoices(sales, prices, tolerance)


def activity_outside_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations, customers and channels with sales before their opening date or after their closing date."""
    source = Warehouse(spark, data_dir)
    return sales_checks.activity_outside_opening(
        source["sell_out"], source.hierarchies(MARKET_DIMENSIONS)
    )


def blocked_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales made while a product was blocked or end-of-life, with the status scoped to any hierarchy level."""
    source = Warehouse(spark, data_dir)
    sales, product_life = source.tables("sell_out", "product_life").values()
    return sales_checks.sales_during_stops(
        sales, product_life, source.hierarchies(MARKET_DIMENSIONS)
    )
