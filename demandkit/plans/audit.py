"""Warehouse audit: required-table, range, key and time coverage checks on facts and dimensions, in one report."""

from __future__ import annotations

from collections.abc import Container
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from demandkit.model import DIMENSIONS, INTERVAL_COLUMNS, PRODUCT_LOCATION
from demandkit.operators.calendars import build_coverage_calendar
from demandkit.operators.checks import RangeCheck, TimeCheck, build_leaf_key_checks
from demandkit.operators.findings import CheckResults, evaluate_checks, standard_report
from demandkit.operators.time_checks import check_missing_share
from demandkit.plans.loading import ensure_tables
from demandkit.plans.quality_run import OUTPUT_TABLE
from demandkit.sources.schemas import REQUIRED_TABLES
from demandkit.sources.warehouse import Warehouse

DAILY_TABLES = ("sell_out", "stock")

# Maps a required table to the source table that satisfies it.
REQUIRED_TABLE_SOURCES = {
    "in_sell_out": "sell_out",
    "in_stock": "stock",
    "in_product_life": "product_life",
    **{f"in_{dimension.name}": dimension.table for dimension in DIMENSIONS},
}

_RANGE_COLUMNS = (
    ("prices", "price"),
    ("promos", "promo_price"),
    ("sell_out", "shipments_qty"),
    ("stock", "stock_qty"),
)
# These fact tables are optional and may be stored with or without the "in_" prefix.
_EXTRA_RANGE_COLUMNS = tuple(
    (prefix + table, column)
    for table, column in (("sales", "sales_qty"), ("sell_in", "shipments_qty"))
    for prefix in ("", "in_")
)
_KEY_TABLES = (
    "sell_out",
    "stock",
    "prices",
    *[dimension.table for dimension in DIMENSIONS],
)


def build_range_checks(
    tables: Container[str], threshold: float = 0
) -> list[RangeCheck]:
    """Build the audit's range checks for the fact tables present in ``tables``."""
    columns = (*_RANGE_COLUMNS, *_EXTRA_RANGE_COLUMNS)
    return [
        RangeCheck(table, column, threshold)
        for table, column in columns
        if table in tables
    ]


def audit_warehouse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    range_threshold: float = 0,
    time_threshold: float = 2,
    time_level: str = "D",
) -> DataFrame:
    """Audit the tables in ``data_dir`` without modifying them, and publish ``data_quality_output`` to ``store_dir``.

    Required tables missing from both directories are created in ``store_dir`` and audited as empty tables. Sales
    (``sell_out``) and stock are compared with each other, with listings and with prices. Dates are reported at
    ``time_level`` granularity.
    """
    source = Warehouse(spark, data_dir)
    store = Warehouse(spark, store_dir)
    supplied = {
        name
        for name in REQUIRED_TABLES
        if REQUIRED_TABLE_SOURCES.get(name, name) in source
    }
    ensure_tables(
        store,
        {
            name: schema
            for name, schema in REQUIRED_TABLES.items()
            if name not in supplied
        },
    )

    fallback_tables = {
        name: store[required]
        for required, name in REQUIRED_TABLE_SOURCES.items()
        if required not in supplied
    }
    extra_names = [table for table, _ in _EXTRA_RANGE_COLUMNS if table in source]
    tables = fallback_tables | source.tables(
        *{*_KEY_TABLES, *INTERVAL_COLUMNS, "promos", *extra_names}
        - set(fallback_tables)
    )
    range_checks = build_range_checks(tables, range_threshold)
    results = evaluate_checks(
        spark,
        tables,
        [*range_checks, *build_leaf_key_checks(tables, permutations(_KEY_TABLES, 2))],
    )

    calendar = build_coverage_calendar(
        tables, DAILY_TABLES, PRODUCT_LOCATION
    ).checkpointed()
    pairs = [
        (table, other)
        for table in DAILY_TABLES
        for other in calendar.tables
        if other != table
    ]
    gaps = check_missing_share(
        calendar, dict(enumerate(TimeCheck(*pair, time_threshold) for pair in pairs))
    )

    hierarchies = {dimension: tables[dimension.table] for dimension in DIMENSIONS}
    report = standard_report(
        CheckResults([*results.parts, gaps], results.skipped), hierarchies, time_level
    )
    return store.target(OUTPUT_TABLE).publish(report)
