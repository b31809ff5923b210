"""Statistics and approximations computed in a single scan with minimal shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from demandkit.model import LEAF_IDS, PRODUCT_LOCATION
from demandkit.operators import profiles
from demandkit.operators.frames import union_with_source
from demandkit.queries.consistency.days import GRAINS
from demandkit.sources.warehouse import Warehouse

__all__ = [
    "measure_profile",
    "approx_value_quantiles",
    "approx_key_counts",
    "approx_missing_share",
    "approx_orphan_screen",
]

_DAILY_TABLES = ("sell_out", "stock")
_CHECKED_MEASURES = {
    "prices": ("price",),
    "promos": ("promo_price",),
    "sell_out": ("shipments_qty", "invoice_amount"),
    "stock": ("stock_qty",),
}


def measure_profile(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("sell_out", "stock", "prices", "promos", "forecast"),
) -> DataFrame:
    """Profile every measure in the given tables to identify columns that need a range check."""
    dfs = Warehouse(spark, data_dir).tables(*tables)
    return union_with_source(
        {name: profiles.measure_profile(df) for name, df in dfs.items()}
    )


def approx_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    columns: Mapping[str, Sequence[str]] = _CHECKED_MEASURES,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of the checked measures to help choose their thresholds."""
    dfs = Warehouse(spark, data_dir).tables(*columns)
    quantiles = {
        name: profiles.approximate_quantiles(dfs[name], columns[name], percentiles)
        for name in dfs
    }
    return union_with_source(quantiles)


def approx_key_counts(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = _DAILY_TABLES
) -> DataFrame:
    """Estimate the key cardinality of daily tables at each grain to size the consistency checks."""
    grains = {**GRAINS, "product_location_date": (*PRODUCT_LOCATION, "period_dt")}
    dfs = Warehouse(spark, data_dir).tables(*tables)
    return union_with_source(
        {name: profiles.approximate_key_counts(df, grains) for name, df in dfs.items()}
    )


def approx_missing_share(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = _DAILY_TABLES,
    threshold: float = 2,
) -> DataFrame:
    """Estimate the percentage of days missing between daily tables to decide whether to run the full time check."""
    return profiles.approximate_missing_shares(
        Warehouse(spark, data_dir).tables(*tables), PRODUCT_LOCATION, threshold
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales keys with no price. The result is approximate: no false positives, but rare false negatives."""
    sales, prices = Warehouse(spark, data_dir).tables("sell_out", "prices").values()
    return profiles.approximate_orphan_keys(sales, prices, LEAF_IDS)
