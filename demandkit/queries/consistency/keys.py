"""Referential integrity and key uniqueness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.model import (
    CUSTOMER,
    DIMENSIONS,
    LEAF_IDS,
    LOCATION,
    MARKET_DIMENSIONS,
    PRODUCT,
    PRODUCT_LOCATION,
)
from demandkit.operators import keys
from demandkit.operators.checks import build_key_checks, build_leaf_key_checks
from demandkit.operators.findings import evaluate_checks
from demandkit.operators.frames import reorder_columns, union_with_source
from demandkit.operators.hierarchies import find_parent_conflicts
from demandkit.operators.keys import ForeignKey
from demandkit.sources.warehouse import Warehouse

__all__ = [
    "orphan_keys",
    "cross_consistency",
    "dimension_consistency",
    "orphan_references",
    "orphan_volume",
    "distinct_keys",
    "duplicate_keys",
    "hierarchy_conflicts",
]

FACT_TABLES = ("sell_out", "stock", "prices", "promos", "assort_matrix")
_DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)


def orphan_keys(
    spark: SparkSession, data_dir: str, table: str = "sell_out", other: str = "prices"
) -> DataFrame:
    """Find keys in ``table`` that are missing from ``other``, matching on their shared ID columns."""
    tables = Warehouse(spark, data_dir).tables(table, other)
    return keys.orphan_keys(tables[table], tables[other])


def cross_consistency(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = FACT_TABLES
) -> DataFrame:
    """Find orphan keys for every ordered pair of tables. Pairs with no shared ID column are logged and skipped."""
    findings = evaluate_checks(
        spark, Warehouse(spark, data_dir), build_key_checks(tables)
    ).findings()
    return reorder_columns(
        findings.drop("input_column", "input_value"), ["input_table", *LEAF_IDS]
    )


def dimension_consistency(
    spark: SparkSession,
    data_dir: str,
    facts: Sequence[str] = ("sell_out", "stock", "prices"),
) -> DataFrame:
    """Find fact table IDs missing from their dimension, and dimension members that a fact table never references."""
    tables = Warehouse(spark, data_dir).tables(*facts, *_DIMENSION_TABLES)
    table_pairs = [
        pair
        for fact in facts
        for dim in _DIMENSION_TABLES
        for pair in ((fact, dim), (dim, fact))
    ]
    findings = evaluate_checks(
        spark, tables, build_leaf_key_checks(tables, table_pairs)
    ).findings()
    member_id = F.coalesce(
        *[leaf for leaf in LEAF_IDS if leaf in findings.columns],
        F.lit(None).cast("bigint"),
    )
    return findings.select(
        "input_table", member_id.alias("member_id"), "warning_type", "warning"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations in columns named differently from their target, which name-based checks miss."""
    tables = Warehouse(spark, data_dir).tables(
        "sell_out", "forecast", "product_life", *_DIMENSION_TABLES
    )
    location_columns = (LOCATION.leaf, *LOCATION.level_columns(tables[LOCATION.table]))
    foreign_keys = [
        ForeignKey("sell_out", "location_to_id", LOCATION.table, (LOCATION.leaf,)),
        *[
            ForeignKey("forecast", dim.forecast_column, dim.table, (dim.leaf,))
            for dim in MARKET_DIMENSIONS
        ],
        ForeignKey(
            "product_life", "product_successor_id", PRODUCT.table, (PRODUCT.leaf,)
        ),
        ForeignKey("product_life", LOCATION.node, LOCATION.table, location_columns),
        ForeignKey(PRODUCT.table, "parent_product_id", PRODUCT.table, (PRODUCT.leaf,)),
    ]
    return keys.find_foreign_key_violations(tables, foreign_keys)


def orphan_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales row counts and units for keys missing from a dimension, stock or prices."""
    tables = Warehouse(spark, data_dir).tables(
        "sell_out", *_DIMENSION_TABLES, "stock", "prices"
    )
    return keys.orphan_volume(tables.pop("sell_out"), tables, LEAF_IDS, "shipments_qty")


def distinct_keys(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = FACT_TABLES
) -> DataFrame:
    """List each distinct product-location pair with the tables that contain it."""
    return keys.compute_key_presence(
        Warehouse(spark, data_dir).tables(*tables), PRODUCT_LOCATION
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple rows per day in sales or stock, distinguishing repeated values from conflicting ones."""
    sales, stock = Warehouse(spark, data_dir).tables("sell_out", "stock").values()
    return union_with_source(
        {
            "sell_out": keys.find_duplicate_keys(sales, LEAF_IDS, "shipments_qty"),
            "stock": keys.find_duplicate_keys(stock, PRODUCT_LOCATION, "stock_qty"),
        }
    )


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hierarchy nodes with more than one parent, which would distort any rollup by level."""
    return find_parent_conflicts(
        Warehouse(spark, data_dir).hierarchies([PRODUCT, LOCATION, CUSTOMER])
    )
