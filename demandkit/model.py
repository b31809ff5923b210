"""The data model of a demand-planning warehouse: its four dimensions and standard column names."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Dimension:
    """A hierarchy stored as one row per leaf: ``{name}_id`` below ``{name}_lvl_id1`` (the top) to ``_lvl_idN``."""

    name: str
    table: str
    forecast_column: str

    @property
    def leaf(self) -> str:
        """The leaf key column, shared by the dimension table and fact tables."""
        return f"{self.name}_id"

    @property
    def node(self) -> str:
        """The column that holds a node id at any level, used in reports and lifecycle scopes."""
        return f"{self.name}_lvl_id"

    @property
    def level(self) -> str:
        """The column that holds a level number."""
        return f"{self.name}_lvl"

    @property
    def life_table(self) -> str:
        """The table that holds the lifecycle periods of leaf members."""
        return f"{self.name}_life"

    @property
    def successor(self) -> str:
        """The lifecycle table column that holds the successor's id."""
        return f"{self.name}_successor_id"

    def others(self) -> list[Dimension]:
        """Return the other three dimensions, which scope this dimension's lifecycle periods."""
        return [dimension for dimension in DIMENSIONS if dimension != self]

    def level_columns(self, hierarchy: DataFrame) -> list[str]:
        """Return the ancestor id columns, ordered from the top level down."""
        matches = (
            re.fullmatch(rf"{self.node}(\d+)", column.lower())
            for column in hierarchy.columns
        )
        return [
            match[0]
            for match in sorted(filter(None, matches), key=lambda match: int(match[1]))
        ]

    def leaf_level(self, hierarchy: DataFrame) -> int:
        """Return the level number of the leaves."""
        return len(self.level_columns(hierarchy)) + 1


PRODUCT = Dimension("product", "product_dim", "product_lvl_id6")
LOCATION = Dimension("location", "location_dim", "location_lvl_id8")
CUSTOMER = Dimension("customer", "customer_dim", "customer_lvl_id6")
CHANNEL = Dimension("distr_channel", "channel_dim", "distr_channel_lvl_id6")
DIMENSIONS = (PRODUCT, LOCATION, CUSTOMER, CHANNEL)

# Where and to whom a product is sold. Their members have open and close dates and scope a product's lifecycle.
MARKET_DIMENSIONS = (LOCATION, CUSTOMER, CHANNEL)

# Dimensions that have a lifecycle table, and the lowercase period types that make a member inactive.
LIFECYCLE_DIMENSIONS = (PRODUCT, LOCATION, CUSTOMER)
BLOCKED = "blocked"
END_OF_LIFE = "end-of-life"

LEAF_IDS = tuple(dimension.leaf for dimension in DIMENSIONS)
PRODUCT_LOCATION = (PRODUCT.leaf, LOCATION.leaf)

# Key columns for each grain at which the date coverage of two tables is compared.
GRAINS = {
    "product": (PRODUCT.leaf,),
    "location": (LOCATION.leaf,),
    "product_location": PRODUCT_LOCATION,
}

# Forecasts are keyed by level-6 product group. The other three ids are leaf ids, despite their level suffixes.
FORECAST_IDS = tuple(dimension.forecast_column for dimension in DIMENSIONS)
FORECAST_ATTRIBUTES = ("segment_name", "demand_type", "assortment_type")
FORECAST_MEASURES = ("vf_forecast_value", "ml_forecast_value", "hybrid_forecast_value")

SALES_MEASURES = (
    "order_qty",
    "order_amount",
    "shipments_qty",
    "shipments_amount",
    "invoice_qty",
    "invoice_amount",
    "returns_qty",
    "returns_amount",
    "cost",
)

# Tie-breakers for versions of a sales row with the same load time. The version with the higher values is kept.
SALES_TIE_BREAKERS = ("shipments_qty", "shipments_amount")

# Start and end date columns of the tables that define when a product may be sold.
INTERVAL_COLUMNS = {
    "assort_matrix": ("start_dt", "end_dt"),
    "prices": ("period_start_dt", "period_end_dt"),
}

# Sentinel year that source systems use for open-ended intervals.
OPEN_END_YEAR = 5999

# The date range with complete sales and stock data in the standard warehouse, used as the default in queries.
HISTORY_START = "2023-07-01"
HISTORY_END = "2024-06-30"
