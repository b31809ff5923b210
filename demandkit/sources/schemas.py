"""Declared schemas of the warehouse tables, as DDL strings."""

from __future__ import annotations

from demandkit.model import (
    CHANNEL,
    CUSTOMER,
    DIMENSIONS,
    LIFECYCLE_DIMENSIONS,
    LOCATION,
    MARKET_DIMENSIONS,
    PRODUCT,
    Dimension,
)

_ID_FIELDS = (
    "product_id bigint, location_id bigint, customer_id bigint, distr_channel_id bigint"
)
_LOAD_METADATA_FIELDS = "modified_dttm timestamp_ntz, delete_flg int"

SALES = "product_id bigint, location_id bigint, period_dt date, sales_qty double"

SELL_IN = f"""
    {_ID_FIELDS}, location_to_id bigint, period_dt date,
    order_qty double, order_amount double, shipments_qty double, shipments_amount double,
    invoice_qty double, invoice_amount double, returns_qty double, returns_amount double
"""

SELL_OUT = (
    f"{SELL_IN}, promo_flg int, promo_id bigint, cost double, {_LOAD_METADATA_FIELDS}"
)

STOCK = f"product_id bigint, location_id bigint, period_dt date, stock_qty double, {_LOAD_METADATA_FIELDS}"

PRICES = f"{_ID_FIELDS}, period_start_dt date, period_end_dt date, price double, price_type int, {_LOAD_METADATA_FIELDS}"

PROMOS = f"""
    promo_id bigint, {_ID_FIELDS}, period_start_dt date, period_end_dt date,
    promo_price double, promo_type int, promo_mechanics string, {_LOAD_METADATA_FIELDS}
"""

ASSORT_MATRIX = f"{_ID_FIELDS}, start_dt date, end_dt date, status string"

FORECAST = """
    product_lvl_id6 bigint, location_lvl_id8 bigint, customer_lvl_id6 bigint, distr_channel_lvl_id6 bigint,
    period_dt date, period_end_dt date, segment_name string, vf_forecast_value double, demand_type int,
    assortment_type string, ml_forecast_value double, hybrid_forecast_value double
"""

# The number of levels above the leaf in a newly created hierarchy.
_HIERARCHY_DEPTHS = {PRODUCT: 7, LOCATION: 5, CUSTOMER: 5, CHANNEL: 1}


def hierarchy_schema(dimension: Dimension) -> str:
    """Return the schema for a dimension's level IDs and leaf ID."""
    level_columns = [
        f"{dimension.node}{level}"
        for level in range(1, _HIERARCHY_DEPTHS[dimension] + 1)
    ]
    return ", ".join(f"{name} bigint" for name in [*level_columns, dimension.leaf])


def attribute_schema(entity: str) -> str:
    """Return the entity-attribute-value schema for a product, location, customer, channel or promotion."""
    return f"{entity}_id bigint, {entity}_attr_name string, {entity}_attr_value string"


def life_cycle_schema(dimension: Dimension) -> str:
    """Return the schema for the lifecycle periods of leaf members, scoped by nodes of the other three dimensions."""
    scope_fields = ", ".join(
        f"{(PRODUCT if other == dimension else other).node} bigint"
        for other in MARKET_DIMENSIONS
    )
    return (
        f"{dimension.leaf} bigint, {scope_fields}, period_start_dt date, period_end_dt date, "
        f"{dimension.successor} bigint, relation_share double, period_type string"
    )


# Schemas of the standard warehouse fact tables, used for typed batch and streaming reads.
DECLARED_TABLES = {
    "sell_out": SELL_OUT,
    "stock": STOCK,
    "prices": PRICES,
    "promos": PROMOS,
    "assort_matrix": ASSORT_MATRIX,
    "forecast": FORECAST,
    **{
        dimension.life_table: life_cycle_schema(dimension)
        for dimension in LIFECYCLE_DIMENSIONS
    },
}

# Standard tables that every job expects to have valid dates. Promotions and hierarchies have known malformed dates.
DATED_TABLES = frozenset(DECLARED_TABLES) - {"promos"} | {"sales", "sell_in"}

# The sixteen tables that every warehouse must have.
REQUIRED_TABLES = {
    **{
        f"in_{dimension.name}_attr": attribute_schema(dimension.name)
        for dimension in DIMENSIONS
    },
    "in_promo_attr": attribute_schema("promo"),
    **{
        f"in_{dimension.name}_life": life_cycle_schema(dimension)
        for dimension in LIFECYCLE_DIMENSIONS
    },
    "in_sales": SALES,
    "in_stock": STOCK,
    "in_sell_in": SELL_IN,
    "in_sell_out": SELL_OUT,
    **{f"in_{dimension.name}": hierarchy_schema(dimension) for dimension in DIMENSIONS},
}
