"""Row-level validation for jobs that split a table into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import stash
from demandkit.functions import day_sets
from demandkit.functions.columns import any_null
from demandkit.model import (
    FORECAST_MEASURES,
    LEAF_IDS,
    PRODUCT,
    PRODUCT_LOCATION,
    Dimension,
)
from demandkit.operators.calendars import BLOCK_COLUMN, Calendar
from demandkit.operators.hierarchies import flag_known_members
from demandkit.operators.joins import null_safe_join, lookup_join
from demandkit.operators.splitting import has_valid_interval

SALES_FLAGS = ("missing_key", "negative_value", "unknown_member", "no_stock")
PUBLISHED = "published"


def flag_invalid_sales(
    sales: DataFrame, stock: DataFrame, hierarchies: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add the four ``SALES_FLAGS`` columns to every sales row. The flags are never null.

    The five lookups run on the sales calendar, which is much smaller than the table. Only invalid keys are joined
    back, so the wide rows are shuffled at most once, and not at all when there are few invalid keys.
    """
    sales_days = Calendar.of_facts({"sales": sales}, LEAF_IDS).frame.toDF(
        *LEAF_IDS, BLOCK_COLUMN, "_sold"
    )
    stock_days = Calendar.of_facts({"stock": stock}, PRODUCT_LOCATION).frame.toDF(
        *PRODUCT_LOCATION, BLOCK_COLUMN, "_stocked"
    )
    sales_keys = null_safe_join(
        sales_days, stock_days, [*PRODUCT_LOCATION, BLOCK_COLUMN], "left"
    )
    for dimension, hierarchy in hierarchies.items():
        sales_keys = flag_known_members(
            sales_keys,
            dimension.leaf,
            hierarchy.select(dimension.leaf),
            f"_known_{dimension.name}",
            sales,
        )
    unknown_sql = " OR ".join(
        f"({dim.leaf} IS NOT NULL AND NOT _known_{dim.name})" for dim in hierarchies
    )
    no_stock_sql = "_sold & ~coalesce(_stocked, 0)"
    flagged_keys = sales_keys.selectExpr(
        *LEAF_IDS,
        BLOCK_COLUMN,
        f"{unknown_sql} AS _unknown",
        f"{no_stock_sql} AS _unstocked",
    )
    invalid_keys = stash(flagged_keys.filter("_unknown OR _unstocked <> 0"))

    measures = [
        name
        for name in map(str.lower, sales.columns)
        if name.endswith(("_qty", "_amount")) or name == "cost"
    ]
    flags = [
        any_null([*LEAF_IDS, "period_dt"]),
        F.least(F.lit(0), *measures) < 0,
        F.col("_unknown"),
        F.col("_unstocked").bitwiseAND(day_sets.single_day_mask("period_dt")) != 0,
    ]
    joined = lookup_join(
        sales.withColumn(BLOCK_COLUMN, day_sets.block_index("period_dt")),
        invalid_keys,
        [*LEAF_IDS, BLOCK_COLUMN],
        "left",
    )
    return joined.select(
        *sales.columns,
        *[flag.eqNullSafe(True).alias(name) for name, flag in zip(SALES_FLAGS, flags)],
    )


def classify_forecast_rows(
    forecast: DataFrame, hierarchies: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Label each forecast row with the first ``outcome`` that applies.

    The outcomes are ``bad_interval``, ``negative_value``, ``unknown_member`` (a null id is unknown) and ``published``.
    """
    flagged = forecast
    for dimension, hierarchy in hierarchies.items():
        if dimension == PRODUCT:
            members = hierarchy.select(dimension.forecast_column).distinct()
        else:
            members = hierarchy.select(dimension.leaf)
        flagged = flag_known_members(
            flagged,
            dimension.forecast_column,
            members,
            f"_known_{dimension.name}",
            forecast,
        )
    outcome = (
        F.when(~has_valid_interval(), "bad_interval")
        .when(F.least(*FORECAST_MEASURES) < 0, "negative_value")
        .when(
            F.expr(
                " AND ".join(f"_known_{dimension.name}" for dimension in hierarchies)
            ),
            PUBLISHED,
        )
        .otherwise("unknown_member")
    )
    return flagged.select(*forecast.columns, outcome.alias("outcome"))
