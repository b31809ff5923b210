"""Checks that validate sales against promotions, prices, opening and closing dates, and product life cycles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import stash, tidies_up
from demandkit.model import (
    BLOCKED,
    END_OF_LIFE,
    LEAF_IDS,
    MARKET_DIMENSIONS,
    PRODUCT,
    PRODUCT_LOCATION,
    Dimension,
)
from demandkit.operators.calendars import (
    MISSING,
    Calendar,
    encode_coverage_intervals,
    explode_days,
    encode_recorded_days,
)
from demandkit.operators.frames import union_with_source
from demandkit.operators.hierarchies import match_scopes
from demandkit.operators.intervals import (
    covers,
    join_point_in_interval,
    merge_intervals,
    select_valid_intervals,
    resolve_effective_values,
)
from demandkit.operators.joins import null_safe_join, lookup_join
from demandkit.operators.life_cycle import get_open_close_dates


def find_promotion_mismatches(sales: DataFrame, promos: DataFrame) -> DataFrame:
    """Return sales days whose promotion is undefined for the key (``unknown_promo``) or inactive (``outside_period``)."""
    keys = ["promo_id", *LEAF_IDS]
    promo_sales = sales.select(*keys, "period_dt").filter(
        "promo_id IS NOT NULL AND period_dt IS NOT NULL"
    )
    promo_periods = select_valid_intervals(
        promos, keys, "period_start_dt", "period_end_dt", open_end=None
    )
    calendar = Calendar.of(
        {
            "booked": encode_recorded_days(promo_sales, keys),
            "running": encode_coverage_intervals(promo_periods, keys),
        },
        keys,
    )
    uncovered = calendar.compare([("booked", "running")]).filter(f"{MISSING} <> 0")
    promo_keys = promos.select(*keys).distinct().withColumn("_known", F.lit(True))
    mismatches = explode_days(
        null_safe_join(uncovered, promo_keys, keys, "left"), MISSING
    )
    return mismatches.selectExpr(
        *keys, "period_dt", "if(_known, 'outside_period', 'unknown_promo') AS problem"
    )


def find_mispriced_invoices(
    sales: DataFrame, prices: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Return sales rows whose invoice amount deviates from quantity times effective price by more than ``tolerance``.

    Prices are first resolved to disjoint intervals, so each sales row matches at most one. Rows without a price pass.
    """
    price_intervals = select_valid_intervals(
        prices.filter("price > 0"),
        [*LEAF_IDS, "price"],
        "period_start_dt",
        "period_end_dt",
    )
    effective_prices = resolve_effective_values(
        price_intervals.dropna(subset=LEAF_IDS), LEAF_IDS, "price"
    )
    invoices = sales.select(
        *LEAF_IDS, "period_dt", "invoice_qty", "invoice_amount"
    ).filter("invoice_qty > 0")
    expected = F.col("invoice_qty") * F.col("price")
    return (
        join_point_in_interval(invoices, "period_dt", effective_prices, LEAF_IDS)
        .filter(F.abs(F.col("invoice_amount") - expected) > tolerance * expected)
        .select(*invoices.columns, "price", expected.alias("expected_amount"))
    )


def activity_outside_opening(
    sales: DataFrame, hierarchies: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return members with sales before their open date (``rows_before``) or after their close date (``rows_after``)."""

    def count_violations(dimension: Dimension, hierarchy: DataFrame) -> DataFrame:
        is_outside_period = F.expr("period_dt < open_dt OR period_dt > close_dt")
        sale_dates = sales.select(dimension.leaf, "period_dt")
        return (
            lookup_join(
                sale_dates,
                get_open_close_dates(dimension, hierarchy),
                [dimension.leaf],
                where=is_outside_period,
            )
            .groupBy(F.col(dimension.leaf).alias("member_id"), "open_dt", "close_dt")
            .agg(
                F.expr("count_if(period_dt < open_dt) AS rows_before"),
                F.expr("count_if(period_dt > close_dt) AS rows_after"),
            )
        )

    return union_with_source(
        {
            dim.name: count_violations(dim, hierarchy)
            for dim, hierarchy in hierarchies.items()
        },
        "dimension",
    )


def get_stop_periods(life: DataFrame) -> DataFrame:
    """Return the merged blocked and end-of-life periods per product and scope, with ``period_type`` normalised."""
    keys = [
        PRODUCT.leaf,
        *[dimension.node for dimension in MARKET_DIMENSIONS],
        "period_type",
    ]
    normalised = life.withColumn("period_type", F.lower(F.trim("period_type")))
    stop_periods = normalised.filter(
        F.col("period_type").isin(BLOCKED, END_OF_LIFE)
        & F.col(PRODUCT.leaf).isNotNull()
    )
    return stash(
        merge_intervals(
            select_valid_intervals(
                stop_periods, keys, "period_start_dt", "period_end_dt"
            ),
            keys,
        )
    )


@tidies_up
def sales_during_stops(
    sales: DataFrame, life: DataFrame, hierarchies: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count sales rows in blocked or end-of-life periods, per product, location and ``period_type``.

    Scopes are resolved per distinct sales key rather than per row. Periods are then merged per key and type, so
    overlapping periods do not double-count a row.
    """
    sales_keys = stash(sales.select(*LEAF_IDS).distinct())
    matched_periods = match_scopes(
        sales_keys, get_stop_periods(life), [PRODUCT.leaf], hierarchies
    )
    stop_periods = stash(merge_intervals(matched_periods, [*LEAF_IDS, "period_type"]))
    violations = lookup_join(
        sales.select(*LEAF_IDS, "period_dt"),
        stop_periods,
        LEAF_IDS,
        where=covers("period_dt"),
    )
    return violations.groupBy(*PRODUCT_LOCATION, "period_type").agg(
        F.count("*").alias("sale_rows"),
        F.min("period_dt").alias("first_dt"),
        F.max("period_dt").alias("last_dt"),
    )
