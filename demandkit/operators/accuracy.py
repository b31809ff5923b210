"""Forecast accuracy against actual sales. Sales are first rolled up from products to the forecast's product groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import checkpoint, stash
from demandkit.functions import day_sets
from demandkit.functions.periods import date_literal, period_start
from demandkit.model import (
    FORECAST_IDS,
    FORECAST_MEASURES,
    LEAF_IDS,
    LOCATION,
    MARKET_DIMENSIONS,
    PRODUCT,
    PRODUCT_LOCATION,
)
from demandkit.operators.calendars import (
    BLOCK_COLUMN,
    DAY_MASK_COLUMN,
    MISSING,
    encode_recorded_days,
    uncovered_days,
)
from demandkit.operators.frames import explode_cases, union_by_name
from demandkit.operators.hierarchies import map_to_level
from demandkit.operators.intervals import merge_intervals, select_valid_intervals
from demandkit.operators.joins import lookup_join
from demandkit.operators.splitting import (
    END,
    PIECE_START,
    START,
    disaccumulate,
    split_intervals,
)

_PRODUCT_GROUP_COLUMN = PRODUCT.forecast_column

# Two forecasts are too collinear to fit separate weights if their squared cosine similarity reaches this value.
_COLLINEARITY_THRESHOLD = 0.999999


def join_forecast_and_actuals(
    forecast: DataFrame, sales: DataFrame, products: DataFrame, level: str
) -> DataFrame:
    """Sum the hybrid forecast and shipments per product group, location and ``period_start``, where either exists."""
    period = period_start("period_dt", level).alias("period_start")
    period_forecast = disaccumulate(forecast, level).select(
        _PRODUCT_GROUP_COLUMN,
        F.col(LOCATION.forecast_column).alias(LOCATION.leaf),
        period,
        F.col("hybrid_forecast_value").alias("forecast_qty"),
    )
    actuals = sales.groupBy(*PRODUCT_LOCATION, period).agg(
        F.sum("shipments_qty").alias("actual_qty")
    )
    grain = [_PRODUCT_GROUP_COLUMN, LOCATION.leaf, "period_start"]
    combined = union_by_name(
        [
            period_forecast,
            map_to_level(actuals, PRODUCT, products, _PRODUCT_GROUP_COLUMN, sales),
        ]
    ).dropna(subset=grain)
    return combined.groupBy(*grain).agg(
        *[F.sum(name).alias(name) for name in ("forecast_qty", "actual_qty")]
    )


def unforecast_demand(
    forecast: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarise sales on days with no forecast coverage, per product group, location, customer and channel.

    Uncovered days are computed from the sales calendar. Sales are rescanned only to count the rows on those days.
    """
    series_keys = [
        _PRODUCT_GROUP_COLUMN,
        *[dimension.leaf for dimension in MARKET_DIMENSIONS],
    ]
    encoded_sales = encode_recorded_days(
        sales.dropna(subset=[*LEAF_IDS, "period_dt"]), LEAF_IDS
    )
    blocks = encoded_sales.groupBy(*LEAF_IDS, BLOCK_COLUMN).agg(
        F.bit_or(DAY_MASK_COLUMN).alias(DAY_MASK_COLUMN)
    )
    sales_calendar = map_to_level(
        blocks, PRODUCT, products, _PRODUCT_GROUP_COLUMN, keyed_like=sales
    )

    intervals = select_valid_intervals(
        forecast, FORECAST_IDS, START, END, open_end=None
    ).toDF(*series_keys, "first_dt", "last_dt")
    gaps = stash(
        uncovered_days(
            sales_calendar, merge_intervals(intervals, series_keys), series_keys
        )
    )
    uncovered_sales = lookup_join(
        encoded_sales,
        gaps,
        [*LEAF_IDS, BLOCK_COLUMN],
        where=F.expr(f"{DAY_MASK_COLUMN} & {MISSING} <> 0"),
    )
    day = day_sets.earliest_day(BLOCK_COLUMN, DAY_MASK_COLUMN)
    block_stats = uncovered_sales.groupBy(*series_keys, BLOCK_COLUMN).agg(
        F.bit_or(DAY_MASK_COLUMN).alias(DAY_MASK_COLUMN),
        F.count("*").alias("_rows"),
        F.min(day).alias("_first"),
        F.max(day).alias("_last"),
    )
    return block_stats.groupBy(*series_keys).agg(
        day_sets.count_days(DAY_MASK_COLUMN).alias("uncovered_days"),
        F.sum("_rows").alias("uncovered_rows"),
        F.min("_first").alias("first_dt"),
        F.max("_last").alias("last_dt"),
    )


def with_actuals(
    forecast: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Add ``actual``, the sum of positive shipments in each forecast row's interval.

    Only rows with non-null keys and an interval inside the date range are kept. Sales are aggregated by day and
    intervals are deduplicated. The join key includes the month, so an interval is compared with at most 31 rows per
    month it overlaps, regardless of key skew.
    """
    first_day = date_literal(start_date)
    last_day = date_literal(end_date)
    in_range = F.col(START).between(first_day, F.col(END)) & (F.col(END) <= last_day)
    valid_forecast = forecast.filter(in_range).dropna(subset=FORECAST_IDS)
    interval_keys = [*FORECAST_IDS, START, END]
    subintervals = split_intervals(
        valid_forecast.select(*interval_keys).distinct(), "M"
    )
    monthly_intervals = subintervals.withColumn(
        "_month", period_start(PIECE_START, "M")
    )

    shipments = sales.filter(
        (F.col("shipments_qty") > 0) & F.col("period_dt").between(first_day, last_day)
    )
    daily_shipments = (
        map_to_level(
            shipments.select(*LEAF_IDS, "period_dt", "shipments_qty"),
            PRODUCT,
            products,
            _PRODUCT_GROUP_COLUMN,
        )
        .withColumnsRenamed(
            {
                dimension.leaf: dimension.forecast_column
                for dimension in MARKET_DIMENSIONS
            }
        )
        .groupBy(*FORECAST_IDS, F.col("period_dt").alias("_day"))
        .agg(F.sum("shipments_qty").alias("_shipped"))
        .withColumn("_month", period_start("_day", "M"))
    )
    matched = daily_shipments.join(monthly_intervals, [*FORECAST_IDS, "_month"]).filter(
        f"_day BETWEEN {START} AND {END}"
    )
    actuals = matched.groupBy(*interval_keys).agg(F.sum("_shipped").alias("actual"))
    return lookup_join(valid_forecast, actuals, interval_keys, "left").withColumn(
        "actual", F.expr("coalesce(actual, 0)")
    )


def compute_wape_by_model(scored: DataFrame, by: str = "segment_name") -> DataFrame:
    """Compute the weighted absolute percentage error per ``by`` group and model, ignoring null forecasts."""
    models = [
        {"model": name.removesuffix("_forecast_value"), "value": F.col(name)}
        for name in FORECAST_MEASURES
    ]
    return (
        scored.select(by, "actual", explode_cases(models))
        .filter("value IS NOT NULL")
        .groupBy(by, "model")
        .agg(
            F.count("*").alias("scored_rows"),
            F.sum("actual").alias("actual_qty"),
            F.expr("sum(abs(value - actual)) AS abs_error"),
        )
        .withColumn("wape", F.try_divide("abs_error", "actual_qty"))
    )


def fit_blend_weights(
    scored: DataFrame, by: str = "segment_name", min_rows: int = 30
) -> DataFrame:
    """Fit least-squares weights for the two upstream forecasts per ``by`` group, and report blend and hybrid RMSE.

    The normal equations need only five sums per group. RMSE is computed in a second pass over the rows, because
    deriving it from those sums would cause catastrophic cancellation when the fit is good.
    """
    # In the formulas, v, m and h are the VF, ML and hybrid forecasts, and a is the actual.
    complete_rows = scored.dropna(subset=FORECAST_MEASURES).select(
        by, *FORECAST_MEASURES, "actual"
    )
    train_df = checkpoint(complete_rows.toDF(by, "v", "m", "h", "a"))
    dot_products = [
        F.expr(f"sum({left} * {right}) AS {left}{right}")
        for left, right in ("vv", "vm", "mm", "va", "ma")
    ]
    sums = (
        train_df.groupBy(by)
        .agg(F.count("*").alias("train_rows"), *dot_products)
        .filter(F.col("train_rows") >= min_rows)
    )
    determinant = F.when(
        F.expr("vm * vm") < _COLLINEARITY_THRESHOLD * F.col("vv") * F.col("mm"),
        F.expr("vv * mm - vm * vm"),
    )
    weights = sums.withColumn("determinant", determinant).selectExpr(
        by,
        "train_rows",
        "(va * mm - ma * vm) / determinant AS vf_weight",
        "(ma * vv - va * vm) / determinant AS ml_weight",
    )
    return (
        lookup_join(train_df, stash(weights), [by])
        .groupBy(*weights.columns)
        .agg(
            F.expr(
                "sqrt(avg(pow(a - vf_weight * v - ml_weight * m, 2))) AS blend_rmse"
            ),
            F.expr("sqrt(avg(pow(a - h, 2))) AS hybrid_rmse"),
        )
    )
