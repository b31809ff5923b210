"""Anomaly scoring for sales rows that pass the rule-based checks, such as a quantity entered with extra zeros.

Daily log shipments are modelled as the baseline of their series (product, location, customer and channel) plus a
context effect based on weekday, promotion status and stock state. The score is the residual in standard deviations.
The baseline and variance are leave-one-out estimates, so an outlier cannot mask itself. Estimates for short series
are shrunk towards the global values across all series.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.execution import checkpoint, stash, tidies_up
from demandkit.functions import day_sets
from demandkit.functions.columns import literal_at
from demandkit.model import (
    LEAF_IDS,
    PRODUCT_LOCATION,
    SALES_MEASURES,
    SALES_TIE_BREAKERS,
)
from demandkit.operators.calendars import BLOCK_COLUMN, Calendar
from demandkit.operators.corrections import is_deletion, get_latest_versions
from demandkit.operators.intervals import (
    covers,
    merge_intervals,
    select_valid_intervals,
)
from demandkit.operators.joins import lookup_join
from demandkit.operators.ordering import ascending, with_global_row_number

_STOCK_STATES = ["unknown", "out_of_stock", "in_stock"]

# Contexts are indexed by weekday, then promotion status, then stock state.
_CONTEXT_SHAPE = (7, 2, len(_STOCK_STATES))

# A series' own variance outweighs the pooled variance once it has more rows than this.
_PRIOR_ROWS = 20

_MIN_VARIANCE = 1e-4


def _with_sales_context(
    sales: DataFrame, stock: DataFrame, promos: DataFrame
) -> DataFrame:
    """Return current valid sales rows with ``on_promo``, ``stock_state`` and the context index ``situation``."""
    date_cols = ["period_dt"]
    version_cols = ["modified_dttm", "delete_flg"]
    is_non_negative = (F.least(F.lit(0), *SALES_MEASURES) == 0).alias("_sound")
    versions = sales.select(
        *LEAF_IDS, *date_cols, *version_cols, *SALES_TIE_BREAKERS, is_non_negative
    )
    valid_sales = get_latest_versions(
        versions, [*LEAF_IDS, *date_cols], SALES_TIE_BREAKERS
    ).filter(F.col("_sound") & ~is_deletion())
    stock_keys = [*PRODUCT_LOCATION, *date_cols]
    stock = get_latest_versions(
        stock.select(*stock_keys, *version_cols, "stock_qty"), stock_keys, ["stock_qty"]
    )
    calendar_cols = {
        BLOCK_COLUMN: day_sets.block_index("period_dt"),
        "_day": day_sets.single_day_mask("period_dt"),
    }
    shipments = (
        valid_sales.select(*LEAF_IDS, "period_dt", "shipments_qty")
        .dropna()
        .withColumns(calendar_cols)
    )

    promo_intervals = select_valid_intervals(
        promos.filter(~is_deletion()),
        LEAF_IDS,
        "period_start_dt",
        "period_end_dt",
        open_end=None,
    )
    with_promos = lookup_join(
        shipments,
        merge_intervals(promo_intervals, LEAF_IDS),
        LEAF_IDS,
        "left",
        covers("period_dt"),
        sales,
    )

    valid_stock = stock.filter(F.col("stock_qty").isNotNull() & ~is_deletion())
    stock_calendar = Calendar.of_facts(
        {"counted": valid_stock, "filled": valid_stock.filter("stock_qty > 0")},
        PRODUCT_LOCATION,
    )
    stock_state_index = F.expr(
        " + ".join(
            f"if({stock_calendar.column(name)} & _day <> 0, 1, 0)"
            for name in stock_calendar.tables
        )
    )

    on_promo = F.col("first_dt").isNotNull()
    context_index = (F.weekday("period_dt") * 2 + on_promo.cast("int")) * len(
        _STOCK_STATES
    ) + stock_state_index
    with_stock = lookup_join(
        with_promos,
        stash(stock_calendar.frame),
        [*PRODUCT_LOCATION, BLOCK_COLUMN],
        "left",
        None,
        sales.withColumns(calendar_cols),
    )
    return with_stock.select(
        *LEAF_IDS,
        "period_dt",
        "shipments_qty",
        on_promo.alias("on_promo"),
        literal_at(stock_state_index, _STOCK_STATES).alias("stock_state"),
        context_index.alias("situation"),
    )


def _fit_context_effects(df: DataFrame) -> list[float]:
    """Estimate each context's effect on log shipments relative to the series mean.

    Spark aggregates the residuals by context. A ridge regression on those 42 totals then fits a separate effect for
    each weekday, promotion status and stock state, so rare combinations share coefficients with common ones.
    """
    context_stats = df.groupBy(*LEAF_IDS, "situation").agg(
        F.count("*").alias("rows"), F.sum("log").alias("total")
    )
    series_window = Window.partitionBy(*LEAF_IDS)
    residual_sum = F.col("total") - F.col("rows") * F.sum("total").over(
        series_window
    ) / F.sum("rows").over(series_window)
    totals = (
        context_stats.withColumn("excess", residual_sum)
        .groupBy("situation")
        .sum("rows", "excess")
        .collect()
    )

    factor_indices = np.indices(_CONTEXT_SHAPE).reshape(len(_CONTEXT_SHAPE), -1)
    design = np.hstack(
        [np.eye(size)[indices] for size, indices in zip(_CONTEXT_SHAPE, factor_indices)]
    )
    counts, residual_totals = np.zeros((2, len(design)))
    for context_index, count, total in totals:
        counts[context_index], residual_totals[context_index] = count, total
    effects = np.linalg.solve(
        design.T * counts @ design + np.eye(design.shape[1]), design.T @ residual_totals
    )
    return (design @ effects).tolist()


@tidies_up
def score_sales(sales: DataFrame, stock: DataFrame, promos: DataFrame) -> DataFrame:
    """Compute ``expected_qty`` and a signed ``score`` for current sales rows with no null keys or negative measures."""
    observed = stash(_with_sales_context(sales, stock, promos))
    log_sales = observed.withColumn("log", F.log1p("shipments_qty"))
    effect = literal_at("situation", _fit_context_effects(log_sales))
    log_sales = log_sales.withColumns(
        {"effect": effect, "level": F.col("log") - effect}
    )

    series_stats = stash(
        log_sales.groupBy(*LEAF_IDS).agg(
            F.count("*").alias("rows"),
            F.avg("level").alias("mean"),
            F.expr("var_pop(level) * count(*) AS squares"),
        )
    )
    global_stats = series_stats.selectExpr(
        "avg(mean)", "var_pop(mean)", "try_divide(sum(squares), sum(rows - 1))"
    ).first()
    global_mean = global_stats[0] or 0.0
    between_variance = max(global_stats[1] or 0.0, _MIN_VARIANCE)
    within_variance = (
        between_variance
        if global_stats[2] is None
        else max(global_stats[2], _MIN_VARIANCE)
    )

    # Weight of the global mean, expressed as an equivalent number of rows in a series.
    prior_weight = within_variance / between_variance
    total_weight = F.col("rows") - 1 + prior_weight
    baseline = (
        F.expr("rows * mean - level") + prior_weight * global_mean
    ) / total_weight
    leave_one_out_squares = F.expr(
        "greatest(squares - try_divide(rows, rows - 1) * pow(level - mean, 2), 0)"
    )
    variance = (leave_one_out_squares + _PRIOR_ROWS * within_variance) / (
        F.expr("greatest(rows - 2, 0)") + _PRIOR_ROWS
    )
    return lookup_join(log_sales, series_stats, LEAF_IDS).select(
        *observed.drop("situation").columns,
        F.greatest(F.expm1(baseline + F.col("effect")), F.lit(0.0)).alias(
            "expected_qty"
        ),
        (
            (F.col("level") - baseline)
            / F.sqrt(variance + within_variance / total_weight)
        ).alias("score"),
    )


def rank_anomalies(scored: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Rank rows with an absolute score of at least ``min_score``, highest first, labelled ``spike`` or ``drop``."""
    direction = F.expr("if(score > 0, 'spike', 'drop')")
    anomalies = scored.filter(F.abs("score") >= min_score).withColumns(
        {"direction": direction, "score": F.abs("score")}
    )
    return with_global_row_number(
        checkpoint(anomalies),
        [F.desc("score"), *ascending([*LEAF_IDS, "period_dt", "shipments_qty"])],
    )
