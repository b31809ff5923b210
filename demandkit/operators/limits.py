"""Per-key upper limits fitted from historical data.

Quantities vary multiplicatively, so the model works in log space. A key's limit is its mean plus a multiple of its
standard deviation, with the multiplier estimated from the pooled history of all keys. Keys with little history are
shrunk towards the pooled variance and the global limit, and keys with no history fall back to the global limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.execution import stash
from demandkit.operators.frames import small_table, union_by_name
from demandkit.operators.joins import lookup_join

# A key's own history outweighs the global prior once it has more rows than this.
_PRIOR_ROWS = 20

# Quantiles are computed from histograms with this bin width, so memory use does not grow with the row count.
_BIN_WIDTH = 0.01

_MIN_VARIANCE = 1e-6


def _quantile(value: Column, coverage: float) -> Column:
    upper_edge = (F.floor(value / _BIN_WIDTH) + 1) * _BIN_WIDTH
    return F.percentile(upper_edge, coverage, F.col("rows"))


def fit_upper_limits(history: DataFrame, key: str, coverage: float = 0.99) -> DataFrame:
    """Estimate each key's ``upper_limit`` at the ``coverage`` quantile. The global limit is returned with a null key.

    ``history`` is a frequency table with a non-null ``key``, a positive ``value`` and its count in ``rows``. The result
    is empty if ``history`` is empty.
    """
    log_values = history.select(key, "rows", F.log("value").alias("log"))
    mean_expr = "sum(rows * log) / sum(rows)"
    moments = stash(
        log_values.groupBy(key).agg(
            F.expr("sum(rows) AS total"),
            F.expr(f"{mean_expr} AS mean"),
            F.expr(
                f"greatest(sum(rows * log * log) - sum(rows) * pow({mean_expr}, 2), 0) AS squares"
            ),
        )
    )
    pooled_variance = moments.selectExpr("sum(squares) / sum(total)").first()[0]
    if pooled_variance is None:
        return moments.selectExpr(key, "double(NULL) AS upper_limit")

    prior_sum_squares = _PRIOR_ROWS * max(pooled_variance, _MIN_VARIANCE)
    key_stats = moments.withColumn(
        "spread",
        F.sqrt((F.col("squares") + prior_sum_squares) / (F.col("total") + _PRIOR_ROWS)),
    )
    quantiles = _quantile(F.expr("(log - mean) / spread"), coverage), _quantile(
        F.col("log"), coverage
    )
    z_score, global_log_limit = (
        lookup_join(log_values, key_stats, [key]).agg(*quantiles).first()
    )

    key_weight = F.col("total") / (F.col("total") + _PRIOR_ROWS)
    limit = F.exp(
        key_weight * (F.col("mean") + z_score * F.col("spread"))
        + (1 - key_weight) * global_log_limit
    )
    global_limit = small_table(
        history.sparkSession, [(math.exp(global_log_limit),)], "upper_limit double"
    )
    return union_by_name(
        [key_stats.select(key, limit.alias("upper_limit")), global_limit]
    )


def with_upper_limit(df: DataFrame, limits: DataFrame, key: str) -> DataFrame:
    """Add the fitted ``upper_limit`` for each row's key, falling back to the global limit."""
    global_limit = limits.filter(F.col(key).isNull()).select("upper_limit").scalar()
    return lookup_join(df, limits, [key], "left").withColumn(
        "upper_limit", F.coalesce("upper_limit", global_limit)
    )
