"""Checks with thresholds fitted on historical data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.execution import new_checkpoint_path, stash
from demandkit.functions.periods import date_literal
from demandkit.operators.anomalies import rank_anomalies, score_sales
from demandkit.operators.limits import fit_upper_limits, with_upper_limit
from demandkit.sources.warehouse import Warehouse

__all__ = ["learned_range_limits", "sell_out_anomaly_scores"]


def learned_range_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: str = "2024-04-01",
    coverage: float = 0.99,
) -> DataFrame:
    """Fit and publish per-product order quantity limits, then count the rows after the training period above them."""
    orders = (
        Warehouse(spark, data_dir)["sell_out"]
        .filter("order_qty > 0")
        .dropna(subset=["product_id", "period_dt"])
    )
    is_training = F.col("period_dt") < date_literal(dt.date.fromisoformat(train_before))
    grouped = orders.groupBy(
        "product_id", is_training.alias("trains"), F.col("order_qty").alias("value")
    )
    frequencies = stash(grouped.agg(F.count("*").alias("rows")))

    target = Warehouse(
        spark, output_dir or new_checkpoint_path(spark, "limits")
    ).target("order_qty_limits")
    limits = target.publish(
        fit_upper_limits(frequencies.filter("trains"), "product_id", coverage)
    )
    return (
        with_upper_limit(frequencies, limits, "product_id")
        .groupBy("product_id")
        .agg(
            F.expr("sum(if(trains, rows, 0)) AS train_rows"),
            F.expr("sum(if(trains, 0, rows)) AS later_rows"),
            F.max("upper_limit").alias("upper_limit"),
            F.expr(
                "sum(if(NOT trains AND value > upper_limit, rows, 0)) AS flagged_rows"
            ),
        )
    )


def sell_out_anomaly_scores(
    spark: SparkSession, data_dir: str, min_score: float = 4.0
) -> DataFrame:
    """Rank sales rows that pass the rule-based checks but whose shipments are outliers for their time series."""
    sales, stock, promos = (
        Warehouse(spark, data_dir).tables("sell_out", "stock", "promos").values()
    )
    return rank_anomalies(score_sales(sales, stock, promos), min_score)
